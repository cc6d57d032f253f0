"""Template text expressions: newline normalization and one-pass slot filling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_PATTERN = r"<<(\d+)>>"


def normalize_newlines(text: Column | str) -> Column:
    """Every CR LF pair becomes LF; a lone CR and everything else stay."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(t, "\r\n", "\n")


def fill_slots(text: Column | str, values: Mapping[int, Column]) -> Column:
    """Replace each ``<<n>>`` slot by ``values[n]`` in a single pass.

    The text is cut at the slots and re-joined with the substitutes, so a value
    that itself contains ``<<2>>``, ``$1``, ``\\`` or ``&`` is inserted verbatim
    and never expanded again (chained ``replace`` calls would expand it). Slots
    without a value are kept as they are; a NULL value inserts nothing.
    """
    t = F.col(text) if isinstance(text, str) else text
    pieces = F.split(t, SLOT_PATTERN, -1)
    slots = F.regexp_extract_all(t, F.lit(SLOT_PATTERN), 1)

    def substitute(slot: Column) -> Column:
        out = None
        for n, value in values.items():
            cond = slot == F.lit(str(n))
            out = F.when(cond, F.coalesce(value, F.lit(""))) if out is None else out.when(
                cond, F.coalesce(value, F.lit(""))
            )
        keep = F.concat(F.lit("<<"), slot, F.lit(">>"))
        return keep if out is None else out.otherwise(keep)

    subs = F.transform(slots, substitute)
    joined = F.array_join(
        F.transform(pieces, lambda piece, i: F.concat(piece, F.coalesce(F.get(subs, i), F.lit("")))), ""
    )
    return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(joined)
