"""Term, date, clock, key and requirement-bitmask expressions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def term_suffix(code: Column | str) -> Column:
    """Characters 5-6 (one-based) of a six-character term code: the period."""
    return F.substring(F.col(code) if isinstance(code, str) else code, 5, 2)


def ntz_literal(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal, built from text so no time zone shifts it."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def run_clock(as_of: dt.datetime | str) -> Column:
    """The run time as a zone-less timestamp literal, fixed once per run.

    The same value serves as the term cutoff and as the stamp on created rows,
    so a rerun with the same ``as_of`` is reproducible.
    """
    return ntz_literal(as_of)


def placeholder_date(code: Column | str, decade: int = 2090) -> Column:
    """31 December of ``decade`` plus the last character of the code (001 -> 2091-12-31).

    Only the last character is used, so 001 and 011 share a date; a non-digit
    last character fails the job.
    """
    c = F.col(code) if isinstance(code, str) else code
    last = F.substring(c, -1, 1)
    digit = F.when(last.rlike("^[0-9]$"), last.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("placeholder date needs a digit at the end of code "), c))
    )
    return F.make_date(F.lit(decade) + digit, F.lit(12), F.lit(31))


def row_key(*cols: str | Column) -> Column:
    """A portable string identity for a row: its key columns as JSON."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    if len(parts) == 1:
        return parts[0].cast("string")
    return F.to_json(F.struct(*parts))


def code_bit(code: Column | str, codes: Sequence[str]) -> Column:
    """1 << (position of ``code`` in ``codes``) as a BIGINT; 0 for any other code or NULL.

    OR-ing these bits per person (``bit_or``) is a fixed-width aggregate, so the
    "has every code" division runs as a hash aggregate with map-side partial
    aggregation: a person holding millions of rows costs one row per map task.
    """
    c = F.col(code) if isinstance(code, str) else code
    bit = None
    for i, value in enumerate(codes):
        lit = F.lit(1 << i).cast("bigint")
        bit = F.when(c == value, lit) if bit is None else bit.when(c == value, lit)
    return bit.otherwise(F.lit(0).cast("bigint"))


def full_mask(codes: Sequence[str]) -> Column:
    """The bitmask with one bit set per code."""
    return F.lit((1 << len(codes)) - 1).cast("bigint")


def mask_has_code(mask: Column, index: int) -> Column:
    """Whether bit ``index`` is set in ``mask``."""
    return F.shiftright(mask, index).bitwiseAND(F.lit(1)) == 1
