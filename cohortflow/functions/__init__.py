"""Scalar Column builders: all built-in Spark expressions, evaluated in whole-stage codegen."""

from cohortflow.functions.scalars import (
    code_bit,
    full_mask,
    mask_has_code,
    ntz_literal,
    placeholder_date,
    row_key,
    run_clock,
    term_suffix,
)
from cohortflow.functions.text import fill_slots, normalize_newlines

__all__ = [
    "code_bit",
    "full_mask",
    "mask_has_code",
    "ntz_literal",
    "placeholder_date",
    "row_key",
    "run_clock",
    "term_suffix",
    "fill_slots",
    "normalize_newlines",
]
