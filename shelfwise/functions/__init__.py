"""Scalar and aggregate column expressions shared by the operators."""
from shelfwise.functions.exact import exact_mean, exact_product_sum, exact_sum, mean_of, rounded
from shelfwise.functions.text import (
    MISSING_TOKENS,
    normalize_header,
    normalize_header_text,
    null_missing_tokens,
    parse_iso_date,
    parse_number,
    strip_text,
    yes_no_flag,
)

__all__ = [
    "MISSING_TOKENS",
    "exact_mean",
    "exact_product_sum",
    "exact_sum",
    "mean_of",
    "normalize_header",
    "normalize_header_text",
    "null_missing_tokens",
    "parse_iso_date",
    "parse_number",
    "rounded",
    "strip_text",
    "yes_no_flag",
]
