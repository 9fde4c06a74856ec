"""Column expressions that turn delivered text into typed values.

Every parser here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "no value" in a delivered label column.
MISSING_TOKENS = ("", "None", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "<NA>", "#N/A")

# Characters stripped from both ends of delivered text.
WHITESPACE = " \t\n\r\f\v"

# A plain decimal literal: optional sign, digits with an optional fraction,
# optional exponent ("12", "3.5", "-2", "1e2"), with white space around it.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# An ISO calendar date written yyyy-MM-dd, with white space around it.
ISO_DATE_PATTERN = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """The text with surrounding white space removed."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_number(c: Column | str) -> Column:
    """The stripped text as a double if it is a plain decimal literal, else NULL.

    Spark's own cast accepts more ("NaN", "Infinity", "1.5d"), so the literal
    is checked first with one anchored pattern; the cast then strips the
    surrounding white space itself.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_iso_date(c: Column | str) -> Column:
    """The stripped text as a date if it is a real calendar date in yyyy-MM-dd, else NULL.

    The pattern admits only the ISO layout (31/12/2024 and 2024/07/01 give
    NULL); the cast then rejects impossible days such as 2024-02-30.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def yes_no_flag(c: Column | str) -> Column:
    """True for exactly 'Yes', false for exactly 'No', NULL for anything else."""
    c = _col(c)
    return F.when(c == F.lit("Yes"), F.lit(True)).when(c == F.lit("No"), F.lit(False))


def null_missing_tokens(c: Column | str) -> Column:
    """The text unchanged, except that a missing-value token becomes NULL."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def normalize_header(c: Column | str) -> Column:
    """A source header as a column name: stripped, lower case, spaces to '_', no round brackets."""
    lowered = F.lower(strip_text(c))
    return F.regexp_replace(F.replace(lowered, F.lit(" "), F.lit("_")), r"[()]", "")


def normalize_header_text(name: str) -> str:
    """The same rule as normalize_header, for a header held in Python."""
    s = name.strip(WHITESPACE).lower().replace(" ", "_")
    return s.replace("(", "").replace(")", "")
