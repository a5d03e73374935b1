"""Column expressions for raw text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value" once trimmed and lower-cased.
MISSING_TOKENS = ("", "na", "n/a", "null", "nan")


def is_missing_token(col: Column | str) -> Column:
    """True when a string cell trims to empty or to a missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c)).isin(*MISSING_TOKENS)


def null_if_missing_token(col: Column | str) -> Column:
    """The cell itself, or NULL when it holds a missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_missing_token(c), F.lit(None).cast("string")).otherwise(c)


# The characters with Unicode's White_Space property, as a character class.
WHITE_SPACE = "[\\u0009-\\u000D\\u0020\\u0085\\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"


def trim_white_space(col: Column | str) -> Column:
    """The text without Unicode white space at its ends (Spark's ``trim``
    only removes spaces)."""
    return F.regexp_replace(col, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


# A whole number as text: optional sign, digits, optionally a decimal point
# followed only by zeros (``2.0``).
WHOLE_NUMBER = r"^([+-]?\d+)(?:\.0*)?$"


def parse_whole_number(col: Column | str) -> Column:
    """Parse text such as ``'3'``, ``' 2'`` or ``'2.0'`` into a bigint.

    Missing-value tokens and text that is not a whole number give NULL: they
    don't match, and the empty text extracted then is no number.  The text is
    matched once and its integer part cast, which keeps the parse cheap even
    where Catalyst repeats it in a pushed-down filter.
    """
    return F.regexp_extract(F.trim(col), WHOLE_NUMBER, 1).try_cast("bigint")


def normalize_name(name: str) -> str:
    """Header rule: trim, turn spaces into underscores, lower-case."""
    return name.strip().replace(" ", "_").lower()
