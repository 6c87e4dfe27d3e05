"""Text cleaning with Unicode-aware white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values read as missing, the tokens a CSV reader treats as NA by default.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#NA", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
)

# Leading or trailing Unicode white space (tabs, no-break and ideographic spaces included).
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_ALL_SPACE = r"(?U)^\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(_c(col), _OUTER_SPACE, "")


def is_blank(col: Column | str) -> Column:
    """True for null, empty or all-white-space text."""
    c = _c(col)
    return c.isNull() | c.rlike(_ALL_SPACE)


def is_missing_token(col: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when the text is exactly one of the missing tokens."""
    return _c(col).isin(list(tokens))


def missing_to_empty(col: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null or a missing token becomes the empty string; other text is kept."""
    c = _c(col)
    return F.when(c.isNull() | is_missing_token(c, tokens), F.lit("")).otherwise(c)
