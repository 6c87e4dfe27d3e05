"""Output formats for dates, instants and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_second(col: Column | str) -> Column:
    """Instant as yyyy-MM-ddTHH:mm:ssZ in the session zone (UTC for the jobs)."""
    return F.date_format(_c(col), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def iso_day(col: Column | str) -> Column:
    return F.date_format(_c(col), "yyyy-MM-dd")


def iso_month(col: Column | str) -> Column:
    return F.date_format(_c(col), "yyyy-MM")


def plain_decimal(col: Column | str) -> Column:
    """Decimal text without trailing zeros: 25.00 → 25, 10.50 → 10.5."""
    text = _c(col).cast("string")
    trimmed = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")
