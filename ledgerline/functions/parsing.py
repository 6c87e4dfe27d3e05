"""Lenient parsers that give null instead of failing, for dirty text fields."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions.text import strip

# Exact decimal used for numbers parsed from text: 20 integer and 10 fraction digits.
NUMBER = DecimalType(30, 10)
LARGEST = Decimal("9" * 20 + "." + "9" * 10)

# A finite ASCII decimal or exponent literal: 12, -3.5, .5, 1e3, 2.5E-1.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# yyyy-MM-dd, T or space, HH:mm:ss, optional fraction, optional Z or ±hh:mm.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_number(col: Column | str, outer_space: bool = True, dtype: DecimalType = NUMBER) -> Column:
    """Exact decimal from a finite number literal, else null.

    Infinity, NaN, thousands separators and non-ASCII digits are rejected;
    Spark's own casts would accept some of them.
    """
    c = _c(col)
    text = strip(c) if outer_space else c
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(dtype))


def parse_any_number(col: Column | str, outer_space: bool = True) -> tuple[Column, Column]:
    """A number of any size as an exact decimal, and as a double where the decimal can't hold it.

    A value of 1e20 or more that is finite as a double is the largest decimal (or the
    smallest), so that it keeps its place among the others; its own value is the second
    column, which is null for all others. Both are null when there is no such number.
    """
    c = _c(col)
    text = strip(c) if outer_space else c
    exact = parse_number(text, outer_space=False)
    rough = F.when(text.rlike(NUMBER_PATTERN) & exact.isNull(), text.try_cast("double"))
    rough = F.when(F.abs(rough) < float("inf"), rough)
    end = F.when(rough > 0, F.lit(LARGEST)).when(rough < 0, F.lit(-LARGEST)).when(rough == 0, F.lit(0).cast(NUMBER))
    return F.coalesce(exact, end), rough


def parse_utc_timestamp(col: Column | str) -> Column:
    """Instant from ISO-8601 text; a value without zone is UTC. Null when unreadable.

    A leading date is required, so time-only text or epoch numbers are not
    silently read as today or as seconds.
    """
    c = _c(col)
    # Text of this pattern without a zone has a digit at its end and no sign before the last five characters.
    zoned = c.endswith("Z") | F.substring(c, -6, 1).isin("+", "-")
    return F.when(c.rlike(TIMESTAMP_PATTERN), F.when(zoned, c).otherwise(F.concat(c, F.lit("Z"))).try_cast("timestamp"))


def parse_iso_date(col: Column | str) -> Column:
    """Date from text written exactly yyyy-MM-dd that names a real day, else null."""
    c = _c(col)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
