"""Exact money arithmetic.

Amounts are carried as decimals while computing, so sums do not depend on the
order in which partitions are combined and ranks cannot flip on a float error.
They become doubles only when a section is shaped for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Unit prices are read to four decimal places.
MONEY = DecimalType(18, 4)


def as_money(col: Column | str) -> Column:
    """A price as an exact decimal with four places."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def line_total(quantity: Column | str, price: Column | str) -> Column:
    """quantity × price, exact; null when either side is null."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return q.cast("bigint") * as_money(price)


def exact_sum(col: Column | str) -> Column:
    """Sum that is 0 rather than null when there is nothing to add."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0).cast(MONEY))


def round_half_even(col: Column | str, places: int = 2) -> Column:
    """Round an exact decimal half-even, keeping it a decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, places)


def to_amount(col: Column | str, places: int = 2) -> Column:
    """Round half-even to ``places`` and give the amount as a double."""
    return round_half_even(col, places).cast("double")


def ratio_half_even(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """numerator ÷ denominator rounded half-even to ``places``, exactly.

    Spark's decimal division rounds its quotient half-up at six or more places
    first, which can move a value onto or off a tie. This works on the exact
    remainder instead: with u = numerator·10^places and d the denominator,
    q = ⌊u/d⌋ and r = u − q·d, the result is q, q + 1 or the even one of them
    depending on whether 2r is below, above or equal to d. Null when the
    denominator is null or zero.
    """
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    # 24 integer digits leave room for the product, so no fraction digit is rounded away.
    units = num.cast(DecimalType(34, 10)) * F.lit(10**places)
    d = den.cast("decimal(20,0)")
    r = F.pmod(units, d)
    q = ((units - r) / d).cast("decimal(38,0)")
    twice = r * F.lit(2)
    bumped = (
        F.when(twice > d, q + F.lit(1))
        .when((twice == d) & (F.pmod(q, F.lit(2)) == F.lit(1)), q + F.lit(1))
        .otherwise(q)
    )
    result = bumped.cast(DecimalType(38, places)) / F.lit(10**places)
    return F.when(den.isNotNull() & (den != F.lit(0)), result.cast(DecimalType(38, places)))


def ratio_amount(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """:func:`ratio_half_even` given as a double."""
    return ratio_half_even(numerator, denominator, places).cast("double")


def total_of_amounts(amount: Column | str, places: int = 2) -> Column:
    """Sum of doubles that stand for amounts, as a double; 0 when there is nothing to add.

    They are added exactly as decimals. Only a total that no decimal can hold is the sum of
    the doubles, so that a single absurd amount doesn't stop a report.
    """
    c = F.col(amount) if isinstance(amount, str) else amount
    exact = c.try_cast(DecimalType(38, places))
    fits = (F.count(exact) == F.count(c)) & F.try_sum(exact).isNotNull()
    rough = F.coalesce(F.sum(c), F.lit(0.0))
    return F.when(fits, round_half_even(F.try_sum(exact), places).cast("double")).otherwise(rough)
