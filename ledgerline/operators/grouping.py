"""Grouped totals over exact money columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import exact_sum, ratio_half_even, round_half_even


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a null grouping key form no group; they still count elsewhere."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def totals_by(
    df: DataFrame,
    keys: Sequence[str],
    amount: str,
    alias: str = "sales",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Exact sum of ``amount`` per non-null key, 0 when every amount is null.

    Spark aggregates partially before the shuffle, so a key holding a large
    share of the rows is combined on the map side and costs one row per task.
    """
    return drop_null_keys(df, keys).groupBy(*keys).agg(exact_sum(amount).alias(alias), *extra)


def amount_statistics(df: DataFrame, key: str, amount: str, alias: str | None = None) -> DataFrame:
    """Per non-null key: total, row count and mean of an exact amount.

    Sums and means are rounded half-even to cents at the end, as doubles;
    ``total_exact`` keeps the unrounded sum for ordering.
    """
    grouped = drop_null_keys(df, [key]).groupBy(key).agg(
        exact_sum(amount).alias("total_exact"),
        F.count(F.lit(1)).alias("order_count"),
    )
    out = grouped.select(
        F.col(key).alias(alias or key),
        round_half_even("total_exact").cast("double").alias("total_sales"),
        F.col("order_count"),
        ratio_half_even("total_exact", "order_count").cast("double").alias("avg_order_amount"),
        F.col("total_exact"),
    )
    return out
