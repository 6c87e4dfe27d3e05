"""Top-k, top-k per group and positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.running import with_running_totals


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """First ``n`` rows in ``order``; ties at the cut are resolved by ``order`` itself.

    Planned as a per-partition top-k followed by a merge of ``n`` rows per task
    (TakeOrderedAndProject), so no full sort happens.
    """
    return df.orderBy(*order).limit(n)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n in ``rank``.

    Spark inserts a partial group limit before the shuffle, so each task sends
    at most ``n`` rows per group however large the group is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("bigint")).where(F.col(rank) <= n)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..N in ``order``, which must be a total order; no task sorts all rows."""
    return with_running_totals(df.withColumn("_one", F.lit(1)), order, {name: "_one"}).drop("_one")
