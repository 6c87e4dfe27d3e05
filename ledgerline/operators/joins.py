"""Fact-to-dimension joins with audit counts.

Orders match master rows on equal key text; a null key matches nothing, and
an order matching k master rows gives k joined rows. Where a result only needs
per-key totals, the fact side is aggregated per key first, so the join moves
one row per key instead of one per order and a hot key (a key account with a
large share of the orders) is combined before any shuffle. Row-level joins can
route hot keys through a broadcast of their few dimension rows instead
(:func:`skew_split_join`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_multiplicity(master: DataFrame, key: str, alias: str = "_k") -> DataFrame:
    """One row per non-null key with the number of master rows holding it."""
    return master.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def join_audit(facts: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """customers_count, orders_count, inner_join_rows, left_join_rows, orphan_order_count.

    Law: left_join_rows = inner_join_rows + orphan_order_count.
    """
    return join_audit_from_counts(facts.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")), master, key)


def join_audit_from_counts(per_key: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """:func:`join_audit` from the number of fact rows of each key, ``_rows``.

    A key on k master rows adds k inner rows per fact row; a key on none adds one orphan
    per fact row. The join moves one row per key.
    """
    counts = per_key.join(key_multiplicity(master, key), key, "left").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orders_count"),
        F.coalesce(F.sum(F.col("_rows") * F.col("_k")), F.lit(0)).cast("bigint").alias("inner_join_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_order_count"),
    )
    return master.agg(F.count(F.lit(1)).alias("customers_count")).crossJoin(counts).select(
        "customers_count",
        "orders_count",
        "inner_join_rows",
        (F.col("inner_join_rows") + F.col("orphan_order_count")).alias("left_join_rows"),
        "orphan_order_count",
    )


def with_match_flag(facts: DataFrame, master: DataFrame, key: str, flag: str = "known",
                    skew_share: float | None = None) -> DataFrame:
    """Add a boolean: does any master row hold this row's key? Rows are not multiplied.

    With ``skew_share``, keys holding that share of the facts are joined
    through a broadcast of their few master keys (see :func:`skew_split_join`).
    """
    keys = master.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))
    joined = skew_split_join(facts, keys, key, "left", skew_share) if skew_share else facts.join(keys, key, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def orphans(facts: DataFrame, master: DataFrame, key: str, skew_share: float | None = None) -> DataFrame:
    """Fact rows whose key no master row holds (null keys included)."""
    keys = master.where(F.col(key).isNotNull()).select(key)
    if skew_share:
        return skew_split_join(facts, keys, key, "left_anti", skew_share)
    return facts.join(keys, key, "left_anti")


def attach_dimension(
    per_key: DataFrame, master: DataFrame, key: str, columns: Sequence[str], how: str = "left",
    skew_share: float | None = None,
) -> DataFrame:
    """Join rows to the master's ``columns``; a key on k master rows gives k rows.

    Pass ``skew_share`` when ``per_key`` is row-level data whose keys may be
    skewed; per-key aggregates have one row per key and need no split.
    """
    dim = master.where(F.col(key).isNotNull()).select(key, *columns)
    if skew_share:
        return skew_split_join(per_key, dim, key, how, skew_share)
    return per_key.join(dim, key, how)


def hot_keys(facts: DataFrame, key: str, share: float = 0.01) -> list:
    """Keys holding at least ``share`` of all fact rows; there are at most 1/share of them.

    Counted with a map-side-combined aggregation; only the qualifying keys
    (a bounded list) reach the driver.
    """
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = facts.agg(F.count(F.lit(1)).alias("_total"))
    rows = counts.crossJoin(total).where(F.col("_n") >= F.lit(share) * F.col("_total")).select(key).collect()
    return [r[0] for r in rows]


# Dimension rows of one hot key that may be broadcast. With at most 1/share hot keys, this
# bounds the whole broadcast.
BROADCAST_ROWS_PER_KEY = 1000


def split_hot(facts: DataFrame, dim: DataFrame, key: str, share: float) -> tuple[list, DataFrame, DataFrame]:
    """Hot keys with few dimension rows, then the facts that skip the shuffle and those that don't.

    Rows with a hot key or none at all skip it. A hot key on more than
    ``BROADCAST_ROWS_PER_KEY`` dimension rows is left to the ordinary join.
    """
    hot = hot_keys(facts, key, share)
    if hot:
        rows = dim.where(F.col(key).isin(hot)).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        wide = {r[0] for r in rows.where(F.col("_n") > BROADCAST_ROWS_PER_KEY).select(key).collect()}
        hot = [k for k in hot if k not in wide]
    around = F.col(key).isNull() | F.col(key).isin(hot)
    return hot, facts.where(around), facts.where(~around)


def skew_split_join(facts: DataFrame, dim: DataFrame, key: str, how: str, share: float = 0.01) -> DataFrame:
    """``facts.join(dim, key, how)`` that keeps hot keys and null keys out of the shuffle.

    Rows whose key holds at least ``share`` of the facts are joined to a
    broadcast of only those keys' dimension rows, and rows without a key, which
    match nothing, go with them; so no task receives all rows of one key. The
    others take the ordinary join. ``how`` is any join type whose result is decided per
    fact row (inner, left, left_anti, left_semi).
    """
    if how in ("left_anti", "left_semi"):
        dim = dim.select(key).distinct()
    hot, around, through = split_hot(facts, dim, key, share)
    is_hot = F.col(key).isin(hot)
    return around.join(F.broadcast(dim.where(is_hot)), key, how).unionByName(through.join(dim.where(~is_hot), key, how))
