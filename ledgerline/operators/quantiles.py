"""Exact order statistics that scale past one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, merged in a single task. Here ranks are found in parallel:

1. count rows per (group, value): a map-side-combined aggregation;
2. range-partition these counts by group and value and write them, each row with
   the number of its range, so that the number of ranges follows the data;
3. add up the range sizes, which tells how many rows of the group precede a range
   and therefore which ranges hold a wanted rank;
4. running counts inside those ranges only, then linear interpolation at position
   (n − 1)·q in exact decimal.

A group that holds a third of all rows is spread over many ranges. The ranges are
written once, so a lost task cannot shift them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize


def _position(q: float) -> F.Column:
    return (F.col("_n") - F.lit(1)).cast("decimal(38,0)") * F.lit(Decimal(str(q))).cast("decimal(12,10)")


def _holds(rank: F.Column) -> F.Column:
    """Whether the rank, counted from 0, lies in the row's interval."""
    return (F.col("_start") <= rank) & (rank < F.col("_end"))


def exact_quantiles_from_counts(
    counts: DataFrame,
    value: str,
    weight: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    count_alias: str = "n",
) -> DataFrame:
    """Quantiles of a weighted multiset given as (by..., value, weight) rows.

    Values with the same (group, value) may appear on several rows; their
    weights add. Returns one row per group that has at least one value: the
    group columns, ``count_alias`` (total weight) and one exact decimal column
    per entry of ``probabilities``. A null group is a group like any other.
    """
    by = list(by)
    weighed = (
        counts.where(F.col(value).isNotNull() & (F.col(weight) > 0))
        .groupBy(*by, value)
        .agg(F.sum(weight).alias("_c"))
    )
    ranges = materialize(
        weighed.repartitionByRange(*by, value).withColumn("_range", F.spark_partition_id()), "quantile_ranges"
    )

    targets = {name: (F.floor(_position(q)).cast("bigint"), F.ceil(_position(q)).cast("bigint"))
               for name, q in probabilities.items()}
    wanted = reduce(lambda a, b: a | b, [_holds(rank) for pair in targets.values() for rank in pair])

    # One row for each range of a group: few, however many values there are.
    group = Window.partitionBy(*by)
    upto = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    needed = (
        ranges.groupBy(*by, "_range").agg(F.sum("_c").alias("_size"))
        .withColumns({"_end": F.sum("_size").over(upto), "_n": F.sum("_size").over(group)})
        .withColumn("_start", F.col("_end") - F.col("_size"))
        .where(wanted)
        .select(*[F.col(c).alias(f"_in_{c}") for c in [*by, "_range"]], F.col("_start").alias("_before"), "_n")
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_in_{c}")) for c in [*by, "_range"]])
    running = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (
        ranges.join(needed, same)
        .withColumn("_end", F.col("_before") + F.sum("_c").over(running))
        .withColumn("_start", F.col("_end") - F.col("_c"))
        .where(wanted)
    )

    aggs = [F.max("_n").alias(count_alias)]
    for name, (low, high) in targets.items():
        aggs.append(F.max(F.when(_holds(low), F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(_holds(high), F.col(value))).alias(f"_{name}_hi"))
        # As few digits as q has, so that the product below stays exact.
        digits = max(1, -Decimal(str(probabilities[name])).normalize().as_tuple().exponent)
        fraction = _position(probabilities[name]) - low
        aggs.append(F.max(fraction).cast(f"decimal({digits + 1},{digits})").alias(f"_{name}_f"))
    cols = [F.col(b) for b in by] + [F.col(count_alias)]
    for name in targets:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        cols.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return picked.groupBy(*by).agg(*aggs).where(F.col(count_alias).isNotNull()).select(*cols)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    count_alias: str = "n",
) -> DataFrame:
    """Exact linear quantiles of ``value`` per group, nulls ignored.

    ``probabilities`` maps output column names to q, e.g.
    ``{"q1": 0.25, "median": 0.5, "q3": 0.75}``. The median of an even count
    is the mean of the two middle values. Results are exact decimals when
    ``value`` is a decimal.
    """
    counts = df.select(*by, value).where(F.col(value).isNotNull()).withColumn("_w", F.lit(1).cast("bigint"))
    return exact_quantiles_from_counts(counts, value, "_w", probabilities, by, count_alias)
