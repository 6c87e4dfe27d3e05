"""Running totals over a whole table without one task that holds all rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize


def with_running_totals(df: DataFrame, order: Sequence[Column], totals: Mapping[str, str]) -> DataFrame:
    """Add running sums of non-null columns in ``order``, the row itself included.

    ``totals`` maps new column names to the columns that they add up. ``order`` must be a
    total order. The rows are written in ordered ranges; a window over the range sums, one
    row for each range, gives what precedes a range, and each range is then summed by itself.
    """
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "running_totals")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("_range").agg(*[F.sum(c).alias(f"_before_{name}") for name, c in totals.items()])
    before = before.withColumns({f"_before_{name}": F.sum(f"_before_{name}").over(earlier) for name in totals})
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.join(before, "_range").withColumns(
        {name: F.sum(c).over(inside) + F.coalesce(F.col(f"_before_{name}"), F.lit(0)) for name, c in totals.items()}
    ).drop("_range", *[f"_before_{name}" for name in totals])
