"""Restartable streaming sinks.

``append_parquet`` relies on the file sink's commit log for exactly-once
output. ``versioned_upsert`` serves aggregations in update mode: each
micro-batch writes its changed rows into a folder named by the batch id, with
overwrite, so a replayed batch rewrites the same folder; readers keep the row
of the latest batch per key. ``batch_results`` does the same with what a function
makes of each micro-batch, without state: partial sums that readers add up count
every line, however late or out of order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def append_parquet(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append rows to a Parquet folder; the checkpoint makes restarts lose or repeat nothing."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def versioned_upsert(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write updated aggregate rows per micro-batch under ``path/batch_id=<id>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def batch_results(stream: DataFrame, shape: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write ``shape(batch)`` for every micro-batch under ``path/batch_id=<id>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema=None) -> DataFrame:
    """The current table behind a versioned upsert folder: the newest row per key."""
    reader = spark.read
    df = reader.parquet(path)
    values = [c for c in df.columns if c not in set(keys) | {"batch_id"}]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
