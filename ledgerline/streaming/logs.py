"""Streaming API-log jobs.

Records are cleaned one at a time, with no dataset-wide statistic: a missing
latency stays null, a missing status becomes 0, a blank endpoint ``/unknown``
and method ``UNKNOWN``. Parsing and the anomaly rule are the batch job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.formatting import iso_second
from ledgerline.functions.money import round_half_even
from ledgerline.functions.text import is_blank
from ledgerline.plans.logs import anomaly_rule, bad_lines, filled_status, latency_sums, mean_latency, typed_records, whole_status
from ledgerline.session import new_work_path, use_utc
from ledgerline.streaming.sinks import append_parquet, batch_results
from ledgerline.tables import read_table_stream


def clean_records(lines: DataFrame) -> DataFrame:
    """Kept records, each cleaned on its own: line_no, received_at, ts, timestamp,
    endpoint, method, status, response_time_ms, latency (exact), latency_wide and is_anomaly."""
    rec = typed_records(lines).where(F.col("ts").isNotNull())
    return rec.select(
        "line_no",
        "received_at",
        "ts",
        iso_second("ts").alias("timestamp"),
        F.when(is_blank("endpoint"), F.lit("/unknown")).otherwise(F.col("endpoint")).alias("endpoint"),
        F.when(is_blank("method"), F.lit("UNKNOWN")).otherwise(F.col("method")).alias("method"),
        whole_status().alias("status"),
        F.coalesce("latency_wide", round_half_even("latency", 2).cast("double")).alias("response_time_ms"),
        "latency",
        "latency_wide",
        anomaly_rule(F.col("latency"), filled_status()).alias("is_anomaly"),
    )


CLEAN_OUTPUT = ["line_no", "timestamp", "endpoint", "method", "status", "response_time_ms", "is_anomaly"]


def start_cleaning(lines: DataFrame, base: str, available_now: bool = True) -> list:
    """Append cleaned records to ``base/records`` and non-object lines to ``base/bad_lines``."""
    use_utc(lines.sparkSession)
    records = clean_records(lines).select(*CLEAN_OUTPUT)
    q1 = append_parquet(records, f"{base}/records", f"{base}/_checkpoints/records", available_now)
    q2 = append_parquet(bad_lines(lines), f"{base}/bad_lines", f"{base}/_checkpoints/bad_lines", available_now)
    return [q1, q2]


def minute_counts(lines: DataFrame) -> DataFrame:
    """Per one-minute event-time window and endpoint: requests, anomalies, latency count and sum."""
    rec = clean_records(lines)
    return rec.groupBy(F.window("ts", "1 minute").start.alias("window_start"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("is_anomaly").alias("anomalies"),
        *latency_sums("latency"),
    )


def hourly_health(lines: DataFrame) -> DataFrame:
    """Per UTC hour of event time and endpoint: requests, server errors (500..599),
    anomalies, and the count and sum of present latencies."""
    rec = clean_records(lines)
    return rec.groupBy(F.window("ts", "1 hour").start.alias("hour"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.count_if("is_anomaly").alias("anomalies"),
        *latency_sums("latency"),
    )


def windows_table(spark: SparkSession, path: str, start: str) -> DataFrame:
    """The counts per window and endpoint of all micro-batches together, with the mean latency."""
    parts = spark.read.parquet(path).drop("batch_id")
    sums = ["latency_sum", "latency_wide_sum"]
    counts = [c for c in parts.columns if c not in (start, "endpoint", *sums)]
    total = parts.groupBy(start, "endpoint").agg(*(F.sum(c).alias(c) for c in [*counts, *sums]))
    return total.select(start, "endpoint", *counts, mean_latency().alias("avg_response_time_ms")).orderBy(start, "endpoint")


def minute_counts_table(spark: SparkSession, path: str) -> DataFrame:
    return windows_table(spark, path, "window_start")


def hourly_health_table(spark: SparkSession, path: str) -> DataFrame:
    return windows_table(spark, path, "hour").drop("latency_count")


def anomaly_alerts(lines: DataFrame) -> DataFrame:
    """Each kept record that breaks the rule, as soon as its line arrives."""
    return clean_records(lines).where("is_anomaly").select(
        "line_no", "received_at", "timestamp", "endpoint", "status", "response_time_ms"
    )


def write_first_arrivals(lines: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Write each non-blank line text once, for its first arrival (smallest line_no).

    The stream's state keeps the first arrival of every text, keyed by the text, with the time
    of the micro-batch that brought it. A micro-batch looks up only its own texts and writes
    those whose first arrival it brought itself. Should files arrive out of order, an
    earlier copy is written as well and readers keep it. The state grows with the distinct
    texts; a session from ``build_session`` keeps it on disk.
    """
    timed = lines.where(~is_blank("line")).withColumn("batch_time", F.current_timestamp())
    first = F.min_by(F.struct("line_no", "received_at", "batch_time"), "line_no")
    found = timed.groupBy("line").agg(first.alias("first"), F.max("batch_time").alias("now"))
    new = F.col("first.batch_time") == F.col("now")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.where(new).select("line", "first.line_no", "first.received_at").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = found.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(write_batch).trigger(availableNow=True).start()


def first_arrivals_table(spark: SparkSession, path: str) -> DataFrame:
    """One row per line text: its first arrival, in line_no order."""
    rows = spark.read.parquet(path)
    first = rows.groupBy("line").agg(F.min_by(F.struct("line_no", "received_at"), "line_no").alias("f"))
    return first.select(F.col("f.line_no").alias("line_no"), F.col("f.received_at").alias("received_at"), "line").orderBy("line_no")


def _await(queries: list) -> None:
    for q in queries:
        q.awaitTermination()


def run_log_stream_cleaning(spark: SparkSession, root: str) -> DataFrame:
    base = new_work_path(spark, "log_stream_cleaning")
    _await(start_cleaning(read_table_stream(spark, root, "api_log_lines"), base))
    return spark.read.parquet(f"{base}/records").select(*CLEAN_OUTPUT)


def run_log_stream_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base = new_work_path(spark, "log_stream_minute_counts")
    lines = read_table_stream(spark, root, "api_log_lines")
    _await([batch_results(lines, minute_counts, f"{base}/windows", f"{base}/_checkpoint")])
    return minute_counts_table(spark, f"{base}/windows")


def run_log_stream_anomaly_alerts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base = new_work_path(spark, "log_stream_anomaly_alerts")
    alerts = anomaly_alerts(read_table_stream(spark, root, "api_log_lines"))
    _await([append_parquet(alerts, f"{base}/alerts", f"{base}/_checkpoint")])
    return spark.read.parquet(f"{base}/alerts")


def run_log_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    base = new_work_path(spark, "log_stream_dedup")
    lines = read_table_stream(spark, root, "api_log_lines")
    _await([write_first_arrivals(lines, f"{base}/first_arrivals", f"{base}/_checkpoint")])
    return first_arrivals_table(spark, f"{base}/first_arrivals")


def run_log_stream_hourly_health(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base = new_work_path(spark, "log_stream_hourly_health")
    lines = read_table_stream(spark, root, "api_log_lines")
    _await([batch_results(lines, hourly_health, f"{base}/hours", f"{base}/_checkpoint")])
    return hourly_health_table(spark, f"{base}/hours")
