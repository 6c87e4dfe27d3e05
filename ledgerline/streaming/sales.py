"""Streaming daily sales totals that stay current as late lines arrive.

The aggregation keeps one exact running sum per sale day in state and emits
changed days each micro-batch; lines for old days, however late, update
their day. State grows with the number of distinct days, not with lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import exact_sum, round_half_even
from ledgerline.plans.sales import sales_lines
from ledgerline.session import new_work_path
from ledgerline.streaming.sinks import latest_rows, versioned_upsert
from ledgerline.tables import read_table_stream


def daily_totals_stream(lines: DataFrame) -> DataFrame:
    typed = sales_lines(lines).where(F.col("date").isNotNull())
    return typed.groupBy("date").agg(exact_sum("line_total").alias("sales_exact"))


def daily_totals_table(spark: SparkSession, path: str) -> DataFrame:
    cur = latest_rows(spark, path, ["date"])
    return cur.select("date", round_half_even("sales_exact").cast("double").alias("sales")).orderBy("date")


def run_sales_stream_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    base = new_work_path(spark, "sales_stream_daily_totals")
    q = versioned_upsert(daily_totals_stream(read_table_stream(spark, root, "retail_sales")),
                         f"{base}/days", f"{base}/_checkpoint")
    q.awaitTermination()
    return daily_totals_table(spark, f"{base}/days")
