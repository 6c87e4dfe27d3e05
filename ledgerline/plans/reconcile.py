"""Cross-format reconciliation: the same sales aggregated from two exports.

Each side gets the daily, category and top-product sections of the sales job.
Sections are compared by position (index from 0 in section order): a missing
day shifts every later day, which is reported, as a positional check is meant
to. The verdict is true exactly when no section differs; record counts are
reported but never compared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import as_money, round_half_even
from ledgerline.operators.diff import keyed_diff, positional_diff
from ledgerline.plans.sales import SALES_SCHEMA, SalesTotals, _section_rows, rounded_daily, sales_lines, sales_totals
from ledgerline.sources.files import read_json_arrays, write_json_arrays
from ledgerline.tables import read_table

SIDES = ("json", "parquet")


def side_sections(totals: SalesTotals, n: int = 3) -> DataFrame:
    """section, position, label, sales (rounded), quantity (top products only)."""
    parts = [
        rows.select(F.lit(name).alias("section"), "position", "label",
                    round_half_even("sales_exact").cast("double").alias("sales"), "quantity")
        for name, rows in _section_rows(totals, n).items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def keyed_daily_diff(json_side: DataFrame, parquet_side: DataFrame) -> DataFrame:
    """Days whose rounded totals differ or that one side lacks, matched by date."""
    a = rounded_daily(sales_lines(json_side)).withColumnRenamed("sales_r", "sales")
    b = rounded_daily(sales_lines(parquet_side)).withColumnRenamed("sales_r", "sales")
    d = keyed_diff(a, b, "date", "sales", SIDES)
    return d.select(
        "date",
        F.col("json_sales").cast("double").alias("json_sales"),
        F.col("parquet_sales").cast("double").alias("parquet_sales"),
        round_half_even(F.col("parquet_sales") - F.col("json_sales"), 2).cast("double").alias("difference"),
    ).orderBy("date")


@dataclass
class Reconciliation:
    sections: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.sections[name]


def reconcile(json_side: DataFrame, parquet_side: DataFrame, n: int = 3) -> Reconciliation:
    """Verdict with both sides' sections and their positional differences.

    Each side is scanned once, into its written totals; all report sections read those.
    """
    totals = [sales_totals(sales_lines(side)) for side in (json_side, parquet_side)]
    a, b = (side_sections(t, n) for t in totals)
    diffs = positional_diff(
        a.withColumn("index", F.col("position") - 1), b.withColumn("index", F.col("position") - 1),
        ["section", "index"], ["label", "sales", "quantity"], SIDES,
    ).orderBy("section", "index")
    counts = [t.count.withColumnRenamed("total_orders", f"{side}_record_count") for t, side in zip(totals, SIDES)]
    summary = counts[0].crossJoin(counts[1]).crossJoin(diffs.agg(F.count(F.lit(1)).alias("_d"))).select(
        "json_record_count", "parquet_record_count", (F.col("_d") == 0).alias("is_equivalent")
    )
    order = ["section", "position"]
    return Reconciliation(
        {
            "summary": summary,
            "json_aggregations": a.orderBy(*order),
            "parquet_aggregations": b.orderBy(*order),
            "differences": diffs,
        }
    )


def side_aggregations(report: Reconciliation) -> DataFrame:
    """The sections of both sides in one table."""
    a, b = (report[f"{side}_aggregations"].withColumn("side", F.lit(side)) for side in SIDES)
    return a.unionByName(b).select("side", "section", "position", "label", "sales", "quantity").orderBy(
        "side", "section", "position"
    )


def export_json_arrays(df: DataFrame, path: str, records_per_file: int = 1_000_000) -> None:
    """Write sales lines as JSON array files with the five fields, nulls written as null."""
    write_json_arrays(df.select(*SALES_SCHEMA.fieldNames()), path, records_per_file)


def read_sales_json(spark: SparkSession, path: str) -> DataFrame:
    """Read sales JSON array files with the declared sales schema; dates stay text."""
    return read_json_arrays(spark, path, SALES_SCHEMA)


def _sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "retail_sales"), read_table(spark, root, "retail_sales_mirror")


def run_format_side_aggregations(spark: SparkSession, root: str) -> DataFrame:
    return side_aggregations(reconcile(*_sides(spark, root)))


def run_format_differences(spark: SparkSession, root: str) -> DataFrame:
    return reconcile(*_sides(spark, root))["differences"]


def run_format_equivalence_summary(spark: SparkSession, root: str) -> DataFrame:
    return reconcile(*_sides(spark, root))["summary"]


def run_keyed_daily_sales_diff(spark: SparkSession, root: str) -> DataFrame:
    return keyed_daily_diff(*_sides(spark, root))


def sales_line_differences(json_side: DataFrame, parquet_side: DataFrame) -> DataFrame:
    """Sales lines that do not occur equally often on both sides, with the revenue at stake.

    Lines are the same when all five columns are equal, nulls included. Their copies are
    counted before anything is shuffled, so a line that recurs often costs a row a task.
    """
    columns = SALES_SCHEMA.fieldNames()
    signed = [side.select(*columns, *(F.lit(int(name == other)).alias(f"{other}_copies") for other in SIDES)) for name, side in zip(SIDES, (json_side, parquet_side))]
    counts = [f"{name}_copies" for name in SIDES]
    copies = signed[0].union(signed[1]).groupBy(*columns).agg(*(F.sum(c).cast("bigint").alias(c) for c in counts))
    more = F.col("parquet_copies") - F.col("json_copies")
    at_stake = round_half_even((more * F.col("quantity")).cast("decimal(19,0)") * as_money("price"))
    return copies.where(more != 0).select(*columns, *counts, at_stake.cast("double").alias("sales_difference"))


def run_sales_line_differences(spark: SparkSession, root: str) -> DataFrame:
    return sales_line_differences(*_sides(spark, root))
