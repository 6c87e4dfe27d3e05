"""Customer and order analysis: join order lines to the customer master.

Inputs: a customer master (customer_id, customer_name, segment, region) and
order lines (order_id, order_date, customer_id, product, quantity,
unit_price). Keys match as exact text and null keys match nothing; a customer
id listed twice multiplies its orders, as a relational join does.

Segment-level sections aggregate the orders per customer before joining, so
the join carries one row per customer and segment totals follow from the
per-customer totals times their master rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ledgerline.functions.money import MONEY, exact_sum, line_total, ratio_half_even, round_half_even
from ledgerline.operators.schema import conform
from ledgerline.operators.joins import attach_dimension, join_audit, join_audit_from_counts, orphans, with_match_flag
from ledgerline.operators.ranking import top_n, top_n_per_group
from ledgerline.session import materialize, new_work_path, temporary_copies
from ledgerline.sources.files import read_section, write_sections
from ledgerline.tables import read_table

CUSTOMER_SCHEMA = StructType(
    [StructField(n, StringType()) for n in ("customer_id", "customer_name", "segment", "region")]
)
ORDER_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("order_date", StringType()),
        StructField("customer_id", StringType()),
        StructField("product", StringType()),
        StructField("quantity", LongType()),
        StructField("unit_price", DoubleType()),
    ]
)
UNKNOWN_SEGMENT = "Unknown"
# Customer ids holding at least this share of order rows are joined outside the shuffle.
HOT_KEY_SHARE = 0.01


def order_lines(orders: DataFrame) -> DataFrame:
    """Typed order lines with an exact ``line_total``."""
    return conform(orders, ORDER_SCHEMA).withColumn("line_total", line_total("quantity", "unit_price"))


def customers(master: DataFrame) -> DataFrame:
    return conform(master, CUSTOMER_SCHEMA)


def _amount(col: str | F.Column) -> F.Column:
    return round_half_even(col).cast("double")


def per_customer(lines: DataFrame) -> DataFrame:
    """Order totals per customer id (null id included as its own row)."""
    return lines.groupBy("customer_id").agg(
        F.coalesce(F.sum("line_total"), F.lit(0).cast(MONEY)).alias("_sum"),
        F.count("order_id").alias("_orders"),
        F.count("line_total").alias("_amounts"),
        F.count(F.lit(1)).alias("_rows"),
    )


def _segment_stats(joined: DataFrame) -> DataFrame:
    grouped = joined.groupBy("segment").agg(
        exact_sum("_sum").alias("total_exact"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.sum("_amounts"), F.lit(0)).cast("bigint").alias("_amounts"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return grouped.orderBy(F.col("total_exact").desc(), F.col("segment").asc()).select(
        "segment",
        _amount("total_exact").alias("total_sales"),
        "order_count",
        ratio_half_even("total_exact", "_amounts").cast("double").alias("avg_order_amount"),
        "unique_customers",
    )


def segment_sales_inner(lines: DataFrame, master: DataFrame, per: DataFrame | None = None) -> DataFrame:
    """Per segment over matched orders with a non-null segment: total_sales,
    order_count, avg_order_amount (mean of non-null line totals) and unique_customers.

    ``per`` may pass precomputed :func:`per_customer` totals."""
    per = per_customer(lines) if per is None else per
    joined = attach_dimension(per, master, "customer_id", ["segment"], "inner")
    return _segment_stats(joined.where(F.col("segment").isNotNull()))


def segment_sales_left(lines: DataFrame, master: DataFrame, per: DataFrame | None = None) -> DataFrame:
    """As :func:`segment_sales_inner` over every order; no match or no segment is Unknown."""
    per = per_customer(lines) if per is None else per
    joined = attach_dimension(per, master, "customer_id", ["segment"], "left")
    return _segment_stats(joined.withColumn("segment", F.coalesce("segment", F.lit(UNKNOWN_SEGMENT))))


def _segment_product_totals(lines: DataFrame, master: DataFrame) -> DataFrame:
    per = lines.where(F.col("product").isNotNull()).groupBy("customer_id", "product").agg(
        F.coalesce(F.sum("line_total"), F.lit(0).cast(MONEY)).alias("_sum"),
        F.sum("quantity").alias("_qty"),
    )
    joined = attach_dimension(per, master, "customer_id", ["segment"], "inner").where(F.col("segment").isNotNull())
    return joined.groupBy("segment", "product").agg(
        exact_sum("_sum").alias("total_exact"),
        F.coalesce(F.sum("_qty"), F.lit(0)).cast("bigint").alias("total_quantity"),
    )


def _product_order() -> list[F.Column]:
    return [F.col("total_exact").desc(), F.col("product").asc()]


def segment_product_sales(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Sales and units per (segment, product) over matched orders."""
    return (
        _segment_product_totals(lines, master)
        .orderBy(F.col("total_exact").desc(), "segment", "product")
        .select("segment", "product", _amount("total_exact").alias("total_sales"), "total_quantity")
    )


def top_product_per_segment(lines: DataFrame, master: DataFrame) -> DataFrame:
    """The best-selling product of each segment; the smallest name on a tie."""
    best = top_n_per_group(_segment_product_totals(lines, master), ["segment"], _product_order(), 1)
    return best.orderBy(F.col("total_exact").desc(), "segment").select(
        "segment", "product", _amount("total_exact").alias("total_sales"), "total_quantity"
    )


def orphan_orders(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Order rows whose customer id no master row holds, by order_date then order_id."""
    return (
        orphans(lines, master, "customer_id", HOT_KEY_SHARE)
        .orderBy(F.col("order_date").asc_nulls_last(), F.col("order_id").asc_nulls_last())
        .select("order_id", "order_date", "customer_id", "product", _amount("line_total").alias("line_total"))
    )


def orders_joined_left(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Every left-joined row with the customer's name and segment (Unknown when unknown)."""
    joined = attach_dimension(lines, master, "customer_id", ["customer_name", "segment"], "left", HOT_KEY_SHARE)
    return joined.select(
        "order_id", "order_date", "customer_id", "customer_name",
        F.coalesce("segment", F.lit(UNKNOWN_SEGMENT)).alias("segment"),
        "product", "quantity", "unit_price", _amount("line_total").alias("line_total"),
    )


def duplicate_customer_ids(master: DataFrame) -> DataFrame:
    """Customer ids on two or more master rows, with the number of distinct records among them."""
    return (
        master.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct("customer_name", "segment", "region")).alias("variant_count"),
        )
        .where(F.col("row_count") >= 2)
        .orderBy("customer_id")
    )


def customer_sales_totals(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Per order customer id: lines, total sales, first and last order date, known flag."""
    per = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_lines"),
        exact_sum("line_total").alias("total_exact"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    flagged = with_match_flag(per, master, "customer_id")
    return flagged.orderBy("customer_id").select(
        "customer_id", "order_lines", _amount("total_exact").alias("total_sales"),
        "first_order_date", "last_order_date", "known",
    )


def top_customers_by_sales(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest exact order sales, ranked 1..n."""
    per = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        exact_sum("line_total").alias("total_exact"), F.count(F.lit(1)).alias("order_lines")
    )
    order = [F.col("total_exact").desc(), F.col("customer_id").asc()]
    best = top_n(per, order, n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.orderBy("rank").select("rank", "customer_id", _amount("total_exact").alias("total_sales"), "order_lines")


def orphan_orders_by_day(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Per order day: all rows, orphan rows and orphan sales."""
    flagged = with_match_flag(lines.where(F.col("order_date").isNotNull()), master, "customer_id",
                              skew_share=HOT_KEY_SHARE)
    orphan = ~F.col("known")
    return (
        flagged.groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.count_if(orphan).alias("orphan_rows"),
            exact_sum(F.when(orphan, F.col("line_total"))).alias("_s"),
        )
        .orderBy("order_date")
        .select("order_date", "order_rows", "orphan_rows", _amount("_s").alias("orphan_sales"))
    )


def repeated_order_lines(orders: DataFrame) -> DataFrame:
    """Order ids on two or more rows and their number of copies."""
    return orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2).orderBy(
        "order_id"
    )


def approx_distinct_customers_per_segment(lines: DataFrame, master: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per segment of the left join: exact order_rows and an HLL estimate of distinct customers.

    The estimate comes from mergeable HLL sketches (relative error about
    0.8% at lg_k = 14); small counts are kept exactly in the sketch's list mode.
    """
    per = lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    joined = attach_dimension(per, master, "customer_id", ["segment"], "left").withColumn(
        "segment", F.coalesce("segment", F.lit(UNKNOWN_SEGMENT))
    )
    return (
        joined.groupBy("segment")
        .agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("order_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("distinct_customers"),
        )
        .orderBy("segment")
    )


@dataclass
class CustomerOrderReport:
    sections: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.sections[name]


def customer_order_analysis(master: DataFrame, orders: DataFrame) -> CustomerOrderReport:
    """Join audit summary with segment, top-product and orphan sections.

    Orders are reduced once to per-customer totals, written to the shared
    folder; the audit and both segment sections read that table.
    """
    cust = customers(master)
    lines = order_lines(orders)
    per = materialize(per_customer(lines), "orders_per_customer")
    return CustomerOrderReport(
        {
            "summary": join_audit_from_counts(per, cust, "customer_id"),
            "segment_sales_inner": segment_sales_inner(lines, cust, per),
            "segment_sales_left": segment_sales_left(lines, cust, per),
            "top_products_by_segment_inner": top_product_per_segment(lines, cust),
            "orphan_orders": orphan_orders(lines, cust),
        }
    )


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    master = customers(read_table(spark, root, "customer_master"))
    lines = order_lines(read_table(spark, root, "customer_orders"))
    return lines, master


def run_join_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    lines, master = _inputs(spark, root)
    return join_audit(lines, master, "customer_id")


def run_segment_sales_inner(spark: SparkSession, root: str) -> DataFrame:
    return segment_sales_inner(*_inputs(spark, root))


def run_segment_sales_left(spark: SparkSession, root: str) -> DataFrame:
    return segment_sales_left(*_inputs(spark, root))


def run_segment_product_sales(spark: SparkSession, root: str) -> DataFrame:
    return segment_product_sales(*_inputs(spark, root))


def run_top_product_per_segment(spark: SparkSession, root: str) -> DataFrame:
    return top_product_per_segment(*_inputs(spark, root))


def run_orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    return orphan_orders(*_inputs(spark, root))


def run_orders_joined_left(spark: SparkSession, root: str) -> DataFrame:
    return orders_joined_left(*_inputs(spark, root))


def run_duplicate_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_customer_ids(customers(read_table(spark, root, "customer_master")))


def run_customer_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    return customer_sales_totals(*_inputs(spark, root))


def run_top_customers_by_sales(spark: SparkSession, root: str) -> DataFrame:
    return top_customers_by_sales(order_lines(read_table(spark, root, "customer_orders")))


def run_orphan_orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    return orphan_orders_by_day(*_inputs(spark, root))


def run_repeated_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return repeated_order_lines(read_table(spark, root, "customer_orders"))


def run_approx_distinct_customers_per_segment(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_per_segment(*_inputs(spark, root))


def run_customer_order_analysis(spark: SparkSession, root: str) -> DataFrame:
    with temporary_copies(spark):
        report = customer_order_analysis(read_table(spark, root, "customer_master"), read_table(spark, root, "customer_orders"))
        written = write_sections(report.sections, new_work_path(spark, "customer_order_analysis"))
    return read_section(spark, written["summary"], report["summary"].schema)


def customer_first_order_cohorts(lines: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, followed month by month.

    One row per (cohort_month, order_month): customers active that month,
    their order lines and sales. Orders are first reduced to one row per
    customer and month, so the join to each customer's first month moves one
    row per customer and month, however many lines a key account has.
    """
    dated = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).withColumn(
        "order_month", F.substring("order_date", 1, 7)
    )
    monthly = dated.groupBy("customer_id", "order_month").agg(
        F.count(F.lit(1)).alias("_lines"), F.coalesce(F.sum("line_total"), F.lit(0).cast(MONEY)).alias("_sum")
    )
    first = monthly.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    return (
        monthly.join(first, "customer_id")
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("_lines").cast("bigint").alias("order_lines"),
            exact_sum("_sum").alias("_s"),
        )
        .orderBy("cohort_month", "order_month")
        .select("cohort_month", "order_month", "customers", "order_lines", _amount("_s").alias("sales"))
    )


def run_customer_first_order_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return customer_first_order_cohorts(order_lines(read_table(spark, root, "customer_orders")))
