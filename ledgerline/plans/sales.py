"""Sales aggregation and KPI report jobs over sales lines.

Input: one row per sales line with ``date`` (yyyy-MM-dd text), ``product``,
``category``, ``quantity`` and ``price``. Identical rows are separate sales.

Sections: daily sales, category sales, top products, per-product totals,
monthly category trends, top products per category, KPI summary, best day,
insights and chart series. Line totals and sums are exact decimals; ranking
uses the unrounded sums and outputs are rounded half-even to cents.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, DoubleType

from ledgerline.functions.formatting import plain_decimal
from ledgerline.functions.money import exact_sum, line_total, ratio_half_even, round_half_even
from ledgerline.operators.grouping import drop_null_keys, totals_by
from ledgerline.operators.quantiles import exact_quantiles
from ledgerline.operators.schema import conform
from ledgerline.operators.ranking import top_n, top_n_per_group, with_position
from ledgerline.session import materialize, new_work_path
from ledgerline.sources.files import write_sections
from ledgerline.tables import read_table

SALES_SCHEMA = StructType(
    [
        StructField("date", StringType()),
        StructField("product", StringType()),
        StructField("category", StringType()),
        StructField("quantity", LongType()),
        StructField("price", DoubleType()),
    ]
)

# English sentence templates for the insights section; each takes the subject
# and the amount text.
DEFAULT_INSIGHT_TEMPLATES = {
    "day": "The best sales day was %s with sales of %s.",
    "category": "The top category was %s with sales of %s.",
    "product": "The top product was %s with sales of %s.",
}


def conform_sales(df: DataFrame) -> DataFrame:
    """The five sales columns picked by name with their declared types (absent ones null)."""
    return conform(df, SALES_SCHEMA)


def sales_lines(df: DataFrame) -> DataFrame:
    """Typed sales lines with an exact ``line_total`` (null if quantity or price is)."""
    return conform_sales(df).withColumn("line_total", line_total("quantity", "price"))


def _amount(col: str) -> F.Column:
    return round_half_even(col).cast("double")


@dataclass
class SalesTotals:
    """Per-day, per-category and per-product totals and the line count of one input.

    Every section of the sales and KPI reports derives from these small
    tables, so a whole report scans its input once (see :func:`sales_totals`).
    """

    daily: DataFrame
    category: DataFrame
    product: DataFrame
    count: DataFrame


Lines = DataFrame | SalesTotals


def sales_totals(lines: DataFrame) -> SalesTotals:
    """All totals from one scan and one shuffle (grouping sets), written once to the shared folder."""
    grouped = lines.groupingSets([["date"], ["category"], ["product"], []], "date", "category", "product").agg(
        exact_sum("line_total").alias("sales_exact"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
        F.grouping_id().alias("_set"),
    )
    g = materialize(grouped, "sales_totals")
    # grouping_id bits are (date, category, product); a set bit means "not grouped".
    return SalesTotals(
        daily=g.where((F.col("_set") == 3) & F.col("date").isNotNull()).select("date", "sales_exact"),
        category=g.where((F.col("_set") == 5) & F.col("category").isNotNull()).select("category", "sales_exact"),
        product=g.where((F.col("_set") == 6) & F.col("product").isNotNull()).select("product", "sales_exact", "quantity"),
        count=g.where(F.col("_set") == 7).agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("total_orders")),
    )


def daily_totals(lines: Lines) -> DataFrame:
    """date, exact ``sales_exact`` per non-null date."""
    if isinstance(lines, SalesTotals):
        return lines.daily
    return totals_by(lines, ["date"], "line_total", "sales_exact")


def daily_sales(lines: Lines) -> DataFrame:
    """One row per sale day: date and sales, oldest first. Missing days stay missing."""
    return daily_totals(lines).select("date", _amount("sales_exact").alias("sales")).orderBy("date")


def category_totals(lines: Lines) -> DataFrame:
    if isinstance(lines, SalesTotals):
        return lines.category
    return totals_by(lines, ["category"], "line_total", "sales_exact")


def category_sales(lines: Lines) -> DataFrame:
    """Sales per category, largest unrounded total first, then category."""
    return (
        category_totals(lines)
        .orderBy(F.col("sales_exact").desc(), F.col("category").asc())
        .select("category", _amount("sales_exact").alias("sales"))
    )


def product_totals(lines: Lines) -> DataFrame:
    """Per non-null product: exact sales and summed non-null quantity."""
    if isinstance(lines, SalesTotals):
        return lines.product
    return totals_by(
        lines,
        ["product"],
        "line_total",
        "sales_exact",
        extra=[F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity")],
    )


def product_order() -> list[F.Column]:
    """Best-selling first: unrounded sales descending, then product name."""
    return [F.col("sales_exact").desc(), F.col("product").asc()]


def product_sales_quantity(lines: Lines) -> DataFrame:
    """Sales and units for every product, best first."""
    return (
        product_totals(lines)
        .orderBy(*product_order())
        .select("product", _amount("sales_exact").alias("sales"), "quantity")
    )


def top_product_totals(lines: Lines, n: int = 3) -> DataFrame:
    return top_n(product_totals(lines), product_order(), n)


def top_products(lines: Lines, n: int = 3) -> DataFrame:
    """The ``n`` best-selling products; a tie at the cut keeps the earlier names."""
    return (
        top_product_totals(lines, n)
        .orderBy(*product_order())
        .select("product", _amount("sales_exact").alias("sales"), "quantity")
    )


def monthly_category_sales(lines: DataFrame) -> DataFrame:
    """Sales, units and lines per calendar month (first 7 characters of date) and category."""
    monthly = lines.withColumn("month", F.substring("date", 1, 7))
    grouped = drop_null_keys(monthly, ["month", "category"]).groupBy("month", "category").agg(
        exact_sum("line_total").alias("sales_exact"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )
    return grouped.orderBy("month", F.col("sales_exact").desc(), "category").select(
        "month", "category", _amount("sales_exact").alias("sales"), "quantity", "lines"
    )


def top_products_per_category(lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best products within each category spelling, ranked 1..n."""
    grouped = drop_null_keys(lines, ["category", "product"]).groupBy("category", "product").agg(
        exact_sum("line_total").alias("sales_exact"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
    )
    ranked = top_n_per_group(grouped, ["category"], product_order(), n)
    return ranked.orderBy("category", "rank").select(
        "category", "rank", "product", _amount("sales_exact").alias("sales"), "quantity"
    )


def rounded_daily(lines: Lines) -> DataFrame:
    """Daily totals rounded half-even to cents, still exact decimals."""
    return daily_totals(lines).select("date", round_half_even("sales_exact").alias("sales_r"))


def best_sales_day(lines: Lines) -> DataFrame:
    """The day with the largest rounded total; the earliest such day on a tie."""
    daily = rounded_daily(lines)
    return top_n(daily, [F.col("sales_r").desc(), F.col("date").asc()], 1).select(
        "date", F.col("sales_r").cast("double").alias("sales")
    )


def kpi_summary(lines: Lines) -> DataFrame:
    """One row: total_orders (all lines), total_revenue (sum of rounded daily totals),
    average_order_value, best_sales_day and best_sales_amount."""
    daily = rounded_daily(lines).agg(
        F.coalesce(F.sum("sales_r"), F.lit(0)).alias("revenue"),
        F.min_by("date", F.struct((-F.col("sales_r")).alias("neg"), F.col("date"))).alias("best_sales_day"),
        F.max("sales_r").alias("best_r"),
    )
    orders = lines.count if isinstance(lines, SalesTotals) else lines.agg(F.count(F.lit(1)).alias("total_orders"))
    return orders.crossJoin(daily).select(
        "total_orders",
        F.col("revenue").cast("double").alias("total_revenue"),
        ratio_half_even("revenue", "total_orders").cast("double").alias("average_order_value"),
        "best_sales_day",
        F.col("best_r").cast("double").alias("best_sales_amount"),
    )


def sales_insights(lines: Lines, templates: dict[str, str] | None = None, n: int = 3) -> DataFrame:
    """Best day, top category and top product, each with its amount and a sentence."""
    t = dict(DEFAULT_INSIGHT_TEMPLATES)
    t.update(templates or {})
    day = best_sales_day(lines).select(
        F.lit(1).cast("bigint").alias("position"), F.lit("day").alias("kind"),
        F.col("date").alias("subject"), F.col("sales").cast("decimal(38,2)").alias("amount_d"),
    )
    cat = top_n(category_totals(lines), [F.col("sales_exact").desc(), F.col("category").asc()], 1).select(
        F.lit(2).cast("bigint").alias("position"), F.lit("category").alias("kind"),
        F.col("category").alias("subject"), round_half_even("sales_exact").alias("amount_d"),
    )
    prod = top_n(product_totals(lines), product_order(), 1).select(
        F.lit(3).cast("bigint").alias("position"), F.lit("product").alias("kind"),
        F.col("product").alias("subject"), round_half_even("sales_exact").alias("amount_d"),
    )
    rows = day.unionByName(cat).unionByName(prod)
    text = (
        F.when(F.col("kind") == "day", F.format_string(t["day"], "subject", "amount_text"))
        .when(F.col("kind") == "category", F.format_string(t["category"], "subject", "amount_text"))
        .otherwise(F.format_string(t["product"], "subject", "amount_text"))
    )
    return (
        rows.withColumn("amount_text", plain_decimal(F.col("amount_d").cast("decimal(38,2)")))
        .select("position", "kind", "subject", F.col("amount_d").cast("double").alias("amount"), text.alias("text"))
        .orderBy("position")
    )


def _section_rows(lines: Lines, n: int = 3) -> dict[str, DataFrame]:
    """The three sales sections as (label, sales_exact, quantity, position) rows."""
    daily = with_position(daily_totals(lines), [F.col("date").asc()]).select(
        F.col("date").alias("label"), "sales_exact", F.lit(None).cast("bigint").alias("quantity"), "position"
    )
    cats = with_position(category_totals(lines), [F.col("sales_exact").desc(), F.col("category").asc()]).select(
        F.col("category").alias("label"), "sales_exact", F.lit(None).cast("bigint").alias("quantity"), "position"
    )
    place = F.row_number().over(Window.orderBy(*product_order())).cast("bigint")
    tops = top_product_totals(lines, n).withColumn("position", place).select(
        F.col("product").alias("label"), "sales_exact", "quantity", "position"
    )
    return {"daily_sales": daily, "category_sales": cats, "top_products": tops}


def section_table(lines: Lines, n: int = 3) -> DataFrame:
    """The daily, category and top-product sections as one long table:
    section, position, label, sales, quantity (top products only)."""
    parts = [
        df.select(F.lit(name).alias("section"), "position", "label",
                  _amount("sales_exact").alias("sales"), "quantity")
        for name, df in _section_rows(lines, n).items()
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    order = F.when(F.col("section") == "daily_sales", 1).when(F.col("section") == "category_sales", 2).otherwise(3)
    return out.orderBy(order, "position")


def chart_series(lines: Lines, n: int = 3) -> DataFrame:
    """Chart-ready points: chart, position, label, value (rounded sales) and
    scaled = value ÷ max(largest value of that chart, 1)."""
    parts = []
    for name, df in _section_rows(lines, n).items():
        pts = df.select(F.lit(name).alias("chart"), "position", "label",
                        round_half_even("sales_exact").alias("value_d"))
        peak = pts.agg(F.max("value_d").alias("peak"))
        parts.append(
            pts.crossJoin(F.broadcast(peak)).select(
                "chart", "position", "label", F.col("value_d").cast("double").alias("value"),
                (F.col("value_d").cast("double") / F.greatest(F.col("peak").cast("double"), F.lit(1.0))).alias("scaled"),
            )
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.orderBy("chart", "position")


@dataclass
class SalesReport:
    """Lazy sections of the sales aggregation or KPI report."""

    sections: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.sections[name]


def aggregate_sales(df: DataFrame, n: int = 3) -> SalesReport:
    """The sales aggregation job: daily_sales, category_sales and top_products.

    The input is scanned once into :class:`SalesTotals`; the sections read those.
    """
    lines = sales_totals(sales_lines(df))
    return SalesReport(
        {
            "daily_sales": daily_sales(lines),
            "category_sales": category_sales(lines),
            "top_products": top_products(lines, n),
            "report": section_table(lines, n),
        }
    )


def visual_kpi_report(df: DataFrame, n: int = 3, templates: dict[str, str] | None = None) -> SalesReport:
    """The KPI report job: summary, the three sales sections, insights and chart series.

    Fails on empty input, since a KPI summary of nothing has no best day.
    """
    if df.isEmpty():
        raise ValueError("the sales input has no rows")
    lines = sales_totals(sales_lines(df))
    return SalesReport(
        {
            "summary": kpi_summary(lines),
            "daily_sales": daily_sales(lines),
            "category_sales": category_sales(lines),
            "top_products": top_products(lines, n),
            "insights": sales_insights(lines, templates, n),
            "chart_series": chart_series(lines, n),
        }
    )


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return sales_lines(read_table(spark, root, "retail_sales"))


def run_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return daily_sales(_lines(spark, root))


def run_category_sales(spark: SparkSession, root: str) -> DataFrame:
    return category_sales(_lines(spark, root))


def run_top_products(spark: SparkSession, root: str) -> DataFrame:
    return top_products(_lines(spark, root))


def run_product_sales_quantity(spark: SparkSession, root: str) -> DataFrame:
    return product_sales_quantity(_lines(spark, root))


def run_monthly_category_sales(spark: SparkSession, root: str) -> DataFrame:
    return monthly_category_sales(_lines(spark, root))


def run_top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return top_products_per_category(_lines(spark, root))


def run_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "retail_sales")
    if df.isEmpty():
        raise ValueError("the sales input has no rows")
    return kpi_summary(sales_lines(df))


def run_best_sales_day(spark: SparkSession, root: str) -> DataFrame:
    return best_sales_day(_lines(spark, root))


def run_sales_insights(spark: SparkSession, root: str) -> DataFrame:
    return sales_insights(sales_totals(_lines(spark, root)))


def run_chart_series(spark: SparkSession, root: str) -> DataFrame:
    return chart_series(sales_totals(_lines(spark, root)))


def run_sales_aggregation_report(spark: SparkSession, root: str) -> DataFrame:
    report = aggregate_sales(read_table(spark, root, "retail_sales"))
    write_sections(report.sections, new_work_path(spark, "sales_aggregation_report"))
    return report["report"]


def run_visual_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    report = visual_kpi_report(read_table(spark, root, "retail_sales"))
    write_sections(report.sections, new_work_path(spark, "visual_kpi_report"))
    return report["summary"]


def frequent_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all sales lines, with their line counts.

    Counts come from a map-side-combined aggregation, so they are exact (and
    therefore within any stated error bound); the threshold is compared with
    the total line count from a one-row aggregate.
    """
    counts = lines.where(F.col("product").isNotNull()).groupBy("product").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = lines.agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("approx_lines") >= F.lit(share) * F.col("_n"))
        .select("product", "approx_lines")
        .orderBy(F.col("approx_lines").desc(), "product")
    )


def line_total_quartiles(lines: DataFrame) -> DataFrame:
    """Exact q1, median and q3 of all non-null line totals (repeats counted).

    Uses the distributed exact quantile operator: line totals have many
    distinct values, so no single task may hold them all.
    """
    q = exact_quantiles(lines.select("line_total"), "line_total", {"q1": 0.25, "median": 0.5, "q3": 0.75}, count_alias="lines")
    total = lines.agg(F.count("line_total").alias("lines"))
    return total.join(q.drop("lines"), F.lit(True), "left").select(
        "lines", *[F.col(c).cast("double").alias(c) for c in ("q1", "median", "q3")]
    )


def run_frequent_products(spark: SparkSession, root: str) -> DataFrame:
    return frequent_products(_lines(spark, root))


def run_line_total_exact_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return line_total_quartiles(_lines(spark, root))
