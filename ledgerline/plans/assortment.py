"""Assortment and trend reports over sales lines: price slips, ABC classes, growth and demand.

Input: the sales lines of :mod:`ledgerline.plans.sales`. Identical rows are separate sales.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import as_money, exact_sum, round_half_even
from ledgerline.operators.joins import skew_split_join
from ledgerline.operators.quantiles import exact_quantiles
from ledgerline.operators.running import with_running_totals
from ledgerline.plans.sales import conform_sales, product_totals, sales_lines
from ledgerline.tables import read_table

IQR_FACTOR = Decimal("1.5")
# Products on at least this share of the lines are joined outside the shuffle.
HOT_PRODUCT_SHARE = 0.01
# Days of one forecast, and how many such periods a forecast looks back.
PERIOD_DAYS = 28
PERIODS = 6


def price_outlier_lines(lines: DataFrame) -> DataFrame:
    """Sales lines priced outside q1 − 1.5·IQR .. q3 + 1.5·IQR of their product.

    Quartiles are exact and cover all lines of the product. A price equal to a bound is
    no outlier; lines without product or price never are.
    """
    priced = lines.where(F.col("product").isNotNull() & F.col("price").isNotNull()).withColumn("_price", as_money("price"))
    reach = (F.col("q3") - F.col("q1")) * F.lit(IQR_FACTOR)
    bounds = exact_quantiles(priced, "_price", {"q1": 0.25, "q3": 0.75}, ["product"]).select(
        "product", (F.col("q1") - reach).alias("_low"), (F.col("q3") + reach).alias("_high")
    )
    joined = skew_split_join(priced, bounds, "product", "inner", HOT_PRODUCT_SHARE)
    return joined.where((F.col("_price") < F.col("_low")) | (F.col("_price") > F.col("_high"))).select(
        "date", "product", "category", "quantity", "price",
        F.col("_low").cast("double").alias("lower_bound"), F.col("_high").cast("double").alias("upper_bound"),
    )


def product_abc_classes(lines: DataFrame) -> DataFrame:
    """Products by sales, best first, with their cumulative share and class.

    A holds the products before which less than 80% of all positive sales lie, B those
    before which less than 95% lie, C the rest and every product without positive sales.
    """
    gains = product_totals(lines).withColumns(
        {"_gain": F.greatest("sales_exact", F.lit(0)).cast("decimal(38,4)"), "_one": F.lit(1).cast("bigint")}
    )
    order = [F.col("sales_exact").desc(), F.col("product").asc()]
    ranked = with_running_totals(gains, order, {"rank": "_one", "_upto": "_gain"})
    total = gains.agg(F.sum("_gain").alias("_total"))
    before = (F.col("_upto") - F.col("_gain")) * F.lit(100)
    return (
        ranked.crossJoin(F.broadcast(total))
        .orderBy("rank")
        .select(
            "rank", "product", round_half_even("sales_exact").cast("double").alias("sales"),
            F.when(F.col("_total") > 0, F.col("_upto").cast("double") / F.col("_total").cast("double")).alias("cumulative_share"),
            F.when(F.col("_gain") <= 0, "C").when(before < F.col("_total") * F.lit(80), "A")
            .when(before < F.col("_total") * F.lit(95), "B").otherwise("C").alias("abc_class"),
        )
    )


def monthly_sales_growth(lines: DataFrame) -> DataFrame:
    """Sales per calendar month, with growth on the month and the year before and the year to date.

    Months without lines have sales 0. Growth is a fraction of the rounded sales, null where
    the earlier month is missing or has none.
    """
    month = F.trunc(F.to_date("date"), "month")
    sums = lines.where(F.col("date").isNotNull()).groupBy(month.alias("_month")).agg(exact_sum("line_total").alias("_sum"))
    calendar = sums.agg(F.min("_month").alias("_a"), F.max("_month").alias("_b")).where("_a is not null").select(
        F.explode(F.sequence("_a", "_b", F.expr("interval 1 month"))).alias("_month")
    )
    # One row for each month of the calendar, so one sorted run is enough.
    in_order = Window.orderBy("_month")
    this_year = Window.partitionBy(F.year("_month")).orderBy("_month")
    sales = calendar.join(sums, "_month", "left").withColumn("_sales", round_half_even(F.coalesce("_sum", F.lit(0))))

    def growth(months: int) -> F.Column:
        earlier = F.lag("_sales", months).over(in_order)
        return F.when(earlier != 0, (F.col("_sales") - earlier).cast("double") / earlier.cast("double"))

    return sales.select(
        F.date_format("_month", "yyyy-MM").alias("month"), F.col("_sales").cast("double").alias("sales"),
        growth(1).alias("month_growth"), growth(12).alias("year_growth"),
        F.sum("_sales").over(this_year).cast("double").alias("year_to_date"),
    ).orderBy("month")


def product_demand_forecast(lines: DataFrame) -> DataFrame:
    """Units that each product will sell in the next 28 days, and a backtest on the last 28.

    A forecast is the mean of the units in the last periods of 28 days, up to six, that the
    data cover fully. The backtest uses only the periods before the one it forecasts. Where
    the data cover no full period, the units seen so far, or 0, stand in.
    """
    dated = lines.where(F.col("date").isNotNull() & F.col("product").isNotNull()).select(
        "product", "quantity", F.to_date("date").alias("_day")
    )
    span = dated.agg(F.max("_day").alias("_last"), F.min("_day").alias("_first"))
    period = F.floor(F.datediff("_last", "_day") / F.lit(PERIOD_DAYS))
    covered = F.floor((F.datediff("_last", "_first") + F.lit(1)) / F.lit(PERIOD_DAYS))

    def units(first: int, after: F.Column | int) -> F.Column:
        inside = (F.col("_period") >= first) & (F.col("_period") < after)
        return F.coalesce(F.sum(F.when(inside, F.col("quantity"))), F.lit(0)).cast("bigint")

    def used(first: int) -> F.Column:
        return F.greatest(F.least(F.col("_covered") - first, F.lit(PERIODS)), F.lit(1))

    placed = dated.crossJoin(F.broadcast(span)).withColumns({"_period": period, "_covered": covered})
    return placed.groupBy("product").agg(
        units(0, 1).alias("actual_units"),
        (units(1, used(1) + 1) / F.max(used(1))).cast("double").alias("backtest_units"),
        (units(0, used(0)) / F.max(used(0))).cast("double").alias("forecast_units"),
    )


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return sales_lines(read_table(spark, root, "retail_sales"))


def run_price_outlier_lines(spark: SparkSession, root: str) -> DataFrame:
    return price_outlier_lines(conform_sales(read_table(spark, root, "retail_sales")))


def run_product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    return product_abc_classes(_lines(spark, root))


def run_monthly_sales_growth(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales_growth(_lines(spark, root))


def run_product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return product_demand_forecast(_lines(spark, root))


def revenue_change_drivers(lines: DataFrame) -> DataFrame:
    """Why revenue changed: for each month after the first, the effects of volumes, prices and assortment.

    A product sold in both months adds to the volume effect what its new units would have
    brought at the old mean price, less its old sales, and the rest to the price effect. The
    sales that products bring or take with them as they come or go are the assortment
    effect. The effects add up to the change. Lines without product form one product;
    those without date, quantity or price are left out.
    """
    known = lines.where(F.col("date").isNotNull() & F.col("line_total").isNotNull())
    month = F.trunc(F.col("date").cast("date"), "month")
    sold = known.groupBy("product", month.alias("m")).agg(F.sum(F.col("quantity").cast("decimal(15,0)")).alias("u"), F.sum("line_total").alias("s"))
    # Every month is seen twice: as itself and as the month before the next one.
    sides = F.array(*(F.struct(F.add_months("m", k).alias("m"), *(F.when(F.lit(now == k), F.col(c)).alias(f"{c}{1 - now}") for now in (0, 1) for c in ("u", "s"))) for k in (0, 1)))
    nothing = F.lit(0).cast("decimal(15,0)")
    both = sold.select("product", F.inline(sides)).groupBy("product", "m").agg(
        *(F.coalesce(F.sum(c), nothing).cast("decimal(15,0)").alias(c) for c in ("u0", "u1")),
        *(F.coalesce(F.sum(c), nothing).cast("decimal(30,4)").alias(c) for c in ("s0", "s1")),
    )
    stayed = (F.col("u0") > 0) & (F.col("u1") > 0)
    at_old_price = (F.col("u1") * F.col("s0")).cast("decimal(30,4)") / F.col("u0")
    parts = {
        "previous_sales": F.col("s0"), "sales": F.col("s1"),
        "volume_effect": F.when(stayed, at_old_price - F.col("s0")), "price_effect": F.when(stayed, F.col("s1") - at_old_price),
        "assortment_effect": F.when(~stayed, F.col("s1") - F.col("s0")),
    }
    monthly = both.groupBy("m").agg(*(F.sum(part).alias(name) for name, part in parts.items()))
    span = sold.agg(F.min("m").alias("first"), F.max("m").alias("last")).where("last > first")
    months = span.select(F.explode(F.sequence(F.add_months("first", 1), "last", F.expr("interval 1 month"))).alias("m"))
    # Quotients have twelve decimals; a first rounding to eight brings ties back.
    amounts = [F.coalesce(round_half_even(round_half_even(name, 8)).cast("double"), F.lit(0.0)).alias(name) for name in parts]
    return months.join(monthly, "m", "left").orderBy("m").select(F.date_format("m", "yyyy-MM").alias("month"), *amounts)


def run_revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    return revenue_change_drivers(sales_lines(read_table(spark, root, "retail_sales")))
