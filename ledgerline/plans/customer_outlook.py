"""What customers may do next: products to suggest to them, and the risk that they stop ordering.

Both jobs test themselves on the latest period, with what could be known before it.
Inputs: the order lines of :mod:`ledgerline.plans.customers`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import skew_split_join
from ledgerline.operators.ranking import with_position
from ledgerline.plans.customers import HOT_KEY_SHARE, order_lines
from ledgerline.session import materialize
from ledgerline.tables import read_table

SUGGESTIONS = 5
SUGGESTION_TEST_DAYS = 28
CHURN_DAYS = 90
# Customers that a group's parent counts as when the group's own share is estimated.
PRIOR_CUSTOMERS = 20


def _aged(lines: DataFrame, *columns: str) -> DataFrame:
    """Distinct values of ``columns`` with their ``age``: days before the latest order."""
    kept = lines.where(" and ".join(f"{c} is not null" for c in (*columns, "order_date")))
    days = materialize(kept.select(*columns, F.to_date("order_date").alias("_day")).distinct(), "order_days")
    latest = days.agg(F.max("_day").alias("_latest"))
    return days.crossJoin(F.broadcast(latest)).select(*columns, F.datediff("_latest", "_day").alias("age"))


def most_bought_of_the_rest(bought: DataFrame, n: int) -> DataFrame:
    """For each customer, the ``n`` products with the most buyers that they have not bought.

    ``bought`` has distinct pairs of customer_id and product. Products are numbered by their
    buyers, ties by name. The numbers missing between a customer's own ones are what they have
    not bought, so customers and products are never crossed. Returns customer_id, rank, product.
    """
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("_buyers"))
    places = materialize(with_position(buyers, [F.desc("_buyers"), F.asc("product")], "place").select("product", "place"), "product_places")
    end = places.agg((F.max("place") + 1).alias("place"))
    own = skew_split_join(bought, places, "product", "inner", HOT_KEY_SHARE).select("customer_id", "place")
    own = own.unionByName(bought.select("customer_id").distinct().crossJoin(F.broadcast(end)))
    by_place = Window.partitionBy("customer_id").orderBy("place")
    gaps = own.select(
        "customer_id", "place", F.lag("place", 1, 0).over(by_place).alias("_before"), (F.row_number().over(by_place) - 1).alias("_owned")
    ).withColumn("_last", F.least(F.col("place") - 1, F.col("_owned") + n)).where("_before < _last")
    free = gaps.select("customer_id", "_owned", F.explode(F.sequence(F.col("_before") + 1, F.col("_last"))).alias("place"))
    return skew_split_join(free, places, "place", "inner", HOT_KEY_SHARE).select(
        "customer_id", (F.col("place") - F.col("_owned")).cast("bigint").alias("rank"), "product"
    )


def customer_product_recommendations(lines: DataFrame, n: int = SUGGESTIONS, test_days: int = SUGGESTION_TEST_DAYS) -> DataFrame:
    """Up to ``n`` products that each customer has never bought, those with the most buyers first.

    Run ``current`` draws on all orders. Run ``backtest`` draws on those before the last
    ``test_days`` days, and ``bought`` tells whether the customer then ordered the product in
    these days. Rows without customer, product or date are left out.
    """
    orders = materialize(_aged(lines, "customer_id", "product").groupBy("customer_id", "product").agg(
        F.max("age").alias("first"), F.min("age").alias("last")), "purchases")
    pairs = ["customer_id", "product"]
    current = most_bought_of_the_rest(orders.select(*pairs), n).withColumn("bought", F.lit(None).cast("boolean"))
    earlier = most_bought_of_the_rest(orders.where(F.col("first") >= test_days).select(*pairs), n)
    since = orders.where(F.col("last") < test_days).select(*pairs, F.lit(True).alias("_since"))
    tested = earlier.join(since, pairs, "left").withColumn("bought", F.coalesce("_since", F.lit(False)))
    columns = ["run", "customer_id", "rank", "product", "bought"]
    return current.withColumn("run", F.lit("current")).select(*columns).unionByName(
        tested.withColumn("run", F.lit("backtest")).select(*columns)
    )


def _habits(days: DataFrame, cut: int) -> DataFrame:
    """Each customer as seen ``cut`` days before the latest order: a group by order days, and one by how long ago the last was."""
    def doublings(number: Column) -> Column:
        return F.floor(F.log2(number)).cast("int")

    seen = days.where(F.col("age") >= cut).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_days"), (F.min("age") - cut).alias("_quiet"))
    return seen.select("customer_id", doublings(F.col("_days")).alias("often"), doublings(F.col("_quiet") / 30 + 1).alias("quiet"))


def _stayed_away(days: DataFrame, cut: int, length: int) -> DataFrame:
    """Habits at ``cut``, and whether no order followed in the next ``length`` days."""
    back = days.where((F.col("age") < cut) & (F.col("age") >= cut - length)).select("customer_id").distinct().withColumn("_back", F.lit(True))
    return _habits(days, cut).join(back, "customer_id", "left").withColumn("churned", F.col("_back").isNull()).drop("_back")


def churn_shares(known: DataFrame) -> DataFrame:
    """Share of churned customers in each group of habits, drawn towards that of wider groups.

    One row for each pair of groups, for each ``often`` alone (``quiet`` null) and for all
    (both null): a few hundred at most, since groups double in width. Without any customer,
    the one row says 0.5.
    """
    counts = known.rollup("often", "quiet").agg(F.count(F.lit(1)).alias("_n"), F.count_if("churned").alias("_gone"))

    def share(parent: Column) -> Column:
        return (F.col("_gone") + parent * PRIOR_CUSTOMERS) / (F.col("_n") + PRIOR_CUSTOMERS)

    everyone = known.agg(F.count(F.lit(1)).alias("_n"), F.count_if("churned").alias("_gone")).select(share(F.lit(0.5)).alias("_all"))
    often = counts.where("often is not null and quiet is null").crossJoin(F.broadcast(everyone)).select("often", share(F.col("_all")).alias("_often"))
    both = counts.where("quiet is not null").join(F.broadcast(often), "often").select("often", "quiet", share(F.col("_often")).alias("share"))
    return both.unionByName(often.select("often", F.lit(None).cast("int").alias("quiet"), F.col("_often").alias("share"))).unionByName(
        everyone.select(F.lit(None).cast("int").alias("often"), F.lit(None).cast("int").alias("quiet"), F.col("_all").alias("share")))


def _with_risk(habits: DataFrame, shares: DataFrame, name: str) -> DataFrame:
    """Add the share of the narrowest group that was known."""
    both = shares.where("quiet is not null").withColumnRenamed("share", "_both")
    often = shares.where("often is not null and quiet is null").select("often", F.col("share").alias("_often"))
    everyone = shares.where("often is null").select(F.col("share").alias("_all"))
    return habits.join(F.broadcast(both), ["often", "quiet"], "left").join(F.broadcast(often), "often", "left").crossJoin(
        F.broadcast(everyone)).withColumn(name, F.coalesce("_both", "_often", "_all")).drop("_both", "_often", "_all", "often", "quiet")


def customer_churn_risk(lines: DataFrame, length: int = CHURN_DAYS) -> DataFrame:
    """Chance that each customer orders nothing in the ``length`` days after the latest order.

    It is the share of customers with like habits who stayed away in the last ``length`` days.
    ``backtest_risk`` is the same estimate for those last days, from what was known before
    them, and ``churned`` tells what happened; both are null for customers who came later.
    Rows without customer or date are left out.
    """
    days = materialize(_aged(lines, "customer_id"), "customer_days")
    latest = lines.where("customer_id is not null and order_date is not null").groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
    outcome = materialize(_stayed_away(days, length, length), "churn")
    before = churn_shares(_stayed_away(days, 2 * length, length))
    now = _with_risk(_habits(days, 0), churn_shares(outcome), "risk")
    return latest.join(now, "customer_id").join(_with_risk(outcome, before, "backtest_risk"), "customer_id", "left").select(
        "customer_id", "last_order_date", "risk", "backtest_risk", "churned")


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return order_lines(read_table(spark, root, "customer_orders"))


def run_customer_product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return customer_product_recommendations(_orders(spark, root))


def run_customer_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    return customer_churn_risk(_orders(spark, root))
