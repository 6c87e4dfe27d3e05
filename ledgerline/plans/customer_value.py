"""Customer value, basket analysis and repair of customer ids over order lines.

Inputs: the order lines and the customer master of :mod:`ledgerline.plans.customers`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import exact_sum, round_half_even
from ledgerline.functions.text import strip
from ledgerline.operators.joins import orphans
from ledgerline.operators.running import with_running_totals
from ledgerline.plans.customers import customers, order_lines
from ledgerline.tables import read_table

SCORES = 5


def _score_steps(values: DataFrame, column: str) -> DataFrame:
    """One row: the smallest value that earns each score above 1, null where none does.

    A value's score is 1 + ⌊5·w ÷ n⌋, where w of the n rows hold a smaller one. Counts per
    distinct value decide it, so equal values are never split.
    """
    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    ranked = with_running_totals(counts, [F.col(column)], {"_upto": "_c"})
    total = counts.agg(F.sum("_c").alias("_n"))
    worse = (F.col("_upto") - F.col("_c")) * F.lit(SCORES)
    return ranked.crossJoin(F.broadcast(total)).agg(
        *[F.min(F.when(worse >= F.col("_n") * F.lit(s - 1), F.col(column))).alias(f"_{column}_{s}") for s in range(2, SCORES + 1)]
    )


def customer_rfm_scores(lines: DataFrame) -> DataFrame:
    """Recency, frequency and money of each customer, each scored from 1 to 5 (best).

    Rows with the same order_id are one order; orders without customer or date are left
    out. Customers with equal values get equal scores.
    """
    orders = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).dropDuplicates(["order_id"])
    per = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("order_count"), exact_sum("line_total").alias("_money")
    )
    latest = per.agg(F.max(F.to_date("last_order_date")).alias("_latest"))
    scored = per.crossJoin(F.broadcast(latest)).withColumn(
        "recency_days", F.datediff("_latest", F.to_date("last_order_date")).cast("bigint")
    ).withColumn("_fresh", -F.col("recency_days"))
    measures = {"r_score": "_fresh", "f_score": "order_count", "m_score": "_money"}
    for column in measures.values():
        scored = scored.crossJoin(F.broadcast(_score_steps(scored.select(column), column)))

    def score(column: str) -> F.Column:
        reached = [F.when(F.col(column) >= F.col(f"_{column}_{s}"), 1).otherwise(0) for s in range(2, SCORES + 1)]
        return (F.lit(1) + sum(reached, F.lit(0))).cast("bigint")

    return scored.select(
        "customer_id", "last_order_date", "recency_days", "order_count", round_half_even("_money").cast("double").alias("total_sales"),
        *[score(column).alias(name) for name, column in measures.items()],
    )


def product_association_rules(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Pairs of products that at least ``min_support`` of the customers both bought.

    A basket is the set of products of one customer. Only products that are frequent by
    themselves can be in such a pair, and at most (mean basket size ÷ ``min_support``)
    products are; baskets are cut down to these before pairs are counted, and the counts
    are combined in each task before the shuffle.
    """
    bought = lines.where(F.col("customer_id").isNotNull() & F.col("product").isNotNull()).select("customer_id", "product").distinct()
    least = F.col("_n") * F.lit(Decimal(str(min_support)))
    total = bought.agg(F.count_distinct("customer_id").alias("_n"))
    frequent = bought.groupBy("product").agg(F.count(F.lit(1)).alias("_holding")).crossJoin(F.broadcast(total)).where(F.col("_holding") >= least)
    baskets = bought.join(frequent.select("product"), "product").groupBy("customer_id").agg(F.sort_array(F.collect_set("product")).alias("_items"))
    pairs = (
        baskets.select(F.posexplode("_items").alias("_at", "_a"), "_items")
        .select("_a", F.explode(F.slice("_items", F.col("_at") + 2, F.size("_items"))).alias("_b"))
        .groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("pair_customers"))
    )
    both = pairs.select("pair_customers", F.explode(F.array(
        F.struct(F.col("_a").alias("antecedent"), F.col("_b").alias("consequent")),
        F.struct(F.col("_b").alias("antecedent"), F.col("_a").alias("consequent")),
    )).alias("_rule")).select("_rule.*", "pair_customers")
    first = frequent.select(F.col("product").alias("antecedent"), F.col("_holding").alias("_first"), "_n")
    second = frequent.select(F.col("product").alias("consequent"), F.col("_holding").alias("_second"))
    share = F.col("pair_customers") / F.col("_first")
    return both.join(first, "antecedent").where(F.col("pair_customers") >= least).join(second, "consequent").select(
        "antecedent", "consequent", "pair_customers", (F.col("pair_customers") / F.col("_n")).alias("support"),
        share.alias("confidence"), (share / (F.col("_second") / F.col("_n"))).alias("lift"),
    )


def orphan_order_repairs(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Unknown customer ids of orders that equal a known id but for case or outer white space.

    One row per such id, with the number of known ids it may stand for, that id when there
    is only one, and the order rows and sales that a repair would recover.
    """
    def alike(column: str) -> F.Column:
        return F.lower(strip(column))

    per = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_rows"), exact_sum("line_total").alias("_sum")
    )
    known = master.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().groupBy(alike("customer_id").alias("_key")).agg(
        F.count(F.lit(1)).alias("candidates"), F.min("customer_id").alias("_known")
    )
    return orphans(per, master, "customer_id").withColumn("_key", alike("customer_id")).join(known, "_key").select(
        "customer_id", "candidates", F.when(F.col("candidates") == 1, F.col("_known")).alias("suggested_customer_id"),
        "order_rows", round_half_even("_sum").cast("double").alias("recoverable_sales"),
    )


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return order_lines(read_table(spark, root, "customer_orders"))


def run_customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return customer_rfm_scores(_orders(spark, root))


def run_product_association_rules(spark: SparkSession, root: str) -> DataFrame:
    return product_association_rules(_orders(spark, root))


def run_orphan_order_repairs(spark: SparkSession, root: str) -> DataFrame:
    return orphan_order_repairs(_orders(spark, root), customers(read_table(spark, root, "customer_master")))
