"""Customer/order join laws on made-up rows with repeated, null and unknown keys."""

import pytest

from ledgerline.operators import joins
from ledgerline.operators.joins import hot_keys, skew_split_join
from ledgerline.plans import customers


def inputs(spark):
    # Made-up customer master: C1 listed twice with different segments, C3 without segment.
    master = spark.createDataFrame(
        [("C1", "One", "SMB", "East"), ("C1", "One", "Consumer", "East"), ("C2", "Two", "SMB", None),
         ("C3", None, None, "West"), ("C4", "Four", "Enterprise", "North")],
        "customer_id string, customer_name string, segment string, region string")
    orders = spark.createDataFrame(
        [("O1", "2025-01-01", "C1", "Mug", 2, 1.5), ("O2", "2025-01-01", "C2", "Mug", 1, 2.0),
         ("O3", "2025-01-02", "C3", "Tea", 3, 1.0), ("O4", "2025-01-02", "c1", "Tea", 1, 9.0),
         ("O5", "2025-01-03", None, "Tea", 1, 4.0), ("O6", None, "C9", None, None, 3.0),
         ("O6", None, "C9", None, None, 3.0), ("O7", "2025-01-03", "C2", "Pen", 0, 5.0)],
        "order_id string, order_date string, customer_id string, product string, quantity bigint, unit_price double")
    return customers.order_lines(orders), customers.customers(master)


def test_join_audit_law(spark):
    lines, master = inputs(spark)
    a = customers.join_audit(lines, master, "customer_id").first()
    assert (a.customers_count, a.orders_count) == (5, 8)
    assert a.inner_join_rows == 5  # O1 twice, O2, O3, O7
    assert a.orphan_order_count == 4  # c1, null, C9 twice
    assert a.left_join_rows == a.inner_join_rows + a.orphan_order_count
    left = customers.orders_joined_left(lines, master)
    assert left.count() == a.left_join_rows


def test_segments_inner_and_left(spark):
    lines, master = inputs(spark)
    inner = {r.segment: r for r in customers.segment_sales_inner(lines, master).collect()}
    assert set(inner) == {"SMB", "Consumer"}
    assert inner["SMB"].total_sales == 5.0 and inner["SMB"].order_count == 3 and inner["SMB"].unique_customers == 2
    left = {r.segment: r for r in customers.segment_sales_left(lines, master).collect()}
    assert left["Unknown"].order_count == 5  # C3 (no segment), c1, null id, C9 twice
    assert left["Unknown"].total_sales == 3.0 + 9.0 + 4.0
    assert left["Unknown"].avg_order_amount == round(16.0 / 3, 2)
    assert left["Unknown"].unique_customers == 3
    assert sum(r.order_count for r in left.values()) == 8 + 1


def test_orphans_and_flags(spark):
    lines, master = inputs(spark)
    orphans = [(r.order_id, r.customer_id) for r in customers.orphan_orders(lines, master).collect()]
    assert orphans == [("O4", "c1"), ("O5", None), ("O6", "C9"), ("O6", "C9")]
    totals = {r.customer_id: r for r in customers.customer_sales_totals(lines, master).collect()}
    assert totals["c1"].known is False and totals["C1"].known is True and totals["C9"].total_sales == 0.0
    dup = [tuple(r) for r in customers.duplicate_customer_ids(master).collect()]
    assert dup == [("C1", 2, 2)]
    top = customers.top_product_per_segment(lines, master).collect()
    assert {(r.segment, r.product) for r in top} == {("SMB", "Mug"), ("Consumer", "Mug")}


def test_approx_distinct_is_exact_when_small(spark):
    lines, master = inputs(spark)
    got = {r.segment: r.distinct_customers for r in customers.approx_distinct_customers_per_segment(lines, master).collect()}
    assert got == {"SMB": 2, "Consumer": 1, "Unknown": 3}


def test_skew_split_join_equals_plain_join(spark):
    # One key holds most rows; one master key is listed twice; some keys are null or unknown.
    facts = spark.createDataFrame([("H", i) for i in range(200)] + [("a", 1), ("b", 2), (None, 3), ("z", 4)],
                                  "k string, v bigint")
    dim = spark.createDataFrame([("H", "x"), ("H", "y"), ("a", "p"), ("b", None)], "k string, d string")
    assert hot_keys(facts, "k", 0.05) == ["H"]
    for how in ["inner", "left", "left_anti", "left_semi"]:
        split = sorted(map(tuple, skew_split_join(facts, dim, "k", how, 0.05).collect()), key=repr)
        plain = sorted(map(tuple, facts.join(dim, "k", how).collect()), key=repr)
        assert split == plain, how


def test_audit_from_per_customer_totals_matches_row_join(spark):
    lines, master = inputs(spark)
    direct = customers.join_audit(lines, master, "customer_id").first()
    from_totals = joins.join_audit_from_counts(customers.per_customer(lines), master, "customer_id").first()
    assert direct == from_totals


@pytest.mark.parametrize("widest", [1, 1000])
def test_null_keys_and_hot_keys_skip_the_shuffle(spark, monkeypatch, widest):
    # Mostly rows without a key, one hot key on two master rows and one on none.
    monkeypatch.setattr(joins, "BROADCAST_ROWS_PER_KEY", widest)
    facts = spark.createDataFrame([(None, i) for i in range(300)] + [("H", i) for i in range(60)] + [("Z", i) for i in range(60)] + [("a", 1)],
                                  "k string, v bigint")
    dim = spark.createDataFrame([("H", "x"), ("H", "y"), ("a", "p"), (None, "q")], "k string, d string")
    hot, around, through = joins.split_hot(facts, dim, "k", 0.1)
    assert sorted(hot) == (["Z"] if widest == 1 else ["H", "Z"])
    assert around.count() == 300 + 60 * len(hot)
    assert through.where("k is null").count() == 0
    for how in ["inner", "left", "left_anti", "left_semi"]:
        split = sorted(map(tuple, skew_split_join(facts, dim, "k", how, 0.1).collect()), key=repr)
        assert split == sorted(map(tuple, facts.join(dim, "k", how).collect()), key=repr), how
