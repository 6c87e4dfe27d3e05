"""Suggestions against plain Python, and churn risks against a simple guess that knows the outcome."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from ledgerline.plans import customer_outlook
from ledgerline.plans.customers import order_lines

FOLDERS = ["odd", "sf0.001", "sf0.01"]


def orders(spark, root, *columns):
    rows = spark.read.parquet(f"{root}/customer_orders.parquet").select(*columns, "order_date").collect()
    return {(*r[:-1], dt.date.fromisoformat(r[-1])) for r in map(tuple, rows) if None not in r}


def suggestions(pairs):
    buyers, own = Counter(product for _, product in pairs), defaultdict(set)
    for customer, product in pairs:
        own[customer].add(product)
    ranked = sorted(buyers, key=lambda p: (-buyers[p], p.encode()))
    found = {}
    for customer, has in own.items():
        rest = (p for p in ranked if p not in has)
        found |= {(customer, rank): product for rank, product in zip(range(1, 6), rest)}
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_suggestions_equal_a_search_of_all_products(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = orders(spark, root, "customer_id", "product")
    start = max(r[2] for r in rows) - dt.timedelta(27)
    since = {r[:2] for r in rows if r[2] >= start}
    want = {("current", *k, p, None) for k, p in suggestions({r[:2] for r in rows}).items()}
    want |= {("backtest", *k, p, (k[0], p) in since) for k, p in suggestions({r[:2] for r in rows if r[2] < start}).items()}
    got = [tuple(r) for r in customer_outlook.run_customer_product_recommendations(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want


def test_customers_who_bought_everything_get_nothing(spark):
    rows = [("o1", "2026-03-01", "a", "x", 1, 1.0), ("o2", "2026-03-02", "a", "y", 1, 1.0), ("o3", "2026-03-02", "b", "y", 1, 1.0),
            ("o4", None, "b", "x", 1, 1.0), ("o5", "2026-03-02", None, "z", 1, 1.0), ("o3", "2026-03-02", "b", "y", 1, 1.0)]
    lines = order_lines(spark.createDataFrame(rows, "order_id string, order_date string, customer_id string, product string, quantity long, unit_price double"))
    assert [tuple(r) for r in customer_outlook.customer_product_recommendations(lines).collect()] == [("current", "b", 1, "x", None)]
    assert customer_outlook.customer_product_recommendations(lines.limit(0)).isEmpty()
    assert customer_outlook.customer_churn_risk(lines.limit(0)).isEmpty()
    risks = {r.customer_id: r for r in customer_outlook.customer_churn_risk(lines).collect()}
    assert {c: (r.last_order_date, r.risk, r.backtest_risk, r.churned) for c, r in risks.items()} == {
        "a": ("2026-03-02", 0.5, None, None), "b": ("2026-03-02", 0.5, None, None)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_churn_risks_are_nearly_as_good_as_shares_known_afterwards(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    days = defaultdict(set)
    for customer, day in orders(spark, root, "customer_id"):
        days[customer].add(day)
    start = max(max(d) for d in days.values()) - dt.timedelta(89)
    got = {r.customer_id: r for r in customer_outlook.run_customer_churn_risk(spark, root).collect()}
    assert got.keys() == days.keys()
    groups = defaultdict(list)
    for customer, seen in days.items():
        row = got[customer]
        assert row.last_order_date == max(seen).isoformat() and 0 <= row.risk <= 1
        earlier = sum(d < start for d in seen)
        if earlier:
            assert row.churned == (max(seen) < start)
            groups[earlier == 1].append((row.backtest_risk, row.churned))
        else:
            assert row.backtest_risk is None and row.churned is None
    ours = simple = 0
    for members in groups.values():
        share = sum(churned for _, churned in members) / len(members)
        ours += sum((risk - churned) ** 2 for risk, churned in members)
        simple += sum((share - churned) ** 2 for _, churned in members)
    count = sum(map(len, groups.values()))
    assert ours / count <= simple / count + 0.02
