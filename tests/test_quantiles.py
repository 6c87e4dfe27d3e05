"""The distributed exact quantile operator against a brute-force computation."""

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators.quantiles import exact_quantiles

QS = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}


@pytest.fixture(params=["one range", "many ranges"], autouse=True)
def ranges(request, spark):
    """Small inputs fill one range; without coalescing, they spread over all partitions."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, str(request.param == "one range").lower())
    yield
    spark.conf.set(key, before)


def brute(values, q):
    s = sorted(values)
    pos = Decimal(len(s) - 1) * Decimal(str(q))
    lo = int(pos)
    hi = lo if pos == lo else lo + 1
    return s[lo] + (s[hi] - s[lo]) * (pos - lo)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-500, 500))),
                min_size=1, max_size=60))
def test_grouped_quantiles_match_brute_force(spark, rows):
    data = [(g, None if v is None else Decimal(v).scaleb(-2)) for g, v in rows]
    df = spark.createDataFrame(data, "g string, v decimal(10,2)")
    got = {r.g: r for r in exact_quantiles(df, "v", QS, by=["g"]).collect()}
    groups = {}
    for g, v in data:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g].n == len(vals)
        for name, q in QS.items():
            assert got[g][name] == brute(vals, q), (g, name)


def test_skewed_group_and_repeats(spark):
    # One group holds most rows, with many repeated values, split over many ranges.
    data = [("hot", Decimal(i % 97)) for i in range(5000)] + [("cold", Decimal(7)), ("cold", Decimal(8))]
    df = spark.createDataFrame(data, "g string, v decimal(10,0)").repartition(7)
    got = {r.g: r for r in exact_quantiles(df, "v", QS, by=["g"]).collect()}
    hot = [v for g, v in data if g == "hot"]
    for name, q in QS.items():
        assert got["hot"][name] == brute(hot, q)
    assert got["cold"]["median"] == Decimal("7.5")


def test_global_quantiles_single_value_and_empty(spark):
    df = spark.createDataFrame([(Decimal(5),)], "v decimal(10,0)")
    r = exact_quantiles(df, "v", QS).collect()
    assert len(r) == 1 and r[0].median == 5 and r[0].n == 1
    empty = spark.createDataFrame([(None,)], "v decimal(10,0)")
    assert exact_quantiles(empty, "v", QS).collect() == []
