"""Incidents, demand forecasts and running totals against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.running import with_running_totals
from ledgerline.plans import assortment, logs

HOUR = dt.timedelta(hours=1)


def incidents(records):
    hours = defaultdict(Counter)
    for endpoint, ts, status in records:
        hours[endpoint][ts.replace(minute=0, second=0, microsecond=0), 500 <= status <= 599] += 1
    found = []
    for endpoint, counts in hours.items():
        run = []
        for hour in sorted({h for h, _ in counts}):
            bad, total = counts[hour, True], counts[hour, True] + counts[hour, False]
            if run and (hour - run[-1][0] != HOUR or 20 * bad < total):
                found.append((endpoint, run))
                run = []
            if 20 * bad >= total:
                run.append((hour, total, bad))
        if run:
            found.append((endpoint, run))
    return {
        (endpoint, run[0][0], run[-1][0] + HOUR, len(run), sum(r[1] for r in run), sum(r[2] for r in run),
         sum(r[2] for r in run) / sum(r[1] for r in run), max(run, key=lambda r: r[2] / r[1])[0])
        for endpoint, run in found
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incidents_equal_a_walk_over_the_hours(spark, data_dir, folder):
    records = logs.requests(logs._lines(spark, f"{data_dir}/{folder}"))
    want = incidents([tuple(r) for r in records.select("endpoint", "ts", "status").collect()])
    got = [tuple(r) for r in logs.run_api_incident_report(spark, f"{data_dir}/{folder}").collect()]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_backtest_is_close_to_or_better_than_repeating_the_last_period(spark, data_dir, folder):
    forecast = assortment.run_product_demand_forecast(spark, f"{data_dir}/{folder}")
    lines = spark.read.parquet(f"{data_dir}/{folder}/retail_sales.parquet").where("date is not null and product is not null")
    last = lines.agg(F.max(F.to_date("date"))).first()[0]
    age = F.datediff(F.lit(last), F.to_date("date"))
    naive = lines.groupBy("product").agg(
        F.coalesce(F.sum(F.when(age < 28, F.col("quantity"))), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.when(age.between(28, 55), F.col("quantity"))), F.lit(0)).alias("naive"),
    )
    both = forecast.join(naive, "product")
    assert both.count() == forecast.count() == naive.count()
    assert both.where("actual_units <> units or backtest_units is null or forecast_units is null").isEmpty()
    ours, theirs = both.agg(F.sum(F.abs(F.col("backtest_units") - F.col("units"))), F.sum(F.abs(F.col("naive") - F.col("units")))).first()
    assert ours <= 1.0 * theirs


def test_short_histories_still_give_forecasts(spark):
    rows = [("2026-03-02", "a", "x", 3, 1.0), ("2026-03-01", "b", "x", None, 1.0), (None, "c", "x", 1, 1.0), ("2026-03-01", None, "x", 1, 1.0)]
    lines = spark.createDataFrame(rows, "date string, product string, category string, quantity long, price double")
    assert sorted(map(tuple, assortment.product_demand_forecast(lines).collect())) == [("a", 3, 0.0, 3.0), ("b", 0, 0.0, 0.0)]
    assert assortment.product_demand_forecast(lines.limit(0)).isEmpty()


def test_running_totals_follow_the_order_over_many_ranges(spark):
    numbers = spark.range(5000).select(F.col("id"), F.when(F.col("id") % 7 != 0, F.col("id")).alias("v"))
    got = with_running_totals(numbers, [F.col("id").desc()], {"upto": "v"}).collect()
    running, want = 0, {}
    for i in range(4999, -1, -1):
        running += i if i % 7 else 0
        want[i] = running
    assert {r.id: r.upto for r in got} == want
