"""Numbers beyond bigint and beyond exact decimals in dirty input stop no job and change no other row."""

import json

import pytest

from ledgerline.plans import logs
from ledgerline.streaming import logs as log_streams

# Log lines made up for the test: ordinary requests, then absurd numbers.
GOOD = [{"timestamp": f"2026-01-01T00:00:{k:02d}Z", "endpoint": "/a", "method": "GET", "status": 200, "response_time_ms": 10 + k} for k in range(20)]
LARGE = [("1e19", "5"), ("-1e300", "7"), ("200", "1e25"), ("200", "-3e40"), ("200", "1e999"), ("9223372036854775808", "1e-400")]


def log_frame(spark, large):
    texts = [json.dumps(g) for g in GOOD] + [
        json.dumps({"timestamp": "2026-01-01T01:00:00Z", "endpoint": f"/large{k}", "method": "GET", "status": s, "response_time_ms": r}) for k, (s, r) in enumerate(large)]
    return spark.createDataFrame([(k, "f", None, t) for k, t in enumerate(texts)], "line_no long, source_file string, received_at timestamp, line string")


def test_logs_keep_large_numbers(spark):
    frames = logs.preprocess(log_frame(spark, LARGE))
    got = {r.endpoint: tuple(r)[3:6] for r in frames.cleaned.where("endpoint != '/a'").collect()}
    median = frames.stats.first().median
    assert got == {
        "/large0": (None, 5.0, True), "/large1": (None, 7.0, True), "/large2": (200, 1e25, False), "/large3": (200, -3e40, True),
        "/large4": (200, float(median), False), "/large5": (None, 0.0, True),
    }
    plain = logs.preprocess(log_frame(spark, [("200", "11")] * 6)).cleaned.where("endpoint = '/a'").drop("is_outlier").collect()
    assert frames.cleaned.where("endpoint = '/a'").drop("is_outlier").collect() == plain
    assert {r.status_class for r in logs.status_class_daily(logs.requests(log_frame(spark, LARGE[:2]))).collect()} == {"2xx", "invalid"}
    means = {r.endpoint: r.avg_response_time_ms for r in logs.hourly_endpoint_health(frames).collect()}
    assert means["/large2"] == 1e25 and means["/a"] == 19.5
    assert logs.endpoint_latency_quantiles(frames).count() == 7 and logs.endpoint_iqr_outliers(frames).count() == 7


def test_streams_keep_large_numbers(spark):
    got = {r.endpoint: (r.status, r.response_time_ms) for r in log_streams.clean_records(log_frame(spark, LARGE)).collect()}
    assert got["/large0"] == (None, 5.0) and got["/large2"] == (200, 1e25) and got["/large4"] == (200, None)
    assert log_streams.minute_counts(log_frame(spark, LARGE)).count() == 7
