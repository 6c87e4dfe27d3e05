"""Streaming jobs over made-up log files that arrive one by one."""

import datetime as dt
import os

from ledgerline.functions.parsing import TIMESTAMP_PATTERN
from ledgerline.streaming import logs as streams
from ledgerline.streaming.sinks import batch_results, versioned_upsert

SCHEMA = "line_no bigint, source_file string, received_at timestamp, line string"
T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def record(ts, status=200, latency=10, endpoint="/api/a"):
    # Made-up gateway log line.
    return (f'{{"timestamp":"{ts}","endpoint":"{endpoint}","method":"GET",'
            f'"status":{status},"response_time_ms":{latency}}}')


def write_file(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def file_stream(spark, folder):
    return (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_cleaning_restarts_without_loss_or_repeats(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    write_file(spark, src, "f1", [(1, "g", T0, record("2026-03-01T12:00:00Z")),
                                  (2, "g", T0, "[1,2]"), (3, "g", T0, record("bad-time"))])
    write_file(spark, src, "f2", [(4, "g", T0, record("2026-03-01T12:00:01Z", status=700))])
    for q in streams.start_cleaning(file_stream(spark, src), out):
        q.awaitTermination()
    write_file(spark, src, "f3", [(5, "g", T0, record("2026-03-01T12:00:02Z", latency=-1)),
                                  (6, "g", T0, '{"timestamp":"2026-03-01T12:00:03Z","status":null}')])
    for q in streams.start_cleaning(file_stream(spark, src), out):
        q.awaitTermination()
    rows = {r.line_no: r for r in spark.read.parquet(f"{out}/records").collect()}
    assert sorted(rows) == [1, 4, 5, 6]
    assert rows[4].is_anomaly and rows[5].is_anomaly and not rows[1].is_anomaly
    assert rows[6].status == 0 and rows[6].response_time_ms is None and rows[6].endpoint == "/unknown"
    assert [r.line_no for r in spark.read.parquet(f"{out}/bad_lines").collect()] == [2]


def test_first_arrival_is_smallest_line_no_within_and_across_batches(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "firsts")
    a, b, c = record("2026-03-01T12:00:00Z"), record("2026-03-01T12:00:05Z"), record("2026-03-01T12:00:09Z")
    # Copies inside one file, the later copy stored first, plus blanks.
    write_file(spark, src, "f1", [(3, "g", T0, a), (1, "g", T0, a), (2, "g", T0, b), (4, "g", T0, "  ")])
    write_file(spark, src, "f2", [(5, "g", T0 + dt.timedelta(hours=2), a), (6, "g", T0, c)])
    write_file(spark, src, "f3", [(7, "g", T0 + dt.timedelta(days=1, hours=1), b)])
    streams.write_first_arrivals(file_stream(spark, src), f"{out}/rows", f"{out}/_ck").awaitTermination()
    assert spark.read.parquet(f"{out}/rows").count() == 3
    got = sorted((r.line_no, r.line) for r in streams.first_arrivals_table(spark, f"{out}/rows").collect())
    assert got == [(1, a), (2, b), (6, c)]


def test_minute_counts_include_late_lines(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "minutes")
    write_file(spark, src, "f1", [(1, "g", T0, record("2026-03-01T12:00:10Z", latency=10)),
                                  (2, "g", T0, record("2026-03-01T12:00:50Z", latency=21, status=42))])
    write_file(spark, src, "f2", [(3, "g", T0, record("2026-03-03T12:00:00Z"))])
    # Arrives two days late for the first minute.
    write_file(spark, src, "f3", [(4, "g", T0, record("2026-03-01T12:00:30Z", latency=12.5))])
    q = batch_results(file_stream(spark, src), streams.minute_counts, f"{out}/w", f"{out}/_ck")
    q.awaitTermination()
    rows = {r.window_start.strftime("%d %H:%M"): r for r in streams.minute_counts_table(spark, f"{out}/w").collect()}
    first = rows["01 12:00"]
    assert (first.requests, first.anomalies, first.latency_count) == (3, 1, 3)
    assert first.avg_response_time_ms == round((10 + 21 + 12.5) / 3, 2)
    assert rows["03 12:00"].requests == 1


def test_anomaly_alerts_are_append_only_and_exact(spark, scratch):
    from ledgerline.streaming.sinks import append_parquet

    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "alerts")
    write_file(spark, src, "f1", [(1, "g", T0, record("2026-03-01T12:00:00Z", status=42)),
                                  (2, "g", T0, record("2026-03-01T12:00:01Z", latency=-2)),
                                  (3, "g", T0, '{"timestamp":"2026-03-01T12:00:02Z","status":200}')])
    write_file(spark, src, "f2", [(4, "g", T0, record("2026-03-01T12:00:03Z", status=0))])
    q = append_parquet(streams.anomaly_alerts(file_stream(spark, src)), f"{out}/a", f"{out}/_ck")
    q.awaitTermination()
    got = sorted((r.line_no, r.status, r.response_time_ms) for r in spark.read.parquet(f"{out}/a").collect())
    assert got == [(1, 42, 10.0), (2, 200, -2.0)]


def test_daily_sales_stream_updates_old_days(spark, scratch):
    from ledgerline.plans.sales import SALES_SCHEMA
    from ledgerline.streaming import sales as sales_streams

    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "days")
    batches = [[("2025-01-01", "Mug", "Home", 2, 1.25), ("2025-01-02", "Tea", "Food", 1, 3.0)],
               [("2025-01-03", "Mug", "Home", 1, 1.25), (None, "Mug", "Home", 1, 1.0)],
               [("2025-01-01", "Mug", "Home", 3, 0.005)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SALES_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"f{i}"))
    stream = (spark.readStream.schema(SALES_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src))
    q = versioned_upsert(sales_streams.daily_totals_stream(stream), f"{out}/d", f"{out}/_ck")
    q.awaitTermination()
    got = [tuple(r) for r in sales_streams.daily_totals_table(spark, f"{out}/d").collect()]
    assert got == [("2025-01-01", 2.52), ("2025-01-02", 3.0), ("2025-01-03", 1.25)]


def test_hourly_health_counts_late_lines(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "hours")
    write_file(spark, src, "f1", [(1, "g", T0, record("2026-03-01T12:05:00Z", status=503, latency=10)),
                                  (2, "g", T0, record("2026-03-01T13:00:00Z", latency=30))])
    write_file(spark, src, "f2", [(3, "g", T0, record("2026-03-02T12:00:00Z"))])
    # Arrives a day late for the 12:00 hour, with a rule-breaking status.
    write_file(spark, src, "f3", [(4, "g", T0, record("2026-03-01T12:59:59Z", status=700, latency=21))])
    q = batch_results(file_stream(spark, src), streams.hourly_health, f"{out}/h", f"{out}/_ck")
    q.awaitTermination()
    rows = {r.hour.strftime("%d %H"): tuple(r)[2:] for r in streams.hourly_health_table(spark, f"{out}/h").collect()}
    assert rows == {"01 12": (2, 1, 1, 15.5), "01 13": (1, 0, 0, 30.0), "02 12": (1, 0, 0, 10.0)}


def test_streams_read_folder_tables_in_any_order(spark, scratch, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/api_log_lines.parquet")
    table.repartition(8, "line").write.parquet(os.path.join(scratch, "api_log_lines.parquet"))
    for run in (streams.run_log_stream_minute_counts, streams.run_log_stream_hourly_health, streams.run_log_stream_dedup):
        assert run(spark, scratch).collect() == run(spark, f"{data_dir}/sf0.001").collect()


def test_each_timestamp_is_read_once(spark):
    # Made-up gateway log line.
    lines = spark.createDataFrame([(1, "g", T0, record("2026-03-01T12:00:00Z"))], SCHEMA)
    plan = streams.clean_records(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(TIMESTAMP_PATTERN) == 1
