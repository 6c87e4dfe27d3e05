"""Round trips through the readers and writers, and the ETL on made-up rows."""

import os
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.plans import reconcile
from ledgerline.plans.sales import SALES_SCHEMA
from ledgerline.session import SHUFFLE_CLEANUP, materialize, temporary_copies
from ledgerline.sources.versions import read_newest, write_version


def test_json_array_round_trip_keeps_nulls_and_repeats(spark, scratch):
    rows = [("2025-01-01", "Mug", "Home", 2, 3.5), ("2025-01-01", "Mug", "Home", 2, 3.5),
            (None, "Tea é", None, None, 0.125), ("2025-01-02", None, "Food", -1, None)] * 7
    df = spark.createDataFrame(rows, SALES_SCHEMA)
    path = os.path.join(scratch, "arrays")
    reconcile.export_json_arrays(df, path, records_per_file=5)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) >= len(rows) // 5
    for f in files:
        text = open(os.path.join(path, f)).read().strip()
        assert text.startswith("[") and text.endswith("]")
    back = reconcile.read_sales_json(spark, path)
    assert back.schema == SALES_SCHEMA
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_sides_agree_across_array_files(spark, scratch):
    days = [f"2025-01-{day:02d}" for day in range(1, 29)]
    sales = spark.createDataFrame([(day, "Mug", "Home", 2, 3.5) for day in days], SALES_SCHEMA).coalesce(1)
    path = os.path.join(scratch, "arrays")
    reconcile.export_json_arrays(sales, path, records_per_file=10)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 3
    summary = reconcile.reconcile(reconcile.read_sales_json(spark, path), sales)["summary"].first()
    assert tuple(summary) == (28, 28, True)


def raw_orders(spark):
    # Made-up dirty export rows: padded ids, tokens, bad dates, invalid numbers.
    rows = [
        (" A1 ", "2025-01-05", "C1", "Mug ", "2", "10.00"),
        ("A2", " 2025-01-05 ", "NA", "Tea", "", "5"),
        ("A3", "2025-02-30", "C2", "Pen", "1", "1"),
        ("A4", "NA", "C3", "Pen", "1", "1"),
        ("A5", None, "C3", "Pen", "1", "1"),
        ("A6", "2025-01-06", " NA ", None, "abc", "-5"),
        ("A7", "2025-01-07", "C4", "Cup", "2.5", "1,200.00"),
        ("A8", "2025-01-07", "C4", "Cup", "0.4", "3.333"),
        ("A9", "2025/01/07", "C4", "Cup", "1", "1"),
        ("A10", "2025-01-08", None, "Cup", "inf", "1e1"),
        ("A10", "2025-01-08", None, "Cup", "inf", "1e1"),
        ("A11", "2025-01-09", "C5", "Cup", "３", "NaN"),
    ]
    return spark.createDataFrame(rows, "order_id string, order_date string, customer_id string, product string, "
                                       "quantity string, unit_price string")


def test_failed_write_leaves_the_version_before(spark, scratch):
    path = os.path.join(scratch, "table")
    write_version(spark.range(5), path)
    # Some tasks write their rows before another one fails.
    broken = spark.range(0, 1000, 1, 8).withColumn("id", F.when(F.col("id") < 999, F.col("id")).otherwise(F.raise_error(F.lit("broken"))))
    with pytest.raises(Exception, match="broken"):
        write_version(broken, path)
    assert read_newest(spark, path).count() == 5
    write_version(spark.range(7), path)
    assert read_newest(spark, path).count() == 7
    with pytest.raises(FileNotFoundError):
        read_newest(spark, os.path.join(scratch, "none"))


def test_copies_of_a_finished_job_are_removed(spark, scratch):
    kept = materialize(spark.range(3))
    with temporary_copies(spark):
        inner = materialize(spark.range(4))
        write_version(inner, os.path.join(scratch, "result"))
    assert kept.count() == 3 and read_newest(spark, os.path.join(scratch, "result")).count() == 4
    assert not os.path.exists(inner.inputFiles()[0].removeprefix("file://"))


def test_shuffled_files_go_once_a_copy_is_written(spark):
    # Blocks are listed by the disk manager of the one process that local mode has.
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffled()
    setting = spark.conf.get(SHUFFLE_CLEANUP, None)
    copy = materialize(spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert copy.count() == 1000 and spark.conf.get(SHUFFLE_CLEANUP, None) == setting
