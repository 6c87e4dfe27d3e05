"""Session settings the jobs rely on, and the shared work folder they write to."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC wall clock for all date formatting, adaptive
# execution so shuffle partition counts follow the data and skewed join keys are
# split at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Streams keep what they have seen on disk, not in memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, pass ``spark.checkpoint.dir`` pointing at shared storage; jobs
    that write intermediate or streaming output put it there.
    """
    builder = SparkSession.builder.master(master).appName("ledgerline")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: log timestamps are reported in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a private folder is created
    and registered as the checkpoint folder; on a cluster an unset value is an
    error, because a machine-local folder would not survive a lost executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_work_path(spark: SparkSession, job: str) -> str:
    """A fresh, unique path under the shared folder for one run of ``job``."""
    base = shared_folder(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "ledgerline", job, uuid.uuid4().hex)


def hadoop_files(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as that file system takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), place


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove what a job inside shuffled as soon as that job ends.

    Otherwise these files stay until the driver happens to collect garbage, and those of
    many jobs in a row pile up.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


# Folders of the copies that ``materialize`` made in this process and that are still there.
_copies: list[str] = []


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end, the copies that jobs inside have made with :func:`materialize`.

    Results that read them must have been written or collected by then. Copies made
    elsewhere, results and inputs stay. Jobs that run side by side need a process each.
    """
    before = len(_copies)
    try:
        yield
    finally:
        for path in _copies[before:]:
            files, place = hadoop_files(spark, path)
            files.delete(place, True)
        del _copies[before:]


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and continue from the written copy.

    Used where several sections or statistics read the same expensive
    intermediate (parsed logs, cleaned orders): it is computed once, in a
    single job, and a lost executor re-reads the files instead of recomputing
    the lineage. (An RDD checkpoint would run the plan twice: once to count,
    once to write.) What was shuffled for the copy is removed once it is written.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    _copies.append(path)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when its scan has fewer.

    A small file with a single row group is read by one task; row-wise parsing
    of it would then use one core. Large inputs already have enough splits
    and are left alone, so no shuffle is added at scale.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
