"""Datasets that are replaced as a whole, so that readers never see a half-written one.

Every write makes a new folder below the dataset's path. Spark marks a finished write with a
``_SUCCESS`` file, and readers take the newest folder that has one. A write that fails
half-way therefore leaves the earlier data as it was. Older versions stay for readers that
still use them, until their owner removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import hadoop_files
from ledgerline.sources.files import write_parquet_counted


def write_version(df: DataFrame, path: str, compression: str = "none", partition_by: list[str] | None = None) -> tuple[str, int]:
    """Write ``df`` as the newest version of the dataset at ``path``: its folder and number of rows."""
    folder = f"{path.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return folder, write_parquet_counted(df, folder, compression, partition_by)


def newest_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest complete version; an error if there is none."""
    files, pattern = hadoop_files(spark, f"{path.rstrip('/')}/*/_SUCCESS")
    found = sorted(status.getPath().getParent().toString() for status in files.globStatus(pattern) or [])
    if not found:
        raise FileNotFoundError(f"no complete version of {path}")
    return found[-1]


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the dataset at ``path``."""
    return spark.read.parquet(newest_version(spark, path))
