"""Locate the input tables of the report jobs under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int = 1000) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``root`` as they appear.

    The table may be one file or a folder of part files. The schema is taken
    from the files present now. Rows keep no order guarantee inside a
    micro-batch; the streaming jobs do not rely on one.
    """
    path = table_path(root, name)
    current = spark.read.parquet(path)
    single = current.select("_metadata.file_path").first()
    in_folder = single is None or f"/{name}.parquet/" in single[0]
    stream = (
        spark.readStream.schema(current.schema)
        .option("pathGlobFilter", "*" if in_folder else f"{name}.parquet")
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path if in_folder else root)
    )
    # Files that give fewer splits than cores would be parsed by few tasks;
    # large inputs have enough splits and are not reshuffled.
    cores = spark.sparkContext.defaultParallelism
    if current.rdd.getNumPartitions() < cores:
        stream = stream.repartition(cores)
    return stream
