"""Table scans.

A warehouse here is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Reads are lazy: Catalyst prunes columns and pushes
filters into the Parquet scan for whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    Parquet file as a glob matching just that file."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path + "*"
    return path
