"""Result tables, written without ever deleting anything.

- ``write_version``: a snapshot table (the prediction table, a curated
  table) is a folder of immutable versions, ``<path>/v=<stamp>``; each write
  adds a version and ``read_version`` reads the newest committed one.
  Replacing a snapshot therefore never removes the previous one, and a
  failed write leaves the current version untouched. ``publish_version``
  gives the newest one a name, for ``spark.table``.
- ``append_table``: history, run and version records only grow.
- ``append_attempt``: deliveries that may be replayed (a load day, a scoring
  run) are appended under an ``attempt`` partition; readers resolve each key
  to one row, so a replay adds a copy instead of deleting the earlier one.
  ``append_part`` does so for a delivery of one partition.
- ``write_new``: per-run artifacts (model example rows, signatures) go to
  fresh paths and fail if the path exists.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def new_stamp() -> str:
    """Sortable, unique label for a version or attempt."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def range_by(df: DataFrame, partition_by: list[str] | None, key: str | None) -> DataFrame:
    if partition_by and key:
        # Each task holds a contiguous run of partitions (few files per
        # partition) and a heavy partition is still split over tasks by key.
        return df.repartitionByRange(*[F.col(c) for c in partition_by], F.col(key))
    return df


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None, key: str | None = None) -> None:
    """Write to a path that must not exist yet."""
    writer = range_by(df, partition_by, key).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_version(
    df: DataFrame, path: str, partition_by: list[str] | None = None, key: str | None = None
) -> str:
    """Add a new version of a snapshot table; returns the version's folder."""
    version = f"{path.rstrip('/')}/{VERSION_PREFIX}{new_stamp()}"
    write_new(df, version, partition_by, key)
    return version


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest committed version of a snapshot table."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        raise FileNotFoundError(f"no table at {path}")
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith(VERSION_PREFIX):
            folder = f"{path.rstrip('/')}/{name}"
            done, marker = _fs(spark, f"{folder}/_SUCCESS")
            if done.exists(marker):
                return folder
    raise FileNotFoundError(f"no committed version under {path}")


def read_version(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, path))


def publish_version(spark: SparkSession, path: str, name: str) -> None:
    """Let the view ``name`` of the session's catalog show the newest version of
    a snapshot table, and nothing of earlier ones."""
    folder = current_version(spark, path).replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{folder}`")


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows; the first append creates the table with df's columns."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_attempt(df: DataFrame, path: str, partition_by: list[str], key: str | None = None) -> str:
    """Append a delivery under a new ``attempt`` value, partitioned by
    ``partition_by`` then attempt; returns the attempt label. Without ``key``,
    rows are written from where they are (see ``range_by``)."""
    attempt = new_stamp()
    tagged = range_by(df, partition_by, key).withColumn("attempt", F.lit(attempt))
    tagged.write.mode("append").partitionBy(*partition_by, "attempt").parquet(path)
    return attempt


def append_part(df: DataFrame, path: str, part: dict[str, str | None]) -> str:
    """Append a delivery that belongs to the one partition ``part`` (values as text)
    under a new ``attempt`` value; returns the attempt label.

    The tables are those of ``append_attempt``. As the delivery has a folder of its
    own, rows need no sorting into folders, and several can be appended at once.
    """
    attempt = new_stamp()
    folders = [f"{c}={_folder_value(v)}" for c, v in (part | {"attempt": attempt}).items()]
    write_new(df.drop(*part), "/".join([path.rstrip("/"), *folders]))
    return attempt


def _folder_value(value: str | None) -> str:
    """A partition's value as it stands in its folder's name."""
    if not value:
        return "__HIVE_DEFAULT_PARTITION__"
    return re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value)
