"""As-of join: each row with the latest earlier row of the same key.

A window over the key would sort all rows of a hot key in one task. Here the
rows of both sides are range-partitioned on (key, time), so a hot key is cut
into many ranges, and each range looks back within itself. A range can begin
in the middle of one key only; what that key's earlier ranges end with is
carried over through a table with one row for each range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.session import checkpoint_root


def latest_before(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time: str,
    history_time: str,
    values: Sequence[str],
    tie: str | None = None,
    num_ranges: int | None = None,
) -> DataFrame:
    """``rows`` with ``values`` of the latest row of ``history`` with equal
    ``keys`` and a time at or before the row's own.

    Among history rows of one time, the largest ``tie`` wins. Rows without such
    a match are left out, as are rows with a NULL key or time. ``values`` must
    not be columns of ``rows``.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    ranges = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    whole = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    value, row = F.struct(*values), F.struct(*rows.columns)
    past = history.where(whole & F.col(history_time).isNotNull()).select(
        F.struct(*keys).alias("_key"), F.col(history_time).alias("_time"), F.lit(0).alias("_late"),
        (F.col(tie) if tie else F.lit(0)).alias("_tie"), value.alias("_value"),
    )
    asked = rows.where(whole & F.col(time).isNotNull()).select(
        F.struct(*keys).alias("_key"), F.col(time).alias("_time"), F.lit(1).alias("_late"), row.alias("_row")
    )
    order = ["_time", "_late", "_tie"]
    # Range bounds are sampled, so the ranged rows are stored before they are read twice.
    ranged = (
        past.unionByName(asked, allowMissingColumns=True).repartitionByRange(ranges, "_key", *order)
        .withColumn("_range", F.spark_partition_id()).checkpoint()
    )
    within = Window.partitionBy("_range", "_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = ranged.withColumn("_last", F.last("_value", ignorenulls=True).over(within)).where("_row IS NOT NULL")

    last_keys = ranged.groupBy("_range").agg(F.max("_key").alias("_key"))
    tails = ranged.join(F.broadcast(last_keys), ["_range", "_key"]).groupBy("_range", "_key").agg(
        F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_tail")
    )
    # These windows run over one row for each range.
    so_far = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    carried = tails.select(
        F.lead("_range").over(Window.orderBy("_range")).alias("_range"), "_key",
        F.last("_tail", ignorenulls=True).over(so_far).alias("_carried"),
    )
    joined = found.join(F.broadcast(carried), ["_range", "_key"], "left")
    joined = joined.withColumn("_last", F.coalesce("_last", "_carried")).where("_last IS NOT NULL")
    return joined.select("_row.*", *[F.col(f"_last.{v}").alias(v) for v in values])
