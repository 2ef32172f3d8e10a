"""Positions and running sums that do not put a whole group in one task.

``Window.partitionBy(g).orderBy(o)`` sends every row of a group to one task;
with a series or product holding a third of the rows that task becomes the
job. Here the rows are range-partitioned on (group, order) first, so a hot
group is cut into many ranges. Each range is numbered locally, and the
totals of the earlier ranges of the same group (a table of at most
ranges + groups rows) are added as an offset.

Range bounds come from sampling, so two evaluations of the same plan may
place a row in different ranges. The range-partitioned rows are therefore
written once with a reliable ``checkpoint()`` (under spark.checkpoint.dir)
and both the local numbering and the offsets read that one copy; this also
keeps the numbering consistent when an executor is lost and work reruns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.session import checkpoint_root


def _ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: dict[str, Column | str],
    partition_by: Sequence[str] = (),
    num_ranges: int | None = None,
) -> DataFrame:
    """Add inclusive running sums, per group, in ``order_by`` order.

    ``sums`` maps an output column name to the value to accumulate. Rows that
    tie on the order take consecutive places in an arbitrary order.
    """
    groups = list(partition_by)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    values = {name: (F.col(v) if isinstance(v, str) else v) for name, v in sums.items()}
    staged = df
    for name, v in values.items():
        staged = staged.withColumn(f"_v_{name}", v)
    checkpoint_root(df.sparkSession)
    ranged = staged.repartitionByRange(
        _ranges(df, num_ranges), *[F.col(g) for g in groups], *order
    ).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)

    local_w = (
        Window.partitionBy("_range", *groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged
    for name in values:
        local = local.withColumn(f"_local_{name}", F.sum(f"_v_{name}").over(local_w))

    totals = ranged.groupBy("_range", *groups).agg(
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in values]
    )
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        "_range",
        *groups,
        *[
            F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_off_{name}")
            for name in values
        ],
    )
    joined = local.join(offsets, on=["_range", *groups], how="inner")
    for name in values:
        joined = joined.withColumn(name, F.col(f"_local_{name}") + F.col(f"_off_{name}"))
    drop = ["_range"] + [
        f"{p}_{name}" for name in values for p in ("_v", "_local", "_off")
    ]
    return joined.drop(*drop)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    position_col: str = "position",
    num_ranges: int | None = None,
) -> DataFrame:
    """1-based position of every row within its group (all rows if none)."""
    out = prefix_sums(
        df, order_by, {position_col: F.lit(1).cast("long")}, partition_by, num_ranges
    )
    return out.withColumn(position_col, F.col(position_col).cast("long"))
