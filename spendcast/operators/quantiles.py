"""Exact and approximate medians per group.

The exact median is found by counting. A bounded sketch gives two values close
around the middle of each group; a second pass counts the values below them and
each value between them, and the middle ones are picked by rank. So about one
value in 250 is shuffled, and no group's values are held in one buffer. Should a
sketch miss the middle, the counts show it and all values of that group are
counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numeric import is_usable
from spendcast.operators.joins import broadcast_if_small
from spendcast.operators.ordering import prefix_sums
from spendcast.session import checkpoint_root


def exact_median(
    df: DataFrame, value: str, groups: Sequence[str] = (), near: tuple[float, float] = (0.498, 0.502), accuracy: int = 5_000
) -> DataFrame:
    """Per group: ``values_used`` (neither NULL nor NaN) and ``median``.

    An even count averages the two middle values. Groups with no usable
    value are absent; callers left-join to keep them. ``df`` is read twice.
    Values are counted one by one between the shares ``near`` of the ranks,
    which the sketch of ``accuracy`` meets within a tenth of their distance.
    """
    groups = list(groups)
    checkpoint_root(df.sparkSession)
    values = df.where(is_usable(value)).select(*groups, F.col(value).alias("_x"))
    sketch = F.percentile_approx("_x", list(near), accuracy)
    ends = values.groupBy(*groups).agg(
        F.count("*").alias("values_used"), F.min("_x").alias("_min"), F.max("_x").alias("_max"), sketch.alias("_near")
    ).where("values_used > 0").checkpoint(eager=True)
    found = _middle(values, ends, F.col("_near")[0], F.col("_near")[1], groups).checkpoint(eager=True)
    missed = found.where("median IS NULL")
    if missed.isEmpty():
        return found
    rest = ends.join(missed.select(*groups), groups, "left_semi") if groups else ends
    return found.where("median IS NOT NULL").unionByName(_middle(values, rest, F.col("_min"), F.col("_max"), groups))


def _middle(values: DataFrame, ends: DataFrame, low: Column, high: Column, groups: list[str]) -> DataFrame:
    """The median of each group of ``ends``; NULL where it is not from ``low`` to ``high``."""
    ends = ends.select(*groups, "values_used", low.alias("_low"), high.alias("_high"))
    if groups:
        ranged = values.join(broadcast_if_small(ends), groups)
    else:
        ranged = values.withColumns({c: ends.select(c).scalar() for c in ends.columns})
    # All values below the range are counted as one NULL, which sorts first.
    counts = ranged.where("_x <= _high").groupBy(*groups, F.expr("CASE WHEN _x >= _low THEN _x END").alias("_x")).agg(
        F.count("*").alias("_n"), F.first("values_used").alias("values_used")
    )
    running = prefix_sums(counts, [F.col("_x")], {"_upto": F.col("_n")}, partition_by=groups)

    def at(rank: str) -> Column:
        return F.max(F.expr(f"CASE WHEN _upto - _n < {rank} AND {rank} <= _upto THEN _x END"))

    picked = running.groupBy(*groups).agg(
        F.first("values_used").alias("values_used"),
        ((at("(values_used + 1) div 2") + at("values_used div 2 + 1")) / 2).alias("median"),
    )
    # Without groups an empty table gives one row of NULLs.
    return picked.where("values_used IS NOT NULL")


def approx_median(df: DataFrame, value: str, groups: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """Per group: exact ``values_used`` and a median from a bounded-memory sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group, so its
    rank error is at most values_used / accuracy and the value returned is
    one that occurs in the column.
    """
    usable = F.when(is_usable(value), F.col(value))
    return df.groupBy(*groups).agg(
        F.count(usable).alias("values_used"),
        F.percentile_approx(usable, 0.5, accuracy).alias("median"),
    )
