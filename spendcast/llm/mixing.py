"""Mixing sources of text to target weights, by thresholds on a hash.

Every document has a fixed hash. A source that is to give part of its words
gives the documents whose hash lies under a threshold, so the choice is a
filter: nothing is sorted, and the same documents come again in every run. A
histogram of words by source and hash range shows in which range the budget
ends, and only that range is divided further, until one document is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.operators.joins import broadcast_if_small
from spendcast.operators.ordering import prefix_sums
from spendcast.session import checkpoint_root

HASH_BITS = 60
RANGE_BITS = 10  # each histogram has up to 1,024 ranges a source
MOST_TIMES = 3


def source_targets(sizes: DataFrame, weights: DataFrame, most_times: int = MOST_TIMES) -> DataFrame:
    """Columns (source, source_size, target): all words shared out by weight.

    ``sizes`` has (source, source_size), ``weights`` (source, weight), one row
    for each source. No target exceeds ``most_times`` its source's size; what is
    left is shared among the others in the same way. A source without a positive
    weight gets nothing.
    """
    known = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left").select(
        "s.source", "source_size", F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double").alias("weight")
    ).checkpoint()
    # In order of size by weight, sources reach their limit one after the
    # other. ``full`` holds for those that do so before all words are shared.
    ordered = prefix_sums(
        known.where("weight > 0").withColumn("ratio", F.col("source_size") / F.col("weight")), ["ratio", "source"],
        {"sizes": "source_size", "weights": "weight"},
    ).checkpoint()
    total = known.agg(F.sum("source_size")).first()[0] or 0
    weight = ordered.agg(F.max("weights")).first()[0] or 0.0
    full = most_times * (F.col("sizes") + F.col("ratio") * (weight - F.col("weights"))) <= total
    taken = ordered.where(full).agg(F.coalesce(F.max("sizes"), F.lit(0)), F.coalesce(F.max("weights"), F.lit(0.0))).first()
    limit = (most_times * F.col("source_size")).cast("double")
    if weight > taken[1]:
        share = (total - most_times * taken[0]) / (weight - taken[1])
        limit = F.least(limit, share * F.col("weight"))
    return known.select("source", "source_size", F.when(F.col("weight") > 0, limit).otherwise(0.0).alias("target"))


def thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Columns (source, cut, size, left) for each source whose rows exceed its budget.

    ``rows`` has (source, key, size) with a hash below 2 ** 60 as key, ``budgets``
    (source, budget). Rows with a key below ``cut`` fit the budget and leave
    ``left`` of it, which is less than ``size``, the words of the rows at ``cut``.
    """
    by_source = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    open_ = budgets.where("budget > 0").select("source", F.lit(0).cast("long").alias("cut"), F.col("budget").alias("left"))
    closed = []
    for bits in range(HASH_BITS - RANGE_BITS, -1, -RANGE_BITS):
        inside = F.col("r.source").eqNullSafe(F.col("o.source")) & (F.shiftright("r.key", bits + RANGE_BITS) == F.shiftright("o.cut", bits + RANGE_BITS))
        histogram = (
            rows.alias("r").join(broadcast_if_small(open_).alias("o"), inside)
            .groupBy("r.source", "o.left", F.shiftright("r.key", bits).alias("range"))
            .agg(F.sum("r.size").alias("size"), F.min("r.key").alias("cut"), F.max("r.key").alias("last"))
        )
        # A source has at most 1,024 ranges here.
        before = F.coalesce(F.sum("size").over(by_source), F.lit(0))
        found = (
            histogram.withColumn("left", F.col("left") - before).where("left >= 0 AND left < size")
            .select("source", "cut", "size", "left", (F.col("cut") == F.col("last")).alias("closed")).checkpoint()
        )
        closed.append(found.where("closed"))
        open_ = found.where("NOT closed")
        if not open_.limit(1).count():
            break
    return reduce(DataFrame.unionByName, closed).drop("closed")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    most_times: int = MOST_TIMES,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Columns (id, source, size, source_size, target, times), one row for each
    input row: how often the mix takes each document.

    ``weights`` has (source, weight), NULL being a source like any other. The
    mix has as many words as all documents (words are what blanks, tabs and line
    ends part), shared out as ``source_targets`` says. A source is taken whole as
    often as its target allows; the rest comes from documents under a threshold
    of their hash and, where the next one is too long, from shorter ones behind
    it, so that a source misses its target by less than one document. No
    document is taken more than ``most_times``.

    NULL and blank texts have no words. Rows equal in id and text are taken
    together. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - HASH_BITS).alias("key"),
    ).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = source_targets(sizes, weights, most_times).withColumn("whole", whole.cast("int"))
    plan = plan.withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")).checkpoint()

    some = rows.where("size > 0")
    first = thresholds(some, plan).select("source", F.col("cut").alias("first_cut"), F.col("left").alias("gap"))
    first = first.checkpoint()
    same_source = F.col("r.source").eqNullSafe(F.col("f.source"))
    behind = same_source & (F.col("r.key") >= F.col("f.first_cut")) & (F.col("r.size") <= F.col("f.gap"))
    fitting = some.alias("r").join(broadcast_if_small(first).alias("f"), behind, "left_semi")
    second = thresholds(fitting, first.select("source", F.col("gap").alias("budget")))
    # The last document is taken if that comes nearer to the target.
    second_cut = F.col("cut") + (F.col("size") < 2 * F.col("left")).cast("long")
    cuts = first.alias("f").join(second.alias("s"), F.col("f.source").eqNullSafe(F.col("s.source")), "left").select(
        "f.source", "first_cut", "gap", F.coalesce(second_cut, F.lit(1 << HASH_BITS)).alias("second_cut")
    )
    plan = plan.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left").select(
        "p.*", "first_cut", "gap", "second_cut"
    ).checkpoint()
    once_more = (F.col("key") < F.col("first_cut")) | ((F.col("size") <= F.col("gap")) & (F.col("key") < F.col("second_cut")))
    return rows.alias("r").join(broadcast_if_small(plan).alias("p"), F.col("r.source").eqNullSafe(F.col("p.source"))).select(
        "id", "r.source", "size", "source_size", "target",
        (F.col("whole") + F.coalesce(once_more, F.lit(False)).cast("int")).alias("times"),
    )
