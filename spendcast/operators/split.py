"""Training / validation splits.

- ``keyed_hash_split``: side from a seeded MD5 bucket of the key, so it does
  not depend on partitioning and copies of a line stay together.
- ``random_split``: independent seeded coin per row (weights 0.8 / 0.2).
- ``exact_split``: exactly ceil(fraction * n) validation rows, those with the
  smallest seeded content hashes. The boundary is found by counting: rows per
  hash bucket (4096 buckets from the hash's top bits), then hashes of the one
  bucket that straddles it. Only the hashes are stored for that; the rows
  are neither sorted, shuffled nor stored.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.hashing import keyed_bucket
from spendcast.operators.ordering import prefix_sums
from spendcast.session import checkpoint_root

TRAIN, VALID = "train", "valid"


def keyed_side(key: str, seed: int = 42, train_percent: int = 80):
    bucket = keyed_bucket(key, seed)
    return bucket, F.when(bucket < train_percent, F.lit(TRAIN)).otherwise(F.lit(VALID))


def keyed_hash_split(df: DataFrame, key: str = "line_id", seed: int = 42, train_percent: int = 80) -> DataFrame:
    """Adds ``bucket`` (0-99) and ``side`` to every row."""
    bucket, side = keyed_side(key, seed, train_percent)
    return df.withColumn("bucket", bucket).withColumn("side", side)


def random_split(df: DataFrame, train_weight: float = 0.8, seed: int = 42) -> DataFrame:
    """Adds ``side``: 'train' with probability ``train_weight``, per row."""
    return df.withColumn(
        "side", F.when(F.rand(seed) < train_weight, F.lit(TRAIN)).otherwise(F.lit(VALID))
    )


_BUCKET_BITS = 12


def exact_split(df: DataFrame, valid_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``side`` with exactly ceil(valid_fraction * n) 'valid' rows.

    ``df`` is read twice and must give the same rows each time. Only the
    counts per bucket (at most 4096 rows) and the boundary hash come to the Spark
    driver. Identical rows share a hash; where the boundary falls among them,
    they are counted and written out again, so many to each side.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    bucket = F.shiftrightunsigned("_h", 64 - _BUCKET_BITS).cast("int")
    checkpoint_root(df.sparkSession)
    stored = df.select(h.alias("_h")).checkpoint(eager=True)
    counts = sorted((r["_b"], r["n"]) for r in stored.groupBy(bucket.alias("_b")).agg(F.count("*").alias("n")).collect())
    need = valid_count(sum(n for _, n in counts), valid_fraction)
    if not need:
        return df.withColumn("side", F.lit(TRAIN))
    before = 0
    for edge, n in counts:
        if before + n >= need:
            break
        before += n
    hashes = stored.where(bucket == edge).groupBy("_h").agg(F.count("*").alias("n"))
    upto = prefix_sums(hashes, ["_h"], {"upto": "n"}).where(F.col("upto") >= need - before)
    last = upto.orderBy("upto").first()
    valid = (bucket < edge) | ((bucket == edge) & (F.col("_h") <= last["_h"]))
    sided = df.withColumn("_h", h).withColumn("side", F.when(valid, F.lit(VALID)).otherwise(F.lit(TRAIN)))
    spare = before + last["upto"] - need
    if not spare:
        return sided.drop("_h")
    tied = _split_copies(df.where(h == last["_h"]), last["n"] - spare)
    return sided.where(F.col("_h") != last["_h"]).drop("_h").unionByName(tied)


def _split_copies(df: DataFrame, take: int, step: int = 100_000) -> DataFrame:
    """Put ``take`` of the rows, which are copies of one row or nearly so, on the
    validation side. Copies are made ``step`` at a time, by as many tasks as there are."""
    copies = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    # One group, or a few where different rows share a hash.
    before = F.sum("_n").over(Window.orderBy(*df.columns)) - F.col("_n")
    starts = copies.withColumn("_before", before).withColumn("_from", F.explode(F.expr(f"sequence(0L, _n - 1, {step}L)")))
    spread = starts.repartition("_from")
    each = spread.withColumn("_at", F.explode(F.expr(f"sequence(_from, least(_from + {step}L, _n) - 1)")))
    side = F.when(F.col("_before") + F.col("_at") < take, F.lit(VALID)).otherwise(F.lit(TRAIN))
    return each.select(*df.columns, side.alias("side"))


def valid_count(n: int, valid_fraction: float = 0.2) -> int:
    return math.ceil(Fraction(str(valid_fraction)) * n)
