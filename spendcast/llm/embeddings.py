"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation learned from a sample turns the centred vectors so that their signs
make balanced 64-bit codes with little quantisation error. Codes are cut into
four substrings of 16 bits; codes up to 11 bits apart agree in one substring
but for two bits. Each substring is stored under itself and under every value
one bit away, so that two of them meet halfway. What meets, and is not too far
over the whole code, is compared by cosine on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.components import connected_components
from spendcast.llm.sampling import hash_sample
from spendcast.session import checkpoint_root

BITS, TABLES = 64, 4
WIDTH = BITS // TABLES


def fit_rotation(
    sample: np.ndarray, rounds: int = 50, seed: int = 42, centring: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection to 64 columns) for unit vectors, by iterative quantisation.

    Fewer than 64 dimensions are lifted by random orthogonal directions, more
    are reduced to the principal ones. ``centring`` is the share of the mean that
    is taken off.
    """
    rng = np.random.default_rng(seed)
    mean = centring * sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :BITS]
    reduced = centred @ axes
    lift = np.linalg.qr(rng.standard_normal((BITS, BITS)))[0][: axes.shape[1]]
    rotation = lift
    for _ in range(rounds):
        signs = np.where(reduced @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(reduced.T @ signs, full_matrices=False)
        rotation = left @ right
    return mean, axes @ rotation


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps tiny and huge values in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def codes(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    signs = (_unit(vectors) - mean) @ projection >= 0
    return np.packbits(signs, axis=1, bitorder="little").view("<i8")[:, 0]


def limit_recall(
    sample: np.ndarray, mean: np.ndarray, projection: np.ndarray, min_cosine: float, max_code_bits: int, seed: int = 42
) -> float:
    """Share of pairs just at the limit whose codes meet. Each pair is a vector of
    the sample and another one turned away from it in a random direction."""
    side = np.random.default_rng(seed).standard_normal(sample.shape)
    side = _unit(side - sample * (side * sample).sum(axis=1, keepdims=True))
    turned = min_cosine * sample + np.sqrt(1 - min_cosine**2) * side
    apart = codes(sample, mean, projection) ^ codes(turned, mean, projection)
    parts = np.bitwise_count(np.ascontiguousarray(apart).view(np.uint16).reshape(-1, TABLES))
    return float(np.mean((parts.min(axis=1) <= 2) & (parts.sum(axis=1) <= max_code_bits)))


def fit_codes(
    sample: np.ndarray, min_cosine: float, max_code_bits: int, least_recall: float = 0.97
) -> tuple[np.ndarray, np.ndarray]:
    """The most centred rotation whose codes still find pairs at the limit.

    Centred codes are balanced and so keep unlike vectors apart. But where most
    vectors lie close together, little more than noise is left of them without
    their mean, and pairs among them would be missed.
    """
    for centring in (1.0, 0.75, 0.5, 0.25, 0.0):
        found = fit_rotation(sample, centring=centring)
        if limit_recall(sample, *found, min_cosine, max_code_bits) >= least_recall:
            break
    return found


def _code_rows(mean: np.ndarray, projection: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = codes(_matrix(batch.column(1)), mean, projection)
                yield pa.record_batch([batch.column(0), pa.array(found)], ["node", "code"])

    return run


def _close_pairs(min_cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (_unit(_matrix(batch.column(i))) for i in (2, 3))
                near = pa.array((left * right).sum(axis=1) >= min_cosine)
                yield batch.select([0, 1]).filter(near)

    return run


def _usable(vector: str):
    """Finite, not all zero and without gaps."""
    # A comparison with NULL is NULL, and NaN sorts above every number.
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = 20_000,
    max_code_bits: int = 18,
) -> DataFrame:
    """Columns (id, n_links, component): links by cosine, one row per input row.

    The rotation is fitted on at most ``sample_rows`` vectors (and a tenth
    more); every vector is coded, searched and compared. Equal vectors are
    folded first and counted by weight. ``component`` is the smallest id
    reachable over links. Vectors that are NULL, all zero, or hold a NULL or
    non-finite component link with nothing, and those of another length than
    most link with equal ones only. Rows with a NULL id are counted as partners but name no
    component. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    lengths = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("n")).count()
    common = lengths.orderBy(F.desc("count"), "n").first()
    if common is None:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    usable = rows.where(_usable("vector"))
    folded = (
        usable.groupBy("vector").agg(F.min("id").alias("least"), F.count("*").alias("weight"))
        .withColumn("node", F.monotonically_increasing_id()).checkpoint()
    )
    searched = folded.where(F.size("vector") == common["n"])
    sample = hash_sample(searched.select("vector"), "vector", sample_rows).toArrow()["vector"].combine_chunks()
    if len(sample):
        mean, projection = fit_codes(_unit(_matrix(sample)), min_cosine, max_code_bits)
    else:
        mean, projection = np.zeros(common["n"]), np.zeros((common["n"], BITS))

    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    coded = searched.select("node", "vector").mapInArrow(_code_rows(mean, projection), "node long, code long")
    part = F.expr(f"shiftrightunsigned(code, table * {WIDTH}) & {(1 << WIDTH) - 1}")
    flips = F.array(*[F.lit(0)], *[F.lit(1 << b) for b in range(WIDTH)])
    entries = (
        coded.repartition(spread, "node")
        .withColumn("table", F.explode(F.sequence(F.lit(0), F.lit(TABLES - 1)))).withColumn("part", part)
        .withColumn("flip", F.explode(flips)).withColumn("part", F.col("part").bitwiseXOR(F.col("flip")))
    )
    a, b = entries.alias("a"), entries.alias("b")
    apart = "(a.code ^ b.code)"
    # Parts zero, one or two bits apart meet in several places; an ordered pair
    # is taken at one of them, in the first table where it meets.
    earlier = " AND ".join(
        f"(a.table <= {t} OR bit_count({apart} & {((1 << WIDTH) - 1) << (t * WIDTH)}L) > 2)"
        for t in range(TABLES - 1)
    )
    pairs = a.join(
        b,
        F.expr(
            f"a.table = b.table AND a.part = b.part AND a.node < b.node AND bit_count({apart}) <= {max_code_bits}"
            f" AND (CASE WHEN ({apart} & (65535L << (16 * a.table))) = 0 THEN a.flip = 0 AND b.flip = 0"
            f" ELSE a.flip < b.flip END) AND {earlier}"
        ),
    ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    left = folded.select(F.col("node").alias("a"), F.col("vector").alias("left"))
    right = folded.select(F.col("node").alias("b"), F.col("vector").alias("right"))
    links = (
        pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
        .mapInArrow(_close_pairs(min_cosine), "a long, b long").checkpoint()
    )

    weights = folded.select(F.col("node").alias("b"), "weight")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counts = both.join(weights, "b").groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("linked"))
    roots = connected_components(links)
    known = (
        folded.join(counts, "node", "left").join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .withColumn("n_links", F.coalesce("linked", F.lit(0)) + F.col("weight") - 1)
    )
    named = known.groupBy("root").agg(F.min("least").alias("component"))
    found = known.join(named, "root").select("vector", "n_links", "component")
    return rows.join(found, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component")).alias("component"),
    )
