"""Near-duplicate texts by SimHash and Golay-code fuzzy hashing.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits. The binary
Golay code puts a codeword within three bits of any 23-bit word, so two
segments up to two bits apart have a word halfway between them, and with it a
codeword within four bits of both. A segment has one or six codewords that
near; their numbers are its keys.

Fingerprints at most four bits apart either differ by at most two bits in
every segment, and then share a key of each, or differ by three or more in one
segment, and then agree fully in a second and up to one bit in the third. Keys
over these combinations (about 35 bits each) find every such pair; whatever
shares a key is compared by its real distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.components import connected_components
from spendcast.llm.words import in_portions, release
from spendcast.session import checkpoint_root

MAX_BITS = 4
SEED = 42
SEGMENTS = ((0, 23), (23, 23), (46, 18))
GOLAY_POLYNOMIAL = 0b110001110101  # generator of the binary Golay code of length 23


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the XXH64 values of all word shingles; no words give 0.

    Words are runs of anything but blanks, with A-Z in lower case. A bit is
    set if more than half of the shingles have it.
    """
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - shingle_words + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())], np.uint64
    )
    # Each byte of a word counts one bit of up to 255 hashes at a time.
    lanes = (hashes[None, :] >> np.arange(8, dtype=np.uint64)[:, None]) & np.uint64(0x0101010101010101)
    counted = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=1)
    counts = counted.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    bits = (counts * 2 > len(hashes)).T.reshape(-1)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and for each remainder of a word the
    patterns of up to four bits that lead from it to a codeword (-1: none)."""
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY_POLYNOMIAL << (bit - 11)
        return word

    upper = np.array([remainder(x << 11) for x in range(1 << 12)], np.int64)
    single = [remainder(1 << bit) for bit in range(23)]
    near: list[list[int]] = [[] for _ in range(1 << 11)]
    for size in range(5):
        for bits in combinations(range(23), size):
            total = 0
            for bit in bits:
                total ^= single[bit]
            near[total].append(sum(1 << bit for bit in bits))
    patterns = np.full((1 << 11, max(map(len, near))), -1, np.int64)
    for i, found in enumerate(near):
        patterns[i, : len(found)] = found
    return upper, patterns


def codeword_keys(segment: np.ndarray) -> np.ndarray:
    """Numbers of the codewords within four bits of each word; -1 fills up."""
    upper, patterns = _golay()
    found = patterns[(segment & 0x7FF) ^ upper[segment >> 11]]
    return np.where(found < 0, -1, (segment[:, None] ^ found) >> 11)


def _keys(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(position, key) arrays, one pair for each combination of segments."""
    exact = [(prints >> np.uint64(at)).astype(np.int64) & ((1 << size) - 1) for at, size in SEGMENTS]
    near = [codeword_keys(segment) for segment in exact]
    a, b, c = (x.reshape(-1, *shape) for x, shape in zip(near, ((6, 1, 1), (1, 6, 1), (1, 1, 6))))
    found = np.broadcast_to((a >= 0) & (b >= 0) & (c >= 0), (len(prints), 6, 6, 6))
    yield np.nonzero(found)[0], ((a << 24) | (b << 12) | c)[found]
    for tag, (same, close) in enumerate(permutations(range(3), 2), start=1):
        found = near[close] >= 0
        yield np.nonzero(found)[0], ((tag << 40) | (exact[same][:, None] << 12) | near[close])[found]


def _explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for at in range(0, len(prints), 2000):
            part = prints[at : at + 2000]
            for rows, keys in _keys(part):
                yield pa.record_batch([pa.array(keys), pa.array(part[rows].view(np.int64))], ["key", "print"])


def _stars(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that join what is connected in one bucket, at most one for each
    member: whatever is reached leaves the set that is still searched."""
    links, left = [], prints
    while len(left) > 1:
        seed, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            step = max(1, 4_000_000 // len(left))
            for at in range(0, len(front), step):
                near |= (np.bitwise_count(front[at : at + step, None] ^ left[None, :]) <= bits).any(axis=0)
            front, left = left[near], left[~near]
            links += [(seed, x) for x in front]
    return links


def _bucket_links(keys: np.ndarray, prints: np.ndarray, bits: int, small: int = 16) -> np.ndarray:
    """Links inside buckets; rows of a bucket lie together."""
    first = np.concatenate([[True], keys[1:] != keys[:-1]])
    starts = np.nonzero(first)[0]
    sizes = np.diff(np.append(starts, len(keys)))
    found = [np.empty((0, 2), np.uint64)]
    rows = np.nonzero(np.repeat((sizes > 1) & (sizes <= small), sizes))[0]
    for lag in range(1, small):
        rows = rows[rows + lag < len(keys)]
        rows = rows[keys[rows] == keys[rows + lag]]
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + lag]) <= bits]
        found.append(np.stack([prints[near], prints[near + lag]], axis=1))
    for at, size in zip(starts[sizes > small], sizes[sizes > small]):
        found.append(np.array(_stars(prints[at : at + size], bits), np.uint64).reshape(-1, 2))
    return np.unique(np.concatenate(found), axis=0)


def _link_sorted(bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            pairs = _bucket_links(keys, prints, bits).view(np.int64)
            return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            waiting.append((keys, batch.column(1).to_numpy().view(np.uint64)))
            if keys[-1] == waiting[0][0][0] or sum(len(k) for k, _ in waiting) < 200_000:
                continue
            keys, prints = (np.concatenate(x) for x in zip(*waiting))
            last = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on
            yield links(keys[:last], prints[:last])
            waiting = [(keys[last:], prints[last:])]
        if waiting:
            yield links(*(np.concatenate(x) for x in zip(*waiting)))

    return link


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (id, print): the SimHash of each whole text, as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            texts = (t for part in in_portions(x.as_py() for x in batch.column(1)) for t in part)
            prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, print long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group texts whose fingerprints are linked by ``max_bits`` or fewer bits.

    Returns (id, print, component): one row for each input row, with the
    smallest id reachable over links. Equal fingerprints are folded first, so
    copies cost nothing further on, however many there are. NULL and blank
    texts have fingerprint 0 and are linked like any other; rows with a NULL
    id take part but never name a group (NULL if the group has no other id).
    An empty table gives no rows.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"segment keys find up to {MAX_BITS} differing bits")
    spark = docs.sparkSession
    checkpoint_root(spark)
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    folded = prints.groupBy("print").agg(F.min("id").alias("least"))
    # A print becomes some 180 rows below, so even a small table is spread out.
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = (
        folded.select("print").repartition(spread, F.xxhash64("print")).mapInArrow(_explode_keys, "key long, print long")
        .repartition("key").sortWithinPartitions("key")
    )
    links = buckets.mapInArrow(_link_sorted(max_bits), "a long, b long")
    roots = connected_components(links)
    rooted = (
        folded.join(roots, folded["print"] == roots["node"], "left")
        .select("print", "least", F.coalesce("root", "print").alias("root")).checkpoint()
    )
    named = rooted.groupBy("root").agg(F.min("least").alias("component"))
    groups = rooted.select("print", "root").join(named, "root").select("print", "component")
    return prints.join(groups, "print").select("id", "print", "component")
