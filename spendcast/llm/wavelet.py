"""Token ids in wavelet matrices, one for each shard.

A wavelet matrix keeps the bits of all ids plane by plane, from the highest;
after each plane the ids are parted, those with a 0 first. With the number of
ones up to every 512th bit stored beside them, the planes answer "which id is
at position i", "how often does an id occur before i" and "where is its k-th
occurrence" in one step per plane, without unpacking anything else.

A shard is one row of a compressed Parquet table: its planes, the counts, and
its documents. Shards hold whole documents in ascending order of id, and close
after about a million tokens, which bounds what a task keeps in memory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.tokenizer import encoder
from spendcast.llm.words import in_portions, release
from spendcast.operators.ordering import prefix_sums
from spendcast.sources.sinks import write_new

SHARD_TOKENS = 1_000_000
BLOCK = 512  # bits between stored counts
PIECE = 1 << 15  # ids moved at a time, so that their places stay in the processor's cache
SCHEMA = (
    "shard string, first_doc long, number long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "planes array<binary>, ones array<binary>"
)


def _part(ids: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The ids at zeros of a plane, then those at its ones."""
    pieces = [(ids[i : i + PIECE], ones[i : i + PIECE]) for i in range(0, len(ids), PIECE)]
    return np.concatenate([ids[:0], *(p.compress(~bits) for p, bits in pieces), *(p.compress(bits) for p, bits in pieces)])


def _unpart(parted: np.ndarray, ones: np.ndarray, zeros: int) -> np.ndarray:
    """The ids in the order they had before ``_part``; ``zeros`` counts the zeros of the plane."""
    ids = np.empty_like(parted)
    low, high = 0, zeros
    for i in range(0, len(ids), PIECE):
        bits, piece = ones[i : i + PIECE], ids[i : i + PIECE]
        at_zeros, at_ones = np.flatnonzero(~bits), np.flatnonzero(bits)
        piece[at_zeros] = parted[low : low + len(at_zeros)]
        piece[at_ones] = parted[high : high + len(at_ones)]
        low, high = low + len(at_zeros), high + len(at_ones)
    return ids


class WaveletMatrix:
    def __init__(self, size: int, planes: list[np.ndarray], ones: list[np.ndarray] | None = None):
        """``planes``: packed bits, highest first; ``ones``: their running counts."""
        self.size, self.planes = size, planes
        self.ones = ones if ones is not None else [self._counts(p) for p in planes]
        self.zeros = [size - int(c[-1]) for c in self.ones]

    @staticmethod
    def _counts(plane: np.ndarray) -> np.ndarray:
        padded = np.zeros(-(-len(plane) // (BLOCK // 8)) * (BLOCK // 8), np.uint8)
        padded[: len(plane)] = plane
        per_block = np.bitwise_count(padded.reshape(-1, BLOCK // 8)).sum(axis=1, dtype=np.int64)
        return np.concatenate([[0], np.cumsum(per_block)])

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes = []
        for bit in reversed(range(width)):
            ones = (ids >> bit & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            ids = _part(ids, ones)
        return cls(len(ids), planes)

    def _rank(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        block, plane = at // BLOCK, self.planes[level]
        start = block * BLOCK // 8
        found = int(self.ones[level][block]) + int(np.bitwise_count(plane[start : at // 8]).sum())
        return found + (int(plane[at // 8]) & ((1 << at % 8) - 1)).bit_count() if at % 8 else found

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) one or zero of a plane."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > k:
                high = middle
            else:
                low = middle + 1
        return low

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        found = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at // 8]) >> at % 8 & 1
            ones = self._rank(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            found = found << 1 | bit
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id before position ``end`` (all by default)."""
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def locate(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence of an id, from 0."""
        start, stop = self._range(token, self.size)
        if not 0 <= k < stop - start:
            raise IndexError(k)
        at = start + k
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - self.zeros[level] if bit else at)
        return at

    def decode(self) -> np.ndarray:
        """All ids in order, by undoing the parting from the last plane up."""
        wide = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, wide)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").astype(bool)
            ids[zeros:] |= wide(1 << bit)
            ids = _unpart(ids, ones, zeros)
        return ids


def _shard_row(number: int, docs: list[int], counts: list[int], ids: np.ndarray) -> dict:
    matrix = WaveletMatrix.build(ids)
    return {
        "shard": f"{docs[0]}-{number}", "first_doc": docs[0], "number": number,
        "n_tokens": len(ids), "doc_ids": docs, "doc_tokens": counts,
        "planes": [p.tobytes() for p in matrix.planes], "ones": [c.astype("<i8").tobytes() for c in matrix.ones],
    }


def read_matrix(row) -> WaveletMatrix:
    """The matrix of one row of a written table."""
    return WaveletMatrix(
        row["n_tokens"], [np.frombuffer(p, np.uint8) for p in row["planes"]], [np.frombuffer(c, "<i8") for c in row["ones"]]
    )


def _encode_shards(tokenizer: str, end_id: int | None, shard_tokens: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs: list[int] = []
        counts: list[int] = []
        parts: list[np.ndarray] = []
        numbers = count()  # within the task; rows of equal id are all in one task

        def shard() -> pa.RecordBatch:
            row = pa.RecordBatch.from_pylist([_shard_row(next(numbers), docs, counts, np.concatenate(parts))], schema)
            for kept in (docs, counts, parts):
                kept.clear()
            return row

        for batch in batches:
            names, at = batch.column(0).to_pylist(), 0
            for texts in in_portions(batch.column(1).to_pylist()):
                ids, lengths = encoder(tokenizer).encode(texts)
                if end_id is not None:
                    ids = np.insert(ids, np.cumsum(lengths), end_id)
                    lengths = lengths + 1
                docs += names[at : at + len(texts)]
                counts += lengths.tolist()
                parts.append(ids)
                at += len(texts)
                if sum(map(len, parts)) >= shard_tokens:
                    yield shard()
        if docs:
            yield shard()

    return run


def write_tokens(
    docs: DataFrame, tokenizer: str, path: str, end_id: int | None = None, shard_tokens: int = SHARD_TOKENS,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encode whole texts (NULL: empty) and write them as wavelet shards.

    Documents are dealt out by ranges of id, and each task writes its range as
    one file of one or more shards. Equal ids stay together; NULL ids are left
    out, as they have no place in the order.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(SCHEMA))
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where("id IS NOT NULL")
    ordered = rows.repartitionByRange(spread, "id").sortWithinPartitions("id")
    write_new(ordered.mapInArrow(_encode_shards(tokenizer, end_id, shard_tokens, schema), SCHEMA), path)


def _document_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release()
    for batch in batches:
        for row in batch.to_pylist():
            ids, at, sums = read_matrix(row).decode().astype("<u4"), 0, []
            for n in row["doc_tokens"]:
                sums.append(zlib.crc32(ids[at : at + n]))
                at += n
            counts = pa.array(row["doc_tokens"], pa.int64())
            starts = pa.array(np.cumsum(row["doc_tokens"]) - np.array(row["doc_tokens"]))
            shard = pa.array([row["shard"]] * len(sums), pa.string())
            yield pa.RecordBatch.from_arrays(
                [shard, pa.array(row["doc_ids"], pa.int64()), starts, counts, pa.array(sums, pa.int64())],
                ["shard", "id", "inside", "n_tokens", "ids_crc32"],
            )


def read_documents(table: DataFrame) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of each document in a written table.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian 32-bit integers.
    """
    shards = prefix_sums(table.select("shard", "first_doc", "number", "n_tokens"), ["first_doc", "number"], {"upto": "n_tokens"})
    starts = shards.select("shard", (F.col("upto") - F.col("n_tokens")).alias("before"))
    found = table.mapInArrow(_document_rows, "shard string, id long, inside long, n_tokens long, ids_crc32 long")
    return found.join(starts, "shard").select("id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
