"""Spelling variants of frequent words, by products of letter-count blocks.

One inserted, deleted or replaced letter moves a word's letter counts by a
squared distance of at most two, and its length by at most one. So near words
are sought among words of the same or the next length, where one matrix
product of their letter counts gives all squared distances at once; what is
near by letters is then compared letter by letter.

To keep these blocks small however many words there are, each length is cut
into segments of about three letters. One edit leaves all segments but one as
they are, so near words agree on everything outside one segment, and each
block holds the words that do. A pair counts only in the block whose segment
holds its edit, which finds it once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.session import checkpoint_root

#: Letters of words: basic Latin and the Latin-1 letters from À to ÿ.
LETTERS = "A-Za-zÀ-ÿ"
SEGMENT_LETTERS = 3
MOST_SEGMENTS = 8
TILE = 512


def word_counts(docs: DataFrame, min_length: int, text_col: str = "text") -> DataFrame:
    """Columns (word, n): all runs of letters of at least ``min_length``, with
    A-Z in lower case, and how often each occurs."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"([{LETTERS}]{{{min_length},}})"), F.lit(1))
    word = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.explode(runs).alias("run")).groupBy(word.alias("word")).agg(F.count("*").alias("n"))


def _segments(size: int) -> list[int]:
    """Bounds of the segments of a word of ``size`` letters."""
    count = min(-(-size // SEGMENT_LETTERS), MOST_SEGMENTS)
    return [i * size // count for i in range(count + 1)]


def _block_keys(word: Column, size: Column, extra: int) -> Column:
    """(block, size, segment) for every segment of ``size`` letters: a hash of the
    word without it. A word with ``extra`` letters has those inside it too."""
    count = F.least(F.ceil(size / SEGMENT_LETTERS), F.lit(MOST_SEGMENTS)).cast("int")

    def key(i: Column) -> Column:
        low, high = (F.floor(x * size / count).cast("int") for x in (i, i + 1))
        rest = F.xxhash64(size, i, F.substring(word, F.lit(1), low), F.substring(word, high + extra + 1, F.length(word)))
        return F.struct(rest.alias("block"), size.alias("size"), i.alias("segment"))

    return F.transform(F.sequence(F.lit(0), count - 1), key)


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of letter counts for each word of lower-case letters."""
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.int64)
    columns = np.where(codes < 128, codes - ord("a"), codes - 0xC0 + 26)
    rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(rows * 90 + columns, minlength=90 * len(words)).reshape(-1, 90).astype(np.float32)


def edited_in(short: str, long: str, low: int, high: int) -> bool:
    """Whether one replaced letter, or one more in ``long``, makes ``short`` into
    ``long``, and stands in its segment from ``low`` to ``high``.

    Where an added letter has several possible places, the last one counts.
    """
    at = low
    while at < high and short[at] == long[at]:
        at += 1
    if at == high and (high < len(short) or len(short) == len(long)):
        return False
    return short[:at] == long[:at] and short[at + (len(short) == len(long)) :] == long[at + 1 :]


def _near_in(words: list[str], blocks: np.ndarray, size: int, segments: np.ndarray) -> Iterator[tuple[int, int]]:
    """Places of near words in the same block, the one of ``size`` letters first."""
    bounds = _segments(size)
    lengths = np.array([len(w) for w in words])
    counts = letter_counts(words)
    squares = (counts * counts).sum(axis=1)
    for a in range(0, len(words), TILE):
        # Rows lie in order of block, so a tile meets only those up to its last block.
        end = int(np.searchsorted(blocks, blocks[min(a + TILE, len(words)) - 1], "right"))
        for b in range(a, end, TILE):
            left, right = slice(a, a + TILE), slice(b, min(b + TILE, end))
            distance = squares[left, None] + squares[None, right] - 2 * (counts[left] @ counts[right].T)
            near = (distance <= 2) & (blocks[left, None] == blocks[None, right])
            near &= (lengths[left, None] == size) | (lengths[None, right] == size)
            for i, j in zip(*(x.tolist() for x in np.nonzero(near))):
                i, j = i + a, j + b
                if i >= j:
                    continue
                if lengths[i] > size:
                    i, j = j, i
                segment = segments[i]
                if edited_in(words[i], words[j], bounds[segment], bounds[segment + 1]):
                    yield i, j


def _near_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words, both ways, from rows in order of size and block."""

    def near(rows: pa.Table) -> pa.RecordBatch:
        size, block = rows["size"].to_numpy(), rows["block"].to_numpy()
        same = np.zeros(len(block) + 1, bool)
        same[1:-1] = (block[1:] == block[:-1]) & (size[1:] == size[:-1])
        rows = rows.filter(pa.array(same[:-1] | same[1:]))  # words alone in their block go
        size, block, segment = (rows[name].to_numpy() for name in ("size", "block", "segment"))
        words = rows["word"].to_pylist()
        found: list[tuple[int, int]] = []
        starts = np.append(np.nonzero(np.diff(size, prepend=-1))[0], len(size)).tolist()
        for a, b in zip(starts, starts[1:]):
            found += [(a + i, a + j) for i, j in _near_in(words[a:b], block[a:b], int(size[a]), segment[a:b])]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        one, other = np.concatenate([pairs, pairs[:, ::-1]]).T
        rows = rows.combine_chunks()
        return pa.record_batch(
            [rows["word"].take(one).combine_chunks(), rows["word"].take(other).combine_chunks(), rows["n"].take(other).combine_chunks()],
            ["word", "near", "near_n"],
        )

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) < 50_000:
            continue
        rows = pa.Table.from_batches(waiting)
        block = rows["block"].to_numpy()
        # The last block may go on in the next batch.
        done = len(block) - int(np.argmax(np.append(block[::-1] != block[-1], True)))
        if done:
            yield near(rows.slice(0, done))
            waiting = rows.slice(done).to_batches()
    if waiting:
        yield near(pa.Table.from_batches(waiting))


def near_words(counts: DataFrame, min_length: int) -> DataFrame:
    """Columns (word, near, near_n): every word of ``counts`` with every other that
    one inserted, deleted or replaced letter away, and the other's count."""
    word, size = F.col("word"), F.length("word")
    shorter = F.when(size > min_length, _block_keys(word, size - 1, extra=1)).otherwise(F.array())
    blocks = counts.select("word", "n", F.inline(F.concat(_block_keys(word, size, extra=0), shorter)))
    spread = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = blocks.repartition(spread, "block").sortWithinPartitions("size", "block")
    return ordered.mapInArrow(_near_sorted, "word string, near string, near_n long")


def spelling_variants(
    docs: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10, text_col: str = "text"
) -> DataFrame:
    """Columns (word, form, root, n, n_near, form_n), one row for each distinct
    word of at least ``min_length`` letters and ``min_count`` occurrences.

    ``n_near`` counts the words one edit away. The most frequent of them (ties:
    the first in code-point order) is the word's ``form`` if it occurs at least
    ``times`` as often as the word; else ``form`` and ``form_n`` are NULL.
    ``root`` is where the forms lead, the word itself if it has none. Copies
    of a text count like any other text; NULL and empty texts have no words,
    and an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    counts = word_counts(docs, min_length, text_col).where(F.col("n") >= min_count).checkpoint()
    best = near_words(counts, min_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    is_form = -F.col("best.less") >= times * F.col("n")
    words = counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    # Each step doubles the forms followed; counts grow tenfold from form to
    # form, so a few steps reach every root.
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further")
        followed = followed.checkpoint()
        roots = followed.select("word", "root")
        if not followed.where("further IS NOT NULL").limit(1).count():
            break
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
