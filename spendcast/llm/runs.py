"""Runs of words that repeat with a period, by a dictionary of basic factors.

The factors of a text are its stretches of 1, 2, 4, 8, ... words. Equal factors
of one length share a name, and a pair of names gives the name of the factor
twice as long, so each length costs one sort. Only factors that occur twice are
named on, as nothing longer can repeat without them; in ordinary text few are
left after eight words.

Inside a run of period p, a factor at least p words long comes again exactly p
words on, and not before. So the places whose next occurrence lies p words on
form a progression that spans the whole run: its first place is the run's
start, and its last one, extended by p and the factor, the run's end. Each
period is read at the shortest factor that is long enough, which finds every
run once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 24
LEAST_TIMES = 3

RUNS_SCHEMA = "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _named(places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose key occurs again, grouped by key and in order, and the
    number of each one's group."""
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]
    again = np.zeros(len(keys) + 1, bool)  # whether a key equals the one before it
    again[1:-1] = keys[1:] == keys[:-1]
    repeated = again[:-1] | again[1:]
    return places[repeated], np.cumsum(~again[:-1])[repeated]


def _spans(places: np.ndarray, periods: np.ndarray, length: int) -> np.ndarray:
    """Rows (start, words, period) of the runs in which the factors of ``length``
    words at ``places`` come again after ``periods`` words."""
    order = np.argsort(places)
    places, periods = places[order], periods[order]
    begins = np.append(True, (np.diff(places) != 1) | (np.diff(periods) != 0))
    first = np.nonzero(begins)[0]
    start, period = places[first], periods[first]
    span = places[np.append(first[1:], len(places)) - 1] - start + length + period
    whole = span >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
    return np.stack([start, span, period], axis=1)[whole]


def find_runs(words: np.ndarray, sizes: Sequence[int]) -> np.ndarray:
    """Rows (text, start, length, period) of all runs in consecutive texts.

    ``words`` holds the word numbers of all texts, ``sizes`` the words of each.
    Rows are in order of text, start and period.
    """
    sizes = np.asarray(sizes, np.int64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    begins = np.cumsum(sizes) - sizes
    # Words of different texts get different names, so no factor spans two.
    places, names = _named(np.arange(len(words)), text * (int(words.max(initial=0)) + 1) + words)
    found = [np.empty((0, 3), np.int64)]
    length = 1
    shortest = LEAST_WORDS // LEAST_TIMES
    while len(places):
        if length >= shortest:
            step = places[1:] - places[:-1]
            least = 0 if length < 2 * shortest else length // 2
            near = (names[1:] == names[:-1]) & (step > least) & (step <= length)
            if near.any():
                found.append(_spans(places[:-1][near], step[near], length))
        named = np.full(len(words) + length, -1, np.int64)
        named[places] = names
        places = np.sort(places)
        places = places[named[places + length] >= 0]
        places, names = _named(places, named[places] * (len(words) + 1) + named[places + length])
        length *= 2
    start, span, period = np.concatenate(found).T
    runs = np.stack([text[start], start - begins[text[start]], span, period], axis=1)
    return runs[np.lexsort((period, start))]


def _portions(texts: Sequence[bytes | None], size: int = 4_000_000) -> Iterator[list[bytes]]:
    portion: list[bytes] = []
    held = 0
    for text in texts:
        portion.append(text or b"")
        held += len(portion[-1])
        if held >= size:
            yield portion
            portion, held = [], 0
    if portion:
        yield portion


def _describe(texts: list[bytes]) -> Iterator[tuple[int, list[dict[str, int]], bytes]]:
    """(words, runs, collapsed text) of each text."""
    cut = [text.split() for text in texts]  # at blanks, tabs and line ends only
    sizes = [len(words) for words in cut]
    number: dict[bytes, int] = {}
    for words in cut:
        number.update(dict.fromkeys(words))
    number = dict(zip(number, range(len(number))))
    numbers = np.fromiter((number[w] for words in cut for w in words), np.int64, sum(sizes))
    runs = find_runs(numbers, sizes)
    stops = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    for i, words in enumerate(cut):
        own = runs[stops[i] : stops[i + 1], 1:]
        if len(own):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = [words[at] for at in np.nonzero(np.cumsum(change)[:-1] == 0)[0].tolist()]
        yield sizes[i], [dict(zip(("start", "length", "period"), run)) for run in own.tolist()], b" ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (id, n_words, runs, collapsed), one row for each input row.

    Words are what blanks, tabs and line ends part. A run is a stretch of at
    least 24 words and three periods that no neighbour extends, given as its
    first word (from 0), its words and its smallest period, in order of start
    and period. ``collapsed`` is the text without the words that any run holds
    after its first period, joined by single blanks. NULL and blank texts have
    no words, no runs and an empty collapsed text. Rows are handled on their
    own, so ids may repeat or be NULL. An empty table gives no rows.
    """
    runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _portions(batch.column(1).to_pylist()):
                sizes, runs, collapsed = zip(*_describe(texts))
                ids = batch.column(0).slice(at, len(texts))
                at += len(texts)
                yield pa.record_batch(
                    [ids, pa.array(sizes, pa.int64()), pa.array(runs, runs_type), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["id", "n_words", "runs", "collapsed"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, RUNS_SCHEMA)
