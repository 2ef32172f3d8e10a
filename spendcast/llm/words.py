"""Numbers worked out once for each distinct word a worker process meets.

Natural text repeats its words, so anything that depends on a word alone (its
token ids, its label scores) is computed for new words only and then looked
up. A table lives as long as the worker process. When it holds ``limit`` words
it keeps only those met again since, which bounds its memory.
"""

from __future__ import annotations

import ctypes
import gc
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import compress, count, islice

import numpy as np


_resident: dict[object, object] = {}


def release() -> None:
    """Free what this worker process keeps. A stage that keeps nothing itself calls
    this first, as Spark hands it the workers of earlier stages."""
    if _resident:
        _resident.clear()
        gc.collect()
        if sys.platform == "linux":
            # The C library keeps freed memory for itself unless told otherwise.
            getattr(ctypes.CDLL(None), "malloc_trim", lambda _: None)(0)


def resident(key: object, make: Callable[[], object]):
    """The object of ``key`` that this worker process keeps between tasks.

    Only the latest one is kept: workers serve one stage after another, and
    the tables of earlier stages would add up.
    """
    if key not in _resident:
        release()
        _resident[key] = make()
    return _resident[key]


class WordTable:
    """Runs of numbers by word; ``compute`` maps new words to (flat, lengths)."""

    def __init__(
        self,
        compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        limit: int = 600_000,
    ):
        self._compute, self._limit = compute, limit
        self._start([])

    def _start(self, words: Sequence[str]) -> None:
        # A word not seen before gets the next number as it is looked up.
        self._index: defaultdict[str, int] = defaultdict(count().__next__)
        for word in words:
            self._index[word]
        self._known = 0
        self._repeated = np.zeros(0, bool)

    def rows(self, words: Sequence[str]) -> np.ndarray:
        """Index of each word; valid until the next call of ``rows``."""
        found = np.fromiter(map(self._index.__getitem__, words), np.int64, len(words))
        if self._known and len(self._index) > self._limit:
            self._keep_repeated()
            return self.rows(words)
        self._repeated[found[found < self._known]] = True
        new = list(islice(reversed(self._index), len(self._index) - self._known))
        if new:
            self._append(*self._compute(new[::-1]))
        return found

    def _keep_repeated(self) -> None:
        """Drop the words that no later call has asked for again."""
        kept = np.flatnonzero(self._repeated)
        flat, lengths = self.gather(kept), self.lengths[kept]
        self._start(list(compress(self._index, self._repeated.tolist())))
        if len(kept):
            self._append(flat, lengths)

    def _append(self, flat: np.ndarray, lengths: np.ndarray) -> None:
        n = self._known
        self._known += len(lengths)
        self._repeated = np.concatenate([self._repeated, np.zeros(len(lengths), bool)])
        if not n:
            self._flat, self._used = np.empty(max(len(flat), 1 << 16), flat.dtype), 0
            self.starts, self.lengths = np.empty(0, np.int64), np.empty(0, np.int64)
        if self._used + len(flat) > len(self._flat):
            grown = np.empty(2 * (self._used + len(flat)), self._flat.dtype)
            grown[: self._used] = self._flat[: self._used]
            self._flat = grown
        if n + len(lengths) > len(self.starts):
            size = 2 * (n + len(lengths))
            self.starts = np.concatenate([self.starts[:n], np.empty(size - n, np.int64)])
            self.lengths = np.concatenate([self.lengths[:n], np.empty(size - n, np.int64)])
        self._flat[self._used : self._used + len(flat)] = flat
        self.starts[n : n + len(lengths)] = self._used + np.cumsum(lengths) - lengths
        self.lengths[n : n + len(lengths)] = lengths
        self._used += len(flat)

    def gather(self, rows: np.ndarray) -> np.ndarray:
        """The runs of ``rows``, one after the other."""
        lengths = self.lengths[rows]
        shift = self.starts[rows] - (np.cumsum(lengths) - lengths)
        return self._flat[np.repeat(shift, lengths) + np.arange(lengths.sum())]


def in_portions(texts: Iterable[str | None], chars: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive texts (NULL read as empty) in lists of about ``chars`` characters."""
    portion: list[str] = []
    size = 0
    for text in texts:
        portion.append(text or "")
        size += len(portion[-1])
        if size >= chars:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each consecutive run of ``values``; empty runs give 0."""
    ends = np.cumsum(lengths)
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[ends] - total[ends - lengths]
