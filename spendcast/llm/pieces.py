"""SentencePiece encoding by suffix-array matching, and decoding.

A text is cut into words, each with the blanks before it, since no piece
reaches over the end of a word. The words that a worker process has not met
are joined into one text with a sorted array of its suffixes. A binary search
for each piece of the vocabulary gives the range of suffixes that begin with
it, which is every place where it occurs: an edge from its first to its last
character. Edges are sorted by position and relaxed from left to right.

The vocabulary is of the byte-pair kind, where the pieces of a text are fixed
by the order of merges and not by a sum of scores. So an edge is relaxed where
its piece may follow the last piece before it: where merging the two strings
joined would leave exactly these two. One edge at most does so for each end,
and the path to the word's end is what the merges give.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from spendcast.llm.words import WordTable, in_portions, resident

BLANK = "▁"  # stands for a space in pieces
KNOWN_PAIRS = 700_000
_WITH_BLANKS = re.compile(r" *[^ ]+| +\Z")


class PieceEncoder:
    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=model)
        if library.normalize("ﬁ  A ") != f"{BLANK}ﬁ{BLANK * 2}A{BLANK}":
            raise ValueError(f"{model} changes texts before encoding; only models that keep them are supported")
        plain = [
            i for i in range(library.get_piece_size())
            if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))
        ]
        self._names = {library.id_to_piece(i): i for i in plain}
        self._score = {i: library.get_score(i) for i in plain}
        if any(BLANK in name.lstrip(BLANK) for name in self._names):
            raise ValueError(f"{model} has pieces of several words")
        bytes_ = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._unknown = library.unk_id()
        self._bytes = None if self._unknown in bytes_ else np.array(bytes_)
        self._text = {i: name.replace(BLANK, " ").encode() for name, i in self._names.items()}
        self._text |= {i: bytes([b]) for b, i in enumerate(bytes_) if i != self._unknown}
        self._width = max(map(len, self._names))
        ordered = sorted(self._names)
        self._piece = np.array([self._names[p] for p in ordered])
        self._size = np.array([len(p) for p in ordered])
        self._low = np.array(ordered, f"U{self._width}")
        self._high = np.array([p.ljust(self._width, "\U0010ffff") for p in ordered], f"U{self._width}")
        self._joins: dict[int, bool] = {}
        self._spelled = {i: name for name, i in self._names.items()}
        self._words = WordTable(self._encode_words)

    def _merged(self, text: str) -> list[str]:
        """Merge a short text: the best-scored pair of neighbours first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self._score.get(self._names.get(a + b), -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each piece can stand after the other; -1 is the word's start
        or a character without a piece, which nothing joins."""
        keys, back = np.unique(before * (1 << 32) + piece, return_inverse=True)
        found = []
        for key in keys.tolist():
            if key < 0:
                found.append(True)
                continue
            fits = self._joins.get(key)
            if fits is None:
                if len(self._joins) >= KNOWN_PAIRS:
                    self._joins.clear()
                left, right = self._spelled[key >> 32], self._spelled[key & 0xFFFFFFFF]
                fits = self._joins[key] = self._merged(left + right) == [left, right]
            found.append(fits)
        return np.array(found, bool)[back]

    def _edges(self, joined: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, piece) of every occurrence of every piece."""
        codes = np.frombuffer((joined + "\0" * self._width).encode("utf-32-le", "surrogatepass"), np.uint32)
        # A suffix need not be longer than the longest piece to find its place.
        windows = np.lib.stride_tricks.sliding_window_view(codes, self._width)[: len(joined)]
        suffixes = np.ascontiguousarray(windows).view(f"U{self._width}")[:, 0]
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        first = np.searchsorted(suffixes, self._low, "left")
        times = np.searchsorted(suffixes, self._high, "right") - first
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return order[np.repeat(first, times) + within], np.repeat(self._size, times), np.repeat(self._piece, times)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "\0".join([BLANK + w.replace(" ", BLANK) for w in words]) + "\0"
        sizes = np.array([len(w) + 2 for w in words])
        begins = np.cumsum(sizes) - sizes
        start, length, piece = self._edges(joined)
        alone = np.ones(len(joined), bool)
        alone[start[length == 1]] = False
        alone[begins + sizes - 1] = False  # what parts the words
        alone = np.nonzero(alone)[0]  # characters without a piece
        start = np.concatenate([start, alone])
        length = np.concatenate([length, np.ones(len(alone), np.int64)])
        piece = np.concatenate([piece, np.full(len(alone), -1)])

        depth = start - np.repeat(begins, sizes)[start]
        order = np.argsort(depth, kind="stable")
        start, length, piece = start[order], length[order], piece[order]
        steps = np.append(np.nonzero(np.diff(depth[order], prepend=-1))[0], len(start))
        last = np.full(len(joined) + 1, -2)  # piece that ends before a place; -2: not reached
        came = np.zeros(len(joined) + 1, np.int64)
        last[begins] = -1
        for a, b in zip(steps, steps[1:]):
            before = last[start[a:b]]
            open_ = a + np.nonzero(before > -2)[0]
            before = before[before > -2]
            fits = (piece[open_] < 0) | (before < 0)
            fits[~fits] = self._may_follow(before[~fits], piece[open_[~fits]])
            taken = open_[fits]
            last[start[taken] + length[taken]] = piece[taken]
            came[start[taken] + length[taken]] = start[taken]

        # Walk back from the ends of all words at once.
        at, owner, found = begins + sizes - 1, np.arange(len(words)), []
        while len(at):
            found.append((owner, came[at], last[at]))
            at = came[at]
            more = at > begins[owner]
            at, owner = at[more], owner[more]
        owner, place, piece = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(place, kind="stable")
        owner, place, piece = owner[order], place[order], piece[order]
        odd = np.nonzero(piece < 0)[0]
        if len(odd):
            spelled = [self._fallback(joined[p]) for p in place[odd]]
            counts = np.ones(len(piece), np.int64)
            counts[odd] = [len(s) for s in spelled]
            owner, piece = np.repeat(owner, counts), np.repeat(piece, counts)
            piece[piece < 0] = [i for s in spelled for i in s]
        return piece.astype(np.int32), np.bincount(owner, minlength=len(words))

    def _fallback(self, character: str) -> list[int]:
        if self._bytes is None:
            return [self._unknown]
        return self._bytes[list(character.encode("utf-8", "replace"))].tolist()

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids in order, and the number of ids of each text."""
        words: list[str] = []
        counts = np.empty(len(texts), np.int64)
        for i, text in enumerate(texts):
            if not text:
                cut = []
            elif text[0] == " " or "  " in text:
                cut = [w[1:] for w in _WITH_BLANKS.findall(" " + text)]
            else:
                cut = text.split(" ")
            counts[i] = len(cut)
            words += cut
        rows = self._words.rows(words)
        if not len(rows):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        ends = np.concatenate([[0], np.cumsum(self._words.lengths[rows])])
        stops = np.cumsum(counts)
        return self._words.gather(rows), ends[stops] - ends[stops - counts]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of piece ids; ids that stand for no text are left out."""
        return b"".join([self._text.get(i, b"") for i in ids]).decode("utf-8", "replace").removeprefix(" ")

    def decode_all(self, ids: np.ndarray, lengths: Sequence[int | None]) -> list[str | None]:
        """The text of each run of ids; None where there is no run."""
        texts, at = [], 0
        for n in lengths:
            texts.append(None if n is None else self.decode(ids[at : at + n].tolist()))
            at += n or 0
        return texts


def piece_encoder(model: str) -> PieceEncoder:
    """The encoder of a model file, kept by the worker process."""
    return resident(("pieces", model), lambda: PieceEncoder(model))


def encode_pieces(
    docs: DataFrame, model: str, text_col: str = "text", pieces_col: str = "pieces", decoded_col: str | None = None
) -> DataFrame:
    """Add the piece ids of each whole text, as the ``sentencepiece`` library
    gives them without begin and end marks.

    NULL and empty texts have no pieces (an empty list). With ``decoded_col``,
    the text that the pieces decode to is added in the same step. Columns
    already named so are replaced; all others stay. ``model`` is a file that
    every executor can read.
    """
    new = [T.StructField(pieces_col, T.ArrayType(T.IntegerType()))]
    if decoded_col:
        new.append(T.StructField(decoded_col, T.StringType()))
    names = [f.name for f in new]
    kept = docs.drop(*names)
    source = kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_encoder(model)
        for batch in batches:
            at = 0
            # Texts are read from the batch as they are needed, so that few are held twice.
            for texts in in_portions(x.as_py() for x in batch.column(source)):
                ids, lengths = codec.encode(texts)
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                columns = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))]
                if decoded_col:
                    columns.append(pa.array(codec.decode_all(ids, lengths.tolist()), pa.string()))
                part = batch.slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *names])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *new]))


def decode_pieces(docs: DataFrame, model: str, pieces_col: str = "pieces", text_col: str = "text") -> DataFrame:
    """Add the text of each list of piece ids; NULL for NULL."""
    kept = docs.drop(text_col)
    at = kept.columns.index(pieces_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_encoder(model)
        for batch in batches:
            column = batch.column(at)
            texts = codec.decode_all(column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_col])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(text_col, T.StringType())]))
