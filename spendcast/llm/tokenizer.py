"""Token ids of whole texts, as the ``tokenizers`` library gives them.

For a byte-level BPE file the library first cuts a text into words, each with
the single space before it, and then merges inside a word only. Ids of a text
are therefore the ids of its space-led words in order, and each distinct word
needs encoding once. Texts where that cut is not certain (three blanks in a
row around a space, or a special token's string) and all other kinds of
tokenizer go to the library whole.

A word of letters, with or without marks after it, is cut no further than
before those marks, so its parts go straight to the library's merge model.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Sequence
from operator import attrgetter

import numpy as np
import pyarrow as pa

from spendcast.llm.words import WordTable, resident

_ID = attrgetter("id")
_SPACE_THEN_BLANK = re.compile(r" (?:\s|\Z)")
_UNSURE_CUT = re.compile(r"(?<=\s) (?:\s|\Z)")
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # no apostrophe: it may begin an ending such as 's
_IN_PLAIN_WORD = re.compile(rf" ?[^\W\d_]*[{re.escape(_MARKS)}]*")

# Byte-level vocabularies write each byte as one character: printable Latin-1
# characters as themselves, all other bytes as the characters from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = sorted(set(range(256)) - set(_PRINTABLE))
_BYTE_NAMES = np.array([b if b in _PRINTABLE else 256 + _OTHERS.index(b) for b in range(256)], "<u4")


def _byte_names(words: list[str]) -> list[str]:
    """Words without line ends, written as a byte-level vocabulary writes them."""
    joined = np.frombuffer("\n".join(words).encode(), np.uint8)
    return _BYTE_NAMES[joined].tobytes().decode("utf-32-le").split(chr(_BYTE_NAMES[ord("\n")]))


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file; counts of another version never mix."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


class TextEncoder:
    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        cut = spec.get("pre_tokenizer") or {}
        self._by_word = (
            spec.get("normalizer") is None
            and cut.get("type") == "ByteLevel"
            and cut.get("use_regex", True)
            and not cut.get("add_prefix_space", True)
            and spec["model"].get("type") == "BPE"
        )
        special = [t["content"] for t in spec.get("added_tokens") or []]
        self._has_special = re.compile("|".join(map(re.escape, special)) or r"(?!)").search
        self._by_stem = self._by_word and not any(map(_IN_PLAIN_WORD.fullmatch, special))
        self._merges = self._library.model
        self._marks: dict[str, list[int]] = {}
        self._words = WordTable(self._encode_all)

    def _mark_ids(self, marks: str) -> list[int]:
        if marks not in self._marks:
            self._marks[marks] = [t.id for t in self._merges.tokenize(marks)]
        return self._marks[marks]

    def _encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A word of letters is its own stem, or is one with up to three marks after it.
        stems = [t.rstrip(_MARKS) for t in texts]
        others = [
            i for i, (text, stem) in enumerate(zip(texts, stems))
            if not self._by_stem or len(text) - len(stem) > 3 or not stem.removeprefix(" ").isalpha()
        ]
        for i in others:
            stems[i] = ""
        whole = iter(self._library.encode_batch_fast([texts[i] for i in others], add_special_tokens=False))
        merge = self._merges.tokenize
        ids: list[int] = []  # one list for all words, as many small ones are slow to make
        ends = []
        for text, stem, named in zip(texts, stems, _byte_names(stems)):
            if stem:
                ids += map(_ID, merge(named))
                if len(text) > len(stem):
                    ids += self._mark_ids(text[len(stem) :])
            else:
                ids += next(whole).ids
            ends.append(len(ids))
        return np.fromiter(ids, np.uint32, len(ids)), np.diff(np.array(ends, np.int64), prepend=0)

    def _is_cut(self, text: str) -> bool:
        return (
            self._by_word
            and not self._has_special(text)
            and not (_SPACE_THEN_BLANK.search(text) and _UNSURE_CUT.search(text))
        )

    def _cut(self, texts: Sequence[str]) -> tuple[pa.LargeStringArray, np.ndarray]:
        """The words of all texts in order, and the number of words of each text.

        Each text is cut before every space, or stays whole where that is not certain.
        """
        encoded = [t.encode() for t in texts]
        data = b"".join(encoded)
        ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(texts)))
        starts = np.concatenate([[0], ends[:-1]])
        spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
        is_cut = np.fromiter(map(self._is_cut, texts), bool, len(texts))
        if not is_cut.all():
            spaces = spaces[is_cut[np.searchsorted(ends, spaces, "right")]]
        first = np.searchsorted(spaces, starts)
        bounds = np.append(np.insert(spaces, first, starts), len(data))
        words = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
        return words, np.searchsorted(spaces, ends) - first + 1

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        if not len(texts):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        words, counts = self._cut(texts)
        # Most words repeat within one call; only distinct ones become Python strings.
        numbered = words.dictionary_encode()
        distinct = self._words.rows(numbered.dictionary.to_numpy(zero_copy_only=False).tolist())
        rows = distinct[numbered.indices.to_numpy()]
        ends = np.concatenate([[0], np.cumsum(self._words.lengths[rows])])
        stops = np.cumsum(counts)
        return self._words.gather(rows), ends[stops] - ends[stops - counts]


def encoder(path: str) -> TextEncoder:
    """The encoder of a file, kept by the worker process."""
    return resident(("tokens", path), lambda: TextEncoder(path))
