"""Language of every word, by a linear-chain conditional random field.

A word's features are its affixes, its letter trigrams, itself, and the
lexicons (frequent words of a language) that list it. Learned transitions tie
neighbouring words, so a short word takes the language of the text around it
and a switch inside a text is followed. Forward-backward gives each word its
probabilities; a text takes the language with the highest mean over its words.

The field is fitted on a bounded sample of labelled texts, cut into stretches
and shuffled, so that it sees switches. Everything else covers whole texts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.llm.sampling import hash_sample
from spendcast.llm.words import WordTable, in_portions, resident, sums

UNKNOWN = "und"
BUCKETS = 1 << 16
SAMPLE_ROWS = 300  # labelled texts for fitting; at most a tenth more
LEXICON_WORDS = 500  # most frequent words of each language in the sample


def letters(word: str) -> str:
    return "".join(filter(str.isalpha, word.lower()))


def word_features(core: str, lexicons: dict[str, list[int]]) -> list[int]:
    """Feature numbers of a word's letters: hashed ones, then lexicons."""
    if not core:
        return []
    framed = f"^{core}$"
    parts = {framed[i : i + 3] for i in range(len(framed) - 2)}
    parts.update((framed, "<" + core[:1], "<" + core[:2], "<" + core[:4], ">" + core[-1:], ">" + core[-2:], ">" + core[-4:]))
    return [zlib.crc32(p.encode()) % BUCKETS for p in parts] + [BUCKETS + i for i in lexicons.get(core, ())]


@dataclass
class LanguageModel:
    languages: list[str]
    lexicons: dict[str, list[int]]
    weights: np.ndarray  # feature x language
    transitions: np.ndarray  # language x language, log scale
    version: int = field(init=False)

    def __post_init__(self) -> None:
        self.version = zlib.crc32(self.weights.tobytes() + self.transitions.tobytes())


def probabilities(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of all words, and the expected transition counts.

    ``scores`` is word x label for many texts in a row; ``first`` marks the
    words that begin a text. The row is cut into blocks that run in step: one
    pass multiplies each block's transitions, a short one joins the blocks,
    and the last runs forward and backward inside them. The result is exact.
    """
    n, k = scores.shape
    if not n:
        return np.empty((0, k)), np.zeros((k, k))
    width = int(np.ceil(np.sqrt(n)))
    blocks = -(-n // width)
    emit = np.ones((blocks * width, k))
    emit[:n] = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -60))
    start = np.ones(blocks * width, bool)
    start[:n] = first
    emit, start = emit.reshape(blocks, width, k), start.reshape(blocks, width)
    move = np.exp(transitions - transitions.max())

    def step(state: np.ndarray, t: int) -> np.ndarray:  # state: block x ... x label
        fresh = start[:, t].reshape(-1, *[1] * (state.ndim - 1))
        on = np.where(fresh, state.sum(axis=-1, keepdims=True), state @ move)
        return on * emit[:, t].reshape(blocks, *[1] * (state.ndim - 2), k)

    whole = np.broadcast_to(np.eye(k), (blocks, k, k))
    for t in range(width):
        whole = step(whole, t)
        whole = whole / whole.sum(axis=(1, 2), keepdims=True)
    ahead, behind = np.ones((blocks, k)), np.ones((blocks, k))
    for b in range(1, blocks):
        ahead[b] = ahead[b - 1] @ whole[b - 1]
        ahead[b] /= ahead[b].sum()
        behind[-b - 1] = whole[-b] @ behind[-b]
        behind[-b - 1] /= behind[-b - 1].sum()
    forward, backward = np.empty_like(emit), np.empty_like(emit)
    for t in range(width):
        ahead = step(ahead, t)
        ahead = ahead / ahead.sum(axis=1, keepdims=True)
        forward[:, t] = ahead
    for t in reversed(range(width)):
        backward[:, t] = behind
        weighted = behind * emit[:, t]
        behind = np.where(start[:, t, None], weighted.sum(axis=1, keepdims=True), weighted @ move.T)
        behind = behind / behind.sum(axis=1, keepdims=True)
    forward, backward = forward.reshape(-1, k)[:n], backward.reshape(-1, k)[:n]
    found = forward * backward
    found /= found.sum(axis=1, keepdims=True)
    joined = np.nonzero(~np.asarray(first)[1:])[0]
    right = emit.reshape(-1, k)[joined + 1] * backward[joined + 1]
    scale = np.einsum("ni,ij,nj->n", forward[joined], move, right)
    return found, move * (forward[joined].T @ (right / scale[:, None]))


def fit(texts: list[str], labels: list[str], rounds: int = 25, seed: int = 42) -> LanguageModel:
    """Fit the field by gradient steps on its log-likelihood."""
    languages = sorted(set(labels))
    k = len(languages)
    rng = np.random.default_rng(seed)
    stretches, counted = [], [Counter() for _ in languages]
    for text, label in zip(texts, labels):
        cores, at = [c for c in map(letters, text.split()) if c], 0
        counted[languages.index(label)].update(cores)
        while at < len(cores):
            size = 1 + int(rng.geometric(1 / 15))
            stretches.append((cores[at : at + size], languages.index(label)))
            at += size
    lexicons: dict[str, list[int]] = {}
    for i, counter in enumerate(counted):
        for word, _ in sorted(counter.items(), key=lambda x: (-x[1], x[0]))[:LEXICON_WORDS]:
            lexicons.setdefault(word, []).append(i)
    order = rng.permutation(len(stretches))
    words = [w for i in order for w in stretches[i][0]]
    gold = np.repeat([stretches[i][1] for i in order], [len(stretches[i][0]) for i in order])
    distinct, rows = np.unique(np.array(words, object), return_inverse=True)
    runs = [word_features(w, lexicons) for w in distinct]
    lengths = np.array([len(r) for r in runs])
    flat, owner = np.concatenate([np.array(r) for r in runs]), np.repeat(np.arange(len(runs)), lengths)
    first = np.arange(len(words)) % 200 == 0
    joined = ~first[1:]
    seen_moves = np.zeros((k, k))
    np.add.at(seen_moves, (gold[:-1][joined], gold[1:][joined]), 1)

    params = np.zeros((BUCKETS + k + k, k))  # features, then transitions
    mean, square = np.zeros_like(params), np.zeros_like(params)
    target = np.eye(k)[gold]
    for step in range(1, rounds + 1):
        by_word = np.stack([sums(params[flat, j], lengths) for j in range(k)], axis=1)
        found, moves = probabilities(by_word[rows], params[-k:], first)
        miss = target - found
        by_word = np.stack([np.bincount(rows, miss[:, j], len(distinct)) for j in range(k)], axis=1)
        slope = np.zeros_like(params)
        for j in range(k):
            slope[:-k, j] = np.bincount(flat, by_word[owner, j], BUCKETS + k)
        slope[-k:] = seen_moves - moves
        slope = slope / len(words) - 1e-6 * params
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(languages, lexicons, params[:-k].astype(np.float32), params[-k:])


def fit_language_model(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id", rows: int = SAMPLE_ROWS
) -> LanguageModel | None:
    """Fit on about ``rows`` labelled texts with a letter, chosen by a hash of
    their id. None if there is none."""
    usable = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counted = usable.select(F.col(id_col).cast("string").alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sample = hash_sample(counted, "id", rows).orderBy("id", "lang", "text").collect()
    return fit([r.text for r in sample], [r.lang for r in sample]) if sample else None


class _Tagger:
    """Scores words for one model, each distinct word once."""

    def __init__(self, model: LanguageModel):
        self.model, self.size = model, len(model.languages)
        self._words = WordTable(self._score)

    def _score(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        runs = [word_features(letters(w), self.model.lexicons) for w in words]
        lengths = np.fromiter(map(len, runs), np.int64, len(runs))
        flat = np.fromiter((i for r in runs for i in r), np.int64, int(lengths.sum()))
        weights = self.model.weights[flat]
        scores = np.stack([sums(weights[:, j].astype(np.float64), lengths) for j in range(self.size)], axis=1)
        scores = np.column_stack([scores, lengths > 0])  # the last column tells words with letters
        return scores.astype(np.float32).reshape(-1), np.full(len(words), self.size + 1)

    def tag(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(words per text, probabilities, whether a word has letters)."""
        split = [t.split() for t in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        rows = self._words.rows([w for words in split for w in words])
        if not len(rows):
            return counts, np.empty((0, self.size)), np.empty(0, bool)
        values = self._words.gather(rows).reshape(len(rows), -1)
        first = np.zeros(len(rows), bool)
        first[(np.cumsum(counts) - counts)[counts > 0]] = True
        found, _ = probabilities(values[:, :-1].astype(np.float64), self.model.transitions, first)
        return counts, found, values[:, -1] > 0


def label_languages(
    docs: DataFrame, model: LanguageModel | None, text_col: str = "text", words: bool = False,
    lang_out: str = "lang_pred", score_out: str = "score",
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), and with ``words`` also
    ``word_langs``, the language of each blank-separated word (NULL: no letter).

    A text without letters, a NULL text, and any text without a model get
    ``und`` and 0. Columns of those names are replaced; all others stay.
    """
    new = [T.StructField(lang_out, T.StringType()), T.StructField(score_out, T.DoubleType())]
    if words:
        new.append(T.StructField("word_langs", T.ArrayType(T.StringType())))
    kept = docs.drop(*[f.name for f in new])
    at = kept.columns.index(text_col)
    if model is None:
        return kept.select("*", *[F.lit({lang_out: UNKNOWN, score_out: 0.0}.get(f.name)).cast(f.dataType).alias(f.name) for f in new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = resident(("languages", model.version), lambda: _Tagger(model))
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            langs, scores, by_word = [], [], []
            for texts in in_portions(x.as_py() for x in batch.column(at)):
                counts, found, spoken = tagger.tag(texts)
                total = np.stack([sums(found[:, j] * spoken, counts) for j in range(found.shape[1])], axis=1)
                n = sums(spoken.astype(np.int64), counts)
                langs += names[np.where(n > 0, total.argmax(axis=1), -1)].tolist()
                scores += np.clip(total.max(axis=1) / np.maximum(n, 1), 0, 1).tolist()
                if words:
                    each = np.where(spoken, names[found.argmax(axis=1)] if len(found) else None, None)
                    by_word += [x.tolist() for x in np.split(each, np.cumsum(counts)[:-1])]
            columns = [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            columns += [pa.array(by_word, pa.list_(pa.string()))] if words else []
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *[f.name for f in new]])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *new]))
