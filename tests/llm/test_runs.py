import random

import numpy as np

from spendcast.llm.runs import find_runs, periodic_runs


def slow_runs(words):
    """Every period tried on every stretch."""
    found, n = [], len(words)
    for period in range(1, n // 3 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            smaller = any(
                all(words[i] == words[i + q] for i in range(at, at + length - q)) for q in range(1, period)
            )
            if length >= max(24, 3 * period) and not smaller:
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def slow_collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_texts():
    rng = random.Random(5)
    texts = [[], ["a"], ["a"] * 23, ["a"] * 24, ["a"] * 300, "a b c".split() * 8, "a b c".split() * 7 + ["a", "b"]]
    for _ in range(60):
        words = rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            root = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(1, 40))
            words += (root * 6)[: rng.randint(len(root), 5 * len(root))] + rng.choices("abx", k=rng.randint(0, 3))
        texts.append(words)
    return texts


def test_runs_equal_brute_force():
    texts = made_texts()
    letters = np.array([ord(w) for words in texts for w in words], np.int64)
    got = [[] for _ in texts]
    for text, *run in find_runs(letters, [len(t) for t in texts]).tolist():
        got[text].append(tuple(run))
    want = [slow_runs(words) for words in texts]
    assert got == want and sum(map(len, want)) > 40


def test_collapsed_texts_with_odd_rows(spark):
    texts = [" \t".join(words) for words in made_texts()]
    texts += [None, " \n", "É x y " * 30, "long word run " * 60_000, "x" * 500_000]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, texts[4], 7), (3, texts[4], 7)]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.id is None or r.n_words == 300:
            assert [tuple(x) for x in r.runs] == [(0, 300, 1)] and r.collapsed == "a"
        elif r.n_words < 5000:
            words = [w for w in (texts[r.id] or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
            runs = slow_runs(words)
            assert [tuple(x) for x in r.runs] == runs and r.collapsed == slow_collapsed(words, runs)
        else:
            assert [tuple(x) for x in r.runs] == [(0, 180_000, 3)] and r.collapsed == "long word run"
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
