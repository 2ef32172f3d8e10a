import random
import re
from collections import Counter

from spendcast.llm.spelling import spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) if len(b) == len(a) + 1 else False


def slow_variants(texts):
    found = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            found["".join(c.lower() if c.isascii() else c for c in run)] += 1
    counts = {w: n for w, n in found.items() if n >= 2 and len(w) >= 7}
    forms, result = {}, {}
    for w, n in counts.items():
        others = [x for x in counts if near(w, x)]
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 10 * n else None
        result[w] = len(others)
    rows = set()
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, n, result[w], counts.get(forms[w])))
    return rows


def made_words():
    """Made-up words with made-up misspellings."""
    rng = random.Random(6)
    words = ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "abababab", "babababa", "Éclairs", "éclairs", "eclairs", "z" * 400, "z" * 401]
    for _ in range(40):
        word = "".join(rng.choices("abcdeé×", k=rng.choice([6, 7, 8, 9, 10, 15, 30])))
        words += [word] * 30
        for _ in range(12):
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "b", "E"]) + word[at + rng.randint(0, 1) :]
            words += [word] * rng.choice([1, 2, 2, 3, 25])
    return words * 2 + ["chained"] * 2 + ["chainee"] * 20 + ["chaineee"] * 200 + ["chaineeee"] * 2000


def test_variants_equal_brute_force_with_odd_rows(spark):
    words = made_words()
    random.Random(7).shuffle(words)
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    texts += [None, "", "12 34", "x" * 200_000, "same words here", "same words here", ", ".join(words)]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, texts[0], "clash", 1)]
    got = spelling_variants(spark.createDataFrame(rows, "doc_id long, text string, word string, n int")).collect()
    want = slow_variants(texts + [texts[0]])
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert sum(r.n_near for r in got) > 500 and any(r.root != r.form for r in got if r.form)
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_many_words_of_one_block(spark):
    letters = "abcdefghijklm"
    words = [f"{a}{b}{c}tion" for a in letters for b in letters for c in letters]
    got = spelling_variants(spark.createDataFrame([(" ".join(words * 2),)], "text string")).collect()
    assert len(got) == len(words) and {r.n_near for r in got} == {3 * (len(letters) - 1)}
