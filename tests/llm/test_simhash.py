import random

import numpy as np
import pytest
import xxhash

from spendcast.llm import simhash
from spendcast.llm.components import connected_components


def slow_components(pairs):
    low = {}

    def find(x):
        while low.setdefault(x, x) != x:
            x = low[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        low[b] = a
    return {x: find(x) for x in list(low)}


def slow_fingerprint(text, width):
    words = text.encode().lower().split()
    runs = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_every_shingle():
    rng = random.Random(1)
    texts = ["", " \n", "One", "a b c", "É b\tc  D\n", "same " * 900]
    texts += [" ".join(rng.choices("ab cde Fg hij klm é".split(), k=n)) for n in (4, 5, 255, 258, 259, 700)]
    for text in texts:
        assert simhash.fingerprint(text, 4) == slow_fingerprint(text, 4)


def test_segments_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 1 << 23, 20_000)
    others = words ^ (1 << rng.integers(0, 23, 20_000)) ^ (1 << rng.integers(0, 23, 20_000))
    a, b = simhash.codeword_keys(words), simhash.codeword_keys(others)
    assert ((a[:, :, None] == b[:, None, :]) & (a >= 0)[:, :, None]).any(axis=(1, 2)).all()


@pytest.mark.parametrize("small", [2, 16])
def test_every_pair_within_four_bits_meets_in_a_bucket(small):
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(0, 1 << 63, 60, dtype=np.uint64)]
    for x in list(prints):
        for distance in (1, 2, 3, 4, 5):
            flipped = x
            for bit in rng.choice(64, distance, replace=False):
                flipped ^= 1 << int(bit)
            prints.append(flipped)
    prints = np.unique(np.array(prints, np.uint64))
    rows = [(k, prints[r]) for rows, keys in simhash._keys(prints) for r, k in zip(rows, keys)]
    rows.sort()
    keys, found = np.array([k for k, _ in rows]), np.array([p for _, p in rows], np.uint64)
    got = slow_components(simhash._bucket_links(keys, found, 4, small).tolist())
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    want = slow_components((int(prints[i]), int(prints[j])) for i, j in zip(*np.nonzero(near)) if i < j)
    assert got == want


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, x) for x in range(200, 260)]
    links = chain + star + [(5, 5), (None, 3), (9, 8), (8, 9), (9, 8)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = slow_components(chain + star + [(9, 8)])
    assert {r.node: r.root for r in got} == want and len(got) == len(want)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_equal_brute_force_with_odd_rows(spark):
    rng = random.Random(4)
    vocabulary = ["w%d" % i for i in range(300)]
    texts = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=200)
        texts.append(" ".join(words))
        for _ in range(6):
            words = list(words)
            words[rng.randrange(200)] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    texts += [None, "", " \n ", "one", "one", texts[0], texts[0].upper(), "long " * 50_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[3], "clash"), (0, texts[0], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    prints = [slow_fingerprint(t or "", 4) for t in texts[:-1]] + [simhash.fingerprint(texts[-1], 4)]
    links = [
        (i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4
    ]
    want = slow_components(links)
    for r in got:
        if r.id is not None:
            assert r.component == want.get(r.id, r.id) and r.print % 2**64 == prints[r.id]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
