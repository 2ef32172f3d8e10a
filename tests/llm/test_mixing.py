import random

import pytest

from spendcast.llm.mixing import mix_sources, source_targets


def slow_targets(sizes, weights):
    """Share out by weight, cut at three times the size, and share the rest again."""
    targets, open_ = {}, set(sizes)
    left = sum(sizes.values())
    while open_:
        total = sum(weights[s] for s in open_)
        over = {s for s in open_ if left * weights[s] / total > 3 * sizes[s]}
        if not over:
            return targets | {s: left * weights[s] / total for s in open_}
        for s in over:
            targets[s] = 3 * sizes[s]
            left -= targets[s]
        open_ -= over
    return targets


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i}": rng.choice([0, 1, 5, 100, 10_000]) for i in range(9)} | {None: 7}
    weights = {s: rng.choice([1, 2, 3]) for s in sizes}
    got = source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, source_size long"),
        spark.createDataFrame(list(weights.items()), "source string, weight int"),
    ).collect()
    want = slow_targets(sizes, weights)
    assert len(got) == len(want)
    for r in got:
        assert r.target == pytest.approx(want[r.source]), r.source


def test_mix_meets_targets_with_odd_rows(spark):
    rng = random.Random(8)
    texts = ["w " * rng.choice([1, 3, 30, 90, 400]) for _ in range(3000)]
    texts += [None, "", " \n\t", "same text", "same text", "x " * 200_000, "y" * 500_000]
    rows = [(i, t, rng.choice(["hot", "hot", "b", "c", None]), 1) for i, t in enumerate(texts)]
    rows += [(None, "a b", "c", 1), (3000, None, "c", 1), (5, "three more words", "small", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    weights = spark.createDataFrame([("hot", 1), ("b", 5), ("c", 2), ("small", 3), (None, 1)], "source string, weight int")
    got = mix_sources(docs, weights).collect()
    assert len(got) == len(rows)
    taken, target, size = {}, {}, {}
    for r in got:
        assert 0 <= r.times <= 3
        taken[r.source] = taken.get(r.source, 0) + r.times * r.size
        size[r.source] = size.get(r.source, 0) + r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values())) and sum(size.values()) == sum(len((r[1] or "").split()) for r in rows)
    for source, words in taken.items():
        # Half an ordinary text at most, even where the next text is a very long one.
        assert abs(words - target[source]) <= 200, (source, words, target[source])
    again = mix_sources(docs.repartition(7), weights).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))
    assert mix_sources(docs.limit(0), weights).count() == 0
