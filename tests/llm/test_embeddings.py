import os

import numpy as np
import pytest

from spendcast.llm.embeddings import near_duplicate_vectors
from tests.llm.test_simhash import slow_components


def brute(rows, least=0.95):
    usable = [
        (i, np.array(v, float)) for i, v in rows
        if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)
    ]
    ids = [i for i, _ in usable]
    unit = np.array([v / np.linalg.norm(v) for _, v in usable])
    near = unit @ unit.T >= least
    links = [(ids[i], ids[j]) for i, j in zip(*np.nonzero(near)) if i < j]
    return links, dict(zip(ids, near.sum(axis=1) - 1)), slow_components(links)


def test_recall_against_brute_force_on_a_table(spark, sf001):
    table = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    _, counts, roots = brute([(r.vec_id, r.embedding) for r in table.collect()])
    got = near_duplicate_vectors(table).collect()
    assert len(got) == table.count()
    found, all_links = sum(r.n_links for r in got), sum(counts.values())
    assert 0.98 * all_links <= found <= all_links
    assert all(r.n_links <= counts.get(r.id, 0) for r in got)
    assert sum(r.component == roots.get(r.id, r.id) for r in got) >= 0.98 * len(got)


def test_harder_angles_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(60):  # pairs just inside and just outside the limit
        a = rng.standard_normal(64)
        side = rng.standard_normal(64)
        side -= a * (side @ a) / (a @ a)
        side *= np.linalg.norm(a) / np.linalg.norm(side)
        for cosine in (0.955, 0.945):
            rows.append((len(rows), (cosine * a + (1 - cosine**2) ** 0.5 * side).tolist()))
        rows.append((len(rows), a.tolist()))
    same = rows[0][1]
    rows += [(len(rows) + i, v) for i, v in enumerate([
        None, [], [0.0] * 64, [None] + same[1:], [float("nan")] + same[1:], [float("inf")] + same[1:],
        same, same, [x * 1e-20 for x in same], [1.0, 2.0], [1.0, 2.0],
    ])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, code int")
    links, counts, _ = brute([r for r in rows if r[1] is None or len(r[1]) == 64])
    got = {r.id: r for r in near_duplicate_vectors(frame).collect()}
    assert len(got) == len(rows)
    assert sum(r.n_links for r in got.values()) >= 0.9 * 2 * len(links)
    assert all(r.n_links <= counts.get(i, 0) for i, r in got.items() if i < 189)
    assert [(got[i].n_links, got[i].component) for i in (189, 190)] == [(1, 189)] * 2
    for i in range(180, 186):
        assert (got[i].n_links, got[i].component) == (0, i)
    assert got[186].component == got[187].component == got[188].component == got[0].component
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.3, 0.8, 0.95])
def test_links_inside_a_loose_cluster_are_kept(spark, share):
    """Vectors at a cosine near 0.955 to each other, beside others far apart."""
    rng = np.random.default_rng(6)
    n = 1500
    centre = rng.standard_normal(64)
    centre /= np.linalg.norm(centre)
    noise = rng.standard_normal((n, 64))
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    vectors = np.where(np.arange(n)[:, None] < share * n, centre + (1 / 0.955 - 1) ** 0.5 * noise, noise)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    _, counts, _ = brute(rows)
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert all(r.n_links <= counts[r.id] for r in got)
    assert sum(r.n_links for r in got) >= 0.95 * sum(counts.values()) > 0
