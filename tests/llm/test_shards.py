import zlib

import pytest

from spendcast.llm.shards import assign_shards, shuffled_place


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 5, 17, 1000, 1023])
def test_places_are_a_permutation(spark, rows):
    numbers = spark.range(rows).selectExpr("id", "id AS place")
    got = {r.id: r.place for r in shuffled_place(numbers, rows).collect()}
    assert sorted(got.values()) == list(range(rows))
    if rows >= 1000:
        assert sum(i == p for i, p in got.items()) < 10
        again = shuffled_place(numbers.repartition(7), rows).collect()
        assert got == {r.id: r.place for r in again}
        assert got != {r.id: r.place for r in shuffled_place(numbers, rows, seed=1).collect()}


def test_shards_are_even_and_slots_gapless_with_odd_rows(spark):
    texts = [None, "", "é", "same", "same", "x" * 300_000] + ["t%d" % i for i in range(95)]
    rows = [(i, t, 9) for i, t in enumerate(texts)] + [(None, "a", 9), (None, "a", 9), (3, "same", 9)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, shard int"), 24).collect()
    assert len(got) == len(rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        if r.id is not None:
            data = (texts[r.id] or "").encode()
            assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
    assert sorted(slots) == list(range(24)) and {len(s) for s in slots.values()} == {4, 5}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 24).count() == 0
