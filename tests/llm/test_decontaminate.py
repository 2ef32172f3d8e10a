import os
import re

from corpus_pipeline import drop_benchmark_passages
from spendcast.llm import decontaminate
from spendcast.session import new_scratch_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(decontaminate.UPPER, decontaminate.LOWER)


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute(docs, items, size=10):
    windows = {}
    for item, text in items:
        listed = words(text)
        span = min(size, len(listed))
        for i in range(len(listed) - span + 1 if span else 0):
            windows.setdefault(tuple(listed[i : i + span]), set()).add(item)
    spans, out = {len(w) for w in windows}, {}
    for doc, text in docs:
        listed, hit, found = words(text), set(), set()
        for span in spans:
            for i in range(len(listed) - span + 1):
                items_here = windows.get(tuple(listed[i : i + span]))
                if items_here is not None:
                    hit.update(range(i, i + span))
                    found |= items_here
        out[doc] = (len(listed), len(hit), sorted(str(x) for x in found if x is not None))
    return out


def check(docs, items):
    got = {r.id: (r.n_words, r.n_hit, r.item_ids) for r in decontaminate.contamination(docs, items).collect()}
    want = brute([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert got == want
    return got


def test_tables_equal_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        docs, items = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
        assert sum(hit > 0 for _, hit, _ in check(docs, items).values()) > 5


def test_odd_texts_and_items(spark):
    passage = "The quick brown fox; JUMPS over the lazy dog near É river bank today"
    items = spark.createDataFrame(
        [(1, passage), (2, "Short one"), (3, None), (4, " ,. "), (5, passage.upper()), (6, "a a a a a a a a a a a"), (None, "Short one"), (11, "zz")],
        "item_id long, text string",
    )
    texts = [None, "", "...", passage, passage.replace("fox", "cat"), "x " * 40_000 + passage, "short ONE short one", "a " * 30,
             "zz", "quick brown fox jumps over the lazy dog near É river", "quick brown fox jumps over the lazy dog near é river"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, term int")
    assert check(docs, items)[5][0] == 40_014
    assert check(docs, items.limit(0))[3][1] == 0
    assert check(docs.limit(0), items) == {}


def test_proximity_matches_allow_changed_words(spark):
    item = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [item, "zero one two and three four five six eight nine ten", "ten nine eight one", "one two three four five"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms, vocabulary = decontaminate.item_terms(items)
    index = decontaminate.build_index(docs, vocabulary, new_scratch_dir(spark, "test"))
    got = {r.doc: (r.pos, r.matched) for r in decontaminate.near_matches(index, terms).collect()}
    assert got == {0: (0, 10), 1: (1, 9)}


def reworded(text, how):
    """The text's words with every ninth one replaced, left out or followed by another."""
    changed = {"replace": lambda w: ["changed"], "drop": lambda w: [], "add": lambda w: [w, "changed"]}[how]
    return " ".join(x for i, w in enumerate(words(text)) for x in (changed(w) if i % 9 == 4 else [w]))


def test_reworded_items_are_found_and_clean_documents_stay(spark, sf001):
    items = spark.read.parquet(os.path.join(sf001, "benchmark.parquet"))
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    clean = {r.id for r in decontaminate.contamination(docs, items).where("n_hit = 0").collect()}
    # Documents made up for the test: a reworded item between other words.
    made = [
        (-1 - 3 * i - j, f"some words before {reworded(r.text, how)} and some after", str(r.item_id))
        for i, r in enumerate(items.collect()) for j, how in enumerate(("replace", "drop", "add"))
    ]
    both = docs.unionByName(spark.createDataFrame([m[:2] for m in made], docs.schema))
    near = {r.id: r.near_ids for r in decontaminate.contamination(both, items).where("size(near_ids) > 0").collect()}
    assert {m[0]: near.get(m[0]) for m in made} == {m[0]: [m[2]] for m in made}
    assert {r.doc_id for r in drop_benchmark_passages(spark, both, sf001).collect()} == clean


def test_near_matches_need_enough_words_once_each(spark):
    items = spark.createDataFrame(
        [(1, "what is the capital of france"), (2, "the cat the dog the cow the hen the pig"), (3, "one two three four five six seven eight nine ten"),
         (None, "red orange yellow green blue indigo violet black white grey")],
        "item_id long, text string",
    )
    texts = ["what is the capital of spain", "the cat dog cow hen pig", "one two x four five six y eight nine ten", "one two x four five six y eight nine z",
             "red orange yellow green x indigo violet black white grey"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: (r.near, r.near_ids) for r in decontaminate.contamination(docs, items).collect()}
    assert got == {0: (False, []), 1: (False, []), 2: (True, ["3"]), 3: (False, []), 4: (True, [])}
