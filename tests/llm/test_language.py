import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.llm import language


def test_probabilities_equal_sums_over_all_paths():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    first = np.array([True, False, False, False, True, False, False])
    found, counts = language.probabilities(scores, moves, first)
    want, moved, total = np.zeros((7, 3)), np.zeros((3, 3)), 0
    for path in itertools.product(range(3), repeat=7):
        steps = [(path[i - 1], path[i]) for i in range(1, 7) if not first[i]]
        weight = np.exp(sum(scores[i, y] for i, y in enumerate(path)) + sum(moves[s] for s in steps))
        want[range(7), path] += weight
        for s in steps:
            moved[s] += weight
        total += weight
    assert np.allclose(found, want / total) and np.allclose(counts, moved / total)


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    return docs, language.fit_language_model(docs.where("crc32(string(doc_id)) % 4 <> 2"), rows=400)


def test_held_out_accuracy(fitted):
    docs, model = fitted
    held_out = language.label_languages(docs.where("crc32(string(doc_id)) % 4 = 2"), model)
    right, scores = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score")).first()
    assert right > 0.98 and scores > 0


def test_switches_inside_a_text_are_followed(spark, fitted):
    docs, model = fitted
    by_lang = {"en": [], "de": []}
    for r in docs.where("lang IN ('en', 'de') AND n_chars > 2000").orderBy("doc_id").collect():
        by_lang[r.lang].append(r.text.split()[:30])
    mixed = [(i, " ".join(a + b + ["123"])) for i, (a, b) in enumerate(zip(by_lang["en"], by_lang["de"]))]
    rows = language.label_languages(spark.createDataFrame(mixed, "i int, text string"), model, words=True).collect()
    want = ["en"] * 30 + ["de"] * 30
    assert sum(a == b for r in rows for a, b in zip(r.word_langs, want)) >= 0.95 * 60 * len(rows)
    assert all(r.word_langs[60] is None for r in rows) and len(rows) > 20


def test_odd_texts_and_tables(spark, fitted):
    _, model = fitted
    texts = [None, "", " \n", "123 !!", "the and of", "the and of", "the " * 100_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = language.label_languages(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["und"] * 4 + ["en"] * 3
    assert [r.score for r in got[:4]] == [0] * 4 and got[4] [2:] == got[5][2:] and got[6].score > 0.9
    assert language.label_languages(docs.limit(0), model).count() == 0
    assert language.fit_language_model(docs.withColumn("lang", F.lit(None).cast("string"))) is None
    assert language.label_languages(docs, None).where("lang_pred = 'und' AND score = 0").count() == len(texts)
