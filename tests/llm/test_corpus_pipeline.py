import os

import pytest

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    given = {r.doc_id: r for r in docs.collect()}
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, sf001).collect()}
    assert 0.5 * len(given) < len(kept) < len(given) and set(kept) < set(given)
    assert all(r.text == given[i].text and len(r.pieces) > 0 for i, r in kept.items())
    assert len({r.text for r in kept.values()}) == len(kept)
    items = [r.text for r in spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).collect()]
    assert not any(item in r.text for item in items for r in kept.values())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_takes_odd_and_empty_tables(spark, odd, name, stage):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).selectExpr("*", "1 AS score", "'x' AS pieces", "2L AS component")
    last = name == corpus_pipeline.STAGES[-1][0]
    out = stage(spark, docs, odd)
    assert out.columns == docs.columns if not last else set(out.columns) == set(docs.columns)
    assert 0 < out.count() <= docs.count()
    assert stage(spark, docs.limit(0), odd).count() == 0
