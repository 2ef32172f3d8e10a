"""Model selection, shadow scoring and the boosted training job."""

import json
import statistics
import threading

import pytest
from pyspark.sql import functions as F
from spendcast.jobs import training as TR
from spendcast.operators import models as M
from spendcast.operators import prepare as P
from spendcast.sources import read_table


@pytest.fixture()
def store(spark, odd, scratch_dir):
    found = TR.RunStore(f"{scratch_dir}/runs", f"{scratch_dir}/versions", f"{scratch_dir}/models")
    read_table(spark, odd, "model_runs").write.parquet(found.runs_path)
    read_table(spark, odd, "model_versions").write.parquet(found.versions_path)
    return found


def small_trees(train):
    return M.fit_boosted_trees(train, max_iter=2, max_depth=2)


def test_boosted_job_stores_counts_signature_examples_and_version(spark, odd, store):
    raw = read_table(spark, odd, "purchase_train")
    row = TR.train_boosted_job(spark, raw, store, max_iter=3).first()
    usable = P.feature_label_view(raw).count()
    assert row.valid_rows == -(-usable // 5) and row.train_rows == usable - row.valid_rows
    assert row.dropped_rows == raw.count() - usable and row.mse == pytest.approx(row.rmse**2)
    folder = store.model_path(row.run_id).rsplit("/", 1)[0]
    signature = json.loads(spark.read.text(f"{folder}/signature").first().value)
    assert [f["name"] for f in signature["inputs"]["fields"]] == list(P.training_projection(raw).columns[:-1])
    assert [f["type"] for f in signature["outputs"]["fields"]] == ["double"]
    example = spark.read.parquet(f"{folder}/input_example")
    assert example.count() == 5 and example.columns == [f["name"] for f in signature["inputs"]["fields"]]
    assert spark.read.parquet(store.versions_path).where(F.col("run_id") == row.run_id).count() == 1
    assert M.predict(M.load_model(store.model_path(row.run_id)), example).where("prediction IS NULL").count() == 0


def test_coefficients_above_4096_slots_match_an_exact_solution(spark):
    from spendcast.spec import FeatureSpec

    spec = FeatureSpec(categorical=("c",), numeric=("x",), label="label")
    rows = [(f"v{i % 4200}", float(i % 7), float((i * 37) % 4200 + 100 * (i % 7))) for i in range(12_600)]
    train = spark.createDataFrame(rows, "c string, x double, label double")
    model = M.fit_hashed_ridge(train, spec)
    from spendcast.operators import least_squares as LS

    prepared = LS.prepare(train.withColumn("g", F.lit(1)), ["g"], M.HASH_DIM, spec)
    slots = tuple(sorted(r.slot for r in prepared.select(F.explode("slots").alias("slot")).distinct().collect()))
    assert len(slots) > 4096
    columns = LS.Columns(slots, 1)
    weights, _ = LS.ridge(LS.product_sums(prepared, "g", columns)[1], columns)
    exact = [*weights[2 : 2 + len(slots)], weights[2 + len(slots)]]
    got = model.stages[4].coefficients.toArray()
    assert max(abs(a - b) for a, b in zip(got, exact)) <= 0.01 * max(map(abs, exact))
