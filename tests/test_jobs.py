"""End-to-end job scenarios on small scratch copies of the tables."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F
from spendcast.jobs import training as TR
from spendcast.operators import models as M
from spendcast.sources import read_table


@pytest.fixture(scope="module")
def trained(spark, odd):
    from spendcast.session import new_scratch_dir

    root = new_scratch_dir(spark, "jobs-test")
    store = TR.RunStore(f"{root}/runs", f"{root}/versions", f"{root}/models")
    read_table(spark, odd, "model_runs").write.parquet(store.runs_path)
    read_table(spark, odd, "model_versions").write.parquet(store.versions_path)
    result = TR.train_linear_job(spark, read_table(spark, odd, "purchase_train"), store).first()
    return root, store, result


def test_linear_job_records_run_and_version(spark, odd, trained):
    _, store, result = trained
    raw = read_table(spark, odd, "purchase_train")
    runs = spark.read.parquet(store.runs_path)
    assert runs.where(F.col("run_id") == result.run_id).count() == 1
    run = runs.where(F.col("run_id") == result.run_id).first()
    assert run.status == "FINISHED" and run.params["hash_dim"] == "262144" and set(run.metrics) == {"rmse", "mae", "r2"}
    versions = spark.read.parquet(store.versions_path)
    assert versions.where(F.col("run_id") == result.run_id).count() == 1
    from spendcast.functions.numeric import is_usable, lenient_number

    usable = raw.where(is_usable(lenient_number("Purchase"))).count()
    assert result.train_rows + result.valid_rows == usable
    assert result.dropped_rows == raw.count() - usable
    from spendcast.operators import split as S
    from spendcast.operators.prepare import feature_label_view

    held_out = S.keyed_hash_split(feature_label_view(raw, keep_key=True), "line_id", 42).where(F.col("side") == S.VALID)
    errors = [r.label - r.prediction for r in M.predict(M.load_model(store.model_path(result.run_id)), held_out).collect()]
    assert len(errors) == result.valid_rows
    assert result.rmse == pytest.approx((sum(e * e for e in errors) / len(errors)) ** 0.5)
    assert result.mae == pytest.approx(sum(map(abs, errors)) / len(errors))


def test_residuals_by_segment_match_brute_force(spark, odd, trained):
    _, store, result = trained
    raw = read_table(spark, odd, "purchase_train")
    got = {(r.City_Category, r.Age): r for r in TR.holdout_residuals_by_segment(store.model_path(result.run_id), raw).collect()}
    from spendcast.operators import prepare as P
    from spendcast.operators import split as S

    lines = P.dedupe_lines(P.feature_label_view(raw, keep_key=True))
    valid = S.keyed_hash_split(lines).where(F.col("side") == "valid")
    pdf = M.predict(M.load_model(store.model_path(result.run_id)), valid).toPandas()
    pdf["err"] = pdf["label"] - pdf["prediction"]
    for (city, age), g in pdf.groupby(["City_Category", "Age"], dropna=False):
        key = (None if city != city else city, None if age != age else age)
        r = got[key]
        assert r.n == len(g)
        assert abs(r.mean_residual - g["err"].mean()) <= 1e-6 * max(1.0, abs(g["err"].mean()))
        assert abs(r.mae - g["err"].abs().mean()) <= 1e-6 * max(1.0, g["err"].abs().mean())
