import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.functions.numeric import is_finite, lenient_number
from spendcast.jobs.aging import model_aging
from spendcast.operators import least_squares as LS
from spendcast.operators import metrics as MT
from spendcast.operators import models as M
from spendcast.operators import prepare as P
from spendcast.sources import read_table


def test_aging_equals_models_fitted_month_by_month(spark, odd):
    raw = read_table(spark, odd, "purchase_train")
    got = {(r.trained_month, r.test_month): r for r in model_aging(raw).collect()}
    times = P.dedupe_lines(raw).select("line_id", "purchased_at", "loaded_at")
    lines = P.dedupe_lines(P.feature_label_view(raw.where(is_finite(lenient_number("Purchase"))), keep_key=True))
    lines = lines.join(times, "line_id").persist()
    months = sorted({m for m, _ in got})
    assert len(got) >= 3
    for month in months:
        start = dt.datetime(month.year, month.month, 1)
        train = lines.where(F.col("loaded_at") < start)
        scored = M.predict(M.fit_hashed_ridge(train), lines.where((F.col("loaded_at") >= start) & (F.col("purchased_at") >= start)))
        mean = train.agg(F.avg("label")).first()[0]
        by_month = scored.withColumn("m", F.trunc("purchased_at", "month"))
        plain = {r.m: r.e for r in by_month.groupBy("m").agg(F.sqrt(F.avg((F.col("label") - mean) ** 2)).alias("e")).collect()}
        want = MT.regression_metrics(by_month, groups=["m"]).collect()
        assert {r.m for r in want} == {test for trained, test in got if trained == month}
        for r in want:
            found = got[month, r.m]
            assert (found.train_lines, found.test_lines) == (train.count(), r.n)
            assert found.rmse == pytest.approx(r.rmse, rel=0.01) and found.mae == pytest.approx(r.mae, rel=0.01)
            assert found.baseline_rmse == pytest.approx(plain[r.m])
    lines.unpersist()
    assert model_aging(raw.limit(0)).count() == 0


def test_sums_of_parts_give_the_fit_of_the_whole():
    """Five points with a known solution, split in two, with a constant column."""
    columns = LS.Columns((), 1)
    x, y = np.array([1.0, 2, 3, 4, 10]), np.array([3.0, 5, 8, 9, 30])
    full = np.stack([y, np.ones(5), x, np.zeros(5)], axis=1)
    sums = full[:2].T @ full[:2] + full[2:].T @ full[2:]
    weights, intercept = LS.ridge(sums, columns)
    assert weights[2] == pytest.approx(3.028891, abs=1e-6) and intercept == pytest.approx(-1.115566, abs=1e-6)


def test_missing_numbers_take_the_mean_of_the_training_rows():
    columns = LS.Columns((), 1)
    y, x = np.array([3.0, 5, 8, 9]), np.array([1.0, 0, 3, 5])
    missing = np.array([0.0, 1, 0, 0])
    full = np.stack([y, np.ones(4), x, missing], axis=1)
    filled = np.stack([y, np.ones(4), x + 3 * missing, 0 * missing], axis=1)
    weights, intercept = LS.ridge(full.T @ full, columns)
    same, other = LS.ridge(filled.T @ filled, columns)
    assert weights[2] == pytest.approx(same[2]) and intercept == pytest.approx(other)
    assert weights[3] == pytest.approx(3 * weights[2])
