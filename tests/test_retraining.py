import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from spendcast.jobs.retraining import retrain_on_drift
from spendcast.jobs.training import RunStore
from spendcast.operators.explain import explain_predictions
from spendcast.sources import read_table
from spendcast.spec import PURCHASES

MONDAY = dt.datetime(2026, 10, 5)
SCHEMA = "line_id long, loaded_at timestamp, " + ", ".join(f"{c} string" for c in (*PURCHASES.training_columns,))


def make_lines(rng, week, count, categories):
    """Purchases whose amount follows their product category; one number is always missing."""
    rows = []
    for _ in range(count):
        at = MONDAY + dt.timedelta(weeks=week, minutes=rng.randrange(7 * 24 * 60))
        kind = rng.choice(categories)
        rows.append((
            rng.randrange(10**12), at, rng.choice("MF"), "26-35", rng.choice([None, "A", "B"]), "2",
            str(rng.randrange(9)), "0", str(kind), rng.choice(["3", "NA", "Infinity", "8"]), None, str(1000 * kind + rng.gauss(0, 50)),
        ))
    return rows


def test_a_week_that_drifts_brings_a_new_model_for_the_next(spark, odd, scratch_dir):
    rng = random.Random(8)
    train = spark.createDataFrame(
        [row for week in (1, 2, 3) for row in make_lines(rng, week, 80, [1, 2, 3])]
        + [(*row[:-1], "NA") for row in make_lines(rng, 0, 9, [1])], SCHEMA)
    mixes = {0: [1, 2], 1: [1, 2, 3], 2: [8, 9], 3: [1, 2]}
    score = spark.createDataFrame([row for week, mix in mixes.items() for row in make_lines(rng, week, 40, mix)], SCHEMA).drop("Purchase")
    store = RunStore(f"{scratch_dir}/runs", f"{scratch_dir}/versions", f"{scratch_dir}/models")
    read_table(spark, odd, "model_runs").write.parquet(store.runs_path)
    read_table(spark, odd, "model_versions").write.parquet(store.versions_path)
    before = [spark.read.parquet(path).count() for path in (store.runs_path, store.versions_path)]

    found = retrain_on_drift(
        spark, score.union(score), train.union(train), store, pred_path=f"{scratch_dir}/predictions", history_path=f"{scratch_dir}/history"
    ).collect()
    days = [MONDAY.date() + dt.timedelta(weeks=w) for w in range(4)]
    assert [(r.week, r.lines, r.trained_week, r.status) for r in found] == [
        (days[1], 40, days[1], "ok"), (days[2], 40, days[1], "drift_detected"), (days[3], 40, days[2], "ok")]
    assert found[0].mean_pct_change == found[2].mean_pct_change == 0
    assert found[1].mean_pct_change == pytest.approx(found[1].pred_mean / found[0].pred_mean - 1)
    assert found[1].reasons[0].startswith("mean_pct_change=") and not found[2].reasons
    for r in found:
        start, end, trained = (MONDAY + dt.timedelta(days=(d - days[0]).days) for d in (r.week, r.week + dt.timedelta(7), r.trained_week + dt.timedelta(7)))
        lines = score.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))
        want = explain_predictions(train.where(F.col("loaded_at") < trained), lines)
        mean, deviation = want.agg(F.avg("prediction"), F.stddev("prediction")).first()
        assert (r.pred_mean, r.pred_stddev) == (pytest.approx(mean, rel=1e-3), pytest.approx(deviation, rel=1e-3))

    after = [spark.read.parquet(path).count() for path in (store.runs_path, store.versions_path)]
    assert after == [n + 2 for n in before]
    history = spark.read.parquet(f"{scratch_dir}/history")
    assert history.count() == 3 and history.select("run_id").distinct().count() == 2
    stored = spark.read.parquet(f"{scratch_dir}/predictions")
    assert {r.week: r["count"] for r in stored.groupBy("week").count().collect()} == dict.fromkeys(days[1:], 40)
