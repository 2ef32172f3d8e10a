import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from spendcast.operators import predictions as PR
from spendcast.operators import registry as R
from spendcast.plans import predictions as PP
from spendcast.plans import registry as RP
from tests.oracle import assert_same, duck

PRED_CASES = [
    ("prediction_stats", PP.PREDICTION_STATS_SQL),
    ("prediction_stats_by_day", PP.PREDICTION_STATS_BY_DAY_SQL),
    ("segment_prediction_stats", PP.SEGMENT_PREDICTION_STATS_SQL),
    ("psi_prediction_drift", PP.PSI_PREDICTION_DRIFT_SQL),
    ("ks_prediction_drift", PP.KS_PREDICTION_DRIFT_SQL),
    ("monitoring_record", PP.MONITORING_RECORD_SQL),
    ("backfill_rows", PP.BACKFILL_ROWS_SQL),
]

REG_CASES = [
    ("latest_run", RP.LATEST_RUN_SQL),
    ("model_version_numbers", RP.MODEL_VERSION_NUMBERS_SQL),
    ("latest_model_version", RP.LATEST_MODEL_VERSION_SQL),
    ("orphan_model_versions", RP.ORPHAN_MODEL_VERSIONS_SQL),
    ("best_run_by_metric", RP.BEST_RUN_BY_METRIC_SQL),
    ("run_metrics_long", RP.RUN_METRICS_LONG_SQL),
    ("run_params_long", RP.RUN_PARAMS_LONG_SQL),
    ("history_run_lineage", RP.HISTORY_RUN_LINEAGE_SQL),
]


@pytest.mark.parametrize("name,sql", PRED_CASES)
def test_prediction_reports_match_reference_sql(spark, sf001, odd, name, sql):
    for tables in (sf001, odd):
        assert_same(getattr(PP, name)(spark, tables), tables, sql)


@pytest.mark.parametrize("name,sql", REG_CASES)
def test_registry_reports_match_reference_sql(spark, sf001, odd, name, sql):
    for tables in (sf001, odd):
        assert_same(getattr(RP, name)(spark, tables), tables, sql)


def test_prediction_stats_edge_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "prediction double")
    r = PR.prediction_stats(df).first()
    assert (r.row_count, r.pred_mean, r.pred_stddev, r.pred_min, r.pred_max) == (4, 2.0, 1.0, 1.0, 3.0)
    empty = PR.prediction_stats(df.limit(0)).first()
    assert empty.row_count == 0 and empty.pred_mean is None and empty.pred_stddev is None
    one = PR.prediction_stats(df.limit(1)).first()
    assert one.pred_stddev is None
    nan = PR.prediction_stats(spark.createDataFrame([(1.0,), (float("nan"),)], "prediction double")).first()
    assert nan.pred_min == 1.0 and nan.pred_max != nan.pred_max


def test_approximate_reports_within_bounds(spark, sf001):
    q = {(r.scored_at, r.pred_table): r for r in PP.prediction_quantiles_approx(spark, sf001).collect()}
    _, rows = duck(sf001, "SELECT scored_at, pred_table, list(prediction ORDER BY prediction) FROM scored_purchases "
                          "WHERE prediction IS NOT NULL AND NOT isnan(prediction) GROUP BY ALL")
    for at, table, vals in rows:
        r = q[(at.replace(tzinfo=None), table)]
        m = len(vals)
        assert r.m == m
        for level, got in zip((0.05, 0.25, 0.5, 0.75, 0.95), (r.q05, r.q25, r.q50, r.q75, r.q95)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - level * m) for k in ranks) <= 0.01 * m + 1
    users = {(r.pred_table, r.day): r.users for r in PP.distinct_users_approx(spark, sf001).collect()}
    _, exact = duck(sf001, "SELECT pred_table, CAST(scored_at AS DATE), count(DISTINCT User_ID) FROM scored_purchases GROUP BY ALL")
    for t, d, n in exact:
        assert abs(users[(t, d)] - n) <= 0.05 * n


def test_latest_run_unknown_experiment(spark, sf001):
    with pytest.raises(ValueError, match="nope"):
        RP.latest_run(spark, sf001, experiment="nope")


def test_run_and_version_appends(spark, sf001, scratch_dir):
    runs_path, versions_path = f"{scratch_dir}/runs", f"{scratch_dir}/versions"
    spark.read.parquet(f"{sf001}/model_runs.parquet").write.parquet(runs_path)
    spark.read.parquet(f"{sf001}/model_versions.parquet").write.parquet(versions_path)
    before = spark.read.parquet(runs_path).count()
    rid = R.new_run_id()
    # Made-up run parameters and metrics for the append test.
    rec = R.run_record(
        spark, run_id=rid, experiment="/Teams/retail/spend-regression",
        start_time=dt.datetime(2027, 1, 5, 9), end_time=dt.datetime(2027, 1, 5, 10),
        model_type="hashed_ridge", params={"hash_dim": "262144"}, metrics={"rmse": 2900.5},
        model_path=f"{scratch_dir}/models/{rid}/model", input_schema="{}",
    )
    R.log_run(spark, runs_path, rec)
    runs = spark.read.parquet(runs_path)
    assert runs.count() == before + 1
    assert runs.select("run_id").distinct().count() == before + 1
    assert R.require_latest_run(runs, "/Teams/retail/spend-regression").run_id == rid
    R.register_model_version(spark, versions_path, runs, "m", rid, dt.datetime(2027, 1, 5, 10, 5))
    R.register_model_version(spark, versions_path, runs, "m", rid, dt.datetime(2027, 1, 5, 10, 6))
    with pytest.raises(ValueError):
        R.register_model_version(spark, versions_path, runs, "m", "0" * 32, dt.datetime(2027, 1, 5))
    nums = R.model_version_numbers(spark.read.parquet(versions_path)).where(F.col("name") == "m").collect()
    assert sorted(r.version for r in nums) == [1, 2]


def test_run_times_are_utc_wherever_python_runs(spark, scratch_dir, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        # A made-up run.
        record = R.run_record(
            spark, run_id="0" * 32, experiment="e", start_time=dt.datetime(2027, 1, 5, 9), end_time=None,
            model_type="hashed_ridge", params={}, metrics={}, model_path="m", input_schema=None,
        )
        R.log_run(spark, f"{scratch_dir}/runs", record)
        runs = spark.read.parquet(f"{scratch_dir}/runs")
        assert runs.select(F.date_format("start_time", "yyyy-MM-dd HH:mm")).first()[0] == "2027-01-05 09:00"
        R.register_model_version(spark, f"{scratch_dir}/versions", runs, "m", "0" * 32, dt.datetime(2027, 1, 5, 10, 5))
        versions = spark.read.parquet(f"{scratch_dir}/versions")
        assert versions.select(F.date_format("registered_at", "HH:mm")).first()[0] == "10:05"
    finally:
        monkeypatch.undo()
        time.tzset()
