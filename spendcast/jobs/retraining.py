"""Score week by week, and train a new model whenever predictions drift."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.numeric import is_finite, lenient_number
from spendcast.functions.time import day_start, utc_day
from spendcast.jobs.tables import stored_parts
from spendcast.jobs.training import RunStore, now, record_and_register
from spendcast.operators import history as H
from spendcast.operators import metrics as MT
from spendcast.operators import models as M
from spendcast.operators import predictions as PR
from spendcast.operators import prepare as P
from spendcast.operators import registry as R
from spendcast.sources.sinks import append_table, write_version
from spendcast.spec import (
    DEFAULT_EXPERIMENT, DEFAULT_MODEL_NAME, DEFAULT_PRED_TABLE, DEFAULT_TEST_TABLE, DEFAULT_TRAIN_TABLE, PURCHASES, FeatureSpec,
)

RETRAINING_SCHEMA = (
    "week date, lines bigint, trained_week date, pred_mean double, pred_stddev double, "
    "mean_pct_change double, std_pct_change double, status string, reasons array<string>"
)
WEEK = dt.timedelta(days=7)


def train_until(
    train: DataFrame, end: dt.date, store: RunStore, *, experiment: str = DEFAULT_EXPERIMENT,
    model_name: str = DEFAULT_MODEL_NAME, table_name: str = DEFAULT_TRAIN_TABLE, spec: FeatureSpec = PURCHASES,
) -> str:
    """Fit the linear model to all lines loaded before the UTC day ``end``; store,
    record and register it. Returns its run.

    All lines train, so the recorded errors are those on the training lines.
    """
    started = now()
    view = P.feature_label_view(train.where(F.col("loaded_at") < day_start(end)), spec, keep_key=True)
    lines = P.dedupe_lines(view.where(is_finite("label")), spec.key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # A number that no line has yet would be the same for all, and so have no weight.
        filled = lines.agg(*[F.count_if(is_finite(c)).alias(c) for c in spec.numeric]).first()
        seen = replace(spec, numeric=tuple(c for c in spec.numeric if filled[c]))
        model = M.fit_hashed_ridge(lines, seen, stored=True)
        errors = MT.regression_metrics(M.predict(model, lines)).first()
    finally:
        lines.unpersist()
    run_id = R.new_run_id()
    M.save_model(model, store.model_path(run_id))
    record_and_register(
        train.sparkSession, store, run_id=run_id, experiment=experiment, model_name=model_name, started=started,
        model_type="hashed_ridge", params={"train_table": table_name, "loaded_before": end.isoformat()},
        metrics={f"train_{m}": errors[m] for m in ("rmse", "mae", "r2") if errors[m] is not None},
        input_schema=view.select(*spec.features).schema.json(),
    )
    return run_id


def retrain_on_drift(
    spark: SparkSession, score: DataFrame, train: DataFrame, store: RunStore, *, pred_path: str, history_path: str,
    test_table: str = DEFAULT_TEST_TABLE, pred_table: str = DEFAULT_PRED_TABLE,
    max_mean: float = 0.15, max_std: float = 0.25, spec: FeatureSpec = PURCHASES,
) -> DataFrame:
    """Replay the scoring lines by the UTC week they were loaded in; one row a week.

    Each week is scored with the model in service, its predictions are stored
    under ``pred_path/week=MONDAY`` and one monitoring row is appended. The week
    is compared with the first one that the same model scored. After drift, a
    new model learns from all lines loaded by the week's end and serves from the
    next week on. Weeks before the first labelled line have no model and no row.
    Lines delivered again count once; lines without a load time belong to no week.
    """
    lines = P.dedupe_lines(score.where("loaded_at IS NOT NULL"), spec.key)
    staged = stored_parts(spark, lines.withColumn("week", F.trunc(utc_day("loaded_at"), "week")), ["week"], spec.key)
    first = train.where(is_finite(lenient_number(spec.label))).agg(F.min(utc_day("loaded_at"))).first()[0]

    rows, model, run_id, trained = [], None, None, None
    for week, count in staged.groupBy("week").count().orderBy("week").collect():
        end = week + WEEK
        if first is None or first >= end:
            continue
        if model is None:
            run_id, trained = train_until(train, end, store, spec=spec), week
            model = M.load_model(store.model_path(run_id))
        prepared = P.scoring_projection(staged.where(F.col("week") == F.lit(week)), spec, keep=(spec.key,))
        written = spark.read.parquet(write_version(M.predict(model, prepared), f"{pred_path}/week={week}"))
        clock = dt.datetime.combine(end, dt.time())
        extra = {"week": week, "trained_week": trained}
        append_table(PR.monitoring_record(written, clock, run_id, test_table, pred_table, extra), history_path)
        served = spark.read.parquet(history_path).where(F.col("run_id") == run_id)
        found = H.drift_check(served, "first", max_mean, max_std).first()
        rows.append((
            week, count, trained, found["latest_pred_mean"], found["latest_pred_stddev"],
            found["mean_pct_change"], found["std_pct_change"], found["status"], found["reasons"],
        ))
        if found["status"] == "drift_detected":
            run_id, trained = train_until(train, end, store, spec=spec), week
            model = M.load_model(store.model_path(run_id))
    return spark.createDataFrame(rows, RETRAINING_SCHEMA)
