"""Training jobs: clean, split, fit, evaluate, store, record, register.

Both jobs read the whole training table (no row cap unless asked), drop and
count rows whose label is unusable, fit on the training side only, evaluate
on the held-out side, store the fitted pipeline under the run, and only then
append the run record and a new model version.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators import metrics as MT
from spendcast.operators import models as M
from spendcast.operators import prepare as P
from spendcast.operators import registry as R
from spendcast.operators import split as S
from spendcast.sources.sinks import write_new
from spendcast.spec import DEFAULT_EXPERIMENT, DEFAULT_MODEL_NAME, DEFAULT_TRAIN_TABLE, PURCHASES, FeatureSpec


@dataclass(frozen=True)
class RunStore:
    """Where runs, model versions and model files live."""

    runs_path: str
    versions_path: str
    models_root: str

    def model_path(self, run_id: str) -> str:
        return f"{self.models_root.rstrip('/')}/{run_id}/model"


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _labelled(raw: DataFrame, spec: FeatureSpec, table_name: str) -> DataFrame:
    """Usable-label rows, with the key, after checking the required columns."""
    P.require_columns(raw, P.training_required(spec), table_name)
    return P.feature_label_view(raw, spec, keep_key=True)


def _side_counts(raw: DataFrame, sided: DataFrame) -> tuple[int, int, int]:
    """(train, valid, dropped) rows; ``sided`` is cached, and a plain table
    count is answered from file metadata, so no extra parsing pass runs."""
    c = sided.agg(
        F.count_if(F.col("side") == S.TRAIN).alias("t"), F.count_if(F.col("side") == S.VALID).alias("v")
    ).first()
    return c["t"], c["v"], raw.count() - c["t"] - c["v"]


def record_and_register(
    spark: SparkSession,
    store: RunStore,
    *,
    run_id: str,
    experiment: str,
    model_name: str,
    started: dt.datetime,
    model_type: str,
    params: dict,
    metrics: dict,
    input_schema: str,
) -> None:
    record = R.run_record(
        spark, run_id=run_id, experiment=experiment, start_time=started, end_time=now(),
        model_type=model_type, params=params, metrics=metrics,
        model_path=store.model_path(run_id), input_schema=input_schema,
    )
    R.log_run(spark, store.runs_path, record)
    runs = spark.read.parquet(store.runs_path)
    R.register_model_version(spark, store.versions_path, runs, model_name, run_id, now())


def _result(spark: SparkSession, row: dict, metric_names: list[str]) -> DataFrame:
    schema = (
        "run_id string, model_type string, train_rows bigint, valid_rows bigint, dropped_rows bigint, "
        + ", ".join(f"{m} double" for m in metric_names)
    )
    keys = ["run_id", "model_type", "train_rows", "valid_rows", "dropped_rows", *metric_names]
    return spark.createDataFrame([tuple(row[k] for k in keys)], schema)


def train_linear_job(
    spark: SparkSession,
    raw: DataFrame,
    store: RunStore,
    *,
    experiment: str = DEFAULT_EXPERIMENT,
    model_name: str = DEFAULT_MODEL_NAME,
    table_name: str = DEFAULT_TRAIN_TABLE,
    hash_dim: int = M.HASH_DIM,
    reg_param: float = 0.1,
    elastic_net: float = 0.0,
    max_iter: int = 50,
    seed: int = 42,
    spec: FeatureSpec = PURCHASES,
) -> DataFrame:
    """Hashed ridge on a keyed 80/20 split of line_id; returns the run's summary row."""
    started = now()
    view = _labelled(raw, spec, table_name)
    sided = S.keyed_hash_split(view, key=spec.key, seed=seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = sided.where(F.col("side") == S.TRAIN)
        valid = sided.where(F.col("side") == S.VALID)
        model = M.fit_hashed_ridge(train, spec, hash_dim, reg_param, elastic_net, max_iter, stored=True)
        run_id = R.new_run_id()
        M.save_model(model, store.model_path(run_id))
        saved = M.load_model(store.model_path(run_id))
        m = MT.regression_metrics(M.predict(saved, valid)).first()
        n_train, n_valid, dropped = _side_counts(raw, sided)
    finally:
        sided.unpersist()
    metrics = {"rmse": m["rmse"], "mae": m["mae"], "r2": m["r2"]}
    record_and_register(
        spark, store, run_id=run_id, experiment=experiment, model_name=model_name, started=started,
        model_type="hashed_ridge",
        params={"hash_dim": hash_dim, "reg_param": reg_param, "elastic_net": elastic_net, "max_iter": max_iter},
        metrics=metrics,
        input_schema=view.select(*spec.features).schema.json(),
    )
    return _result(
        spark,
        {"run_id": run_id, "model_type": "hashed_ridge", "train_rows": n_train, "valid_rows": n_valid,
         "dropped_rows": dropped, **metrics},
        ["rmse", "mae", "r2"],
    )


def save_signature(model_dir: str, inputs: DataFrame, predictions: DataFrame) -> None:
    """Store input and output schema and five input example rows beside a model."""
    spark = inputs.sparkSession
    signature = {
        "inputs": json.loads(inputs.schema.json()),
        "outputs": json.loads(predictions.select("prediction").schema.json()),
    }
    spark.createDataFrame([(json.dumps(signature),)], "signature string").coalesce(1).write.mode(
        "errorifexists"
    ).text(f"{model_dir}/signature")
    write_new(P.row_cap(inputs, 5).coalesce(1), f"{model_dir}/input_example")


def train_boosted_job(
    spark: SparkSession,
    raw: DataFrame,
    store: RunStore,
    *,
    experiment: str = DEFAULT_EXPERIMENT,
    model_name: str = DEFAULT_MODEL_NAME,
    table_name: str = DEFAULT_TRAIN_TABLE,
    sample_n: int | None = None,
    max_iter: int = 300,
    learning_rate: float = 0.08,
    seed: int = 42,
    spec: FeatureSpec = PURCHASES,
) -> DataFrame:
    """Boosted trees on an exact seeded 80/20 split; returns the run's summary row."""
    started = now()
    capped = P.row_cap(raw, sample_n)
    view = _labelled(capped, spec, table_name)
    sided = S.exact_split(view, 0.2, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = sided.where(F.col("side") == S.TRAIN)
        valid = sided.where(F.col("side") == S.VALID)
        model = M.fit_boosted_trees(train, spec, max_iter=max_iter, learning_rate=learning_rate, seed=seed, stored=True)
        run_id = R.new_run_id()
        path = store.model_path(run_id)
        M.save_model(model, path)
        saved = M.load_model(path)
        inputs = train.select(*spec.features)
        save_signature(path.rsplit("/", 1)[0], inputs, M.predict(saved, inputs))
        m = MT.regression_metrics(M.predict(saved, valid)).first()
        n_train, n_valid, dropped = _side_counts(capped, sided)
    finally:
        sided.unpersist()
    metrics = {"mse": m["mse"], "rmse": m["rmse"], "r2": m["r2"]}
    record_and_register(
        spark, store, run_id=run_id, experiment=experiment, model_name=model_name, started=started,
        model_type="boosted_trees",
        params={"train_table": table_name, "sample_n": sample_n if sample_n and sample_n > 0 else "full",
                "model_type": "boosted_trees", "max_iter": max_iter, "learning_rate": learning_rate},
        metrics=metrics,
        input_schema=view.select(*spec.features).schema.json(),
    )
    return _result(
        spark,
        {"run_id": run_id, "model_type": "boosted_trees", "train_rows": n_train, "valid_rows": n_valid,
         "dropped_rows": dropped, **metrics},
        ["mse", "rmse", "r2"],
    )


def evaluate_holdout(model_path: str, raw: DataFrame, spec: FeatureSpec = PURCHASES, seed: int = 42) -> DataFrame:
    """Metrics of a saved model on the keyed validation side (distinct labelled lines)."""
    lines = P.dedupe_lines(P.feature_label_view(raw, spec, keep_key=True), spec.key)
    valid = S.keyed_hash_split(lines, spec.key, seed).where(F.col("side") == S.VALID)
    return MT.regression_metrics(M.predict(M.load_model(model_path), valid))


def holdout_residuals_by_segment(
    model_path: str,
    raw: DataFrame,
    segments: tuple[str, ...] = ("City_Category", "Age"),
    spec: FeatureSpec = PURCHASES,
    seed: int = 42,
) -> DataFrame:
    """Residual statistics of a saved model on the keyed validation side, per segment."""
    lines = P.dedupe_lines(P.feature_label_view(raw, spec, keep_key=True), spec.key)
    valid = S.keyed_hash_split(lines, spec.key, seed).where(F.col("side") == S.VALID)
    return MT.residuals_by_segment(M.predict(M.load_model(model_path), valid), list(segments))
