"""Training runs and registered model versions, kept as Spark tables.

``runs``: one row per training run (id, experiment, times, status, model
kind, params and metrics maps, stored model location, input schema).
``model_versions``: one row per registration (name, run_id, registered_at);
version numbers are derived on read, so concurrent appends never fight over
a counter. Both tables only grow by appends.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.functions.numeric import lenient_number
from spendcast.operators.ordering import number_rows
from spendcast.sources.sinks import append_table

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("model_path", T.StringType()),
    T.StructField("input_schema", T.StringType()),
])

VERSIONS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])


def servable(runs: DataFrame) -> Column:
    return (F.col("status") == "FINISHED") & F.col("model_path").isNotNull()


def latest_run(runs: DataFrame, experiment: str) -> DataFrame:
    """Newest finished run of the experiment with a stored model (ties: smallest id)."""
    candidates = runs.where((F.col("experiment") == experiment) & servable(runs))
    top = candidates.orderBy(F.col("start_time").desc(), F.col("run_id").asc()).limit(1)
    return top.select("run_id", "experiment", "start_time", "model_type", "model_path")


def require_latest_run(runs: DataFrame, experiment: str):
    """The latest_run row, or ValueError naming the experiment when there is none."""
    row = latest_run(runs, experiment).first()
    if row is None:
        raise ValueError(f"no finished run with a stored model in experiment {experiment!r}")
    return row


def new_run_id() -> str:
    return uuid.uuid4().hex


def run_record(
    spark: SparkSession,
    *,
    run_id: str,
    experiment: str,
    start_time: dt.datetime,
    end_time: dt.datetime | None,
    model_type: str,
    params: Mapping[str, object],
    metrics: Mapping[str, float | None],
    model_path: str | None,
    input_schema: str | None,
    status: str = "FINISHED",
) -> DataFrame:
    row = (
        run_id, experiment, _utc(start_time), _utc(end_time) if end_time else None,
        status, model_type, {k: str(v) for k, v in params.items()},
        {k: (float(v) if v is not None else None) for k, v in metrics.items()},
        model_path, input_schema,
    )
    return spark.createDataFrame([row], RUNS_SCHEMA)


def _utc(t: dt.datetime) -> dt.datetime:
    """The same instant with its zone; a time without one is read as UTC.

    Spark would take a time without a zone as local to the Python process.
    """
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t


def log_run(spark: SparkSession, runs_path: str, record: DataFrame) -> None:
    """Append one run record. Call only after the run's model is stored."""
    append_table(record.select(*RUNS_SCHEMA.fieldNames()), runs_path)


def register_model_version(
    spark: SparkSession,
    versions_path: str,
    runs: DataFrame,
    name: str,
    run_id: str,
    clock: dt.datetime,
) -> None:
    """Append a registration; an unknown run is an error and appends nothing."""
    if runs.where(F.col("run_id") == run_id).limit(1).count() == 0:
        raise ValueError(f"cannot register unknown run {run_id!r} as {name!r}")
    row = spark.createDataFrame([(name, run_id, _utc(clock))], VERSIONS_SCHEMA)
    append_table(row, versions_path)


def model_version_numbers(versions: DataFrame) -> DataFrame:
    """Versions 1, 2, 3 per name in (registered_at, run_id) order.

    Numbered with range-partitioned positions, so the one name holding most
    registrations is not numbered in a single task.
    """
    numbered = number_rows(
        versions.select("name", "run_id", "registered_at"),
        [F.col("registered_at"), F.col("run_id")],
        partition_by=["name"],
        position_col="version",
    )
    return numbered.select("name", "version", "run_id", "registered_at")


def latest_model_version(versions: DataFrame, runs: DataFrame) -> DataFrame:
    numbered = model_version_numbers(versions)
    usable_runs = runs.where(servable(runs)).select("run_id", "model_type", "model_path")
    usable = numbered.join(usable_runs, "run_id")
    best = usable.groupBy("name").agg(
        F.max_by(F.struct("version", "run_id", "registered_at", "model_type", "model_path"), F.col("version")).alias("v")
    )
    return best.select("name", "v.version", "v.run_id", "v.registered_at", "v.model_type", "v.model_path")


def orphan_model_versions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    numbered = model_version_numbers(versions)
    r = runs.select("run_id", "status", "model_path", F.lit(True).alias("_present"))
    joined = numbered.join(r, "run_id", "left")
    problem = (
        F.when(F.col("_present").isNull(), F.lit("missing_run"))
        .when((F.col("status") != "FINISHED") | F.col("model_path").isNull(), F.lit("run_not_finished"))
    )
    return joined.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "name", "version", "run_id", "problem", "status"
    )


def best_run_by_metric(runs: DataFrame, metric: str = "rmse") -> DataFrame:
    value = F.col("metrics")[metric]
    candidates = runs.where(
        (F.col("status") == "FINISHED") & value.isNotNull() & ~F.isnan(value)
    ).withColumn("_m", value)
    best = candidates.groupBy("experiment").agg(
        F.min_by(
            F.struct("run_id", "model_type", F.col("_m").alias(metric), F.col("metrics")["r2"].alias("r2")),
            F.struct("_m", "start_time", "run_id"),
        ).alias("b")
    )
    return best.select("experiment", "b.run_id", "b.model_type", f"b.{metric}", "b.r2")


def run_metrics_long(runs: DataFrame) -> DataFrame:
    return runs.select(
        "run_id", "experiment", "model_type", "start_time",
        F.explode("metrics").alias("metric", "value"),
    )


def run_params_long(runs: DataFrame) -> DataFrame:
    exploded = runs.select("run_id", F.explode("params").alias("param", "value"))
    return exploded.withColumn("numeric_value", lenient_number("value"))


def history_run_lineage(history: DataFrame, runs: DataFrame, versions: DataFrame) -> DataFrame:
    per_run = history.groupBy("run_id").agg(
        F.count("*").alias("monitor_rows"),
        F.min("timestamp_utc").alias("first_timestamp"),
        F.max("timestamp_utc").alias("last_timestamp"),
    )
    names = versions.groupBy("run_id").agg(F.array_sort(F.collect_set("name")).alias("registered_names"))
    out = (
        per_run.join(runs.select("run_id", "experiment", "model_type"), "run_id", "left")
        .join(names, "run_id", "left")
    )
    return out.select(
        "run_id", "monitor_rows", "first_timestamp", "last_timestamp", "experiment", "model_type",
        F.coalesce(F.col("registered_names"), F.array().cast("array<string>")).alias("registered_names"),
    )
