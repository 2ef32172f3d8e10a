"""Reports over the training-run and model-version tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators import registry as R
from spendcast.sources import read_table
from spendcast.spec import DEFAULT_EXPERIMENT


def _runs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "model_runs")


def _versions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "model_versions")


def latest_run(spark: SparkSession, tables: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The run a scoring job loads; ValueError when the experiment has none."""
    runs = _runs(spark, tables)
    R.require_latest_run(runs, experiment)
    return R.latest_run(runs, experiment)


def model_version_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Registrations numbered 1, 2, 3 per model name."""
    return R.model_version_numbers(_versions(spark, tables))


def latest_model_version(spark: SparkSession, tables: str) -> DataFrame:
    """Newest servable version of each model name."""
    return R.latest_model_version(_versions(spark, tables), _runs(spark, tables))


def best_run_by_metric(spark: SparkSession, tables: str) -> DataFrame:
    """Finished run with the lowest validation RMSE per experiment."""
    return R.best_run_by_metric(_runs(spark, tables))


def run_metrics_long(spark: SparkSession, tables: str) -> DataFrame:
    """One row per run and metric."""
    return R.run_metrics_long(_runs(spark, tables))


def run_params_long(spark: SparkSession, tables: str) -> DataFrame:
    """One row per run and parameter, with a numeric reading."""
    return R.run_params_long(_runs(spark, tables))


def orphan_model_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Versions whose run is missing or cannot be served."""
    return R.orphan_model_versions(_versions(spark, tables), _runs(spark, tables))


def history_run_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Monitoring history tied back to runs, experiments and registered names."""
    history = read_table(spark, tables, "monitor_history")
    return R.history_run_lineage(history, _runs(spark, tables), _versions(spark, tables))


LATEST_RUN_SQL = """
SELECT run_id, experiment, start_time, model_type, model_path FROM model_runs
WHERE experiment = '/Teams/retail/spend-regression' AND status = 'FINISHED' AND model_path IS NOT NULL
ORDER BY start_time DESC, run_id ASC LIMIT 1"""

MODEL_VERSION_NUMBERS_SQL = """
SELECT name, row_number() OVER (PARTITION BY name ORDER BY registered_at, run_id) AS version, run_id, registered_at
FROM model_versions"""

LATEST_MODEL_VERSION_SQL = f"""
WITH v AS ({MODEL_VERSION_NUMBERS_SQL}),
u AS (SELECT v.*, r.model_type, r.model_path FROM v JOIN model_runs r USING (run_id)
      WHERE r.status = 'FINISHED' AND r.model_path IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS k FROM u)
SELECT name, version, run_id, registered_at, model_type, model_path FROM b WHERE k = 1"""

ORPHAN_MODEL_VERSIONS_SQL = f"""
WITH v AS ({MODEL_VERSION_NUMBERS_SQL})
SELECT v.name, v.version, v.run_id,
       CASE WHEN r.run_id IS NULL THEN 'missing_run' ELSE 'run_not_finished' END AS problem, r.status
FROM v LEFT JOIN model_runs r USING (run_id)
WHERE r.run_id IS NULL OR r.status <> 'FINISHED' OR r.model_path IS NULL"""

BEST_RUN_BY_METRIC_SQL = """
WITH c AS (SELECT *, metrics['rmse'] AS m FROM model_runs
           WHERE status = 'FINISHED' AND metrics['rmse'] IS NOT NULL AND NOT isnan(metrics['rmse'])),
b AS (SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY m, start_time, run_id) AS k FROM c)
SELECT experiment, run_id, model_type, m AS rmse, metrics['r2'] AS r2 FROM b WHERE k = 1"""

RUN_METRICS_LONG_SQL = """
SELECT run_id, experiment, model_type, start_time, e.key AS metric, e.value AS value
FROM (SELECT *, unnest(map_entries(metrics)) AS e FROM model_runs)"""

RUN_PARAMS_LONG_SQL = """
SELECT run_id, e.key AS param, e.value AS value,
       TRY_CAST(CASE WHEN regexp_full_match(e.value, '\\s*[+-]?((\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?|NaN|Infinity)\\s*')
                     THEN trim(e.value) END AS DOUBLE) AS numeric_value
FROM (SELECT *, unnest(map_entries(params)) AS e FROM model_runs)"""

HISTORY_RUN_LINEAGE_SQL = """
WITH h AS (SELECT run_id, count(*) AS monitor_rows, min(timestamp_utc) AS first_timestamp,
                  max(timestamp_utc) AS last_timestamp FROM monitor_history GROUP BY run_id),
n AS (SELECT run_id, list_sort(list_distinct(list(name))) AS names FROM model_versions GROUP BY run_id)
SELECT h.run_id, h.monitor_rows, h.first_timestamp, h.last_timestamp, r.experiment, r.model_type,
       coalesce(n.names, []::VARCHAR[]) AS registered_names
FROM h LEFT JOIN model_runs r USING (run_id) LEFT JOIN n USING (run_id)"""
