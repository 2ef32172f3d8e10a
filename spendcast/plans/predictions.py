"""Reports over the prediction log (scored_purchases)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.jobs import profiles as PF
from spendcast.operators import accuracy as AC
from spendcast.operators import predictions as PR
from spendcast.operators.attribution import drift_attribution
from spendcast.plans.inputs import lenient_sql
from spendcast.session import new_scratch_dir
from spendcast.sources import read_table
from spendcast.spec import DEFAULT_PRED_TABLE, DEFAULT_TEST_TABLE, PURCHASES


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "scored_purchases")


def prediction_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Row count and prediction statistics of the main prediction table."""
    preds = _log(spark, tables).where(F.col("pred_table") == DEFAULT_PRED_TABLE)
    return PR.prediction_stats(preds)


def prediction_stats_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Daily prediction statistics per series, NULL and NaN counted apart."""
    return PR.prediction_stats_by_day(_log(spark, tables))


def segment_prediction_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Prediction statistics per series and age band."""
    return PR.segment_prediction_stats(_log(spark, tables))


def prediction_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate prediction quantiles of every scoring run."""
    return PR.prediction_quantiles_approx(_log(spark, tables))


def distinct_users_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct shoppers per series and day."""
    return PR.distinct_users_approx(_log(spark, tables))


def psi_prediction_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Population stability index of each series' latest run against its first."""
    return PR.psi_prediction_drift(_log(spark, tables))


def ks_prediction_drift(spark: SparkSession, tables: str) -> DataFrame:
    """KS distance of each series' latest run against the run before it."""
    return PR.ks_prediction_drift(_log(spark, tables))


MONITORING_CLOCK = dt.datetime(2027, 1, 5, 12, 0, 0, 654321)


def monitoring_record(spark: SparkSession, tables: str, clock: dt.datetime = MONITORING_CLOCK) -> DataFrame:
    """The history row for the latest run of the main series, at a fixed clock."""
    run = PR.latest_run_rows(_log(spark, tables), DEFAULT_PRED_TABLE)
    run_id = run.agg(F.min("run_id")).scalar()
    return PR.monitoring_record(
        run, clock, run_id, DEFAULT_TEST_TABLE, DEFAULT_PRED_TABLE, extra={"scorer_version": "v2"}
    )


def backfill_rows(spark: SparkSession, tables: str) -> DataFrame:
    """History-shaped rows rebuilt from the prediction log, one per run."""
    return PR.run_rows(_log(spark, tables))


def realized_accuracy_report(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy of every served model on the purchases that followed its predictions."""
    return AC.realized_accuracy(_log(spark, tables), read_table(spark, tables, "purchase_train"))


def prediction_profile_job(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize every scoring run, then compare weeks from the summaries."""
    path = new_scratch_dir(spark, "profiles")
    PF.profile_new_runs(spark, _log(spark, tables), path)
    return PF.weekly_profile(spark, path)


def drift_attribution_report(spark: SparkSession, tables: str) -> DataFrame:
    """What moved each series' mean prediction since its first run."""
    return drift_attribution(_log(spark, tables))


_USABLE = "prediction IS NOT NULL AND NOT isnan(prediction)"

PREDICTION_STATS_SQL = """
SELECT count(*) AS row_count, avg(prediction) AS pred_mean, stddev_samp(prediction) AS pred_stddev,
       min(prediction) AS pred_min, max(prediction) AS pred_max
FROM scored_purchases WHERE pred_table = 'retail_ml.scoring.spend_predictions'"""

PREDICTION_STATS_BY_DAY_SQL = f"""
SELECT pred_table, CAST(scored_at AS DATE) AS day, count(DISTINCT scored_at) AS runs, count(*) AS rows,
       count(*) FILTER (WHERE prediction IS NULL) AS null_predictions,
       count(*) FILTER (WHERE isnan(prediction)) AS nan_predictions,
       avg(prediction) FILTER (WHERE {_USABLE}) AS mean,
       stddev_samp(prediction) FILTER (WHERE {_USABLE}) AS stddev,
       min(prediction) FILTER (WHERE {_USABLE}) AS min,
       max(prediction) FILTER (WHERE {_USABLE}) AS max
FROM scored_purchases GROUP BY ALL"""

SEGMENT_PREDICTION_STATS_SQL = f"""
SELECT pred_table, Age, count(*) AS rows, count(*) FILTER (WHERE {_USABLE}) AS usable,
       avg(prediction) FILTER (WHERE {_USABLE}) AS mean,
       stddev_samp(prediction) FILTER (WHERE {_USABLE}) AS stddev,
       min(prediction) FILTER (WHERE {_USABLE}) AS min,
       max(prediction) FILTER (WHERE {_USABLE}) AS max
FROM scored_purchases GROUP BY ALL"""

_PSI_BIN = "CASE WHEN prediction < 2000 THEN 0 WHEN prediction >= 20000 THEN 10 ELSE CAST(floor(prediction / 2000) AS INTEGER) END"

PSI_PREDICTION_DRIFT_SQL = f"""
WITH e AS (SELECT pred_table, min(scored_at) AS b_at, max(scored_at) AS c_at FROM scored_purchases GROUP BY pred_table),
bins AS (SELECT range AS bin FROM range(0, 11)),
u AS (SELECT s.pred_table, s.scored_at, {_PSI_BIN} AS bin FROM scored_purchases s WHERE {_USABLE}),
b AS (SELECT e.pred_table, bins.bin,
             (SELECT count(*) FROM u WHERE u.pred_table = e.pred_table AND u.scored_at = e.b_at AND u.bin = bins.bin) AS nb,
             (SELECT count(*) FROM u WHERE u.pred_table = e.pred_table AND u.scored_at = e.c_at AND u.bin = bins.bin) AS nc
      FROM e CROSS JOIN bins),
t AS (SELECT pred_table, sum(nb) AS bn, sum(nc) AS cn FROM b GROUP BY pred_table),
s AS (SELECT b.pred_table,
             CASE WHEN nb = 0 THEN 0.0001 ELSE nb / bn END AS bs,
             CASE WHEN nc = 0 THEN 0.0001 ELSE nc / cn END AS cs, bn, cn
      FROM b JOIN t USING (pred_table))
SELECT e.pred_table, e.b_at AS baseline_scored_at, e.c_at AS current_scored_at,
       CAST(max(bn) AS BIGINT) AS baseline_n, CAST(max(cn) AS BIGINT) AS current_n,
       CASE WHEN max(bn) > 0 AND max(cn) > 0 THEN sum((cs - bs) * ln(cs / bs)) END AS psi
FROM e JOIN s USING (pred_table) GROUP BY ALL"""

KS_PREDICTION_DRIFT_SQL = f"""
WITH r AS (SELECT DISTINCT pred_table, scored_at FROM scored_purchases),
rk AS (SELECT *, row_number() OVER (PARTITION BY pred_table ORDER BY scored_at DESC) AS k FROM r),
p AS (SELECT pred_table, max(scored_at) FILTER (WHERE k = 1) AS c_at, max(scored_at) FILTER (WHERE k = 2) AS p_at
      FROM rk GROUP BY pred_table HAVING count(*) >= 2),
v AS (SELECT s.pred_table, s.prediction AS x, s.scored_at = p.c_at AS cur
      FROM scored_purchases s JOIN p ON s.pred_table = p.pred_table AND s.scored_at IN (p.c_at, p.p_at)
      WHERE {_USABLE}),
n AS (SELECT pred_table, count(*) FILTER (WHERE cur) AS nc, count(*) FILTER (WHERE NOT cur) AS np FROM v GROUP BY pred_table),
g AS (SELECT pred_table, x, count(*) FILTER (WHERE cur) AS c, count(*) FILTER (WHERE NOT cur) AS q FROM v GROUP BY ALL),
cdf AS (SELECT g.pred_table, sum(c) OVER w / nc AS fc, sum(q) OVER w / np AS fp
        FROM g JOIN n USING (pred_table)
        WINDOW w AS (PARTITION BY g.pred_table ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT pred_table, max(abs(fc - fp)) AS ks FROM cdf GROUP BY pred_table)
SELECT p.pred_table, p.p_at AS previous_scored_at, p.c_at AS current_scored_at,
       CAST(coalesce(n.np, 0) AS BIGINT) AS previous_n, CAST(coalesce(n.nc, 0) AS BIGINT) AS current_n,
       CASE WHEN n.np > 0 AND n.nc > 0 THEN k.ks END AS ks
FROM p LEFT JOIN n USING (pred_table) LEFT JOIN k USING (pred_table)"""

MONITORING_RECORD_SQL = """
WITH s AS (SELECT * FROM scored_purchases WHERE pred_table = 'retail_ml.scoring.spend_predictions'),
r AS (SELECT * FROM s WHERE scored_at = (SELECT max(scored_at) FROM s))
SELECT '2027-01-05T12:00:00Z' AS timestamp_utc, min(run_id) AS run_id,
       'retail_ml.inputs.purchase_score' AS test_table, 'retail_ml.scoring.spend_predictions' AS pred_table,
       count(*) AS row_count, avg(prediction) AS pred_mean, stddev_samp(prediction) AS pred_stddev,
       min(prediction) AS pred_min, max(prediction) AS pred_max,
       TIMESTAMP '2027-01-05 12:00:00.654321' AS logged_at, MAP {'scorer_version': 'v2'} AS extra
FROM r"""

BACKFILL_ROWS_SQL = """
SELECT strftime(scored_at, '%Y-%m-%dT%H:%M:%SZ') AS timestamp_utc, min(run_id) AS run_id, pred_table,
       count(*) AS row_count, avg(prediction) AS pred_mean, stddev_samp(prediction) AS pred_stddev,
       min(prediction) AS pred_min, max(prediction) AS pred_max, scored_at AS logged_at
FROM scored_purchases GROUP BY scored_at, pred_table"""

REALIZED_ACCURACY_REPORT_SQL = f"""
WITH a AS (
  SELECT DISTINCT ON (line_id) line_id, User_ID, Product_ID, purchased_at, {lenient_sql("Purchase")} AS actual
  FROM purchase_train WHERE isfinite({lenient_sql("Purchase")})),
p AS (
  SELECT s.pred_table, s.run_id, s.prediction - a.actual AS miss,
         row_number() OVER (PARTITION BY a.line_id, s.pred_table ORDER BY s.scored_at DESC, s.line_id DESC) AS k
  FROM a JOIN scored_purchases s USING (User_ID, Product_ID)
  WHERE s.scored_at <= a.purchased_at AND isfinite(s.prediction))
SELECT pred_table, run_id, count(*) AS purchases, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss ^ 2)) AS rmse
FROM p WHERE k = 1 GROUP BY pred_table, run_id"""

_FEATURE_VALUES = " UNION ALL ".join(
    [f"SELECT *, '{c}' AS column_name, {c} AS text_value, CAST(NULL AS DOUBLE) AS number_value FROM v" for c in PURCHASES.categorical]
    + [f"SELECT *, '{c}', NULL, CASE WHEN NOT isnan({c}) THEN {c} END FROM v" for c in PURCHASES.numeric]
)

DRIFT_ATTRIBUTION_REPORT_SQL = f"""
WITH u AS (SELECT * FROM scored_purchases WHERE isfinite(prediction)),
e AS (SELECT pred_table, min(scored_at) AS a, max(scored_at) AS b FROM u GROUP BY pred_table),
v AS (SELECT u.*, scored_at = a AS old, scored_at = b AS new FROM u JOIN e USING (pred_table)),
m AS (SELECT pred_table, count(*) FILTER (WHERE old) AS n0, count(*) FILTER (WHERE new) AS n1,
             (avg(prediction) FILTER (WHERE old) + avg(prediction) FILTER (WHERE new)) / 2 AS m FROM v GROUP BY pred_table),
l AS ({_FEATURE_VALUES}),
g AS (SELECT pred_table, column_name, text_value, number_value,
             count(*) FILTER (WHERE old) AS c0, count(*) FILTER (WHERE new) AS c1,
             avg(prediction) FILTER (WHERE old) AS p0, avg(prediction) FILTER (WHERE new) AS p1
      FROM l WHERE old OR new GROUP BY ALL),
s AS (SELECT g.*, c0 / n0 AS s0, c1 / n1 AS s1, coalesce(p0, p1) AS m0, coalesce(p1, p0) AS m1, m
      FROM g JOIN m USING (pred_table))
SELECT pred_table, column_name, text_value, number_value, s0 AS first_share, s1 AS latest_share,
       (s1 - s0) * ((m0 + m1) / 2 - m) AS mix_effect, (m1 - m0) * (s0 + s1) / 2 AS level_effect
FROM s"""
