"""Statistics of prediction tables and of the prediction log.

A scoring run is one (scored_at, pred_table). Statistics follow Spark's
double semantics, which are the ones the monitoring history records: NULL
predictions are ignored, NaN sorts above every number, so any NaN makes the
mean, stddev and max NaN while min skips it unless all values are NaN; one
value gives a NULL sample stddev.

Everything is a grouped aggregate with map-side combine, so a heavy series
costs one partial aggregate per task, not one task. Distribution drift (PSI,
KS) first reduces a run to counts per bin or per distinct value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.numeric import is_usable, usable_or_null
from spendcast.functions.time import utc_day, utc_stamp
from spendcast.operators.joins import broadcast_if_small
from spendcast.operators.ordering import prefix_sums
from spendcast.session import checkpoint_root

RUN = ("scored_at", "pred_table")


def stats_columns(p: Column | str = "prediction") -> list[Column]:
    """row_count (all rows) and mean/sample stddev/min/max of non-NULL predictions."""
    x = (F.col(p) if isinstance(p, str) else p).cast("double")
    return [
        F.count("*").alias("row_count"),
        F.avg(x).alias("pred_mean"),
        F.stddev_samp(x).alias("pred_stddev"),
        F.min(x).alias("pred_min"),
        F.max(x).alias("pred_max"),
    ]


def prediction_stats(predictions: DataFrame, prediction: str = "prediction") -> DataFrame:
    """One row summarising a prediction table; still one row when it is empty."""
    if prediction not in predictions.columns:
        raise ValueError(f"prediction table has no '{prediction}' column: {predictions.columns}")
    return predictions.agg(*stats_columns(prediction))


def usable_stats(p: str = "prediction") -> list[Column]:
    u = usable_or_null(p)
    return [
        F.avg(u).alias("mean"),
        F.stddev_samp(u).alias("stddev"),
        F.min(u).alias("min"),
        F.max(u).alias("max"),
    ]


def prediction_stats_by_day(log: DataFrame) -> DataFrame:
    return log.groupBy("pred_table", utc_day("scored_at").alias("day")).agg(
        F.count_distinct("scored_at").alias("runs"),
        F.count("*").alias("rows"),
        F.count_if(F.col("prediction").isNull()).alias("null_predictions"),
        F.count_if(F.isnan("prediction")).alias("nan_predictions"),
        *usable_stats(),
    )


def segment_prediction_stats(log: DataFrame, segment: str = "Age") -> DataFrame:
    return log.groupBy("pred_table", segment).agg(
        F.count("*").alias("rows"),
        F.count_if(is_usable("prediction")).alias("usable"),
        *usable_stats(),
    )


QUANTILE_LEVELS = (0.05, 0.25, 0.5, 0.75, 0.95)


def prediction_quantiles_approx(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per run: exact usable count and five quantiles from a bounded sketch.

    ``percentile_approx`` returns values present in the data with rank error
    at most m / accuracy.
    """
    u = usable_or_null("prediction")
    q = F.percentile_approx(u, list(QUANTILE_LEVELS), accuracy)
    out = log.groupBy(*RUN).agg(F.count(u).alias("m"), q.alias("_q"))
    names = ["q05", "q25", "q50", "q75", "q95"]
    return out.select(*RUN, "m", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_users_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per series and UTC day: exact rows and HyperLogLog++ distinct shoppers."""
    return log.groupBy("pred_table", utc_day("scored_at").alias("day")).agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("User_ID", rsd).alias("users"),
    )


def run_rows(log: DataFrame) -> DataFrame:
    """One monitoring-history-shaped row per scoring run of the log."""
    runs = log.groupBy(*RUN).agg(F.min("run_id").alias("run_id"), *stats_columns("prediction"))
    return runs.select(
        utc_stamp("scored_at").alias("timestamp_utc"),
        "run_id", "pred_table", "row_count", "pred_mean", "pred_stddev", "pred_min", "pred_max",
        F.col("scored_at").alias("logged_at"),
    )


def latest_run_rows(log: DataFrame, pred_table: str) -> DataFrame:
    """The rows of the newest scoring run of one series."""
    series = log.where(F.col("pred_table") == pred_table)
    newest = series.agg(F.max("scored_at")).scalar()
    return series.where(F.col("scored_at") == newest)


HISTORY_COLUMNS = (
    "timestamp_utc", "run_id", "test_table", "pred_table", "row_count",
    "pred_mean", "pred_stddev", "pred_min", "pred_max", "logged_at", "extra",
)


def monitoring_record(
    predictions: DataFrame,
    clock: dt.datetime,
    run_id: str | Column,
    test_table: str,
    pred_table: str,
    extra: Mapping[str, object] | None = None,
) -> DataFrame:
    """The one history row for a scoring run, from its prediction table.

    ``clock`` is a UTC instant; timestamp_utc is it truncated to the second.
    Extra entries naming an output column overwrite that column; the rest are
    kept as text in the ``extra`` map.
    """
    if clock.tzinfo is not None:
        clock = clock.astimezone(dt.timezone.utc).replace(tzinfo=None)
    stats = prediction_stats(predictions)
    rid = run_id if isinstance(run_id, Column) else F.lit(run_id)
    values: dict[str, Column] = {
        "timestamp_utc": F.lit(clock.replace(microsecond=0).isoformat() + "Z"),
        "run_id": rid.cast("string"),
        "test_table": F.lit(test_table),
        "pred_table": F.lit(pred_table),
        "row_count": F.col("row_count").cast("long"),
        "pred_mean": F.col("pred_mean"),
        "pred_stddev": F.col("pred_stddev"),
        "pred_min": F.col("pred_min"),
        "pred_max": F.col("pred_max"),
        "logged_at": _utc_instant(clock),
    }
    leftovers = {}
    for k, v in (extra or {}).items():
        if k in values and k != "extra":
            values[k] = F.lit(v).cast(_HISTORY_TYPES[k])
        else:
            leftovers[k] = v
    extra_col = (
        F.create_map(*[x for k, v in leftovers.items() for x in (F.lit(str(k)), F.lit(str(v)))])
        if leftovers else F.lit(None).cast("map<string,string>")
    )
    values["extra"] = extra_col
    return stats.select(*[values[c].alias(c) for c in HISTORY_COLUMNS])


def _utc_instant(clock: dt.datetime) -> Column:
    """A naive UTC datetime as a timestamp, whatever the session zone."""
    micros = (clock - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


_HISTORY_TYPES = {
    "timestamp_utc": "string", "run_id": "string", "test_table": "string", "pred_table": "string",
    "row_count": "bigint", "pred_mean": "double", "pred_stddev": "double", "pred_min": "double",
    "pred_max": "double", "logged_at": "timestamp",
}


PSI_EDGES = tuple(range(2000, 20001, 2000))
PSI_FLOOR = 0.0001


def _psi_bin(p: Column) -> Column:
    """11 spend bins: below 2000, [2000, 4000) ... [18000, 20000), 20000 and above."""
    return (
        F.when(p < PSI_EDGES[0], F.lit(0))
        .when(p >= PSI_EDGES[-1], F.lit(len(PSI_EDGES)))
        .otherwise(F.floor(p / 2000).cast("int"))
    )


def _series_ends(log: DataFrame) -> DataFrame:
    return log.groupBy("pred_table").agg(
        F.min("scored_at").alias("baseline_scored_at"),
        F.max("scored_at").alias("current_scored_at"),
    )


def _share(x: Column, n: Column) -> Column:
    """Bin share of a run; an empty bin counts as 0.0001 so the log stays finite."""
    return F.when(x == 0, F.lit(PSI_FLOOR)).otherwise(F.try_divide(x, n))


def psi_prediction_drift(log: DataFrame) -> DataFrame:
    """Population stability index of each series' latest run against its first."""
    ends = _series_ends(log)
    binned = (
        log.where(is_usable("prediction"))
        .groupBy("pred_table", "scored_at", _psi_bin(F.col("prediction")).alias("bin"))
        .agg(F.count("*").alias("n"))
    )
    at_ends = binned.join(ends, "pred_table").where(
        (F.col("scored_at") == F.col("baseline_scored_at")) | (F.col("scored_at") == F.col("current_scored_at"))
    )
    per_bin = at_ends.groupBy("pred_table", "bin").agg(
        F.sum(F.when(F.col("scored_at") == F.col("baseline_scored_at"), F.col("n")).otherwise(0)).alias("b"),
        F.sum(F.when(F.col("scored_at") == F.col("current_scored_at"), F.col("n")).otherwise(0)).alias("c"),
    )
    totals = per_bin.groupBy("pred_table").agg(
        F.sum("b").alias("baseline_n"), F.sum("c").alias("current_n"),
        F.collect_list(F.struct("bin", "b", "c")).alias("_bins"),
    )
    # _bins holds at most 11 entries per series; bins absent from both runs
    # contribute (0.0001 - 0.0001) * ln(1) = 0.
    term = F.aggregate(
        F.col("_bins"), F.lit(0.0),
        lambda acc, e: acc + (_share(e["c"], F.col("current_n")) - _share(e["b"], F.col("baseline_n")))
        * F.ln(_share(e["c"], F.col("current_n")) / _share(e["b"], F.col("baseline_n"))),
    )
    scored = totals.select(
        "pred_table", "baseline_n", "current_n",
        F.when((F.col("baseline_n") > 0) & (F.col("current_n") > 0), term).alias("psi"),
    )
    out = ends.join(scored, "pred_table", "left")
    return out.select(
        "pred_table", "baseline_scored_at", "current_scored_at",
        F.coalesce(F.col("baseline_n"), F.lit(0)).cast("long").alias("baseline_n"),
        F.coalesce(F.col("current_n"), F.lit(0)).cast("long").alias("current_n"),
        "psi",
    )


def ks_prediction_drift(log: DataFrame) -> DataFrame:
    """Two-sample KS distance between each series' latest and previous run.

    Runs are reduced to counts per distinct prediction; the two empirical
    CDFs are running sums over the value order (range-partitioned, so a hot
    series is split across tasks) and KS is the largest gap between them.
    """
    checkpoint_root(log.sparkSession)
    runs = log.select("pred_table", "scored_at").distinct()
    w = Window.partitionBy("pred_table").orderBy(F.col("scored_at").desc())
    # One row per run, not per prediction, reaches this window.
    last_two = runs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    pair = last_two.groupBy("pred_table").agg(
        F.max("scored_at").alias("current_scored_at"),
        F.min("scored_at").alias("previous_scored_at"),
        F.count("*").alias("_runs"),
    ).where(F.col("_runs") == 2).drop("_runs").checkpoint()
    counted = (
        log.where(is_usable("prediction"))
        .join(broadcast_if_small(pair), "pred_table")
        .where((F.col("scored_at") == F.col("current_scored_at")) | (F.col("scored_at") == F.col("previous_scored_at")))
        .groupBy("pred_table", F.col("prediction").alias("x"))
        .agg(
            F.count_if(F.col("scored_at") == F.col("current_scored_at")).alias("nc"),
            F.count_if(F.col("scored_at") == F.col("previous_scored_at")).alias("np"),
        )
        .checkpoint(eager=True)
    )
    totals = counted.groupBy("pred_table").agg(F.sum("nc").alias("current_n"), F.sum("np").alias("previous_n"))
    running = prefix_sums(counted, [F.col("x")], {"cc": F.col("nc"), "cp": F.col("np")}, partition_by=["pred_table"])
    gaps = running.join(totals, "pred_table").groupBy("pred_table").agg(
        F.max(F.abs(
            F.try_divide(F.col("cc"), F.col("current_n")) - F.try_divide(F.col("cp"), F.col("previous_n"))
        )).alias("_ks"),
        F.first("current_n").alias("current_n"),
        F.first("previous_n").alias("previous_n"),
    )
    out = pair.join(gaps, "pred_table", "left")
    n_ok = (F.col("current_n") > 0) & (F.col("previous_n") > 0)
    return out.select(
        "pred_table", "previous_scored_at", "current_scored_at",
        F.coalesce(F.col("previous_n"), F.lit(0)).cast("long").alias("previous_n"),
        F.coalesce(F.col("current_n"), F.lit(0)).cast("long").alias("current_n"),
        F.when(n_ok, F.col("_ks")).alias("ks"),
    )
