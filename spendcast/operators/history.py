"""Monitoring history: picking runs, pairing them and judging drift.

History order is ``timestamp_utc`` compared as text, then ``logged_at``;
rows equal in both are identical copies and count as separate runs.

Latest, previous and first rows are top-k reads (``orderBy().limit()``),
which Spark plans as a per-partition top-k plus a merge of k rows per
partition, never a global sort. Per-series and per-position comparisons
use aggregates (``max_by`` / ``min_by``) and equi-joins on (series,
position), so a heavy series is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions import drift as D
from spendcast.functions.time import is_canonical_stamp, parse_run_time, utc_day
from spendcast.operators.ordering import number_rows

HISTORY_ORDER = ("timestamp_utc", "logged_at")
MODES = ("first", "previous")


def _key() -> Column:
    return F.struct(*[F.col(c) for c in HISTORY_ORDER])


def _desc(df: DataFrame) -> DataFrame:
    return df.orderBy(*[F.col(c).desc() for c in HISTORY_ORDER])


def _asc(df: DataFrame) -> DataFrame:
    return df.orderBy(*[F.col(c).asc() for c in HISTORY_ORDER])


def monitoring_gaps(log: DataFrame, history: DataFrame) -> DataFrame:
    """Days on which a series was scored but no monitoring row was written.

    A monitoring row covers its whole UTC day; text that is no run time covers
    none. The log is reduced to its (series, day, run) counts before the join.
    """
    runs = log.groupBy("pred_table", utc_day("scored_at").alias("day"), "scored_at").agg(F.count("*").alias("n"))
    scored = runs.groupBy("pred_table", "day").agg(
        F.count("*").alias("runs"), F.sum("n").alias("rows"),
        F.min("scored_at").alias("first_scored_at"), F.max("scored_at").alias("last_scored_at"),
    )
    monitored = history.select("pred_table", utc_day(parse_run_time("timestamp_utc")).alias("day")).distinct()
    return scored.join(monitored, ["pred_table", "day"], "left_anti")


def latest_row(history: DataFrame) -> DataFrame:
    return _desc(history).limit(1)


def previous_row(history: DataFrame) -> DataFrame:
    return _desc(history).limit(2).offset(1)


def first_row(history: DataFrame) -> DataFrame:
    return _asc(history).limit(1)


def _point() -> Column:
    return F.struct(
        "timestamp_utc", "logged_at", "pred_mean", "pred_stddev"
    )


def _pairs(history: DataFrame) -> DataFrame:
    """One row per mode: ``latest`` and ``baseline`` structs, NULL when missing.

    Reads the two newest and the oldest row (three top-k reads) and folds
    them in one small aggregate.
    """
    top = _desc(history).limit(2).select(F.lit(True).alias("_top"), _key().alias("_k"), _point().alias("_p"))
    bottom = _asc(history).limit(1).select(F.lit(False).alias("_top"), _key().alias("_k"), _point().alias("_p"))
    ends = top.unionByName(bottom).agg(
        F.expr("max_by(_p, _k) FILTER (WHERE _top)").alias("latest"),
        F.expr("min_by(_p, _k) FILTER (WHERE _top)").alias("top_low"),
        F.expr("count_if(_top)").alias("n_top"),
        F.expr("min_by(_p, _k) FILTER (WHERE NOT _top)").alias("first"),
    )
    return ends.select(
        F.inline(
            F.array(
                F.struct(F.lit("first").alias("baseline_mode"), F.col("latest"), F.col("first").alias("baseline")),
                F.struct(
                    F.lit("previous").alias("baseline_mode"),
                    F.col("latest"),
                    F.when(F.col("n_top") >= 2, F.col("top_low")).alias("baseline"),
                ),
            )
        )
    )


def _flatten_pair(pairs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return pairs.select(
        *(extra or []),
        "baseline_mode",
        F.col("latest.timestamp_utc").alias("latest_timestamp"),
        F.col("latest.logged_at").alias("latest_logged_at"),
        F.col("latest.pred_mean").alias("latest_pred_mean"),
        F.col("latest.pred_stddev").alias("latest_pred_stddev"),
        F.col("baseline.timestamp_utc").alias("baseline_timestamp"),
        F.col("baseline.logged_at").alias("baseline_logged_at"),
        F.col("baseline.pred_mean").alias("baseline_pred_mean"),
        F.col("baseline.pred_stddev").alias("baseline_pred_stddev"),
    )


def latest_vs_baseline(history: DataFrame) -> DataFrame:
    """The (latest, baseline) pair of each mode that has one."""
    pairs = _pairs(history).where(F.col("latest").isNotNull() & F.col("baseline").isNotNull())
    return _flatten_pair(pairs)


def _judge(
    flat: DataFrame,
    keys: list[str],
    max_mean: float,
    max_std: float,
) -> DataFrame:
    has_pair = F.col("latest_timestamp").isNotNull() & F.col("baseline_timestamp").isNotNull()
    mean_change = D.relative_change("latest_pred_mean", "baseline_pred_mean")
    std_change = D.relative_change("latest_pred_stddev", "baseline_pred_stddev")
    judged = flat.withColumns(
        {
            "mean_pct_change": F.when(has_pair, mean_change),
            "std_pct_change": F.when(has_pair, std_change),
            "_has_pair": has_pair,
        }
    ).withColumn(
        "reasons",
        F.when(F.col("_has_pair"), D.drift_reasons("mean_pct_change", "std_pct_change", max_mean, max_std)),
    )
    status = (
        F.when(~F.col("_has_pair"), F.lit("skipped"))
        .when(F.size("reasons") > 0, F.lit("drift_detected"))
        .otherwise(F.lit("ok"))
    )
    cols = [
        "latest_timestamp", "baseline_timestamp", "latest_pred_mean", "baseline_pred_mean",
        "mean_pct_change", "latest_pred_stddev", "baseline_pred_stddev", "std_pct_change",
    ]
    return judged.select(
        *keys,
        status.alias("status"),
        F.when(~F.col("_has_pair"), F.lit("insufficient_history")).alias("reason"),
        *[F.when(F.col("_has_pair"), F.col(c)).alias(c) for c in cols],
        "reasons",
    )


def drift_report(
    history: DataFrame,
    max_mean: float = D.DEFAULT_MAX_MEAN_PCT_CHANGE,
    max_std: float = D.DEFAULT_MAX_STD_PCT_CHANGE,
) -> DataFrame:
    """Drift of the latest row against its baseline, one row per mode; never fails."""
    return _judge(_flatten_pair(_pairs(history)), ["baseline_mode"], max_mean, max_std)


def drift_check(
    history: DataFrame,
    mode: str = "first",
    max_mean: float = D.DEFAULT_MAX_MEAN_PCT_CHANGE,
    max_std: float = D.DEFAULT_MAX_STD_PCT_CHANGE,
) -> DataFrame:
    """The one-row report the scoring job acts on (mode 'first' or 'previous')."""
    if mode not in MODES:
        raise ValueError(f"unknown baseline mode {mode!r}; expected one of {MODES}")
    report = drift_report(history, max_mean, max_std).where(F.col("baseline_mode") == mode)
    return report.select(
        "status",
        "reason",
        F.when(F.col("status") != "skipped", F.col("baseline_mode")).alias("baseline_mode"),
        "latest_timestamp", "baseline_timestamp", "latest_pred_mean", "baseline_pred_mean",
        "mean_pct_change", "latest_pred_stddev", "baseline_pred_stddev", "std_pct_change",
        "reasons",
    )


def drift_gate(report: DataFrame) -> None:
    """Raise when a one-row drift report says drift; call after all writes."""
    row = report.select("status", "reasons").first()
    if row is not None and row["status"] == "drift_detected":
        raise RuntimeError(D.DRIFT_PREFIX + ", ".join(row["reasons"]))


def _series_pairs(history: DataFrame) -> DataFrame:
    """Per series: first, latest and second-latest points as structs.

    Two grouped aggregates with map-side combine; the second keeps only rows
    at or below each series' newest key, found by a join on the series.
    """
    h = history.select("pred_table", _key().alias("_k"), _point().alias("_p"))
    ends = h.groupBy("pred_table").agg(
        F.min_by("_p", "_k").alias("first"),
        F.max_by("_p", "_k").alias("latest"),
        F.max("_k").alias("_top_k"),
    )
    below = (
        h.join(ends.select("pred_table", "_top_k"), "pred_table")
        .groupBy("pred_table")
        .agg(
            F.expr("count_if(_k = _top_k)").alias("_n_top"),
            F.expr("max_by(_p, _k) FILTER (WHERE _k < _top_k)").alias("_below"),
        )
    )
    both = ends.join(below, "pred_table")
    previous = F.when(F.col("_n_top") >= 2, F.col("latest")).otherwise(F.col("_below"))
    return both.select(
        "pred_table",
        F.inline(
            F.array(
                F.struct(F.lit("first").alias("baseline_mode"), F.col("latest"), F.col("first").alias("baseline")),
                F.struct(F.lit("previous").alias("baseline_mode"), F.col("latest"), previous.alias("baseline")),
            )
        ),
    )


def drift_report_by_series(
    history: DataFrame,
    max_mean: float = D.DEFAULT_MAX_MEAN_PCT_CHANGE,
    max_std: float = D.DEFAULT_MAX_STD_PCT_CHANGE,
) -> DataFrame:
    flat = _flatten_pair(_series_pairs(history), extra=["pred_table"])
    judged = _judge(flat, ["pred_table", "baseline_mode"], max_mean, max_std)
    return judged.select(
        "pred_table", "baseline_mode", "status", "latest_timestamp", "baseline_timestamp",
        "mean_pct_change", "std_pct_change", "reasons",
    )


def _with_previous(history: DataFrame, partition_by: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    """Each row with its position and the pred_mean/pred_stddev of the row before it."""
    numbered = number_rows(
        history.select(*partition_by, *carry, "timestamp_utc", "logged_at", "pred_mean", "pred_stddev"),
        [F.col(c) for c in HISTORY_ORDER],
        partition_by=partition_by,
    )
    prev = numbered.select(
        *partition_by,
        (F.col("position") + 1).alias("position"),
        F.col("pred_mean").alias("prev_mean"),
        F.col("pred_stddev").alias("prev_stddev"),
    )
    return numbered.join(prev, [*partition_by, "position"], "left")


def relative_change_series(history: DataFrame) -> DataFrame:
    """Per row, the change of mean and stddev against the previous run of its series."""
    joined = _with_previous(history, ["pred_table"])
    return joined.select(
        "pred_table",
        "timestamp_utc",
        "logged_at",
        D.relative_change("pred_mean", "prev_mean").alias("mean_pct_change"),
        D.relative_change("pred_stddev", "prev_stddev").alias("std_pct_change"),
    )


def threshold_breach(
    history: DataFrame,
    max_mean: float = D.DEFAULT_MAX_MEAN_PCT_CHANGE,
    max_std: float = D.DEFAULT_MAX_STD_PCT_CHANGE,
) -> DataFrame:
    changes = relative_change_series(history)
    return changes.select(
        "pred_table",
        "timestamp_utc",
        "logged_at",
        D.breaches("mean_pct_change", max_mean).alias("mean_breach"),
        D.breaches("std_pct_change", max_std).alias("std_breach"),
    )


def drift_reasons(
    history: DataFrame,
    max_mean: float = D.DEFAULT_MAX_MEAN_PCT_CHANGE,
    max_std: float = D.DEFAULT_MAX_STD_PCT_CHANGE,
) -> DataFrame:
    changes = relative_change_series(history)
    with_reasons = changes.withColumn(
        "reasons", D.drift_reasons("mean_pct_change", "std_pct_change", max_mean, max_std)
    ).where(F.size("reasons") > 0)
    return with_reasons.select(
        "pred_table", "timestamp_utc", "logged_at", "reasons",
        D.drift_message("reasons").alias("message"),
    )


def drift_backtest(
    history: DataFrame,
    max_mean: float = D.DEFAULT_MAX_MEAN_PCT_CHANGE,
    max_std: float = D.DEFAULT_MAX_STD_PCT_CHANGE,
) -> DataFrame:
    """Replay the check as if each row (by history position) were the latest."""
    joined = _with_previous(history, [])
    first = history.agg(F.min_by(_point(), _key())).scalar()

    def status(base_mean: Column, base_std: Column, present: Column) -> Column:
        m = D.relative_change("pred_mean", base_mean)
        s = D.relative_change("pred_stddev", base_std)
        drifted = D.breaches(m, max_mean) | D.breaches(s, max_std)
        return (
            F.when(~present, F.lit("skipped"))
            .when(drifted, F.lit("drift_detected"))
            .otherwise(F.lit("ok"))
        )

    return joined.select(
        "position",
        "timestamp_utc",
        "logged_at",
        status(first.getField("pred_mean"), first.getField("pred_stddev"), F.lit(True)).alias("status_first"),
        status(F.col("prev_mean"), F.col("prev_stddev"), F.col("position") > 1).alias("status_previous"),
    )


def normalize_history_timestamps(history: DataFrame) -> DataFrame:
    return history.select(
        "timestamp_utc",
        "pred_table",
        "logged_at",
        parse_run_time("timestamp_utc").alias("run_time"),
        is_canonical_stamp("timestamp_utc").alias("canonical"),
    )


def drift_alerts(
    history: DataFrame,
    versions: DataFrame,
    max_mean: float = D.DEFAULT_MAX_MEAN_PCT_CHANGE,
    max_std: float = D.DEFAULT_MAX_STD_PCT_CHANGE,
) -> DataFrame:
    """Runs that breached a limit against their series' previous run, with the
    newest registration (model name and version) of the model run that scored them.

    Version numbers follow ``registry.model_version_numbers``; runs never
    registered keep NULL name and version.
    """
    from spendcast.operators.registry import model_version_numbers

    joined = _with_previous(history, ["pred_table"], carry=("run_id",))
    changes = joined.select(
        "pred_table", "run_id", "timestamp_utc", "logged_at",
        D.relative_change("pred_mean", "prev_mean").alias("mean_pct_change"),
        D.relative_change("pred_stddev", "prev_stddev").alias("std_pct_change"),
    )
    alerts = changes.withColumn(
        "reasons", D.drift_reasons("mean_pct_change", "std_pct_change", max_mean, max_std)
    ).where(F.size("reasons") > 0)
    newest = model_version_numbers(versions).groupBy("run_id").agg(
        F.max_by(F.struct("name", "version"), F.struct("registered_at", "name", "version")).alias("v")
    )
    out = alerts.join(newest, "run_id", "left")
    return out.select(
        "pred_table", "timestamp_utc", "logged_at", "run_id", "mean_pct_change", "std_pct_change",
        D.drift_message("reasons").alias("message"),
        F.col("v.name").alias("model_name"), F.col("v.version").alias("model_version"),
    )
