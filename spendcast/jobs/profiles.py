"""Small summaries of scoring runs, from which longer spans are answered.

A summary holds counts and two mergeable sketches, one of the predictions
(quantiles) and one of the shoppers (distinct counts), about 40 KB for a run of
any size. Summaries of separate runs merge into that of their union, so weeks
stay comparable after the prediction log is gone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.functions.drift import relative_change
from spendcast.functions.numeric import is_finite
from spendcast.functions.time import utc_day
from spendcast.operators.joins import broadcast_if_small
from spendcast.operators.predictions import RUN
from spendcast.session import checkpoint_root
from spendcast.sources.sinks import append_attempt, table_exists

PROFILE_SCHEMA = (
    "scored_at timestamp, pred_table string, rows long, usable long, predictions binary, shoppers binary, "
    "week date, attempt string"
)
#: Size of the quantile sketch: ranks are off by about 0.5% of the rows.
QUANTILE_SIZE = 800
#: Binary logarithm of the distinct sketch's registers: counts are off by about 1%.
DISTINCT_BITS = 14


def profile_runs(log: DataFrame, path: str) -> None:
    """Summarize every scoring run of ``log`` and append the summaries.

    A run summarized again gets another summary, and readers take its newest.
    """
    value = F.when(is_finite("prediction"), F.col("prediction"))
    runs = log.groupBy(*RUN).agg(
        F.count("*").alias("rows"), F.count(value).alias("usable"),
        F.kll_sketch_agg_double(value, QUANTILE_SIZE).alias("predictions"),
        F.hll_sketch_agg("User_ID", DISTINCT_BITS).alias("shoppers"),
    )
    append_attempt(runs.withColumn("week", F.trunc(utc_day("scored_at"), "week")), path, ["week"], "scored_at")


def profile_new_runs(spark: SparkSession, log: DataFrame, path: str) -> None:
    """Summarize the runs of ``log`` that have no summary yet.

    Of the others, only the columns that name a run are read. A run that was
    still being written at its first summary needs ``profile_runs``.
    """
    if table_exists(spark, path):
        checkpoint_root(spark)
        known = spark.read.schema(PROFILE_SCHEMA).parquet(path).select(*RUN).distinct()
        new = log.select(*RUN).distinct().join(known, list(RUN), "left_anti").checkpoint()
        first, last = new.agg(F.min("scored_at"), F.max("scored_at")).first()
        if first is None:
            return
        # The span lets Parquet skip the files of earlier runs.
        log = log.where(F.col("scored_at").between(first, last)).join(broadcast_if_small(new), list(RUN), "left_semi")
    profile_runs(log, path)


def stored_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The newest summary of every run."""
    values = ("rows", "usable", "predictions", "shoppers", "week")
    stored = spark.read.schema(PROFILE_SCHEMA).parquet(path)
    return stored.groupBy(*RUN).agg(F.max_by(F.struct(*values), "attempt").alias("p")).select(*RUN, "p.*")


def merge_profiles(profiles: DataFrame, by: Sequence[str], levels: dict[str, float]) -> DataFrame:
    """Runs, rows, usable predictions, quantiles and distinct shoppers of each group
    of summaries. ``levels`` names a column for each quantile; they are NULL in a
    group without usable predictions."""
    merged = profiles.groupBy(*by).agg(
        F.count("*").alias("runs"), F.sum("rows").alias("rows"), F.sum("usable").alias("usable"),
        # Empty sketches have no quantiles, and nothing to add.
        F.kll_merge_agg_double(F.when(F.col("usable") > 0, F.col("predictions")), QUANTILE_SIZE).alias("_values"),
        F.hll_sketch_estimate(F.hll_union_agg("shoppers")).alias("shoppers"),
    )
    quantiles = [
        F.when(F.col("usable") > 0, F.kll_sketch_get_quantile_double("_values", F.lit(level))).alias(name)
        for name, level in levels.items()
    ]
    return merged.select(*by, "runs", "rows", "usable", *quantiles, "shoppers")


def weekly_profile(spark: SparkSession, path: str) -> DataFrame:
    """Each series by UTC week (its Monday), from stored summaries alone.

    ``median_change`` is relative to the median of the series' first week that
    has one.
    """
    weeks = merge_profiles(stored_profiles(spark, path), ["pred_table", "week"], {"q10": 0.1, "q50": 0.5, "q90": 0.9})
    # One row a week reaches this window.
    so_far = Window.partitionBy("pred_table").orderBy("week")
    return weeks.withColumn("median_change", relative_change("q50", F.first("q50", ignorenulls=True).over(so_far)))
