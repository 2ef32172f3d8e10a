"""Regression error metrics in one aggregate.

mse = mean (y - p)^2, rmse = sqrt(mse), mae = mean |y - p|,
r2 = 1 - SSE / SST with SST around the mean label of the same rows; r2 is
NULL when SST is 0 (constant labels) and may be negative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.operators.joins import broadcast_if_small
from spendcast.session import checkpoint_root


def metric_columns(y: Column, p: Column) -> list[Column]:
    err = y - p
    n = F.count("*")
    sse = F.sum(err * err)
    sst = F.var_pop(y) * n
    return [
        n.alias("n"),
        F.avg(err * err).alias("mse"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(1.0) - F.try_divide(sse, F.when(sst != 0, sst))).alias("r2"),
    ]


def regression_metrics(
    pairs: DataFrame, label: str = "label", prediction: str = "prediction", groups: Sequence[str] = ()
) -> DataFrame:
    cols = metric_columns(F.col(label), F.col(prediction))
    if groups:
        return pairs.groupBy(*groups).agg(*cols)
    return pairs.agg(*cols)


def group_mean_baseline(view: DataFrame, by: str, label: str = "label") -> DataFrame:
    """Each row with ``prediction`` = mean label of its ``by`` group (NULL and NaN are groups).

    The group means are stored, counted and, if few, broadcast, so the rows of
    a hot category stay where they are.
    """
    checkpoint_root(view.sparkSession)
    means = view.groupBy(F.col(by).alias("_g")).agg(F.avg(label).alias("prediction")).checkpoint()
    return view.join(broadcast_if_small(means), F.col(by).eqNullSafe(F.col("_g"))).drop("_g")


def residuals_by_segment(
    scored: DataFrame, segments: Sequence[str], label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Per segment: rows, mean residual (label - prediction), rmse and mae."""
    err = F.col(label) - F.col(prediction)
    return scored.groupBy(*segments).agg(
        F.count("*").alias("n"),
        F.avg(err).alias("mean_residual"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )
