"""How fast models age: a model for every month, tested on the months after."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numeric import is_finite, lenient_number
from spendcast.operators import least_squares as LS
from spendcast.operators import prepare as P
from spendcast.operators.models import HASH_DIM
from spendcast.spec import PURCHASES, FeatureSpec

AGING_SCHEMA = (
    "trained_month date, test_month date, train_lines bigint, test_lines bigint, rmse double, mae double, baseline_rmse double"
)


def _month(column: str) -> Column:
    return F.trunc(F.col(column), "month")


def model_aging(
    raw: DataFrame, *, hash_dim: int = HASH_DIM, reg_param: float = 0.1, spec: FeatureSpec = PURCHASES
) -> DataFrame:
    """Errors of the linear model by the month it was trained for and the month it met.

    For each month with purchases, a model learns from all lines loaded before
    the month began and is tested on the others, by month of purchase, from that
    month on. ``baseline_rmse`` is the error of always predicting the training
    lines' mean amount. Lines count once, however often they were delivered;
    those without a finite amount are left out, and those without a purchase
    time only train. A month before which nothing was loaded has no model.

    One scan keeps the sums of every load month, from which all models follow;
    a second one scores each line with all models at once. The session's time
    zone should be UTC.
    """
    typed = raw.select(
        spec.key, *spec.categorical, *[lenient_number(c).alias(c) for c in spec.numeric],
        lenient_number(spec.label).alias("label"), _month("purchased_at").alias("bought"),
        # A line without a load time is later than any model.
        F.coalesce(_month("loaded_at"), F.lit(dt.date.max)).alias("loaded"),
    )
    lines = P.dedupe_lines(typed.where(is_finite("label")), spec.key)
    prepared = LS.prepare(lines, ["bought", "loaded"], hash_dim, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _aging(prepared, reg_param, spec)
    finally:
        prepared.unpersist()


def _aging(prepared: DataFrame, reg_param: float, spec: FeatureSpec) -> DataFrame:
    spark = prepared.sparkSession
    columns = LS.columns_of(prepared, spec)
    by_load = LS.product_sums(prepared, "loaded", columns)
    months = [r.bought for r in prepared.where("bought IS NOT NULL").select("bought").distinct().orderBy("bought").collect()]
    models: list[tuple[dt.date, int, float]] = []
    weights, intercepts = [], []
    for month in months:
        earlier = [sums for loaded, sums in by_load.items() if loaded < month]
        if earlier:
            total = np.sum(earlier, axis=0)
            slope, intercept = LS.ridge(total, columns, reg_param)
            models.append((month, int(round(total[1, 1])), total[0, 1] / total[1, 1]))
            weights.append(slope)
            intercepts.append(intercept)
    if not models:
        return spark.createDataFrame([], AGING_SCHEMA)
    slopes, constants = np.stack(weights, axis=1), np.array(intercepts)

    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            full = columns.rows(batch)
            miss = full @ slopes + constants - full[:, :1]
            for i, (month, _, mean) in enumerate(models):
                tested = ((batch["bought"] >= month) & ~(batch["loaded"] < month)).to_numpy(bool)
                part = pd.DataFrame({
                    "test_month": batch["bought"][tested], "lines": 1, "square": miss[tested, i] ** 2,
                    "size": np.abs(miss[tested, i]), "plain": (full[tested, 0] - mean) ** 2,
                })
                yield part.groupby("test_month", as_index=False).sum().assign(model=i)

    parts = prepared.where("bought IS NOT NULL").mapInPandas(
        errors, "test_month date, lines long, square double, size double, plain double, model int"
    )
    known = spark.createDataFrame([(i, m, n) for i, (m, n, _) in enumerate(models)], "model int, trained_month date, train_lines long")
    totals = parts.groupBy("model", "test_month").agg(*[F.sum(c).alias(c) for c in ("lines", "square", "size", "plain")])
    rows = totals.join(F.broadcast(known), "model").select(
        "trained_month", "test_month", "train_lines", F.col("lines").alias("test_lines"),
        F.sqrt(F.col("square") / F.col("lines")).alias("rmse"), (F.col("size") / F.col("lines")).alias("mae"),
        F.sqrt(F.col("plain") / F.col("lines")).alias("baseline_rmse"),
    )
    # A row for each pair of months, worked out while the prepared lines are cached.
    return spark.createDataFrame(rows.collect(), AGING_SCHEMA)
