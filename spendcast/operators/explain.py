"""How much each feature moves a line's predicted spend."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numeric import is_finite, lenient_number
from spendcast.operators import least_squares as LS
from spendcast.operators import prepare as P
from spendcast.operators.features import hashed, vector_entries
from spendcast.operators.models import HASH_DIM
from spendcast.spec import PURCHASES, FeatureSpec


def explain_predictions(
    train: DataFrame, lines: DataFrame, *, hash_dim: int = HASH_DIM, reg_param: float = 0.1, spec: FeatureSpec = PURCHASES
) -> DataFrame:
    """Predicted spend of each line, as the training lines' average amount plus the
    effect of every feature.

    The model is the hashed ridge, fitted to the training lines with a finite
    amount. An effect is the feature's part of the prediction less the mean of
    that part over the training lines. Missing and infinite numbers have their
    mean's part; a category never seen in training has none. Lines delivered
    again count once. Without training lines there is no model, which is an error.
    """
    names = [spec.key, *spec.categorical]
    numbers = [lenient_number(c).alias(c) for c in spec.numeric]
    labelled = train.select(*names, *numbers, lenient_number(spec.label).alias("label")).where(is_finite("label"))
    known = P.dedupe_lines(labelled, spec.key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prepared = LS.prepare(known.withColumn("part", F.lit(0)), ["part"], hash_dim, spec)
        columns = LS.columns_of(prepared, spec)
        sums = LS.product_sums(prepared, "part", columns)
        if not sums:
            raise ValueError("no training line has a finite amount")
        weights, _ = LS.ridge(sums[0], columns, reg_param)
        parts = _parts(columns, weights.tolist(), spec)
        means = _hashed_each(known, hash_dim, spec).agg(F.avg("label").alias("label"), *[F.avg(p).alias(c) for c, p in parts.items()]).first()
    finally:
        known.unpersist()
    effects = {c: p - F.lit(means[c]) for c, p in parts.items()}
    scored = _hashed_each(P.dedupe_lines(lines.select(*names, *numbers), spec.key), hash_dim, spec).select(
        spec.key, F.lit(means["label"]).alias("average"), *[e.alias(f"{c}_effect") for c, e in effects.items()]
    )
    total = sum((F.col(f"{c}_effect") for c in effects), F.col("average"))
    return scored.select(spec.key, "average", total.alias("prediction"), *[f"{c}_effect" for c in effects])


def _hashed_each(lines: DataFrame, hash_dim: int, spec: FeatureSpec) -> DataFrame:
    """``lines`` with the slot of each category as ``COLUMN_slot``; NULL has none."""
    for c in spec.categorical:
        lines = hashed(lines, [c], hash_dim, f"{c}_hashed")
    return lines.withColumns({f"{c}_slot": F.get(vector_entries(f"{c}_hashed"), F.lit(0))["slot"] for c in spec.categorical})


def _parts(columns: LS.Columns, weights: list[float], spec: FeatureSpec) -> dict[str, Column]:
    """Each feature's part of the prediction of a row of ``_hashed_each``."""
    k = len(columns.slots)
    by_slot = F.map_from_arrays(
        F.lit(list(columns.slots)).cast("array<int>"), F.lit(weights[2 : 2 + k]).cast("array<double>")
    )
    parts = {c: F.coalesce(by_slot[F.col(f"{c}_slot")], F.lit(0.0)) for c in spec.categorical}
    for i, c in enumerate(spec.numeric):
        value, missing = weights[2 + k + 2 * i : 4 + k + 2 * i]
        parts[c] = F.when(is_finite(c), F.col(c) * value).otherwise(F.lit(missing))
    return parts
