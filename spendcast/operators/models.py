"""Spend models as Spark ML pipelines.

Hashed ridge (linear):
  mean fill of numerics -> FeatureHasher over the categoricals ->
  VectorAssembler(hashed block, filled numerics) -> VectorSlicer keeping the
  slots seen in training -> LinearRegression (ridge, standardized, with
  intercept). Slots never seen in training have zero variance and a zero
  coefficient in the full problem, so dropping them leaves the minimizer
  unchanged; what remains is small enough for the exact normal-equation
  solver (one distributed pass for the Gram matrix). Above 4096 live slots
  the solver falls back to L-BFGS on the same compact vector.

Boosted trees:
  mode fill of categoricals -> median fill of numerics -> StringIndexer (code
  point order, unseen kept) -> OneHotEncoder (drops only the unseen slot) ->
  VectorAssembler -> GBTRegressor with early stopping on a seeded tenth of
  the training side. Rows with equal inputs reach the trees as one row, weighted
  by their number.

Both fit only on the rows given (the training side) and return a
``PipelineModel`` that stores all preprocessing state.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import StorageLevel

from spendcast.operators.features import FillMissing, hashed, vector_entries
from spendcast.session import checkpoint_root
from spendcast.spec import PURCHASES, FeatureSpec

HASH_DIM = 2 ** 18
NORMAL_SOLVER_MAX_FEATURES = 4096
_GROUPS_PER_PART = 250_000
PREDICTION = "prediction"


def _imp(cols: Sequence[str]) -> list[str]:
    return [f"{c}_imp" for c in cols]


def _spread(df: DataFrame) -> DataFrame:
    """Give an iterative fit at least one partition per core.

    Every boosting level and solver pass is a job over the cached input; a
    small table read from one file would otherwise keep them on one core.
    Inputs that already have enough partitions are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@contextmanager
def _stored(train: DataFrame, stored: bool) -> Iterator[DataFrame]:
    """The one copy of the training rows that a fit learns its state from."""
    if stored or train.is_cached:
        yield train
        return
    train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield train
    finally:
        train.unpersist()


def live_hash_slots(train: DataFrame, cols: Sequence[str], hash_dim: int) -> list[int]:
    """Distinct hashed slots of the training terms (at most hash_dim integers)."""
    slots = hashed(train, cols, hash_dim).select(F.explode(vector_entries("_hashed")).alias("e"))
    return sorted(r["slot"] for r in slots.select("e.slot").distinct().collect())


def fit_hashed_ridge(
    train: DataFrame,
    spec: FeatureSpec = PURCHASES,
    hash_dim: int = HASH_DIM,
    reg_param: float = 0.1,
    elastic_net: float = 0.0,
    max_iter: int = 50,
    label: str = "label",
    stored: bool = False,
) -> PipelineModel:
    """The hashed ridge fitted on ``train``. With ``stored``, the caller keeps the
    rows cached, and the fit adds only their feature vectors."""
    with _stored(train, stored) as rows:
        return _fit_hashed_ridge(rows, spec, hash_dim, reg_param, elastic_net, max_iter, label)


def _fit_hashed_ridge(train, spec, hash_dim, reg_param, elastic_net, max_iter, label) -> PipelineModel:
    cats, nums = list(spec.categorical), list(spec.numeric)
    fill = FillMissing(inputCols=nums, outputCols=_imp(nums), strategy="mean", finite=True).fit(train)
    # categoricalCols: a numeric-typed category is hashed as 'column=value', never used as a weight.
    hasher = FeatureHasher(inputCols=cats, outputCol="_cat_hashed", numFeatures=hash_dim, categoricalCols=cats)
    assembler = VectorAssembler(
        inputCols=["_cat_hashed", *_imp(nums)], outputCol="_features_full", handleInvalid="keep"
    )
    live = live_hash_slots(train, cats, hash_dim) + [hash_dim + i for i in range(len(nums))]
    slicer = VectorSlicer(inputCol="_features_full", outputCol="_features", indices=live)
    prep = PipelineModel(stages=[fill, hasher, assembler, slicer])
    solver = "normal" if len(live) <= NORMAL_SOLVER_MAX_FEATURES else "l-bfgs"
    lr = LinearRegression(
        featuresCol="_features", labelCol=label, predictionCol=PREDICTION,
        regParam=reg_param, elasticNetParam=elastic_net, maxIter=max_iter,
        standardization=True, fitIntercept=True, solver=solver,
    )
    # The solver reads its input many times, and slicing wide vectors is slow.
    prepared = _spread(prep.transform(train).select("_features", label)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lr_model = lr.fit(prepared)
    finally:
        prepared.unpersist()
    return PipelineModel(stages=[fill, hasher, assembler, slicer, lr_model])


def ridge_terms(model: PipelineModel, train: DataFrame, spec: FeatureSpec = PURCHASES) -> DataFrame:
    """(term, coefficient): intercept, numeric names and 'slot_K' for hashed slots.

    Features with zero variance over ``train`` (the fitting rows) are left out.
    """
    slicer, lr_model = model.stages[3], model.stages[4]
    hash_dim = model.stages[1].getNumFeatures()
    prep = PipelineModel(stages=model.stages[:4])
    var = prep.transform(train).select(Summarizer.variance(F.col("_features")).alias("v")).first()["v"]
    names = []
    for idx in slicer.getIndices():
        names.append(f"slot_{idx}" if idx < hash_dim else spec.numeric[idx - hash_dim])
    coefs = lr_model.coefficients.toArray()
    rows = [("intercept", float(lr_model.intercept))]
    rows += [(n, float(c)) for n, c, v in zip(names, coefs, var.toArray()) if v > 0]
    return train.sparkSession.createDataFrame(rows, "term string, coefficient double")


def fit_boosted_trees(
    train: DataFrame,
    spec: FeatureSpec = PURCHASES,
    max_iter: int = 300,
    learning_rate: float = 0.08,
    max_depth: int = 5,
    max_bins: int = 255,
    min_instances_per_node: int = 20,
    seed: int = 42,
    early_stopping_fraction: float = 0.1,
    validation_tol: float = 1e-7,
    label: str = "label",
    stored: bool = False,
) -> PipelineModel:
    """Preprocessing and gradient-boosted trees fitted on ``train``. With
    ``stored``, the caller keeps the rows cached, and the fit adds only their
    feature vectors.

    Spark's GBT fits each tree to the gradient of squared error, twice the
    residual, so a step size of learning_rate / 2 moves predictions by
    learning_rate times the residual per round, like a learning rate in the
    usual residual formulation.
    """
    checkpoint_root(train.sparkSession)
    with _stored(train, stored) as rows:
        return _fit_boosted_trees(
            rows, spec, max_iter, learning_rate, max_depth, max_bins, min_instances_per_node,
            seed, early_stopping_fraction, validation_tol, label,
        )


def _fit_boosted_trees(
    train, spec, max_iter, learning_rate, max_depth, max_bins, min_instances_per_node,
    seed, early_stopping_fraction, validation_tol, label,
) -> PipelineModel:
    prep = boosted_preprocessing(train, spec, finite=True)
    stop_col = "_early_stop"
    held_out = _seeded_fraction(train.columns, seed) < early_stopping_fraction
    groups = _equal_inputs(
        PipelineModel(stages=prep.stages[:2]).transform(train.withColumn(stop_col, held_out)),
        [*_imp(spec.categorical), *_imp(spec.numeric), stop_col], label,
    ).persist(StorageLevel.MEMORY_AND_DISK)
    prepared = None
    try:
        size = groups.agg(
            F.count("*").alias("groups"),
            F.sum(F.when(F.col(stop_col), F.col("_rows"))).alias("held_out"),
            F.sum(F.when(~F.col(stop_col), F.col("_rows"))).alias("fitted"),
        ).first()
        early = bool(size["held_out"] and size["fitted"])
        rows = size["fitted"] if early else (size["held_out"] or 0) + (size["fitted"] or 0)
        # Every boosting level is a job over all parts: one for each core, or a few if they get large.
        cores = train.sparkSession.sparkContext.defaultParallelism
        parts = cores * max(1, math.ceil(size["groups"] / (cores * _GROUPS_PER_PART)))
        prepared = PipelineModel(stages=prep.stages[2:]).transform(groups.repartition(parts)).select(
            "_features", label, "_rows", stop_col
        ).persist(StorageLevel.MEMORY_AND_DISK)
        params = dict(
            featuresCol="_features", labelCol=label, predictionCol=PREDICTION, weightCol="_rows",
            maxIter=max_iter, stepSize=learning_rate / 2, maxBins=max_bins,
            # Too few rows for two nodes cannot be split. Half a row less keeps rounding from refusing a node that is just large enough.
            maxDepth=max_depth if rows >= 2 * min_instances_per_node else 0,
            minWeightFractionPerNode=min((min_instances_per_node - 0.5) / max(rows, 2 * min_instances_per_node), 0.4999),
            # Walking down a shallow tree again costs less than storing each row's node after every level.
            seed=seed, lossType="squared", checkpointInterval=10, cacheNodeIds=False,
        )
        if early:
            params.update(validationIndicatorCol=stop_col, validationTol=validation_tol)
        trees = GBTRegressor(**params).fit(prepared)
        # Of use in the fit alone: rows that the model meets later have no such column.
        trees.clear(trees.weightCol)
    finally:
        groups.unpersist()
        if prepared is not None:
            prepared.unpersist()
    return PipelineModel(stages=[*prep.stages, trees])


def _equal_inputs(rows: DataFrame, inputs: Sequence[str], label: str) -> DataFrame:
    """One row for all rows with equal ``inputs``: their mean label and their number, ``_rows``.

    To squared error these say the same as the rows themselves, but for a
    constant. Model inputs are codes and bands, so most lines share theirs with others.
    """
    return rows.groupBy(*inputs).agg(F.avg(label).alias(label), F.count("*").cast("double").alias("_rows"))


def boosted_preprocessing(train: DataFrame, spec: FeatureSpec = PURCHASES, finite: bool = False) -> PipelineModel:
    """Mode-filled one-hot categoricals, then median-filled numerics, as ``_features``.
    With ``finite``, infinite numbers are filled as well."""
    cats, nums = list(spec.categorical), list(spec.numeric)
    mode = FillMissing(inputCols=cats, outputCols=_imp(cats), strategy="mode").fit(train)
    median = FillMissing(inputCols=nums, outputCols=_imp(nums), strategy="median", finite=finite).fit(train)
    filled = median.transform(mode.transform(train))
    indexer = StringIndexer(
        inputCols=_imp(cats), outputCols=[f"{c}_idx" for c in cats],
        stringOrderType="alphabetAsc", handleInvalid="keep",
    ).fit(filled)
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_ohe" for c in cats], dropLast=True
    ).fit(indexer.transform(filled))
    assembler = VectorAssembler(
        inputCols=[f"{c}_ohe" for c in cats] + _imp(nums), outputCol="_features", handleInvalid="keep"
    )
    return PipelineModel(stages=[mode, median, indexer, encoder, assembler])


def _seeded_fraction(cols: Sequence[str], seed: int):
    """A value in [0, 1) from a seeded hash of the row: same rows, same holdout, any partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1_000_000)) / F.lit(1_000_000.0)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with a double ``prediction`` appended; other columns untouched."""
    return model.transform(rows).select(*rows.columns, F.col(PREDICTION).cast("double").alias(PREDICTION))


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def save_model(model: PipelineModel, path: str) -> None:
    """Store a fitted pipeline at a new path (fails if the path exists)."""
    model.write().save(path)


def feature_importances(model: PipelineModel, rows: DataFrame, spec: FeatureSpec = PURCHASES) -> DataFrame:
    """(slot, column_name, value, importance) for a boosted-trees pipeline.

    Slot names come from the ML attributes that the one-hot encoder and the
    assembler attach to the feature vector; numeric slots have a NULL value.
    """
    prep = PipelineModel(stages=model.stages[:-1])
    meta = prep.transform(rows.limit(0)).schema["_features"].metadata["ml_attr"]["attrs"]
    names = {}
    for group in meta.values():
        for attr in group:
            names[attr["idx"]] = attr["name"]
    importances = model.stages[-1].featureImportances.toArray()
    out = []
    for slot, weight in enumerate(importances):
        name = names.get(slot, f"slot_{slot}")
        column, value = name, None
        for c in spec.categorical:
            prefix = f"{c}_ohe_"
            if name.startswith(prefix):
                column, value = c, name[len(prefix):]
        for c in spec.numeric:
            if name == f"{c}_imp":
                column = c
        out.append((slot, column, value, float(weight)))
    return rows.sparkSession.createDataFrame(
        out, "slot int, column_name string, value string, importance double"
    )
