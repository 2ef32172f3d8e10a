"""Feature preparation: fill values, hashed and one-hot categoricals.

State is learned from training rows only and stored in pipeline stages, so
scoring applies exactly the saved state and learns nothing.

- ``FillMissing``: per column fill value by mean, exact median, approximate
  median or most frequent value. NULL and NaN are missing for numbers, and with
  ``finite`` infinities too, which no fit could use; only NULL is missing for
  text (the text 'null' is a category). The statistics are Spark aggregates;
  only one value per column reaches the Spark driver.
- Hashing: Spark's ``FeatureHasher`` (MurmurHash3 of 'column=value', NULL
  adds nothing). The long (line, slot, value) reports read the entries of the
  vectors that the models see, so the two can never disagree.
- One-hot: ``StringIndexer`` in code point order plus ``OneHotEncoder`` that
  drops only the unseen-value slot, so unseen values encode as all zeros.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.numeric import is_finite, is_usable, lenient_number
from spendcast.operators.inputs import most_common
from spendcast.operators.quantiles import approx_median, exact_median

STRATEGIES = ("mean", "median", "median_approx", "mode")


def _long(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("v")) for c in cols
    ])).alias("kv")).select("kv.column_name", "kv.v")


def fill_state(df: DataFrame, cols: Sequence[str], strategy: str, finite: bool = False) -> DataFrame:
    """Per column: the fill value and how many values it was learned from.

    With ``finite``, infinite values are left out like missing ones.
    mean / median / median_approx: (column_name, fill_value double, values_used)
    mode: (column_name, fill_value string, frequency)
    """
    present = is_finite if finite else is_usable
    if strategy == "mean":
        aggs = []
        for c in cols:
            u = F.when(present(c), F.col(c))
            aggs += [F.avg(u).alias(f"{c}__fill"), F.count(u).alias(f"{c}__used")]
        wide = df.agg(*aggs)
        return wide.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__fill").alias("fill_value"),
                     F.col(f"{c}__used").alias("values_used"))
            for c in cols
        ])).alias("s")).select("s.*")
    if strategy in ("median", "median_approx"):
        long = _long(df, cols, "double").where(present("v"))
        fn = exact_median if strategy == "median" else approx_median
        med = fn(long, "v", ["column_name"]).select(
            "column_name", F.col("median").cast("double").alias("fill_value"),
            F.col("values_used").cast("long"),
        )
        names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
        return names.join(med, "column_name", "left").select(
            "column_name", "fill_value", F.coalesce("values_used", F.lit(0)).cast("long").alias("values_used")
        )
    if strategy == "mode":
        long = _long(df, cols, "string").where(F.col("v").isNotNull())
        counts = long.groupBy("column_name", "v").agg(F.count("*").alias("n"))
        best = counts.groupBy("column_name").agg(
            most_common("v", "n").alias("fill_value"), F.max("n").alias("frequency")
        )
        names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
        return names.join(best, "column_name", "left")
    raise ValueError(f"unknown fill strategy {strategy!r}; expected one of {STRATEGIES}")


class _FillParams(HasInputCols, HasOutputCols):
    strategy = Param(Params._dummy(), "strategy", "mean, median, median_approx or mode",
                     typeConverter=TypeConverters.toString)
    finite = Param(Params._dummy(), "finite", "treat infinite numbers as missing",
                   typeConverter=TypeConverters.toBoolean)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(strategy="mean", finite=False)


class FillMissing(Estimator, _FillParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns one fill value per column; see ``fill_state``."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, strategy="mean", finite=False):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FillMissingModel":
        cols = self.getInputCols()
        strategy, finite = self.getOrDefault(self.strategy), self.getOrDefault(self.finite)
        rows = {r["column_name"]: r["fill_value"] for r in fill_state(dataset, cols, strategy, finite).collect()}
        empty = [c for c in cols if rows.get(c) is None]
        if empty and strategy != "mode":
            raise ValueError(f"no usable number to learn a fill value from in: {', '.join(empty)}")
        model = FillMissingModel(
            inputCols=cols,
            outputCols=self.getOutputCols(),
            fillValuesJson=json.dumps([rows.get(c) for c in cols]),
            textual=strategy == "mode",
            finite=finite,
        )
        return model


class FillMissingModel(Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    fillValuesJson = Param(Params._dummy(), "fillValuesJson", "JSON list of fill values",
                           typeConverter=TypeConverters.toString)
    textual = Param(Params._dummy(), "textual", "fill text columns (only NULL is missing)",
                    typeConverter=TypeConverters.toBoolean)
    finite = Param(Params._dummy(), "finite", "fill infinite numbers too",
                   typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, fillValuesJson="[]", textual=False, finite=False):
        super().__init__()
        self._setDefault(fillValuesJson="[]", textual=False, finite=False)
        self._set(**self._input_kwargs)

    @property
    def fill_values(self) -> list:
        return json.loads(self.getOrDefault(self.fillValuesJson))

    def fill_column(self, c: str, value, text_input: bool = False) -> Column:
        if self.getOrDefault(self.textual):
            return F.coalesce(F.col(c), F.lit(value).cast("string"))
        x = lenient_number(c) if text_input else F.col(c).cast("double")
        present = is_finite(x) if self.getOrDefault(self.finite) else is_usable(x)
        return F.coalesce(F.when(present, x), F.lit(value).cast("double"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        types = dict(dataset.dtypes)
        outs = {
            o: self.fill_column(c, v, types.get(c) == "string")
            for c, o, v in zip(self.getInputCols(), self.getOutputCols(), self.fill_values)
        }
        return dataset.withColumns(outs)


def vector_entries(vector: str) -> Column:
    """Array of (slot, value) structs: the non-zero entries of a vector column.

    A sparse vector's own indices are read, so its width costs nothing.
    """
    parts = F.unwrap_udt(vector)
    indices = F.coalesce(parts["indices"], F.transform(parts["values"], lambda _, i: i))
    entries = F.zip_with(indices, parts["values"], lambda i, x: F.struct(i.alias("slot"), x.alias("value")))
    return F.filter(entries, lambda e: e["value"] != 0)


def vector_long(vectors: DataFrame, vector: str, key: str = "line_id") -> DataFrame:
    """(key, slot, value): the non-zero entries of each row's vector."""
    return vectors.select(key, F.explode(vector_entries(vector)).alias("e")).select(key, "e.slot", "e.value")


def hashed(df: DataFrame, cols: Sequence[str], num_features: int, out: str = "_hashed") -> DataFrame:
    """``df`` with the hashed vector of its categorical columns."""
    hasher = FeatureHasher(inputCols=list(cols), outputCol=out, numFeatures=num_features, categoricalCols=list(cols))
    return hasher.transform(df)


def one_hot_vocabulary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, slot, global_slot): sorted distinct values per column.

    The windows run over the distinct-value table (a handful of values per
    column), not over data rows.
    """
    values = _long(df, cols, "string").where(F.col("v").isNotNull()).distinct()
    order = {c: i for i, c in enumerate(cols)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    ranked = values.withColumn("_pos", pos[F.col("column_name")]).withColumn(
        "slot", (F.row_number().over(Window.partitionBy("column_name").orderBy("v")) - 1).cast("int")
    )
    sizes = ranked.groupBy("column_name", "_pos").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("column_name", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    return ranked.join(offsets, "column_name").select(
        "column_name", F.col("v").alias("value"), "slot", (F.col("slot") + F.col("_off")).cast("int").alias("global_slot")
    )
