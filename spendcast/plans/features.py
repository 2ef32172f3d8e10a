"""Feature-state and model-fit reports over the training table."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.jobs.aging import model_aging
from spendcast.operators import features as FE
from spendcast.operators import metrics as MT
from spendcast.operators import models as M
from spendcast.operators import prepare as P
from spendcast.operators.explain import explain_predictions
from spendcast.operators.past_spend import PAST_SPEND_SCHEMA, past_spend
from spendcast.plans.inputs import lenient_sql
from spendcast.session import new_scratch_dir
from spendcast.sources import read_table
from spendcast.sources.sinks import write_new
from spendcast.spec import PURCHASES


def _view(spark: SparkSession, tables: str, keep_key: bool = False) -> DataFrame:
    return P.feature_label_view(read_table(spark, tables, "purchase_train"), keep_key=keep_key)


def _distinct_view(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled lines, one row per distinct line_id."""
    return P.dedupe_lines(_view(spark, tables, keep_key=True))


def impute_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Mean fill values of the numeric features (linear model preprocessing)."""
    return FE.fill_state(_view(spark, tables), PURCHASES.numeric, "mean")


def impute_median(spark: SparkSession, tables: str) -> DataFrame:
    """Exact median fill values of the numeric features (boosted model preprocessing)."""
    return FE.fill_state(_view(spark, tables), PURCHASES.numeric, "median")


def impute_median_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Bounded-memory approximate median fill values."""
    return FE.fill_state(_view(spark, tables), PURCHASES.numeric, "median_approx")


def impute_mode(spark: SparkSession, tables: str) -> DataFrame:
    """Most frequent value of each categorical feature."""
    return FE.fill_state(_view(spark, tables), PURCHASES.categorical, "mode")


def _mode_filled(view: DataFrame) -> DataFrame:
    model = FE.FillMissing(
        inputCols=list(PURCHASES.categorical), outputCols=list(PURCHASES.categorical), strategy="mode"
    ).fit(view)
    return model.transform(view)


def one_hot_encode(spark: SparkSession, tables: str) -> DataFrame:
    """One-hot vocabulary of the categoricals after mode fill."""
    return FE.one_hot_vocabulary(_mode_filled(_view(spark, tables)), PURCHASES.categorical)


def hash_features(spark: SparkSession, tables: str) -> DataFrame:
    """Hashed categorical slots of every distinct training line, in long form."""
    lines = P.dedupe_lines(read_table(spark, tables, "purchase_train"))
    return FE.vector_long(FE.hashed(lines, PURCHASES.categorical, M.HASH_DIM), "_hashed")


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """The linear model's input vector per labelled line: hashed block, then mean-filled numerics."""
    nums = list(PURCHASES.numeric)
    fill = FE.FillMissing(inputCols=nums, outputCols=nums, strategy="mean").fit(_view(spark, tables))
    lines = FE.hashed(fill.transform(_distinct_view(spark, tables)), PURCHASES.categorical, M.HASH_DIM)
    assembler = VectorAssembler(inputCols=["_hashed", *nums], outputCol="_features", handleInvalid="keep")
    return FE.vector_long(assembler.transform(lines), "_features")


def preprocess_by_role(spark: SparkSession, tables: str) -> DataFrame:
    """The boosted model's input vector per labelled line: one-hot block, then median-filled numerics."""
    prep = M.boosted_preprocessing(_view(spark, tables))
    return FE.vector_long(prep.transform(_distinct_view(spark, tables)), "_features")


def linear_regression_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Ridge coefficients on all distinct labelled lines (exact normal-equation solve)."""
    rows = _distinct_view(spark, tables).persist()
    try:
        model = M.fit_hashed_ridge(rows)
        return M.ridge_terms(model, rows)
    finally:
        rows.unpersist()


def model_aging_job(spark: SparkSession, tables: str) -> DataFrame:
    """Errors of the linear model by the month it was trained for and the month it met."""
    return model_aging(read_table(spark, tables, "purchase_train"))


def boosted_trees_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Boosted trees fitted on all labelled rows: one row per tree with its weight and shape."""
    model = M.fit_boosted_trees(_view(spark, tables))
    trees = model.stages[-1]
    rows = [(i, float(w), t.depth, t.numNodes) for i, (w, t) in enumerate(zip(trees.treeWeights, trees.trees))]
    return spark.createDataFrame(rows, "tree int, weight double, depth int, nodes int")


def feature_importance_report(spark: SparkSession, tables: str) -> DataFrame:
    """Importance of every boosted-tree input slot, named by column and category value."""
    view = _view(spark, tables)
    return M.feature_importances(M.fit_boosted_trees(view), view)


def regression_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Error metrics of the per-category mean-label predictor over all labelled rows."""
    pairs = MT.group_mean_baseline(_view(spark, tables), "Product_Category_1")
    return MT.regression_metrics(pairs)


def regression_metrics_by_segment(spark: SparkSession, tables: str) -> DataFrame:
    """The same metrics per city category."""
    pairs = MT.group_mean_baseline(_view(spark, tables), "Product_Category_1")
    return MT.regression_metrics(pairs, groups=["City_Category"])


def explain_predictions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted spend of every scoring line, explained feature by feature."""
    return explain_predictions(read_table(spark, tables, "purchase_train"), read_table(spark, tables, "purchase_score"))


def history_features_job(spark: SparkSession, tables: str) -> DataFrame:
    """Store what was known of each line's shopper and product before the purchase."""
    found = past_spend(read_table(spark, tables, "purchase_train"), read_table(spark, tables, "purchase_score"))
    path = new_scratch_dir(spark, "history-features")
    write_new(found, path)
    return spark.read.schema(PAST_SPEND_SCHEMA).parquet(path)


def _view_sql() -> str:
    from spendcast.plans.inputs import FEATURE_LABEL_VIEW_SQL

    return FEATURE_LABEL_VIEW_SQL


_NUM = list(PURCHASES.numeric)
_CAT = list(PURCHASES.categorical)

IMPUTE_MEAN_SQL = f"""
WITH v AS ({_view_sql()}),
u AS (SELECT * FROM v UNPIVOT INCLUDE NULLS (x FOR column_name IN ({', '.join(_NUM)})))
SELECT column_name, avg(x) FILTER (WHERE NOT isnan(x)) AS fill_value,
       count(x) FILTER (WHERE NOT isnan(x)) AS values_used
FROM u GROUP BY column_name"""

IMPUTE_MEDIAN_SQL = f"""
WITH v AS ({_view_sql()}),
u AS (SELECT * FROM v UNPIVOT INCLUDE NULLS (x FOR column_name IN ({', '.join(_NUM)})))
SELECT column_name, quantile_cont(x, 0.5) FILTER (WHERE NOT isnan(x)) AS fill_value,
       count(x) FILTER (WHERE NOT isnan(x)) AS values_used
FROM u GROUP BY column_name"""

IMPUTE_MODE_SQL = f"""
WITH v AS ({_view_sql()}),
u AS (SELECT * FROM v UNPIVOT (x FOR column_name IN ({', '.join(_CAT)}))),
c AS (SELECT column_name, x, count(*) AS n FROM u GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, x ASC) AS k FROM c)
SELECT column_name, x AS fill_value, n AS frequency FROM r WHERE k = 1"""

ONE_HOT_ENCODE_SQL = f"""
WITH v AS ({_view_sql()}),
m AS ({IMPUTE_MODE_SQL}),
u AS (SELECT * FROM v UNPIVOT INCLUDE NULLS (x FOR column_name IN ({', '.join(_CAT)}))),
f AS (SELECT DISTINCT u.column_name, coalesce(u.x, m.fill_value) AS value FROM u JOIN m USING (column_name)),
p AS (SELECT * FROM (VALUES {', '.join(f"('{c}', {i})" for i, c in enumerate(_CAT))}) t(column_name, pos)),
s AS (SELECT f.column_name, value, p.pos,
             CAST(row_number() OVER (PARTITION BY f.column_name ORDER BY value) - 1 AS INTEGER) AS slot
      FROM f JOIN p USING (column_name)),
z AS (SELECT pos, count(*) AS size FROM s GROUP BY pos),
o AS (SELECT pos, coalesce(sum(size) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM z)
SELECT column_name, value, slot, CAST(slot + off AS INTEGER) AS global_slot FROM s JOIN o USING (pos)"""

_BASELINE_PAIRS = f"""
WITH v AS ({_view_sql()}),
g AS (SELECT Product_Category_1 AS g, avg(label) AS p FROM v GROUP BY 1),
pairs AS (SELECT v.*, g.p FROM v JOIN g ON v.Product_Category_1 IS NOT DISTINCT FROM g.g)"""

REGRESSION_METRICS_SQL = _BASELINE_PAIRS + """
SELECT count(*) AS n, avg((label - p) ^ 2) AS mse, sqrt(avg((label - p) ^ 2)) AS rmse, avg(abs(label - p)) AS mae,
       CASE WHEN var_pop(label) <> 0 THEN 1 - sum((label - p) ^ 2) / (var_pop(label) * count(*)) END AS r2
FROM pairs"""

REGRESSION_METRICS_BY_SEGMENT_SQL = _BASELINE_PAIRS + """
SELECT City_Category, count(*) AS n, avg((label - p) ^ 2) AS mse, sqrt(avg((label - p) ^ 2)) AS rmse,
       avg(abs(label - p)) AS mae,
       CASE WHEN var_pop(label) <> 0 THEN 1 - sum((label - p) ^ 2) / (var_pop(label) * count(*)) END AS r2
FROM pairs GROUP BY City_Category"""


def _known_spend_sql(column: str) -> str:
    return f"""SELECT a.source, a.line_id, count(*) AS n, avg(k.paid) AS m
      FROM a JOIN t k ON a.{column} = k.{column} AND k.loaded_at < a.purchased_at
      WHERE isfinite(k.paid) AND NOT (a.source = 'train' AND a.line_id = k.line_id) GROUP BY ALL"""


HISTORY_FEATURES_SQL = f"""
WITH t AS (SELECT DISTINCT ON (line_id) *, {lenient_sql("Purchase")} AS paid FROM purchase_train),
a AS (SELECT 'train' AS source, line_id, User_ID, Product_ID, purchased_at FROM t
      UNION ALL (SELECT DISTINCT ON (line_id) 'score', line_id, User_ID, Product_ID, purchased_at FROM purchase_score)),
s AS ({_known_spend_sql("User_ID")}),
p AS ({_known_spend_sql("Product_ID")})
SELECT source, line_id, coalesce(s.n, 0) AS shopper_lines, s.m AS shopper_mean,
       coalesce(p.n, 0) AS product_lines, p.m AS product_mean
FROM a LEFT JOIN s USING (source, line_id) LEFT JOIN p USING (source, line_id)"""
