"""Reports over the raw purchase tables: cleaning, quality, splits, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators import inputs as I
from spendcast.operators import prepare as P
from spendcast.operators import split as S
from spendcast.sources import read_table


def _train(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "purchase_train")


def _score(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "purchase_score")


def safe_numeric_cast(spark: SparkSession, tables: str) -> DataFrame:
    """Numeric features and label of every training row as lenient doubles."""
    return P.safe_numeric_cast(_train(spark, tables))


def check_required_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Missing required columns of the training and scoring inputs (schemas only)."""
    train_cols = _train(spark, tables).columns
    score_cols = _score(spark, tables).columns
    return P.missing_columns_report(
        spark,
        [
            ("purchase_train", "training", train_cols),
            ("purchase_score", "training", score_cols),
            ("purchase_score", "scoring", score_cols),
        ],
    )


def training_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Exactly the model inputs and label of every training row."""
    return P.training_projection(_train(spark, tables))


def scoring_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Ids and the nine features of every scoring row."""
    return P.scoring_projection(_score(spark, tables))


def feature_label_view(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows with a usable label, label as a double. The rows set aside
    are counted as the observed metric ``feature_label_view.removed_rows``."""
    return P.feature_label_view(_train(spark, tables), report="feature_label_view")


def dedupe_training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One raw row per distinct purchase line."""
    return P.dedupe_lines(_train(spark, tables))


def quarantine_malformed_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Present numeric or label values that are not numbers."""
    return P.malformed_values(_train(spark, tables))


def data_quality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """NULL, blank, malformed and distinct counts per raw input column."""
    return P.data_quality_profile(_train(spark, tables))


def late_row_report(spark: SparkSession, tables: str) -> DataFrame:
    """Arrivals, late arrivals and worst delay per load day of the scoring input."""
    return I.late_row_report(_score(spark, tables))


def user_attribute_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Shoppers whose lines disagree on an attribute."""
    return I.user_attribute_conflicts(_train(spark, tables))


def label_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and statistics of the spend label, exact median included."""
    return I.label_summary(_train(spark, tables))


def label_summary_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Spend label statistics per main product category."""
    return I.label_summary_by_category(P.feature_label_view(_train(spark, tables)))


def top_products_by_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The ten products with most lines."""
    return I.top_products_by_rows(_train(spark, tables))


def feature_stats_by_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Missing share, mean and stddev of each numeric feature per load day."""
    return I.feature_stats_by_batch(_score(spark, tables))


def category_mix_by_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each categorical value per load day."""
    return I.category_mix_by_batch(_score(spark, tables))


def category_mix_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Distance of each day's product-category mix from the first week's."""
    return I.category_mix_drift(_score(spark, tables))


def feature_null_rate_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Days whose missing-value share moved more than five points from the first week."""
    return I.feature_null_rate_drift(_score(spark, tables))


def feature_skew_report(spark: SparkSession, tables: str) -> DataFrame:
    """How every model feature of the scoring table differs from the training table."""
    return I.feature_skew(_train(spark, tables), _score(spark, tables))


def row_cap(spark: SparkSession, tables: str, n: int = 200_000) -> DataFrame:
    """At most n raw training rows (all rows when n <= 0)."""
    return P.row_cap(_train(spark, tables), n)


def example_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Five rows of model inputs, as stored with a saved model."""
    return P.example_rows(_train(spark, tables))


def keyed_hash_split(spark: SparkSession, tables: str) -> DataFrame:
    """Side of every distinct training line from a seeded hash of line_id."""
    lines = _train(spark, tables).select("line_id").distinct()
    return S.keyed_hash_split(lines).select("line_id", "bucket", "side")


def random_split(spark: SparkSession, tables: str) -> DataFrame:
    """Seeded random side of every labelled training row."""
    view = P.feature_label_view(_train(spark, tables), keep_key=True)
    return S.random_split(view).select("line_id", "side")


def exact_split(spark: SparkSession, tables: str) -> DataFrame:
    """Exactly a fifth (rounded up) of labelled training rows on the validation side."""
    view = P.feature_label_view(_train(spark, tables), keep_key=True)
    return S.exact_split(view).select("line_id", "side")


_LENIENT = "TRY_CAST(CASE WHEN regexp_full_match({c}, '\\s*[+-]?((\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?|NaN|Infinity)\\s*') THEN trim({c}) END AS DOUBLE)"


def lenient_sql(c: str) -> str:
    """DuckDB expression for the lenient number of text column c."""
    return _LENIENT.format(c=c)


_NUM = ["Occupation", "Marital_Status", "Product_Category_1", "Product_Category_2", "Product_Category_3"]
_CAT = ["Gender", "Age", "City_Category", "Stay_In_Current_City_Years"]


SAFE_NUMERIC_CAST_SQL = (
    "SELECT line_id, "
    + ", ".join(f"{lenient_sql(c)} AS {c}" for c in _NUM + ["Purchase"])
    + " FROM purchase_train"
)

TRAINING_PROJECTION_SQL = (
    "SELECT " + ", ".join(_CAT) + ", "
    + ", ".join(f"{lenient_sql(c)} AS {c}" for c in _NUM + ["Purchase"])
    + " FROM purchase_train"
)

SCORING_PROJECTION_SQL = (
    "SELECT User_ID, Product_ID, " + ", ".join(_CAT) + ", "
    + ", ".join(f"{lenient_sql(c)} AS {c}" for c in _NUM)
    + " FROM purchase_score"
)

FEATURE_LABEL_VIEW_SQL = (
    "SELECT * FROM (SELECT " + ", ".join(_CAT) + ", "
    + ", ".join(f"{lenient_sql(c)} AS {c}" for c in _NUM)
    + f", {lenient_sql('Purchase')} AS label FROM purchase_train) WHERE label IS NOT NULL AND NOT isnan(label)"
)

DEDUPE_TRAINING_ROWS_SQL = "SELECT DISTINCT * FROM purchase_train"

QUARANTINE_MALFORMED_ROWS_SQL = (
    "SELECT DISTINCT line_id, column_name, raw_value FROM (UNPIVOT (SELECT line_id, "
    + ", ".join(_NUM + ["Purchase"])
    + " FROM purchase_train) ON " + ", ".join(_NUM + ["Purchase"])
    + " INTO NAME column_name VALUE raw_value) WHERE NOT regexp_full_match(raw_value, '\\s*') "
    "AND lower(trim(raw_value)) <> 'null' "
    "AND NOT regexp_full_match(raw_value, '\\s*[+-]?((\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?|NaN|Infinity)\\s*')"
)

LATE_ROW_REPORT_SQL = """
WITH l AS (SELECT DISTINCT line_id, purchased_at, loaded_at FROM purchase_score),
d AS (SELECT CAST(loaded_at AS DATE) AS load_day,
             epoch_us(loaded_at) - epoch_us(purchased_at) AS delay, purchased_at FROM l)
SELECT load_day, count(*) AS lines,
       count(*) FILTER (WHERE delay > 86400000000) AS late_lines,
       count(*) FILTER (WHERE purchased_at IS NULL) AS unknown_time_lines,
       CAST(floor(max(delay) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY load_day"""

USER_ATTRIBUTE_CONFLICTS_SQL = """
WITH l AS (SELECT DISTINCT line_id, User_ID, Gender, Age, City_Category,
                  Stay_In_Current_City_Years, Occupation, Marital_Status
           FROM purchase_train WHERE User_ID IS NOT NULL),
u AS (UNPIVOT (SELECT User_ID, Gender, Age, City_Category, Stay_In_Current_City_Years, Occupation, Marital_Status FROM l)
      ON Gender, Age, City_Category, Stay_In_Current_City_Years, Occupation, Marital_Status
      INTO NAME attribute VALUE value),
c AS (SELECT User_ID, attribute, value, count(*) AS n FROM u WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY User_ID, attribute ORDER BY n DESC, value ASC) AS rk FROM c)
SELECT User_ID, attribute, count(*) AS variants,
       max(CASE WHEN rk = 1 THEN value END) AS most_common, sum(n)::BIGINT AS lines
FROM r GROUP BY User_ID, attribute HAVING count(*) >= 2"""

LABEL_SUMMARY_SQL = f"""
WITH y AS (SELECT {lenient_sql('Purchase')} AS y FROM purchase_train),
u AS (SELECT CASE WHEN NOT isnan(y) THEN y END AS v, y FROM y)
SELECT count(*) AS rows, count(*) FILTER (WHERE y IS NULL) AS null_labels,
       count(*) FILTER (WHERE isnan(y)) AS nan_labels,
       avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max,
       quantile_cont(v, 0.5) AS median
FROM u"""

LABEL_SUMMARY_BY_CATEGORY_SQL = f"""
SELECT Product_Category_1, count(*) AS rows, avg(label) AS mean, stddev_samp(label) AS stddev,
       min(label) AS min, max(label) AS max
FROM ({FEATURE_LABEL_VIEW_SQL}) GROUP BY Product_Category_1"""

TOP_PRODUCTS_BY_ROWS_SQL = f"""
WITH l AS (SELECT DISTINCT line_id, Product_ID, Purchase FROM purchase_train WHERE Product_ID IS NOT NULL),
y AS (SELECT Product_ID, {lenient_sql('Purchase')} AS y FROM l),
p AS (SELECT Product_ID, count(*) AS lines,
             count(*) FILTER (WHERE y IS NOT NULL AND NOT isnan(y)) AS labelled_lines,
             sum(y) FILTER (WHERE y IS NOT NULL AND NOT isnan(y)) AS spend
      FROM y GROUP BY Product_ID)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, Product_ID ASC) AS INTEGER) AS rank,
       Product_ID, lines, labelled_lines, spend
FROM p ORDER BY lines DESC, Product_ID ASC LIMIT 10"""

_SCORE_LINES = "(SELECT DISTINCT ON (line_id) *, CAST(loaded_at AS DATE) AS load_day FROM purchase_score)"

FEATURE_STATS_BY_BATCH_SQL = f"""
WITH l AS {_SCORE_LINES},
u AS (SELECT * FROM (SELECT line_id, load_day, {', '.join(_NUM)} FROM l)
      UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({', '.join(_NUM)}))),
v AS (SELECT load_day, column_name, {lenient_sql('raw')} AS x FROM u)
SELECT load_day, column_name, count(*) AS lines,
       count(*) FILTER (WHERE x IS NULL OR isnan(x)) AS missing,
       avg(x) FILTER (WHERE NOT isnan(x)) AS mean,
       stddev_samp(x) FILTER (WHERE NOT isnan(x)) AS stddev
FROM v GROUP BY ALL"""

CATEGORY_MIX_BY_BATCH_SQL = f"""
WITH l AS {_SCORE_LINES},
u AS (SELECT load_day, column_name, value FROM (
        SELECT load_day, unnest([
          {{'column_name': 'Gender', 'value': Gender}},
          {{'column_name': 'Age', 'value': Age}},
          {{'column_name': 'City_Category', 'value': City_Category}},
          {{'column_name': 'Stay_In_Current_City_Years', 'value': Stay_In_Current_City_Years}},
          {{'column_name': 'Product_Category_1', 'value': Product_Category_1}}], recursive := true) FROM l)),
c AS (SELECT load_day, column_name, value, count(*) AS lines FROM u GROUP BY ALL)
SELECT load_day, column_name, value, lines,
       lines / sum(lines) OVER (PARTITION BY load_day, column_name) AS share
FROM c"""

CATEGORY_MIX_DRIFT_SQL = f"""
WITH l AS {_SCORE_LINES},
d AS (SELECT load_day, Product_Category_1 AS cat, count(*) AS n FROM l GROUP BY ALL),
t AS (SELECT load_day, sum(n) AS tot FROM d GROUP BY load_day),
s AS (SELECT d.load_day, cat, n / tot AS a FROM d JOIN t USING (load_day)),
b0 AS (SELECT cat, sum(n) AS bn FROM d WHERE load_day <= (SELECT min(load_day) FROM d) + 6 GROUP BY cat),
b AS (SELECT cat, bn / (SELECT sum(bn) FROM b0) AS b FROM b0),
days AS (SELECT DISTINCT load_day FROM d),
cats AS (SELECT DISTINCT cat FROM d),
grid AS (SELECT load_day, cat FROM days CROSS JOIN cats)
SELECT g.load_day, (SELECT tot FROM t WHERE t.load_day = g.load_day)::BIGINT AS lines,
       0.5 * sum(abs(coalesce(s.a, 0) - coalesce(b.b, 0))) AS tvd
FROM grid g
LEFT JOIN s ON s.load_day = g.load_day AND s.cat IS NOT DISTINCT FROM g.cat
LEFT JOIN b ON b.cat IS NOT DISTINCT FROM g.cat
GROUP BY g.load_day"""

FEATURE_NULL_RATE_DRIFT_SQL = f"""
WITH l AS {_SCORE_LINES},
u AS (SELECT * FROM (SELECT line_id, load_day, {', '.join(_NUM)} FROM l)
      UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({', '.join(_NUM)}))),
v AS (SELECT load_day, column_name, {lenient_sql('raw')} AS x FROM u),
d AS (SELECT load_day, column_name, count(*) AS lines,
             count(*) FILTER (WHERE x IS NULL OR isnan(x)) AS missing FROM v GROUP BY ALL),
b AS (SELECT column_name, sum(missing) / sum(lines) AS baseline_share FROM d
      WHERE load_day <= (SELECT min(load_day) FROM d) + 6 GROUP BY column_name)
SELECT load_day, column_name, missing / lines AS missing_share, baseline_share,
       abs(missing / lines - baseline_share) > 0.05 AS flagged
FROM d JOIN b USING (column_name)"""

KEYED_HASH_SPLIT_SQL = """
SELECT line_id, CAST(CAST('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8) AS UBIGINT) % 100 AS INTEGER) AS bucket,
       CASE WHEN CAST('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8) AS UBIGINT) % 100 < 80
            THEN 'train' ELSE 'valid' END AS side
FROM (SELECT DISTINCT line_id FROM purchase_train)"""

_PROFILED = ["Product_ID", *_CAT, *_NUM, "Purchase"]
_NUMBER_RE = "\\s*[+-]?((\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?|NaN|Infinity)\\s*"

DATA_QUALITY_PROFILE_SQL = f"""
WITH u AS (SELECT * FROM (SELECT {', '.join(_PROFILED)} FROM purchase_train)
           UNPIVOT INCLUDE NULLS (v FOR column_name IN ({', '.join(_PROFILED)}))),
f AS (SELECT column_name, v,
             v IS NOT NULL AND (regexp_full_match(v, '\\s*') OR lower(trim(v)) = 'null') AS blank
      FROM u)
SELECT column_name, count(*) AS total_rows, count(*) FILTER (WHERE v IS NULL) AS null_rows,
       count(*) FILTER (WHERE blank) AS blank_rows,
       CASE WHEN column_name IN ({', '.join(repr(c) for c in [*_NUM, 'Purchase'])})
            THEN count(*) FILTER (WHERE v IS NOT NULL AND NOT blank AND NOT regexp_full_match(v, '{_NUMBER_RE}')) END
            AS malformed_rows,
       count(DISTINCT v) AS distinct_values
FROM f GROUP BY column_name"""

_FEATURE_TEXTS = ", ".join([
    *[f"{c} AS {c}" for c in _CAT],
    *[f"CAST(CASE WHEN isnan({lenient_sql(c)}) THEN NULL ELSE {lenient_sql(c)} + 0.0 END AS VARCHAR) AS {c}" for c in _NUM],
])

FEATURE_SKEW_REPORT_SQL = f"""
WITH v AS (
  SELECT 1 AS train, * FROM (SELECT {_FEATURE_TEXTS} FROM (SELECT DISTINCT ON (line_id) * FROM purchase_train))
  UNION ALL
  SELECT 0, * FROM (SELECT {_FEATURE_TEXTS} FROM (SELECT DISTINCT ON (line_id) * FROM purchase_score))),
u AS (SELECT * FROM v UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(_CAT + _NUM)}))),
n AS (SELECT sum(train) AS trains, count(*) - sum(train) AS scores FROM v),
c AS (SELECT column_name, value, sum(train) AS train, sum(train) / any_value(trains) AS t,
             (count(*) - sum(train)) / any_value(scores) AS s
      FROM u CROSS JOIN n GROUP BY column_name, value)
SELECT column_name, coalesce(sum(t) FILTER (WHERE value IS NULL), 0) AS train_missing_share,
       coalesce(sum(s) FILTER (WHERE value IS NULL), 0) AS score_missing_share,
       coalesce(sum(s) FILTER (WHERE value IS NOT NULL AND train = 0), 0) AS unseen_share, sum(abs(t - s)) / 2 AS tvd
FROM c GROUP BY column_name"""
