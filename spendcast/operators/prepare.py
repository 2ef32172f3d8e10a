"""Cleaning raw purchase lines into model inputs.

Numbers arrive as text and are read leniently (``functions.numeric``);
categoricals pass through exactly as received. Projections keep only the
columns a model may see, so ids cannot leak into it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.numeric import is_blank_text, is_number_text, is_usable, lenient_number
from spendcast.spec import DEFAULT_TEST_TABLE, DEFAULT_TRAIN_TABLE, PURCHASES, FeatureSpec


def missing_columns(columns: Iterable[str], required: Sequence[str]) -> list[str]:
    present = set(columns)
    return [c for c in required if c not in present]


def training_required(spec: FeatureSpec = PURCHASES) -> list[str]:
    return list(spec.training_columns)


def scoring_required(spec: FeatureSpec = PURCHASES) -> list[str]:
    return list(spec.features)


def require_columns(df: DataFrame, required: Sequence[str], table_name: str) -> None:
    """Fail, naming the table, if any required column is absent (case-sensitive)."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise ValueError(f"table {table_name} lacks the columns {', '.join(missing)}")


def missing_columns_report(
    spark: SparkSession,
    checks: Sequence[tuple[str, str, Sequence[str]]],
    spec: FeatureSpec = PURCHASES,
) -> DataFrame:
    """One row per missing required column of each (table, role, columns) check.

    Only schemas are inspected; no job runs.
    """
    rows = []
    for table_name, role, columns in checks:
        required = training_required(spec) if role == "training" else scoring_required(spec)
        rows += [(table_name, role, c) for c in missing_columns(columns, required)]
    return spark.createDataFrame(rows, "table_name string, role string, column_name string")


def _lenient(cols: Sequence[str]) -> list[Column]:
    return [lenient_number(c).alias(c) for c in cols]


def safe_numeric_cast(df: DataFrame, spec: FeatureSpec = PURCHASES) -> DataFrame:
    """The key, then numerics and label as lenient doubles; no row dropped."""
    require_columns(df, [spec.key, *spec.numeric, spec.label], "input")
    return df.select(spec.key, *_lenient([*spec.numeric, spec.label]))


def training_projection(
    df: DataFrame, spec: FeatureSpec = PURCHASES, keep_key: bool = False, table_name: str = DEFAULT_TRAIN_TABLE
) -> DataFrame:
    """Categoricals as received, numerics and label as lenient doubles, in fixed order."""
    require_columns(df, training_required(spec), table_name)
    key = [spec.key] if keep_key and spec.key in df.columns else []
    return df.select(*key, *spec.categorical, *_lenient([*spec.numeric, spec.label]))


def scoring_projection(
    df: DataFrame, spec: FeatureSpec = PURCHASES, keep: Sequence[str] = (), table_name: str = DEFAULT_TEST_TABLE
) -> DataFrame:
    """Ids that exist, then the nine features (numerics lenient); labels dropped."""
    require_columns(df, scoring_required(spec), table_name)
    ids = [c for c in spec.ids if c in df.columns]
    return df.select(*keep, *ids, *spec.categorical, *_lenient(spec.numeric))


def usable_label(df: DataFrame, label: str = "label") -> Column:
    return is_usable(F.col(label))


def feature_label_view(
    df: DataFrame, spec: FeatureSpec = PURCHASES, keep_key: bool = False, report: Observation | str | None = None
) -> DataFrame:
    """Rows with a usable label: the nine features and ``label`` as a double.

    With ``report``, the run that reads the view also counts the rows it sets
    aside, as the observed metric ``removed_rows`` of that name.
    """
    projected = training_projection(df, spec, keep_key=keep_key).withColumnRenamed(spec.label, "label")
    if report is not None:
        projected = projected.observe(report, F.count_if(~is_usable("label")).alias("removed_rows"))
    return projected.where(is_usable("label"))


def dedupe_lines(df: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per key. Copies of a line are identical, so any copy is kept."""
    return df.dropDuplicates([key])


def row_cap(df: DataFrame, n: int | None, order_by: str | None = None) -> DataFrame:
    """Any ``n`` rows when n > 0 (the first n by ``order_by`` if given), else all."""
    if n is None or n <= 0:
        return df
    if order_by:
        return df.orderBy(F.col(order_by).asc()).limit(n)
    return df.limit(n)


def example_rows(df: DataFrame, spec: FeatureSpec = PURCHASES, n: int = 5) -> DataFrame:
    """``n`` rows of the nine model inputs, as a stored input example."""
    return training_projection(df, spec).select(*spec.features).limit(n)


def _unpivot(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str, value: str) -> DataFrame:
    return df.select(*ids, F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in cols
    ])).alias("_kv")).select(*ids, f"_kv.{name}", f"_kv.{value}")


def malformed_values(df: DataFrame, spec: FeatureSpec = PURCHASES) -> DataFrame:
    """(line_id, column_name, raw_value) for present values that are not numbers.

    NULL, blank and 'null' texts are missing, not malformed. Malformed values
    are rare, so they are filtered before the one shuffle that drops copies.
    """
    cols = [*spec.numeric, spec.label]
    long = _unpivot(df, [spec.key], cols, "column_name", "raw_value")
    bad = long.where(
        F.col("raw_value").isNotNull() & ~is_blank_text("raw_value") & ~is_number_text("raw_value")
    )
    return bad.dropDuplicates([spec.key, "column_name"])


PROFILE_COLUMNS = (
    "Product_ID", "Gender", "Age", "City_Category", "Stay_In_Current_City_Years",
    "Occupation", "Marital_Status", "Product_Category_1", "Product_Category_2",
    "Product_Category_3", "Purchase",
)


def data_quality_profile(
    df: DataFrame,
    columns: Sequence[str] = PROFILE_COLUMNS,
    numeric: Sequence[str] = (*PURCHASES.numeric, PURCHASES.label),
) -> DataFrame:
    """Per column: total, NULL, blank, malformed (numerics only) and distinct values.

    One pass: values are unpivoted and counted per (column, value) with a
    map-side combine, then folded per column; hot values cost nothing extra.
    """
    long = _unpivot(df, [], columns, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    numeric_col = F.col("column_name").isin(list(numeric))
    is_null = F.col("value").isNull()
    blank = is_blank_text("value")
    malformed = ~is_null & ~blank & ~is_number_text("value")
    out = per_value.groupBy("column_name").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank_rows"),
        F.when(
            F.max(numeric_col), F.sum(F.when(malformed, F.col("n")).otherwise(0))
        ).alias("malformed_rows"),
        F.count("value").alias("distinct_values"),
    )
    return out.select(
        "column_name",
        F.col("total_rows").cast("long"),
        F.col("null_rows").cast("long"),
        F.col("blank_rows").cast("long"),
        F.col("malformed_rows").cast("long"),
        F.col("distinct_values").cast("long"),
    )
