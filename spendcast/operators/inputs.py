"""Profiles of the raw purchase inputs: arrival, shopper consistency, label
and feature distributions per load day, and input drift.

All of these are grouped aggregates with map-side combine. Per-line reports
first drop repeated deliveries with one shuffle on ``line_id``; wide
per-column statistics are computed in one aggregate per day and only then
unpivoted, so the shuffle carries one row per day, not per value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.numeric import is_usable, lenient_number, usable_or_null
from spendcast.functions.time import utc_day
from spendcast.operators.prepare import dedupe_lines
from spendcast.operators.quantiles import exact_median
from spendcast.spec import PURCHASES, FeatureSpec

_MICROS_PER_SECOND = 1_000_000
_DAY_MICROS = 86_400 * _MICROS_PER_SECOND


def late_row_report(df: DataFrame) -> DataFrame:
    lines = dedupe_lines(df.select("line_id", "purchased_at", "loaded_at"))
    delay = F.unix_micros("loaded_at") - F.unix_micros("purchased_at")
    return (
        lines.groupBy(utc_day("loaded_at").alias("load_day"))
        .agg(
            F.count("*").alias("lines"),
            F.count_if(delay > _DAY_MICROS).alias("late_lines"),
            F.count_if(F.col("purchased_at").isNull()).alias("unknown_time_lines"),
            F.max(delay).alias("_max_delay"),
        )
        .select(
            "load_day", "lines", "late_lines", "unknown_time_lines",
            F.floor(F.col("_max_delay") / F.lit(float(_MICROS_PER_SECOND))).cast("long").alias("max_delay_seconds"),
        )
    )


SHOPPER_ATTRIBUTES = ("Gender", "Age", "City_Category", "Stay_In_Current_City_Years", "Occupation", "Marital_Status")


def most_common(value: str, count: str) -> Column:
    """The value with the largest count, ties to the smallest text."""
    return F.min_by(F.col(value), F.struct(F.negative(F.col(count)), F.col(value)))


def user_attribute_conflicts(df: DataFrame, attributes: Sequence[str] = SHOPPER_ATTRIBUTES) -> DataFrame:
    lines = dedupe_lines(df.select("line_id", "User_ID", *attributes)).where(F.col("User_ID").isNotNull())
    long = lines.select(
        "User_ID",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])).alias("kv"),
    ).select("User_ID", "kv.attribute", "kv.value").where(F.col("value").isNotNull())
    per_value = long.groupBy("User_ID", "attribute", "value").agg(F.count("*").alias("n"))
    per_attr = per_value.groupBy("User_ID", "attribute").agg(
        F.count("*").alias("variants"),
        most_common("value", "n").alias("most_common"),
        F.sum("n").alias("lines"),
    )
    return per_attr.where(F.col("variants") >= 2).select(
        "User_ID", "attribute", "variants", "most_common", F.col("lines").cast("long")
    )


def label_summary(df: DataFrame, label: str = PURCHASES.label) -> DataFrame:
    y = df.select(lenient_number(label).alias("y"))
    usable = usable_or_null("y")
    median = exact_median(y, "y").select("median")
    return y.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("y").isNull()).alias("null_labels"),
        F.count_if(F.isnan("y")).alias("nan_labels"),
        F.avg(usable).alias("mean"),
        F.stddev_samp(usable).alias("stddev"),
        F.min(usable).alias("min"),
        F.max(usable).alias("max"),
    ).withColumn("median", median.scalar())


def label_summary_by_category(view: DataFrame, category: str = "Product_Category_1") -> DataFrame:
    """Per lenient category value (NULL and NaN are groups): label statistics."""
    return view.groupBy(category).agg(
        F.count("*").alias("rows"),
        F.avg("label").alias("mean"),
        F.stddev_samp("label").alias("stddev"),
        F.min("label").alias("min"),
        F.max("label").alias("max"),
    )


def top_products_by_rows(df: DataFrame, k: int = 10) -> DataFrame:
    """The k products with most distinct lines (ties by code), with their spend."""
    lines = dedupe_lines(df.select("line_id", "Product_ID", "Purchase")).where(F.col("Product_ID").isNotNull())
    y = lenient_number("Purchase")
    per_product = lines.groupBy("Product_ID").agg(
        F.count("*").alias("lines"),
        F.count_if(is_usable(y)).alias("labelled_lines"),
        F.sum(usable_or_null(y)).alias("spend"),
    )
    top = per_product.orderBy(F.col("lines").desc(), F.col("Product_ID").asc()).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("lines").desc(), F.col("Product_ID").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "Product_ID", "lines", "labelled_lines", "spend")


def _score_lines(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return dedupe_lines(df.select("line_id", "loaded_at", *cols)).withColumn("load_day", utc_day("loaded_at"))


def feature_stats_by_batch(df: DataFrame, numeric: Sequence[str] = PURCHASES.numeric) -> DataFrame:
    lines = _score_lines(df, numeric)
    aggs = [F.count("*").alias("lines")]
    for c in numeric:
        v = usable_or_null(lenient_number(c))
        aggs += [
            F.count(v).alias(f"{c}__used"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
        ]
    daily = lines.groupBy("load_day").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col("lines") - F.col(f"{c}__used")).alias("missing"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("stddev"),
        )
        for c in numeric
    ]))
    return daily.select("load_day", "lines", rows.alias("r")).select(
        "load_day", "r.column_name", "lines", "r.missing", "r.mean", "r.stddev"
    )


MIX_COLUMNS = ("Gender", "Age", "City_Category", "Stay_In_Current_City_Years", "Product_Category_1")


def category_mix_by_batch(df: DataFrame, columns: Sequence[str] = MIX_COLUMNS) -> DataFrame:
    lines = _score_lines(df, columns)
    long = lines.select(
        "load_day",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("kv"),
    ).select("load_day", "kv.column_name", "kv.value")
    counts = long.groupBy("load_day", "column_name", "value").agg(F.count("*").alias("lines"))
    # The window runs over the aggregated (day, column, value) rows only.
    day_total = F.sum("lines").over(Window.partitionBy("load_day", "column_name"))
    return counts.select("load_day", "column_name", "value", "lines", (F.col("lines") / day_total).alias("share"))


def _first_week(days: DataFrame, first_days: int) -> Column:
    start = days.agg(F.min("load_day")).scalar()
    return F.col("load_day") <= F.date_add(start, first_days - 1)


def category_mix_drift(df: DataFrame, column: str = "Product_Category_1", baseline_days: int = 7) -> DataFrame:
    """Total variation distance of each day's category mix from the first week's.

    tvd = 1/2 * sum |day share - baseline share| over all categories. Summing
    over the day's categories and adding the baseline mass the day lacks
    avoids pairing every day with every category.
    """
    lines = _score_lines(df, [column])
    per_day = lines.groupBy("load_day", F.col(column).alias("cat")).agg(F.count("*").alias("n"))
    in_base = _first_week(per_day, baseline_days)
    base = per_day.where(in_base).groupBy("cat").agg(F.sum("n").alias("bn"))
    base = base.withColumn("b", F.col("bn") / F.sum("bn").over(Window.partitionBy()))
    day_tot = F.sum("n").over(Window.partitionBy("load_day"))
    shares = per_day.withColumn("a", F.col("n") / day_tot)
    joined = shares.join(base, shares["cat"].eqNullSafe(base["cat"]), "left")
    per = joined.groupBy("load_day").agg(
        F.sum("n").alias("lines"),
        F.sum(F.abs(F.col("a") - F.coalesce(F.col("b"), F.lit(0.0)))).alias("_s"),
        F.sum(F.coalesce(F.col("b"), F.lit(0.0))).alias("_covered"),
    )
    tvd = F.least(F.greatest(F.lit(0.5) * (F.col("_s") + F.lit(1.0) - F.col("_covered")), F.lit(0.0)), F.lit(1.0))
    return per.select("load_day", F.col("lines").cast("long"), tvd.alias("tvd"))


def feature_null_rate_drift(
    df: DataFrame,
    numeric: Sequence[str] = PURCHASES.numeric,
    baseline_days: int = 7,
    max_shift: float = 0.05,
) -> DataFrame:
    lines = _score_lines(df, numeric)
    aggs = [F.count("*").alias("lines")] + [
        F.count_if(~is_usable(lenient_number(c))).alias(c) for c in numeric
    ]
    daily = lines.groupBy("load_day").agg(*aggs)
    long = daily.select(
        "load_day", "lines",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in numeric])).alias("kv"),
    ).select("load_day", "lines", "kv.column_name", "kv.missing")
    in_base = _first_week(long, baseline_days)
    base = long.where(in_base).groupBy("column_name").agg(
        (F.sum("missing") / F.sum("lines")).alias("baseline_share")
    )
    out = long.join(base, "column_name").withColumn("missing_share", F.col("missing") / F.col("lines"))
    return out.select(
        "load_day", "column_name", "missing_share", "baseline_share",
        (F.abs(F.col("missing_share") - F.col("baseline_share")) > max_shift).alias("flagged"),
    )


def feature_skew(train: DataFrame, score: DataFrame, spec: FeatureSpec = PURCHASES) -> DataFrame:
    """Per model feature, how the scoring table differs from the training table.

    Text features are compared as received, numeric ones by value. NULL and NaN
    are missing, and missing is a value like any other for ``tvd``, half the sum
    of the differences between the shares of each value. Both tables count by
    distinct line. Shares of a table without lines are NULL.
    """

    def values(table: DataFrame, side: str) -> DataFrame:
        lines = dedupe_lines(table.select(spec.key, *spec.features), spec.key)
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in spec.features]
        counts = lines.select(F.inline(F.array(*pairs))).groupBy("column_name", "value").agg(F.count("*").alias("n"))
        # Numbers are read once for each way of writing them, not on every line. Adding
        # zero turns -0.0 into 0.0, which is the same number in another spelling.
        number = (usable_or_null(lenient_number("value")) + F.lit(0.0)).cast("string")
        counts = counts.withColumn("value", F.when(F.col("column_name").isin(list(spec.numeric)), number).otherwise(F.col("value")))
        return counts.select("column_name", "value", *[(F.col("n") if s == side else F.lit(0)).alias(s) for s in ("train", "score")])

    both = values(train, "train").unionByName(values(score, "score"))
    both = both.groupBy("column_name", "value").agg(F.sum("train").alias("train"), F.sum("score").alias("score"))
    # One row for each feature.
    totals = both.groupBy("column_name").agg(F.sum("train").alias("trains"), F.sum("score").alias("scores"))
    missing = F.col("value").isNull()
    shares = both.join(F.broadcast(totals), "column_name").select(
        "column_name", missing.alias("missing"),
        F.try_divide("train", "trains").alias("t"), F.try_divide("score", "scores").alias("s"), "train",
    )

    def share(of: str, where: Column) -> Column:
        # A sum over no values is 0 unless the table has no lines.
        return F.sum(F.when(where, F.col(of)).otherwise(F.col(of) * 0))

    return shares.groupBy("column_name").agg(
        share("t", F.col("missing")).alias("train_missing_share"), share("s", F.col("missing")).alias("score_missing_share"),
        share("s", ~F.col("missing") & (F.col("train") == 0)).alias("unseen_share"),
        (F.sum(F.abs(F.col("t") - F.col("s"))) / 2).alias("tvd"),
    )
