import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.functions.numeric import lenient_number
from spendcast.operators import split as S
from spendcast.operators.quantiles import approx_median, exact_median
from spendcast.plans import inputs as P


def test_lenient_number_grammar(spark):
    # Made-up raw texts covering the accepted and rejected forms.
    cases = {
        " 12 ": 12.0, "1e3": 1000.0, "07": 7.0, "7.0": 7.0, "-1": -1.0, "+2.5": 2.5, ".5": 0.5,
        "1e1": 10.0, "Infinity": float("inf"), "null": None, "": None, "4+": None, "1,5": None,
        "NA": None, "n/a": None, "1d": None, "1f": None, "0x10": None, "more than 4": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: r["x"] for r in df.select("t", lenient_number("t").alias("x")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None
    nan = df.sparkSession.createDataFrame([("NaN",)], "t string").select(lenient_number("t")).first()[0]
    assert nan != nan


def test_exact_median_matches_definition(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    row = exact_median(df, "x").first()
    assert row["values_used"] == 4 and row["median"] == 2.5
    odd = spark.range(0, 1001).select((F.col("id") % 17).cast("double").alias("x"), (F.col("id") % 2).alias("g"))
    got = {r["g"]: r["median"] for r in exact_median(odd, "x", ["g"]).collect()}
    import statistics

    for g in (0, 1):
        vals = [float(i % 17) for i in range(1001) if i % 2 == g]
        assert got[g] == statistics.median(vals)
    approx = approx_median(odd, "x", ["g"]).collect()
    assert all(r["values_used"] in (500, 501) for r in approx)


def test_exact_split_counts(spark, sf001):
    for n in (11, 15, 1000):
        df = spark.range(0, n).withColumn("v", F.col("id") % 3)
        out = S.exact_split(df)
        sides = {r["side"]: r["count"] for r in out.groupBy("side").count().collect()}
        assert sides.get("valid", 0) == S.valid_count(n) and sum(sides.values()) == n
        again = {r["id"]: r["side"] for r in S.exact_split(df.repartition(5)).collect()}
        first = {r["id"]: r["side"] for r in out.collect()}
        assert again == first
    assert S.valid_count(11) == 3 and S.valid_count(15) == 3
    full = P.exact_split(spark, sf001)
    n = full.count()
    assert full.where("side = 'valid'").count() == S.valid_count(n)


def test_exact_split_divides_copies_of_one_row(spark):
    for copies, others in ((1000, 0), (700, 30), (7, 2), (0, 0)):
        df = spark.range(others).union(spark.range(copies).select(F.lit(-1).cast("long"))).withColumn("text", F.lit(None).cast("string"))
        out = S.exact_split(df)
        assert out.where("side = 'valid'").count() == S.valid_count(copies + others)
        assert out.where("id = -1").count() == copies and out.where("id >= 0").distinct().count() == others
    tied = S._split_copies(spark.range(25).select(F.lit(1).alias("x")), 11, step=4)
    assert {r["side"]: r["count"] for r in tied.groupBy("side").count().collect()} == {"valid": 11, "train": 14}


def test_exact_split_neither_shuffles_nor_stores_its_rows(spark):
    df = spark.range(5000).withColumn("v", F.col("id") * 2)
    plan = S.exact_split(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "ExistingRDD" not in plan


@pytest.mark.parametrize("near", [(0.498, 0.502), (0.9, 0.95), (0.1, 0.2)])
def test_exact_median_by_group_equals_a_sort(spark, near):
    rng = np.random.default_rng(3)
    values = {
        "hot": rng.lognormal(0, 3, 6001), "even": rng.normal(size=500), "ties": rng.integers(0, 3, 400).astype(float),
        "one": np.array([7.0]), "two": np.array([1.0, np.inf]), "mostly one": np.array([5.0] * 90 + [1.0] * 20),
    }
    rows = [(g, float(x)) for g, xs in values.items() for x in xs] + [("hot", None), ("none", None), ("none", float("nan"))]
    df = spark.createDataFrame(rows, "g string, x double").repartition(6)
    got = {r["g"]: (r["values_used"], r["median"]) for r in exact_median(df, "x", ["g"], near=near).collect()}
    assert got == {g: (len(xs), float(np.median(xs))) for g, xs in values.items()}
    whole = exact_median(df.where("g = 'hot'"), "x", near=near).collect()
    assert [tuple(r) for r in whole] == [(6001, float(np.median(values["hot"])))]
    assert exact_median(df.where("g = 'none'"), "x", near=near).count() == 0


def test_random_split_share_and_keyed_split_stability(spark, sf001):
    rs = P.random_split(spark, sf001)
    n = rs.count()
    share = rs.where("side = 'train'").count() / n
    assert abs(share - 0.8) <= 3 * (0.16 / n) ** 0.5
    a = {r["line_id"]: r["side"] for r in P.keyed_hash_split(spark, sf001).collect()}
    b = S.keyed_hash_split(spark.read.parquet(f"{sf001}/purchase_train.parquet").repartition(7).select("line_id")).collect()
    assert all(a[r["line_id"]] == r["side"] for r in b)


def test_row_cap_and_examples(spark, sf001):
    assert P.row_cap(spark, sf001, 100).count() == 100
    total = spark.read.parquet(f"{sf001}/purchase_train.parquet").count()
    assert P.row_cap(spark, sf001, 0).count() == total
    assert P.row_cap(spark, sf001, -5).count() == total
    ex = P.example_rows(spark, sf001)
    assert ex.count() == 5 and len(ex.columns) == 9


def test_check_required_columns(spark, sf001):
    rows = [tuple(r) for r in P.check_required_columns(spark, sf001).collect()]
    assert rows == [("purchase_score", "training", "Purchase")]
    from spendcast.operators.prepare import missing_columns_report, require_columns

    rep = missing_columns_report(spark, [("t", "training", ["Gender", "Age"])]).collect()
    assert {r["column_name"] for r in rep} == {
        "City_Category", "Stay_In_Current_City_Years", "Occupation", "Marital_Status",
        "Product_Category_1", "Product_Category_2", "Product_Category_3", "Purchase"}
    df = spark.createDataFrame([(1,)], "Gender int")
    with pytest.raises(ValueError, match="t lacks the columns Age, Occupation"):
        require_columns(df, ["Gender", "Age", "Occupation"], "t")


def test_data_quality_profile_counts(spark, odd):
    prof = {r["column_name"]: r for r in P.data_quality_profile(spark, odd).collect()}
    raw = spark.read.parquet(f"{odd}/purchase_train.parquet")
    total = raw.count()
    for c, r in prof.items():
        assert r["total_rows"] == total
        assert r["null_rows"] == raw.where(F.col(c).isNull()).count()
        assert r["distinct_values"] == raw.select(c).where(F.col(c).isNotNull()).distinct().count()
    assert prof["Gender"]["malformed_rows"] is None
    assert prof["Purchase"]["malformed_rows"] > 0


def test_scoring_projection_keeps_only_present_ids(spark):
    from spendcast.operators.prepare import scoring_projection

    cols = "Gender string, Age string, City_Category string, Stay_In_Current_City_Years string, " \
           "Occupation string, Marital_Status string, Product_Category_1 string, Product_Category_2 string, " \
           "Product_Category_3 string, Purchase string"
    row = ("M", "26-35", "A", "1", "3", "0", "5", "null", "", "100")
    base = spark.createDataFrame([row], cols)
    assert len(scoring_projection(base).columns) == 9
    one = base.withColumn("User_ID", F.lit(7))
    assert scoring_projection(one).columns[0] == "User_ID" and len(scoring_projection(one).columns) == 10
    both = one.withColumn("Product_ID", F.lit("P1"))
    assert scoring_projection(both).columns[:2] == ["User_ID", "Product_ID"]
    assert len(scoring_projection(both).columns) == 11


def test_feature_label_view_keeps_only_numeric_labels(spark):
    from pyspark.sql import Observation

    from spendcast.operators.prepare import feature_label_view

    cols = "Gender string, Age string, City_Category string, Stay_In_Current_City_Years string, " \
           "Occupation string, Marital_Status string, Product_Category_1 string, Product_Category_2 string, " \
           "Product_Category_3 string, Purchase string"
    rows = [("M", "0-17", "A", "1", "1", "0", "3", None, None, label) for label in ("5", "null", "NaN")]
    df = spark.createDataFrame(rows, cols)
    removed = Observation()
    kept = feature_label_view(df, report=removed).collect()
    assert [r.label for r in kept] == [5.0]
    assert removed.get == {"removed_rows": 2}
