import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from spendcast.operators import features as FE
from spendcast.operators import metrics as MT
from spendcast.operators import models as M
from spendcast.plans import features as PF
from spendcast.spec import FeatureSpec
from tests.oracle import assert_same

CASES = [
    ("impute_mean", PF.IMPUTE_MEAN_SQL),
    ("impute_median", PF.IMPUTE_MEDIAN_SQL),
    ("impute_mode", PF.IMPUTE_MODE_SQL),
    ("one_hot_encode", PF.ONE_HOT_ENCODE_SQL),
    ("regression_metrics", PF.REGRESSION_METRICS_SQL),
    ("regression_metrics_by_segment", PF.REGRESSION_METRICS_BY_SEGMENT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_feature_reports_match_reference_sql(spark, sf001, odd, name, sql):
    for tables in (sf001, odd):
        assert_same(getattr(PF, name)(spark, tables), tables, sql)


def test_fill_values_small_cases(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (3.0, None), (10.0, "a"), (None, "b"), (nan, "c")], "x double, c string")
    mean = {r.column_name: r.fill_value for r in FE.fill_state(df, ["x"], "mean").collect()}
    median = {r.column_name: r.fill_value for r in FE.fill_state(df, ["x"], "median").collect()}
    mode = {r.column_name: r.fill_value for r in FE.fill_state(df, ["c"], "mode").collect()}
    assert mean == {"x": 4.0} and median == {"x": 2.5} and mode == {"c": "a"}
    model = FE.FillMissing(inputCols=["x"], outputCols=["x_f"], strategy="median").fit(df)
    filled = [r.x_f for r in model.transform(df).collect()]
    assert filled == [1.0, 2.0, 3.0, 10.0, 2.5, 2.5]
    empty = FE.fill_state(df.where("x > 100"), ["x"], "median").first()
    assert empty.fill_value is None and empty.values_used == 0


def test_infinities_are_filled_and_empty_columns_named(spark):
    inf = float("inf")
    df = spark.createDataFrame([(1.0, None), (inf, None), (-inf, float("nan")), (3.0, inf)], "x double, y double")
    for strategy in ("mean", "median"):
        model = FE.FillMissing(inputCols=["x"], outputCols=["x_f"], strategy=strategy, finite=True).fit(df)
        assert [r.x_f for r in model.transform(df).collect()] == [1.0, 2.0, 2.0, 3.0]
        with pytest.raises(ValueError, match="in: y$"):
            FE.FillMissing(inputCols=["x", "y"], outputCols=["a", "b"], strategy=strategy, finite=True).fit(df)


def test_reports_count_infinities_as_values(spark):
    inf = float("inf")
    df = spark.createDataFrame([(1.0,), (inf,), (None,), (float("nan"),), (3.0,)], "x double")
    mean, median = (FE.fill_state(df, ["x"], s).first() for s in ("mean", "median"))
    assert (mean.fill_value, mean.values_used) == (inf, 3) and (median.fill_value, median.values_used) == (3.0, 3)
    filled = FE.FillMissing(inputCols=["x"], outputCols=["x"], strategy="median").fit(df).transform(df)
    assert [r.x for r in filled.collect()] == [1.0, inf, 3.0, 3.0, 3.0]
    vectors = VectorAssembler(inputCols=["x"], outputCol="v").transform(filled.withColumn("line_id", F.lit(1)))
    assert [r.value for r in FE.vector_long(vectors, "v").collect()] == [1.0, inf, 3.0, 3.0, 3.0]


def test_hash_slot_of_known_term(spark):
    df = spark.createDataFrame([("M",), ("ab",)], "Gender string")
    slots = {r.Gender: r.slot for r in FE.vector_long(FE.hashed(df, ["Gender"], 262144), "_hashed", "Gender").collect()}
    assert slots["M"] == 106623 and slots["ab"] == 137303


def test_one_hot_unseen_is_all_zero(spark):
    train = spark.createDataFrame([("a", 1.0, 1.0), ("b", 2.0, 2.0)] * 15, "c string, x double, label double")
    spec = FeatureSpec(categorical=("c",), numeric=("x",), label="label")
    model = M.fit_boosted_trees(train, spec=spec, max_iter=2, min_instances_per_node=1)
    encoder_out = PipelineModel(stages=model.stages[:4]).transform(
        spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 1.0)], "c string, x double")
    )
    vecs = [r.c_ohe.toArray().tolist() for r in encoder_out.collect()]
    assert vecs == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def _vector_long(df, col, key="line_id"):
    rows = []
    for r in df.select(key, col).collect():
        v = r[col]
        rows += [(r[key], int(i), float(x)) for i, x in zip(v.indices, v.values) if x != 0]
    return sorted(rows)


def test_long_vectors_match_pipeline_vectors(spark, odd):
    from spendcast.operators import prepare as P
    from spendcast.spec import PURCHASES

    lines = P.dedupe_lines(P.feature_label_view(spark.read.parquet(f"{odd}/purchase_train.parquet"), keep_key=True))
    sample = lines.where(F.col("line_id") % 50 == 0)
    ids = [r.line_id for r in sample.select("line_id").collect()]
    got = sorted(tuple(r) for r in PF.assemble_features(spark, odd).where(F.col("line_id").isin(ids)).collect())
    fill = FE.FillMissing(inputCols=list(PURCHASES.numeric), outputCols=[f"{c}_imp" for c in PURCHASES.numeric],
                          strategy="mean").fit(P.feature_label_view(spark.read.parquet(f"{odd}/purchase_train.parquet")))
    from pyspark.ml.feature import FeatureHasher, VectorAssembler

    full = PipelineModel(stages=[
        fill,
        FeatureHasher(inputCols=list(PURCHASES.categorical), outputCol="h", numFeatures=M.HASH_DIM),
        VectorAssembler(inputCols=["h"] + [f"{c}_imp" for c in PURCHASES.numeric], outputCol="f"),
    ]).transform(sample)
    want = _vector_long(full, "f")
    assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
    assert all(abs(x - y) <= 1e-9 * max(1.0, abs(y)) for (_, _, x), (_, _, y) in zip(got, want))


def test_ridge_matches_closed_form(spark):
    toy = spark.createDataFrame(
        [(float(x), float(y), "a") for x, y in [(1, 3), (2, 5), (3, 8), (4, 9), (10, 30)]],
        "x double, label double, c string",
    )
    spec = FeatureSpec(categorical=("c",), numeric=("x",), label="label")
    model = M.fit_hashed_ridge(toy, spec=spec, hash_dim=16)
    terms = {r.term: r.coefficient for r in M.ridge_terms(model, toy, spec).collect()}
    assert terms.keys() == {"intercept", "x"}
    assert abs(terms["x"] - 3.028891) < 1e-6 and abs(terms["intercept"] + 1.115566) < 1e-6


def test_metrics_definition(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "label double, prediction double")
    r = MT.regression_metrics(df).first()
    assert r.n == 3 and abs(r.mse - 4 / 3) < 1e-12 and abs(r.rmse - 1.154701) < 1e-6
    assert abs(r.mae - 2 / 3) < 1e-12 and abs(r.r2 + 1) < 1e-12
    const = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double")
    assert MT.regression_metrics(const).first().r2 is None


def test_preprocess_by_role_matches_vocabulary_and_fill_values(spark, odd):
    from spendcast.functions.numeric import lenient_number
    from spendcast.spec import PURCHASES

    vocabulary = {(r.column_name, r.value): r.global_slot for r in PF.one_hot_encode(spark, odd).collect()}
    modes = {r.column_name: r.fill_value for r in PF.impute_mode(spark, odd).collect()}
    medians = {r.column_name: r.fill_value for r in PF.impute_median(spark, odd).collect()}
    raw = spark.read.parquet(f"{odd}/purchase_train.parquet").where("line_id % 40 = 0").dropDuplicates(["line_id"])
    numbers = [lenient_number(c).alias(c) for c in (*PURCHASES.numeric, PURCHASES.label)]
    want = {}
    for r in raw.select("line_id", *PURCHASES.categorical, *numbers).collect():
        if r[PURCHASES.label] is None or r[PURCHASES.label] != r[PURCHASES.label]:
            continue
        for c in PURCHASES.categorical:
            want[r.line_id, vocabulary[c, modes[c] if r[c] is None else r[c]]] = 1.0
        for i, c in enumerate(PURCHASES.numeric):
            x = medians[c] if r[c] is None or r[c] != r[c] else r[c]
            if x:
                want[r.line_id, len(vocabulary) + i] = x
    ids = sorted({line for line, _ in want})
    got = PF.preprocess_by_role(spark, odd).where(F.col("line_id").isin(ids)).collect()
    assert len(got) == len(want) and {(r.line_id, r.slot): r.value for r in got} == want


def test_approximate_median_rank_bound(spark, sf001):
    from spendcast.operators import prepare as P

    view = P.feature_label_view(spark.read.parquet(f"{sf001}/purchase_train.parquet"))
    approx = {r.column_name: r for r in PF.impute_median_approx(spark, sf001).collect()}
    exact = {r.column_name: r for r in PF.impute_median(spark, sf001).collect()}
    for c, r in approx.items():
        assert r.values_used == exact[c].values_used
        vals = sorted(x[0] for x in view.select(c).where(F.col(c).isNotNull() & ~F.isnan(c)).collect())
        m = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.fill_value]
        assert ranks and min(abs(k - m / 2) for k in ranks) <= 0.001 * m + 1


def test_feature_importances_are_named(spark):
    rows = [("a" if i % 2 else "b", float(i % 5), float(10 * (i % 2) + (i % 5))) for i in range(200)]
    train = spark.createDataFrame(rows, "c string, x double, label double")
    spec = FeatureSpec(categorical=("c",), numeric=("x",), label="label")
    model = M.fit_boosted_trees(train, spec=spec, max_iter=5, min_instances_per_node=1)
    imp = {(r.column_name, r.value): r.importance for r in M.feature_importances(model, train, spec).collect()}
    assert set(imp) == {("c", "a"), ("c", "b"), ("x", None)}
    assert abs(sum(imp.values()) - 1.0) < 1e-9


def test_boosted_trees_meet_equal_inputs_once(spark, monkeypatch):
    rows = [(i, "a" if i % 2 else "b", float(i % 3), float(i % 6 + i % 5)) for i in range(600)]
    train = spark.createDataFrame(rows, "line_id long, c string, x double, label double")
    spec = FeatureSpec(categorical=("c",), numeric=("x",), label="label", key="line_id")
    met = []

    class Watched(M.GBTRegressor):
        def fit(self, dataset):
            met.append(dataset.count())
            return super().fit(dataset)

    monkeypatch.setattr(M, "GBTRegressor", Watched)
    # One tree without a side for early stopping gives each input its mean label.
    model = M.fit_boosted_trees(train, spec, max_iter=1, early_stopping_fraction=0.0)
    assert not model.stages[-1].getCacheNodeIds()  # storing each row's node costs more than finding it again
    assert met == [6]
    means = {r.k: r.m for r in train.groupBy((F.col("line_id") % 6).alias("k")).agg(F.avg("label").alias("m")).collect()}
    for r in M.predict(model, train).collect():
        assert r.prediction == pytest.approx(means[r.line_id % 6])
    # Each input has 100 rows, so nodes of more than half of all rows allow no split.
    whole = M.fit_boosted_trees(train, spec, max_iter=1, early_stopping_fraction=0.0, min_instances_per_node=301)
    assert whole.stages[-1].trees[0].numNodes == 1


def test_no_task_of_boosting_reads_more_as_inputs_grow(spark, monkeypatch):
    spec = FeatureSpec(categorical=("c",), numeric=("x",), label="label", key="line_id")
    largest = []

    class Watched(M.GBTRegressor):
        def fit(self, dataset):
            parts = dataset.groupBy(F.spark_partition_id()).count()
            largest.append(parts.agg(F.max("count")).first()[0])
            return super().fit(dataset)

    monkeypatch.setattr(M, "GBTRegressor", Watched)
    monkeypatch.setattr(M, "_GROUPS_PER_PART", 50)
    for n in (400, 4000):
        train = spark.range(n).selectExpr("id AS line_id", "'a' AS c", "double(id) AS x", "double(id % 7) AS label")
        M.fit_boosted_trees(train, spec, max_iter=1, max_depth=1)
    assert max(largest) <= 60  # parts are dealt out almost evenly


def test_metrics_agree_with_spark_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    rows = [(float(i % 7), float(i % 7) + (0.5 if i % 3 else -1.25)) for i in range(50)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = MT.regression_metrics(df).first()
    for name in ("mse", "rmse", "mae", "r2"):
        theirs = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName=name).evaluate(df)
        assert abs(ours[name] - theirs) <= 1e-9 * max(1.0, abs(theirs))


def test_models_learn_a_planted_signal(spark):
    # Made-up rows: spend rises with x, plus an interaction of a category and x
    # that a linear model cannot represent.
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        c = "a" if i % 2 else "b"
        x = float(rnd.randint(0, 20))
        y = 100.0 * x + (3000.0 if (c == "a" and x > 10) else 0.0) + rnd.gauss(0, 50)
        rows.append((i, c, x, y))
    df = spark.createDataFrame(rows, "line_id long, c string, x double, label double")
    spec = FeatureSpec(categorical=("c",), numeric=("x",), label="label", key="line_id")
    from spendcast.operators import split as S

    sided = S.keyed_hash_split(df)
    train, valid = sided.where("side = 'train'"), sided.where("side = 'valid'")
    lin = MT.regression_metrics(M.predict(M.fit_hashed_ridge(train, spec, hash_dim=64), valid)).first()
    gbt = MT.regression_metrics(
        M.predict(M.fit_boosted_trees(train, spec, max_iter=25, min_instances_per_node=5), valid)
    ).first()
    assert lin.r2 > 0.5 and gbt.r2 > 0.5
    assert gbt.rmse < lin.rmse
