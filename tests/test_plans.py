"""Physical-plan properties the reports rely on at scale."""

import os

from pyspark.ml.linalg import Vectors

from spendcast.operators import features as FE
from spendcast.plans import inputs as PI
from spendcast.plans import predictions as PP


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    p = plan(PP.prediction_stats(spark, sf001))
    assert "PushedFilters: [IsNotNull(pred_table), EqualTo(pred_table,retail_ml.scoring.spend_predictions)]" in p
    assert "ReadSchema: struct<pred_table:string,prediction:double>" in p
    late = plan(PI.late_row_report(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,purchased_at:timestamp,loaded_at:timestamp>" in late


def test_grouped_reports_combine_map_side(spark, sf001):
    p = plan(PP.prediction_stats_by_day(spark, sf001))
    assert p.count("HashAggregate") >= 2 and "Exchange hashpartitioning" in p


def test_scoring_runs_without_python(spark, odd):
    from spendcast.operators import models as M
    from spendcast.operators import prepare as P

    raw = spark.read.parquet(os.path.join(odd, "purchase_train.parquet"))
    view = P.feature_label_view(raw)
    model = M.fit_hashed_ridge(view, hash_dim=1024)
    scored = M.predict(model, P.scoring_projection(spark.read.parquet(os.path.join(odd, "purchase_score.parquet"))))
    p = plan(scored)
    assert "Python" not in p and "ArrowEval" not in p


def test_category_and_series_keys_move_no_data_rows(spark, sf001):
    """With automatic broadcasts off, only counted small sides are broadcast,
    and vectors are read in place."""
    from spendcast.plans import features as PF

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for report in (PF.hash_features, PF.assemble_features, PF.preprocess_by_role):
            p = plan(report(spark, sf001))
            assert "Join" not in p and p.count("Exchange") == 1 and "hashpartitioning(line_id" in p
        for report in (PF.regression_metrics, PF.regression_metrics_by_segment):
            p = plan(report(spark, sf001))
            assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p and "hashpartitioning(Product_Category_1" not in p
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_feature_skew_reads_numbers_once_for_each_spelling(spark, odd):
    report = PI.feature_skew_report(spark, odd)
    below_counts = report._jdf.queryExecution().optimizedPlan().toString().rsplit("Generate", 1)[1]
    assert "regexp_extract" not in below_counts


def test_vector_entries_are_read_without_text(spark):
    row = (Vectors.sparse(2**18, {7: 2.0, 9: 0.0}), Vectors.dense(0.0, 3.0))
    entries = spark.createDataFrame([row], ["a", "b"]).select(FE.vector_entries("a").alias("a"), FE.vector_entries("b").alias("b"))
    assert entries.first() == ([(7, 2.0)], [(1, 3.0)])
    assert "json" not in entries._jdf.queryExecution().optimizedPlan().toString().lower()


def test_plain_digits_are_read_as_they_stand(spark):
    from spendcast.functions.numeric import lenient_number

    texts = {"7": 7.0, "007": 7.0, " 7 ": 7.0, "7\n": 7.0, "7.5": 7.5, "1e1": 10.0, "-1": -1.0, "7d": None, "1,5": None, "": None}
    texts["9" * 400] = float("inf")
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", lenient_number("t").alias("x"))
    assert r"RLIKE(t#" in plan(rows)
    assert {r["t"]: r["x"] for r in rows.collect()} == texts
