import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from spendcast.functions.numeric import is_finite, lenient_number
from spendcast.operators import models as M
from spendcast.operators import prepare as P
from spendcast.operators.attribution import drift_attribution
from spendcast.operators.explain import explain_predictions
from spendcast.operators.past_spend import past_spend
from spendcast.plans import features as PF
from spendcast.plans import predictions as PP
from spendcast.sources import read_table
from spendcast.spec import PURCHASES
from tests.oracle import assert_same

START = dt.datetime(2026, 10, 1)


def test_reports_equal_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same(PP.drift_attribution_report(spark, tables), tables, PP.DRIFT_ATTRIBUTION_REPORT_SQL)
        assert_same(PF.history_features_job(spark, tables), tables, PF.HISTORY_FEATURES_SQL)


def test_effects_of_every_feature_add_up_to_the_change(spark, odd):
    log = read_table(spark, odd, "scored_purchases").where(is_finite("prediction"))
    means = {(r.pred_table, r.scored_at): r.m for r in log.groupBy("pred_table", "scored_at").agg(F.avg("prediction").alias("m")).collect()}
    total = F.sum(F.col("mix_effect") + F.col("level_effect")).alias("change")
    found = drift_attribution(log).groupBy("pred_table", "column_name").agg(total).collect()
    assert {r.column_name for r in found} == set(PURCHASES.features)
    for r in found:
        runs = sorted(at for series, at in means if series == r.pred_table)
        assert r.change == pytest.approx(means[r.pred_table, runs[-1]] - means[r.pred_table, runs[0]], abs=1e-6)
    assert drift_attribution(log.limit(0)).count() == 0


def test_past_spend_equals_brute_force_on_a_hot_product(spark):
    rng = random.Random(3)

    def day():
        return rng.choice([None, *[START + dt.timedelta(days=d) for d in range(12)]])

    def lines(amounts):
        return [(i, rng.choice([None, 1, 2, 3]), rng.choice(["hot"] * 5 + ["Hot", "b ", None]), day(), day(), rng.choice(amounts))
                for i in range(400)]

    train, score = lines([" 10 ", "25.5", "1e2", "NA", "NaN", "Infinity", None]), lines([None])
    amounts = {" 10 ": 10.0, "25.5": 25.5, "1e2": 100.0}
    want = {}
    for source, asked in (("train", train), ("score", score)):
        for i, *ids, bought, _, _ in asked:
            answer = []
            for at, owner in enumerate(ids, 1):
                known = [amounts[k[5]] for k in train if k[5] in amounts and owner is not None and k[at] == owner
                         and None not in (k[4], bought) and k[4] < bought and (source, i) != ("train", k[0])]
                answer += [len(known), pytest.approx(sum(known) / len(known)) if known else None]
            want[source, i] = answer
    schema = "line_id long, User_ID long, Product_ID string, purchased_at timestamp, loaded_at timestamp, Purchase string"
    known, asked = spark.createDataFrame(train, schema), spark.createDataFrame(score, schema).drop("Purchase")
    for ranges in (1, 7, 40):
        found = past_spend(known.union(known), asked.union(asked), num_ranges=ranges).collect()
        assert len(found) == 800
        assert all(list(r)[2:] == want[r.source, r.line_id] for r in found)
    assert past_spend(known.limit(0), asked).agg(F.sum("shopper_lines"), F.count("product_mean")).first()[:] == (0, 0)
    assert past_spend(known.limit(0), asked.limit(0)).count() == 0


def test_explained_predictions_are_those_of_the_fitted_model(spark, odd):
    train, lines = read_table(spark, odd, "purchase_train"), read_table(spark, odd, "purchase_score")
    found = explain_predictions(train, lines).persist()
    view = P.dedupe_lines(P.feature_label_view(train.where(is_finite(lenient_number("Purchase"))), keep_key=True))
    model = M.fit_hashed_ridge(view)
    wanted = M.predict(model, P.dedupe_lines(P.scoring_projection(lines, keep=["line_id"]))).select("line_id", F.col("prediction").alias("want"))
    both = found.join(wanted, "line_id")
    assert both.count() == found.count() == lines.select("line_id").distinct().count()
    off = F.abs(F.col("prediction") - F.col("want")) > F.greatest(F.lit(1.0), F.abs("want") * 0.01)
    effects = sum((F.col(f"{c}_effect") for c in PURCHASES.features), F.col("average"))
    assert both.where(off | (F.abs(effects - F.col("prediction")) > 1e-6)).count() == 0

    # Over the training lines, every effect is zero on average.
    means = explain_predictions(train, view.drop("label")).agg(*[F.avg(f"{c}_effect") for c in PURCHASES.features]).first()
    assert list(means) == pytest.approx([0.0] * 9, abs=1e-6)
    found.unpersist()
    with pytest.raises(ValueError, match="no training line"):
        explain_predictions(train.limit(0), lines)
