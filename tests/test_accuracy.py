import datetime as dt
import random

from spendcast.operators.accuracy import realized_pairs
from spendcast.operators.asof import latest_before
from spendcast.plans import inputs as PI
from spendcast.plans import predictions as PP
from tests.oracle import assert_same

START = dt.datetime(2026, 10, 1)


def test_reports_equal_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same(PP.realized_accuracy_report(spark, tables), tables, PP.REALIZED_ACCURACY_REPORT_SQL)
        assert_same(PI.feature_skew_report(spark, tables), tables, PI.FEATURE_SKEW_REPORT_SQL)


def test_latest_before_equals_brute_force_on_a_hot_key(spark):
    rng = random.Random(9)
    keys = ["hot"] * 6 + ["b", "c", "d", None]
    past = [(rng.choice(keys), rng.choice([None, *range(300)]), i) for i in range(900)]
    asked = [(i, rng.choice(keys), rng.choice([None, *range(-5, 300)])) for i in range(900)]
    want = {}
    for i, k, t in asked:
        earlier = [(at, v) for other, at, v in past if k is not None and other == k and None not in (t, at) and at <= t]
        if earlier:
            want[i] = max(earlier)[1]
    history = spark.createDataFrame(past, "k string, at int, v int")
    rows = spark.createDataFrame(asked, "i int, k string, t int")
    for ranges in (1, 3, 40):
        got = latest_before(rows, history, ["k"], "t", "at", ["v"], tie="v", num_ranges=ranges)
        assert got.columns == ["i", "k", "t", "v"]
        found = got.collect()
        assert {r.i: r.v for r in found} == want and len(found) == len(want)
    assert latest_before(rows.limit(0), history, ["k"], "t", "at", ["v"]).count() == 0
    assert latest_before(rows, history.limit(0), ["k"], "t", "at", ["v"]).count() == 0


def test_repeated_deliveries_change_nothing(spark):
    log = spark.createDataFrame(
        [("s", 1, "P1", START + dt.timedelta(days=d), f"r{d}", float(p), line) for d, p, line in
         [(0, 10, 1), (2, 20, 1), (2, 21, 2), (4, 30, 1)]] + [("s", 1, "P1", START + dt.timedelta(days=3), "bad", float("nan"), 9)],
        "pred_table string, User_ID long, Product_ID string, scored_at timestamp, run_id string, prediction double, line_id long",
    )
    lines = [(7, 1, "P1", START + dt.timedelta(days=3), " 25 "), (8, 1, "p1", START + dt.timedelta(days=3), "25"),
             (9, 1, "P1", START - dt.timedelta(days=1), "25"), (10, 1, "P1", START + dt.timedelta(days=9), "NA")]
    once = spark.createDataFrame(lines, "line_id long, User_ID long, Product_ID string, purchased_at timestamp, Purchase string")
    for table in (once, once.union(once)):
        assert [tuple(r) for r in realized_pairs(log, table).collect()] == [("s", 7, 25.0, "r2", 21.0)]


def test_skew_laws(spark, sf001):
    from spendcast.operators.inputs import feature_skew
    from spendcast.sources import read_table

    train, score = (read_table(spark, sf001, name) for name in ("purchase_train", "purchase_score"))
    there = {r.column_name: r for r in feature_skew(train, score).collect()}
    back = {r.column_name: r for r in feature_skew(score, train).collect()}
    assert len(there) == 9
    for name, r in there.items():
        assert 0 <= r.unseen_share <= r.tvd <= 1 and abs(r.tvd - back[name].tvd) < 1e-12
    assert all(r.tvd == 0 for r in feature_skew(train, train).collect())
