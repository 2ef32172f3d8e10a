import datetime as dt
import random
import uuid

import pytest

from spendcast.jobs.serving import current_predictions, publish_runs
from spendcast.sources import read_table

START = dt.datetime(2026, 10, 1)


def view(df):
    name = "log_" + uuid.uuid4().hex
    df.createOrReplaceTempView(name)
    return name


def run_rows(series, day, n=3):
    return [(START + dt.timedelta(days=day), f"r{day}", series, line, float(day) if line else None) for line in range(n)]


SCHEMA = "scored_at timestamp, run_id string, pred_table string, line_id long, prediction double"


@pytest.mark.parametrize("data_format", ["parquet", "orc"])
def test_runs_published_in_any_order_show_the_newest_of_each_series(spark, scratch_dir, data_format):
    runs = [run_rows(series, day, n=day + 1) for series in ("a", "it's b=1/2", "c\\d") for day in (1, 2, 5)]
    random.Random(10).shuffle(runs)
    table = "served_" + uuid.uuid4().hex
    for run in [*runs, *runs]:
        publish_runs(spark, view(spark.createDataFrame(run, SCHEMA)), table, scratch_dir, data_format=data_format)
    got = current_predictions(spark, table, ["scored_at", "run_id", "pred_table", "line_id", "prediction"]).collect()
    want = [row for run in runs if run[0][1] == "r5" for row in run]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(f"data_type = '{data_format}'").count() == 1


def test_only_newer_runs_change_a_series(spark, scratch_dir):
    table = "served_" + uuid.uuid4().hex
    first = view(spark.createDataFrame(run_rows("a", 3) + run_rows("b", 3) + [(None, "r", "d", 1, 1.0), (START, "r", None, 1, 1.0)], SCHEMA))
    assert publish_runs(spark, first, table, scratch_dir) == ["a", "b"]
    second = view(spark.createDataFrame(run_rows("a", 2) + run_rows("b", 4) + run_rows("new", 1), SCHEMA))
    assert publish_runs(spark, second, table, scratch_dir) == ["b", "new"]
    assert publish_runs(spark, second, table, scratch_dir) == publish_runs(spark, first, table, scratch_dir) == []
    shown = {r.pred_table: r.run_id for r in current_predictions(spark, table).collect()}
    assert shown == {"a": "r3", "b": "r4", "new": "r1"}


def test_the_whole_log(spark, scratch_dir, sf001):
    log = read_table(spark, sf001, "scored_purchases")
    table = "served_" + uuid.uuid4().hex
    publish_runs(spark, view(log), table, scratch_dir)
    newest = log.groupBy("pred_table").agg({"scored_at": "max"}).withColumnRenamed("max(scored_at)", "scored_at")
    want = log.join(newest, ["pred_table", "scored_at"], "left_semi").select(log.columns)
    got = current_predictions(spark, table, log.columns)
    assert got.schema == log.schema
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
