import datetime as dt
import random

from spendcast.jobs import profiles as PF
from spendcast.session import new_scratch_dir

MONDAY = dt.datetime(2026, 10, 5)
SCHEMA = "scored_at timestamp, pred_table string, User_ID long, prediction double"
LEVELS = {"q10": 0.1, "q50": 0.5, "q90": 0.9}


def make_runs(rng):
    """Runs of two series over three weeks, one of them without any usable prediction."""
    runs = []
    for day, series, rows in [(0, "a", 3000), (6, "a", 500), (8, "a", 40), (15, "a", 900), (1, "b", 5), (9, "b", 700)]:
        at = MONDAY + dt.timedelta(days=day, hours=23)
        useless = rows in (5, 40)
        runs.append([
            (at, series, rng.choice([None, *range(rows)]), rng.choice([None, float("nan"), float("inf")]) if useless or rng.random() < 0.1 else rng.choice([7.0, rng.gauss(50, 9)]))
            for _ in range(rows)
        ])
    return runs


def check_week(row, weeks):
    rows = weeks[row.pred_table, row.week]
    usable = sorted(p for _, _, _, p in rows if p is not None and abs(p) < float("inf"))
    shoppers = len({u for _, _, u, _ in rows if u is not None})
    assert (row.runs, row.rows, row.usable) == (len({r[0] for r in rows}), len(rows), len(usable))
    assert abs(row.shoppers - shoppers) <= 0.05 * shoppers
    for name, level in LEVELS.items():
        if not usable:
            assert row[name] is None
            continue
        first = usable.index(row[name]) + 1
        last = first + usable.count(row[name]) - 1
        slack = 0.02 * len(usable) + 1
        assert first - slack <= level * len(usable) <= last + slack


def test_weeks_from_summaries_equal_the_log_in_any_order_of_delivery(spark):
    runs = make_runs(random.Random(4))
    weeks = {}
    for run in runs:
        monday = run[0][0].date() - dt.timedelta(days=run[0][0].weekday())
        weeks.setdefault((run[0][1], monday), []).extend(run)
    frames = [spark.createDataFrame(run, SCHEMA) for run in runs]
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.union(frame)

    late_first = new_scratch_dir(spark, "profiles")
    PF.profile_new_runs(spark, frames[3].union(frames[5]), late_first)
    PF.profile_new_runs(spark, whole, late_first)
    PF.profile_new_runs(spark, whole, late_first)
    assert spark.read.parquet(late_first).count() == len(runs)
    twice = new_scratch_dir(spark, "profiles")
    PF.profile_runs(whole, twice)
    PF.profile_runs(frames[0], twice)
    for path in (late_first, twice):
        found = PF.weekly_profile(spark, path).collect()
        assert {(r.pred_table, r.week) for r in found} == set(weeks) and len(found) == len(weeks)
        for row in found:
            check_week(row, weeks)
        medians = {(r.pred_table, r.week.day): (r.q50, r.median_change) for r in found}
        base = medians["a", 5][0]
        assert medians["a", 5][1] == 0 and medians["a", 12] == (None, None)
        assert medians["a", 19][1] == (medians["a", 19][0] - base) / base
        assert medians["b", 5] == (None, None) and medians["b", 12][1] == 0


def test_an_empty_log_has_no_weeks(spark, scratch_dir):
    for _ in range(2):
        PF.profile_new_runs(spark, spark.createDataFrame([], SCHEMA), scratch_dir)
        assert PF.weekly_profile(spark, scratch_dir).count() == 0
