import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendcast.operators import history as H


HIST_SCHEMA = "timestamp_utc string, pred_table string, pred_mean double, pred_stddev double, logged_at timestamp"


def _hist(spark, points, series="s"):
    """A made-up one-series history with one run per day and the given (mean, stddev)."""
    base = dt.datetime(2026, 10, 1)
    rows = [
        (f"2026-10-{i + 1:02d}T00:00:00Z", series, m, s, base + dt.timedelta(days=i))
        for i, (m, s) in enumerate(points)
    ]
    return spark.createDataFrame(rows, HIST_SCHEMA)


def _report(spark, points, mode):
    row = H.drift_check(_hist(spark, points), mode=mode).first()
    return row


NAN = float("nan")


@pytest.mark.parametrize(
    "points,mode,status,reasons",
    [
        ([], "first", "skipped", None),
        ([(100.0, 20.0)], "first", "ok", []),
        ([(100.0, 20.0)], "previous", "skipped", None),
        ([(100.0, 20.0), (115.0, 25.0)], "first", "ok", []),
        ([(100.0, 20.0), (116.0, 20.0)], "previous", "drift_detected", ["mean_pct_change=0.160 exceeds 0.150"]),
        ([(100.0, 20.0), (100.0, 14.0)], "first", "drift_detected", ["std_pct_change=-0.300 exceeds 0.250"]),
        ([(100.0, 20.0), (80.0, 30.0)], "first", "drift_detected",
         ["mean_pct_change=-0.200 exceeds 0.150", "std_pct_change=0.500 exceeds 0.250"]),
        ([(100.0, 20.0), (110.0, 20.0), (121.0, 20.0)], "first", "drift_detected", ["mean_pct_change=0.210 exceeds 0.150"]),
        ([(100.0, 20.0), (110.0, 20.0), (121.0, 20.0)], "previous", "ok", []),
        ([(0.0, 0.0), (50.0, 5.0)], "first", "ok", []),
        ([(100.0, None), (100.0, 99.0)], "first", "ok", []),
        ([(-100.0, 20.0), (-120.0, 20.0)], "first", "drift_detected", ["mean_pct_change=0.200 exceeds 0.150"]),
        ([(100.0, 20.0), (NAN, NAN)], "first", "ok", []),
        ([(16.0, 1.0), (21.0, 1.0)], "first", "drift_detected", ["mean_pct_change=0.312 exceeds 0.150"]),
    ],
)
def test_drift_edge_cases(spark, points, mode, status, reasons):
    row = _report(spark, points, mode)
    assert row["status"] == status
    assert row["reasons"] == reasons
    if status == "skipped":
        assert row["reason"] == "insufficient_history"


def test_drift_gate_raises_after_report(spark):
    report = H.drift_check(_hist(spark, [(100.0, 20.0), (116.0, 20.0)]), mode="first")
    with pytest.raises(RuntimeError, match="DRIFT DETECTED: mean_pct_change=0.160 exceeds 0.150"):
        H.drift_gate(report)
    H.drift_gate(H.drift_check(_hist(spark, [(100.0, 20.0)]), mode="first"))


def test_unknown_mode_is_rejected(spark):
    with pytest.raises(ValueError):
        H.drift_check(_hist(spark, [(1.0, 1.0)]), mode="median")


def test_three_decimal_rounding_is_half_even_on_exact_value(spark):
    from spendcast.functions.drift import fixed3

    values = [0.3125, -0.3, 0.0015, 0.1605, 2.5e-4, 1.0005, -0.0625, 123.4565, 0.15, 7.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(fixed3("v")).collect()]
    assert got == [f"{v:.3f}" for v in values]


def test_positions_survive_repartitioning(spark):
    from spendcast.operators.ordering import number_rows

    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 1000).alias("o"))
    for parts in (1, 7):
        out = number_rows(df.repartition(parts), ["o"], partition_by=["g"], num_ranges=5)
        rows = out.collect()
        by_group = {}
        for r in rows:
            by_group.setdefault(r["g"], []).append((r["o"], r["position"]))
        for g, items in by_group.items():
            items.sort()
            assert [p for _, p in items] == list(range(1, len(items) + 1))
