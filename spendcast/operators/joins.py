"""Joins that broadcast a side only after its rows were counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join if ``df`` has at most ``rows`` rows; otherwise the
    join shuffles. ``df`` is counted, so it should be stored or cheap, and its
    rows short."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
