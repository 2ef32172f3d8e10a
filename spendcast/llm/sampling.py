"""Bounded samples for fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_share(*columns: str):
    """A number from 0 up to 1 that depends on the values alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / F.lit(float(1 << 40))


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows (all, if there are fewer), never over a tenth more.

    A row's place in the sample depends on its key alone, so the same table
    gives the same sample however it is partitioned.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(hash_share(key) < rows / total).limit(rows + rows // 10)
