"""Ridge regression from sums that can be added up.

A least-squares fit needs no rows, only the sums of all products of two
columns. Sums of separate groups of rows add up to those of their union, so
one scan that keeps them by month serves a model for every span of months.

Numeric columns have missing values, which a model fills with the mean of its
own training rows. So each one is kept as two columns, its value (0 where it is
missing) and whether it is missing; once the mean is known, the filled column is
the first plus the mean times the second, and its products follow from theirs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numeric import is_finite
from spendcast.operators.features import hashed, vector_entries
from spendcast.spec import PURCHASES, FeatureSpec

MOST_COLUMNS = 4096


@dataclass(frozen=True)
class Columns:
    """Places in a row of sums: label, one, hashed slots, then each number's value
    and missing mark."""

    slots: tuple[int, ...]
    numeric: int

    @property
    def width(self) -> int:
        return 2 + len(self.slots) + 2 * self.numeric

    def rows(self, batch: pd.DataFrame) -> np.ndarray:
        """The full columns of prepared rows (see ``prepare``)."""
        full = np.zeros((len(batch), self.width))
        full[:, 0], full[:, 1] = batch["label"], 1
        entries = batch["slots"].tolist()
        owner = np.repeat(np.arange(len(batch)), [len(e) for e in entries])
        if len(owner):
            place = np.searchsorted(self.slots, np.concatenate(entries))
            np.add.at(full, (owner, 2 + place), np.concatenate(batch["weights"].tolist()))
        numbers = np.array(batch["numbers"].tolist(), float).reshape(len(batch), self.numeric)
        missing = np.isnan(numbers)
        full[:, 2 + len(self.slots) :: 2] = np.where(missing, 0, numbers)
        full[:, 3 + len(self.slots) :: 2] = missing
        return full

    def filled(self, sums: np.ndarray) -> np.ndarray:
        """Matrix from full columns to (features), with missing numbers as the mean."""
        k = len(self.slots)
        move = np.zeros((self.width, k + self.numeric))
        move[2 : 2 + k, :k] = np.eye(k)
        for i in range(self.numeric):
            value, missing = 2 + k + 2 * i, 3 + k + 2 * i
            known = sums[1, 1] - sums[1, missing]
            move[value, k + i] = 1
            move[missing, k + i] = sums[1, value] / known if known else 0
        return move


def prepare(lines: DataFrame, keep: Sequence[str], hash_dim: int, spec: FeatureSpec = PURCHASES) -> DataFrame:
    """(keep..., label, slots, weights, numbers) of labelled rows; infinite numbers are missing."""
    entries = vector_entries("_hashed")
    numbers = F.array(*[F.when(is_finite(c), F.col(c)).otherwise(float("nan")) for c in spec.numeric])
    return hashed(lines, spec.categorical, hash_dim).select(*keep, "label", entries.alias("e"), numbers.alias("numbers")).select(
        *keep, "label", F.col("e.slot").alias("slots"), F.col("e.value").alias("weights"), "numbers"
    )


def columns_of(prepared: DataFrame, spec: FeatureSpec = PURCHASES) -> Columns:
    """The columns that occur. Their number bounds the work on the Spark driver."""
    slots = prepared.select(F.explode("slots").alias("slot")).distinct().limit(MOST_COLUMNS + 1).collect()
    if len(slots) > MOST_COLUMNS:
        raise ValueError(f"more than {MOST_COLUMNS} distinct category values; use an iterative fit")
    return Columns(tuple(sorted(r.slot for r in slots)), len(spec.numeric))


def product_sums(prepared: DataFrame, group: str, columns: Columns) -> dict[object, np.ndarray]:
    """For each value of ``group``, the sums of all products of two columns.

    Each task adds up its own rows and emits one matrix for each group; Spark
    adds these. What comes back does not grow with the rows.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[object, np.ndarray] = {}
        for batch in batches:
            full = columns.rows(batch)
            for value, at in batch.groupby(group, dropna=False).indices.items():
                part = full[at]
                sums[value] = sums.get(value, 0) + part.T @ part
        for value, total in sums.items():
            i, j = np.nonzero(np.triu(total))
            yield pd.DataFrame({group: value, "i": i, "j": j, "total": total[i, j]})

    kind = dict(prepared.dtypes)[group]
    parts = prepared.mapInPandas(add, f"{group} {kind}, i int, j int, total double")
    found: dict[object, np.ndarray] = {}
    for r in parts.groupBy(group, "i", "j").agg(F.sum("total").alias("total")).toLocalIterator():
        square = found.setdefault(r[group], np.zeros((columns.width, columns.width)))
        square[r.i, r.j] = square[r.j, r.i] = r.total
    return found


def ridge(sums: np.ndarray, columns: Columns, reg_param: float = 0.1) -> tuple[np.ndarray, float]:
    """(weights of the full columns, intercept) of the ridge fit.

    The penalty is on standardized features, scaled by the label's deviation,
    and leaves the intercept free, as in ``models.fit_hashed_ridge``. Features
    that do not vary get no weight.
    """
    n = sums[1, 1]
    move = columns.filled(sums)
    means, label_mean = sums[1] @ move / n, sums[0, 1] / n
    covariance = move.T @ sums @ move / n - np.outer(means, means)
    with_label = sums[0] @ move / n - means * label_mean
    variance = np.diag(covariance)
    varies = variance > 1e-12 * np.maximum(1, means**2)
    label_deviation = np.sqrt(max(sums[0, 0] / n - label_mean**2, 0))
    weights = np.zeros(len(means))
    if varies.any() and label_deviation > 0:
        penalty = np.diag(reg_param * variance[varies] / label_deviation)
        weights[varies] = np.linalg.solve(covariance[np.ix_(varies, varies)] + penalty, with_label[varies])
    return move @ weights, label_mean - means @ weights
