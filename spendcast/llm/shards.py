"""Reproducible shuffle into shards, computable from a row's number alone.

A Feistel network over two digits, one below ``a`` and one below ``b``,
permutes the numbers below a * b. With a and b near the root of the row count,
few numbers lie beyond the last row; a row sent there is sent on by the same
network until it lands on a row's number (cycle walking), which keeps the
whole a permutation of the rows. The place in the shuffled order gives the
shard (remainder) and the slot in it (quotient), so shard sizes differ by at
most one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.operators.ordering import number_rows


def _network(place: Column, a: int, b: int, seed: int, rounds: int) -> Column:
    """Where the network sends ``place``. Lambda variables hold the digits, so
    that the expression does not double with every round."""

    def stir(digits: Column, i: Column) -> Column:
        high = (digits[0] + F.pmod(F.xxhash64(F.lit(seed), i, F.lit("high"), digits[1]), F.lit(a))) % a
        return F.transform(
            F.array(high),
            lambda h: F.array(h, (digits[1] + F.pmod(F.xxhash64(F.lit(seed), i, F.lit("low"), h), F.lit(b))) % b),
        )[0]

    low = place % b
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(rounds)), F.array(((place - low) / b).cast("long"), low), stir,
        lambda digits: digits[0] * b + digits[1],
    )


def shuffled_place(df: DataFrame, rows: int, seed: int = 42, rounds: int = 4) -> DataFrame:
    """Replace ``place``, a row number from 0 to ``rows`` - 1, by its place in
    the shuffled order. The same number, row count and seed give the same
    place on any cluster."""
    if rows < 2:
        return df
    a = math.isqrt(rows - 1) + 1
    b = -(-rows // a)

    def walked(start: Column, steps: int, hold) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(steps)), start,
            lambda now, step: F.when(hold(now, step), now).otherwise(_network(now, a, b, seed, rounds)),
        )

    # Fewer than ``a`` numbers lie beyond the rows. Their own walks, which end
    # on a row or close a circle that no row enters, tell how many more steps
    # any row can need.
    number, steps = F.col("id"), 1
    beyond = df.sparkSession.range(rows, a * b)
    while True:
        at = walked(number, steps, lambda now, step: (step > 1) & ((now < rows) | (now == number)))
        if not beyond.where((at >= rows) & (at != number)).limit(1).count():
            break
        steps += 1
    first = _network(F.col("place"), a, b, seed, rounds)
    return df.withColumn("place", walked(first, steps, lambda now, _: now < rows))


def assign_shards(
    docs: DataFrame, shards: int, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Columns (id, size, text_crc32, shard, slot), one row for each input row.

    Rows are numbered by id, then by text checksum and size; rows equal in all
    three may swap places. ``size`` is the UTF-8 length of the text plus eight
    bytes for its id, and a NULL text counts as empty. NULL ids come first. An
    empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    numbered = number_rows(rows, ["id", "text_crc32", "size"], position_col="place")
    numbered = numbered.withColumn("place", F.col("place") - 1)
    total = numbered.agg(F.max("place")).first()[0]
    placed = shuffled_place(numbered, 0 if total is None else total + 1, seed)
    return placed.select(
        "id", "size", "text_crc32", (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
    )
