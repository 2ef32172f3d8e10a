"""What a line's shopper and product were known to have spent before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numeric import is_finite, lenient_number
from spendcast.operators import prepare as P
from spendcast.operators.ordering import prefix_sums
from spendcast.spec import PURCHASES, FeatureSpec

PAST_SPEND_SCHEMA = (
    "source string, line_id long, shopper_lines long, shopper_mean double, product_lines long, product_mean double"
)


def past_spend(
    train: DataFrame, score: DataFrame, spec: FeatureSpec = PURCHASES, num_ranges: int | None = None
) -> DataFrame:
    """Count and mean amount of the purchases known when each line was bought, by
    the line's shopper and by its product.

    A training line with a finite amount is known from the moment after it was
    loaded, and never to itself. So no line sees a later purchase. Lines
    delivered again count once; a line without id or purchase time knows none.

    Purchases and questions stand in one order of time, and a running sum
    answers each question where it stands. Hot products are cut into ranges.
    """
    amount = lenient_number(spec.label)
    lines = _lines(train, "train", F.when(is_finite(amount), amount), spec).unionByName(
        _lines(score, "score", F.lit(None).cast("double"), spec)
    )
    own = F.col("amount").isNotNull() & F.coalesce(F.col("loaded_at") < F.col("purchased_at"), F.lit(False))
    events = []
    for kind, column in zip(("shopper", "product"), spec.ids):
        owner, line = F.col(column).cast("string"), F.col(spec.key)
        asks = owner.isNotNull() & F.col("purchased_at").isNotNull()
        events += [
            # A question that nothing can answer stands before all purchases, on its own.
            _event(kind, F.when(asks, owner).otherwise(line.cast("string")), F.when(asks, F.col("purchased_at")), 0,
                   F.lit(0), F.lit(0.0), F.when(asks & own, F.col("amount"))),
            F.when(owner.isNotNull() & F.col("loaded_at").isNotNull() & F.col("amount").isNotNull(),
                   _event(kind, owner, F.col("loaded_at"), 1, F.lit(1), F.col("amount"), F.lit(None).cast("double"))),
        ]
    timeline = lines.select("source", spec.key, F.inline(F.array_compact(F.array(*events))))
    summed = prefix_sums(
        timeline, ["at", "paid", spec.key], {"lines": "n", "spent": "value"}, ["kind", "owner"], num_ranges
    ).where("paid = 0")
    known = F.col("lines") - F.col("own").isNotNull().cast("long")
    mean = F.when(known > 0, (F.col("spent") - F.coalesce("own", F.lit(0.0))) / known)
    answers = summed.select("source", spec.key, "kind", known.alias("known"), mean.alias("mean"))
    return answers.groupBy("source", spec.key).agg(*[
        F.max(F.when(F.col("kind") == kind, F.col(c))).alias(f"{kind}_{name}")
        for kind in ("shopper", "product") for c, name in (("known", "lines"), ("mean", "mean"))
    ])


def _lines(df: DataFrame, source: str, amount: Column, spec: FeatureSpec) -> DataFrame:
    lines = df.select(F.lit(source).alias("source"), spec.key, *spec.ids, "purchased_at", "loaded_at", amount.alias("amount"))
    return P.dedupe_lines(lines, spec.key)


def _event(kind: str, owner: Column, at: Column, paid: int, n: Column, value: Column, own: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"), owner.alias("owner"), at.alias("at"), F.lit(paid).alias("paid"),
        n.cast("long").alias("n"), value.alias("value"), own.alias("own"),
    )
