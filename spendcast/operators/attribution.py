"""Where a change of the mean prediction comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numeric import is_finite, usable_or_null
from spendcast.operators.joins import broadcast_if_small
from spendcast.spec import PURCHASES, FeatureSpec

VALUE = ("pred_table", "column_name", "text_value", "number_value")


def drift_attribution(log: DataFrame, spec: FeatureSpec = PURCHASES) -> DataFrame:
    """Each feature value's part in a series' change of mean prediction between
    its first and its latest run.

    ``mix_effect`` is due to the value's share of the rows, ``level_effect`` to
    the predictions made for it. For every feature, both add up to the whole
    change. Rows without a finite prediction are left out, and NULL and NaN are
    one value, with neither text nor number.
    """
    usable = log.where(is_finite("prediction"))
    ends = usable.groupBy("pred_table").agg(F.min("scored_at").alias("_first"), F.max("scored_at").alias("_latest"))
    at = F.col("scored_at")
    compared = usable.join(broadcast_if_small(ends), "pred_table").where((at == F.col("_first")) | (at == F.col("_latest")))

    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")
    values = [
        *[(c, F.col(c), no_number) for c in spec.categorical],
        *[(c, no_text, usable_or_null(c)) for c in spec.numeric],
    ]
    long = compared.select(
        "pred_table", "prediction", (at == F.col("_first")).alias("_old"), (at == F.col("_latest")).alias("_new"),
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("column_name"), text.alias("text_value"), number.alias("number_value"))
            for name, text, number in values
        ])),
    )
    sums = [
        f(F.when(F.col(side), F.col("prediction"))).alias(name + side)
        for side in ("_old", "_new") for name, f in (("n", F.count), ("s", F.sum))
    ]
    counted = long.groupBy(*VALUE).agg(*sums)
    totals = counted.groupBy("pred_table", "column_name").agg(
        *[F.sum(c).alias(f"all_{c}") for c in ("n_old", "s_old", "n_new", "s_new")]
    )
    old, new = F.try_divide("s_old", "n_old"), F.try_divide("s_new", "n_new")
    overall = (F.col("all_s_old") / F.col("all_n_old") + F.col("all_s_new") / F.col("all_n_new")) / 2
    shared = counted.join(totals, ["pred_table", "column_name"]).select(
        *VALUE, (F.col("n_old") / F.col("all_n_old")).alias("first_share"), (F.col("n_new") / F.col("all_n_new")).alias("latest_share"),
        F.coalesce(old, new).alias("m0"), F.coalesce(new, old).alias("m1"), overall.alias("m"),
    )
    return shared.select(
        *VALUE, "first_share", "latest_share",
        F.expr("(latest_share - first_share) * ((m0 + m1) / 2 - m)").alias("mix_effect"),
        F.expr("(m1 - m0) * (first_share + latest_share) / 2").alias("level_effect"),
    )
