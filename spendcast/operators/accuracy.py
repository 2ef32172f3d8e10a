"""How accurate logged predictions were, once the purchases followed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numeric import is_finite, lenient_number
from spendcast.operators import prepare as P
from spendcast.operators.asof import latest_before
from spendcast.spec import PURCHASES, FeatureSpec


def realized_pairs(
    log: DataFrame, lines: DataFrame, spec: FeatureSpec = PURCHASES, num_ranges: int | None = None
) -> DataFrame:
    """(pred_table, line_id, actual, run_id, prediction): every labelled purchase
    with the latest earlier prediction of each series for its shopper and product.

    Lines delivered again count once. Lines without ids, purchase time or a
    finite amount, and predictions that are not finite, are left out.
    """
    ids = list(spec.ids)
    amount = lenient_number(spec.label)
    actuals = P.dedupe_lines(
        lines.where(is_finite(amount)).select(spec.key, *ids, "purchased_at", amount.alias("actual")), spec.key
    )
    made = log.where(is_finite("prediction")).select(
        "pred_table", *ids, "scored_at", "run_id", "prediction", F.col(spec.key).alias("scored_line")
    )
    # A purchase is compared with every series that ever scored its shopper and product.
    asked = actuals.join(made.select("pred_table", *ids).distinct(), ids)
    return latest_before(
        asked, made, ["pred_table", *ids], "purchased_at", "scored_at", ["run_id", "prediction"],
        tie="scored_line", num_ranges=num_ranges,
    ).select("pred_table", spec.key, "actual", "run_id", "prediction")


def realized_accuracy(log: DataFrame, lines: DataFrame, spec: FeatureSpec = PURCHASES) -> DataFrame:
    """Per series and training run: pairs, bias, mae and rmse of its predictions."""
    miss = F.col("prediction") - F.col("actual")
    return realized_pairs(log, lines, spec).groupBy("pred_table", "run_id").agg(
        F.count("*").alias("purchases"), F.avg(miss).alias("bias"), F.avg(F.abs(miss)).alias("mae"),
        F.sqrt(F.avg(miss * miss)).alias("rmse"),
    )
