"""Column rules of the mean/stddev drift check.

- ``relative_change``: (new - old) / old, a signed fraction; NULL when either
  side is NULL or old is 0; NaN in, NaN out.
- ``breaches``: |change| strictly above the limit; NULL and NaN never breach.
- ``drift_reasons``: one message per breach, mean first, each change written
  with exactly three decimals rounded half to even from the exact binary
  value of the double (0.3125 -> 0.312, as Python's formatting does).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MAX_MEAN_PCT_CHANGE = 0.15
DEFAULT_MAX_STD_PCT_CHANGE = 0.25
DRIFT_PREFIX = "DRIFT DETECTED: "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def relative_change(new: Column | str, old: Column | str) -> Column:
    n, o = _col(new), _col(old)
    return F.when(n.isNotNull() & o.isNotNull() & (o != 0), (n - o) / o)


def breaches(change: Column | str, limit: float) -> Column:
    c = _col(change)
    return F.coalesce(~F.isnan(c) & (F.abs(c) > F.lit(float(limit))), F.lit(False))


def fixed3(value: Column | str) -> Column:
    """Write a finite double with three decimals, half to even on its exact value.

    v * 1000 is split exactly into p + e (Dekker's product; 1000 needs no
    split), so the side of the .5 tie is decided on the exact product rather
    than on the rounded one or on the shortest decimal form of v.
    """
    v = _col(value)
    a = F.abs(v)
    c = a * F.lit(134217729.0)
    hi = c - (c - a)
    lo = a - hi
    p = a * F.lit(1000.0)
    e = (hi * F.lit(1000.0) - p) + lo * F.lit(1000.0)
    f = F.floor(p)
    d = ((p - f) - F.lit(0.5)) + e
    f_even = F.pmod(f, F.lit(2)) == 0
    n = F.when(d > 0, f + 1).when(d < 0, f).when(f_even, f).otherwise(f + 1)
    text = (n.cast("decimal(38,0)") / F.lit(1000)).cast("decimal(38,3)").cast("string")
    signed = F.when(v < 0, F.concat(F.lit("-"), text)).otherwise(text)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(v), F.lit("nan"))
        .when(v == F.lit(float("inf")), F.lit("inf"))
        .when(v == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(signed)
    )


def drift_reasons(
    mean_change: Column | str,
    std_change: Column | str,
    max_mean: float = DEFAULT_MAX_MEAN_PCT_CHANGE,
    max_std: float = DEFAULT_MAX_STD_PCT_CHANGE,
) -> Column:
    """array<string> of breach messages, mean first; empty when none breach."""
    m, s = _col(mean_change), _col(std_change)
    mean_msg = F.when(
        breaches(m, max_mean),
        F.concat(F.lit("mean_pct_change="), fixed3(m), F.lit(f" exceeds {max_mean:.3f}")),
    )
    std_msg = F.when(
        breaches(s, max_std),
        F.concat(F.lit("std_pct_change="), fixed3(s), F.lit(f" exceeds {max_std:.3f}")),
    )
    return F.array_compact(F.array(mean_msg, std_msg))


def drift_message(reasons: Column | str) -> Column:
    return F.concat(F.lit(DRIFT_PREFIX), F.array_join(_col(reasons), ", "))
