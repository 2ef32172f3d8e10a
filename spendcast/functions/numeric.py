"""Lenient reading of numbers stored as text.

Purchase tables carry numbers as text with padding, blanks, 'null', 'NA',
'1,5' and pasted notes. A lenient number is the text with surrounding white
space removed, read as an optionally signed decimal or exponent number;
'NaN' and 'Infinity' read as themselves; anything else is NULL. Spark's own
cast is looser (it also takes '1d', '1f' and hex floats), so the text is first
matched against the accepted grammar and only a match is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted grammar, with the number captured as group 1.
NUMBER_TEXT = r"^\s*([+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|Infinity))\s*$"
# What most numbers look like. They are cast as they stand, at half the cost.
_DIGITS = r"^\d+\z"


def lenient_number(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    raw = col.cast("string")
    text = F.regexp_extract(raw, NUMBER_TEXT, 1)
    return F.when(raw.rlike(_DIGITS), raw.try_cast("double")).when(text != "", text.try_cast("double"))


def is_number_text(c: Column | str) -> Column:
    """True when the text reads as a lenient number, false otherwise (and for NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(NUMBER_TEXT), F.lit(False))


def is_blank_text(c: Column | str) -> Column:
    """Non-NULL text that is empty, white space only, or 'null' in any case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(r"^\s*(?:(?i:null)\s*)?$"), F.lit(False))


def is_usable(c: Column | str) -> Column:
    """A double that is neither NULL nor NaN; never NULL itself.

    Spark's isnan(NULL) is false, so the NULL test must be explicit.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def is_finite(c: Column | str) -> Column:
    """A double that is neither NULL, NaN nor infinite; never NULL itself."""
    col = F.col(c) if isinstance(c, str) else c
    # NaN sorts above every number.
    return F.coalesce(F.abs(col) < F.lit(float("inf")), F.lit(False))


def usable_or_null(c: Column | str) -> Column:
    """The value when usable, else NULL (NaN becomes NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(is_usable(col), col)
