"""Rates shared by the reports.

Rates divide in double precision first, multiply by the scale and then round
to two places, halves away from zero (Spark's `round`). The order matters:
23 deaths in 160 cases gives 14.37, not the exact 14.375 -> 14.38.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_rate(num: Column | str, den: Column | str, scale: float = 100.0) -> Column:
    """round(num / den * scale, 2); NULL when den is 0 or NULL."""
    n, d = _col(num), _col(den)
    return F.round(n.cast("double") / F.nullif(d, F.lit(0)).cast("double") * F.lit(scale), 2)


def guarded_rate(num: Column | str, den: Column | str, scale: float = 100.0) -> Column:
    """percent_rate when den is positive; NULL for zero, negative or NULL den."""
    d = _col(den)
    return F.when(d > 0, percent_rate(num, d, scale))


def count_where(cond: Column) -> Column:
    """Rows where cond is true; NULL counts as false and empty input gives 0."""
    return F.count(F.when(cond, F.lit(1)))
