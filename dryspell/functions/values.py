"""Missing-value handling.

NULL, NaN and +/-Infinity all mean "missing" in the lake. Spark orders NaN above
every number and lets it win ``max``, so values are cleaned before any
aggregate, sort or comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dryspell.functions.util import col_of

INF = float("inf")


def is_finite(c) -> Column:
    """True when the value is a real number (not NULL, NaN or +/-Inf); NULL never."""
    d = col_of(c).cast("double")
    return F.coalesce(~F.isnan(d) & (F.abs(d) != F.lit(INF)), F.lit(False))


def finite(c) -> Column:
    """The value as a double, or NULL unless it is finite."""
    d = col_of(c).cast("double")
    return F.when(is_finite(d), d)


def finite_rank(c) -> Column:
    """Ordering key that puts finite values by size and everything missing below them."""
    return F.coalesce(finite(c), F.lit(-INF))
