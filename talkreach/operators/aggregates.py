"""Aggregates with the null rules of the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_strict_int(c) -> Column:
    """Sum that is null when any input is null or the total leaves the int range."""
    c = _col(c)
    total = F.try_sum(c.cast("bigint"))
    return F.when(F.count(c) == F.count(F.lit(1)), total.try_cast("int"))


def sum_or_zero_as(c, dtype: str) -> Column:
    """Sum ignoring nulls, 0 when every input is null, cast to ``dtype``."""
    c = _col(c)
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def count_if(cond) -> Column:
    """Number of rows where ``cond`` is true."""
    return F.count(F.when(cond, F.lit(1)))
