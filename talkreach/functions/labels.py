"""Chart helpers: scale censoring, colour positions and hover labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def censor_range(c, lo, hi) -> Column:
    """The value when it lies within [lo, hi], else null (not clipped)."""
    c = _col(c)
    return F.when(c.between(lo, hi), c)


def fill_position(c, lo, hi) -> Column:
    """Position on a 0-1 colour scale over [lo, hi]; null when out of range."""
    c = _col(c)
    return F.when(c.between(lo, hi), (c - F.lit(lo)) / F.lit(float(hi - lo)))


def na_text(c) -> Column:
    """Text of a value, or NA when it is null."""
    return F.coalesce(_col(c).cast("string"), F.lit("NA"))


def join_lines(*parts) -> Column:
    """Joins label lines with newlines."""
    return F.concat_ws("\n", *[_col(p) for p in parts])
