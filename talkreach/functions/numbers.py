"""Numeric expressions and plain-notation printing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_at(c, low=1) -> Column:
    """Values below ``low`` become ``low``; null stays null."""
    c = _col(c)
    return F.when(c < low, F.lit(low).cast("bigint")).otherwise(c)


def _strip_zeros(text: Column) -> Column:
    no_trailing = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(no_trailing, r"\.$", "")


def plain_decimal(c) -> Column:
    """Decimal printed without trailing zeros: 185.50 -> 185.5, 185.00 -> 185."""
    return _strip_zeros(_col(c).cast("string"))


def plain_double(c, digits: int = 6) -> Column:
    """Double printed in plain notation without trailing zeros; infinities as
    Inf and -Inf; null stays null."""
    c = _col(c)
    return (
        F.when(c == F.lit(float("inf")), F.lit("Inf"))
        .when(c == F.lit(float("-inf")), F.lit("-Inf"))
        .when(F.isnan(c), F.lit("NaN"))
        .when(c.isNotNull(), _strip_zeros(F.format_string(f"%.{digits}f", c)))
    )
