"""Date expressions. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date (UTC) of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def iso_event_date(text) -> Column:
    """Date of an ISO-8601 date (YYYY-MM-DD) or zone-less date-time
    (YYYY-MM-DDTHH:MM:SS) naming a real day; anything else is null."""
    c = _col(text)
    stamp = F.coalesce(
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-ddX")),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )
    return utc_date(stamp)


def parse_utc_text(text) -> Column:
    """Timestamp from text YYYY-MM-DDTHH:MM:SS read as UTC; unreadable is null."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")
