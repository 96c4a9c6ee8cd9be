"""Keeping the latest version of each record.

The CRM feed re-sends records: identical copies, and later versions of a
registration with a higher ``modified_at``. A window ranked per key with a
``row_number() = 1`` filter lets Spark apply a partial group limit before the
shuffle, so repeated versions of a hot key collapse map-side.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str = "registration_id", order=None) -> DataFrame:
    """One row per ``key``: the row that sorts first by ``order``.

    ``order`` is a list of columns (default: ``modified_at`` descending, nulls
    last). Rows that tie are identical copies, so any one of them is kept.
    """
    if order is None:
        order = [F.col("modified_at").desc_nulls_last()]
    w = Window.partitionBy(key).orderBy(*order)
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def current_registrations(registrations: DataFrame) -> DataFrame:
    """Current rows: per registration_id, the version with the latest
    modified_at (identical copies count once)."""
    return latest_versions(registrations, "registration_id")


def unique_by(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` when rows sharing it are identical copies."""
    return df.dropDuplicates([key])
