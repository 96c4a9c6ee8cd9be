"""Domestic households: distinct address tuples of current registrations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkreach.functions import iso_event_date, zip5
from talkreach.settings import HOME_COUNTRY

HOUSEHOLD = ("address_line1", "address_city", "address_state", "zip5", "address_country")


def domestic(df: DataFrame, home: str = HOME_COUNTRY, country: str = "address_country",
             city: str = "address_city", zip_code: str = "address_zip") -> DataFrame:
    """Rows whose country equals ``home`` exactly and that have a city or a ZIP.

    Null country fails; blank text counts as present. The original two
    clauses (not only a state, not all empty) reduce to "city or ZIP".
    """
    return df.where(
        (F.col(country) == F.lit(home)) & (F.col(city).isNotNull() | F.col(zip_code).isNotNull())
    )


def with_zip5(df: DataFrame, source: str = "address_zip", name: str = "zip5") -> DataFrame:
    return df.withColumn(name, zip5(source))


def domestic_rows(current: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Current domestic locatable rows with ``zip5`` and ``event_date`` added."""
    return with_zip5(domestic(current, home)).withColumn(
        "event_date", iso_event_date("event_start_date")
    )


def distinct_households(current: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Distinct (street, city, state, zip5, country) tuples, nulls equal."""
    return with_zip5(domestic(current, home)).select(*HOUSEHOLD).distinct()
