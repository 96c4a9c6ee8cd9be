"""Households across moves and re-typed addresses.

Current registrations link when they share a registrant record
(constituent_id) or a normalised address: the trimmed street, upper-cased,
inner white space runs collapsed, together with the first five characters
of the trimmed ZIP (both must be non-empty). A household is a connected
component of these links, named by its smallest registration_id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.functions import trim_text
from talkreach.operators.components import components_by_shared_keys
from talkreach.operators.versions import current_registrations
from talkreach.sources.tables import Tables


def normalised_address(street, zip_code):
    """Address key, or null when the street or ZIP is empty after trimming."""
    s = F.regexp_replace(F.upper(trim_text(street)), r"(?U)\s+", " ")
    z = F.substring(trim_text(zip_code), 1, 5)
    return F.when((F.length(s) > 0) & (F.length(z) > 0), F.concat_ws("|", s, z))


def household_identity_resolution(registrations: DataFrame) -> DataFrame:
    """(registration_id, household_id) for every current registration."""
    cur = current_registrations(registrations).select(
        "registration_id",
        "constituent_id",
        normalised_address(F.col("address_line1"), F.col("address_zip")).alias("address"),
    )
    comps = components_by_shared_keys(cur, "registration_id", ["constituent_id", "address"])
    return comps.select("registration_id", F.col("component").alias("household_id"))


def run_household_identity_resolution(spark: SparkSession, tables: str) -> DataFrame:
    return household_identity_resolution(Tables(spark, tables).registrations)
