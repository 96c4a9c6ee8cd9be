"""Registrant addresses against the caller's geocoder results.

Addresses are distinct tuples of current registrations in any country,
untrimmed. Their lookup key joins street, city, state and ZIP with ', ',
writes null parts as NA and removes the first '#'. Geocoder results grow
with the data, so they are joined by shuffle on the key, after being reduced
to one row per key where only a per-key flag is needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.functions import address_key
from talkreach.operators.aggregates import count_if
from talkreach.operators.versions import current_registrations
from talkreach.sources.shared import output_dir
from talkreach.sources.sinks import write_geojson_lines, write_report
from talkreach.plans.sql_fragments import CURRENT as _CURRENT
from talkreach.sources.tables import Tables

ADDRESS = ("address_line1", "address_city", "address_state", "address_zip", "address_country")


def registrant_addresses(registrations: DataFrame) -> DataFrame:
    """Distinct address tuples of current rows, with their lookup key."""
    tuples = current_registrations(registrations).select(*ADDRESS).distinct()
    return tuples.withColumn(
        "address_key", address_key("address_line1", "address_city", "address_state", "address_zip")
    )


def participant_points(registrations: DataFrame, address_points: DataFrame) -> DataFrame:
    """One row per address tuple and matching geocoder row (or one row with a
    null point when nothing matches): key and point geometry."""
    addresses = registrant_addresses(registrations).select("address_key")
    pts = address_points.select("address_key", "lon", "lat")
    joined = addresses.join(pts, "address_key", "left")
    point = F.when(
        F.col("lon").isNotNull() & F.col("lat").isNotNull(),
        F.struct(F.col("lon").alias("x"), F.col("lat").alias("y")),
    )
    return joined.select("address_key", point.alias("geometry"))


def geocode_coverage(registrations: DataFrame, address_points: DataFrame) -> DataFrame:
    """Per country text: addresses, those located, and those not looked up."""
    per_key = address_points.groupBy("address_key").agg(
        F.max(F.col("lon").isNotNull() & F.col("lat").isNotNull()).alias("located")
    )
    joined = registrant_addresses(registrations).join(per_key, "address_key", "left")
    return joined.groupBy("address_country").agg(
        F.count(F.lit(1)).alias("addresses"),
        count_if(F.col("located")).alias("located"),
        count_if(F.col("located").isNull()).alias("unmatched"),
    )


def run_participant_points(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, tables)
    folder = output_dir(spark, "participant_points", out, tables)
    result = write_report(participant_points(t.registrations, t.address_points), f"{folder}/table")
    write_geojson_lines(result, f"{folder}/geojson")
    return result


def run_geocode_coverage(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return geocode_coverage(t.registrations, t.address_points)


# Reference SQL (DuckDB) for the tests: the same rules stated independently.
_ADDRESSES = f"""{_CURRENT}, addr AS (
  SELECT *, regexp_replace(coalesce(address_line1, 'NA') || ', ' || coalesce(address_city, 'NA') || ', '
    || coalesce(address_state, 'NA') || ', ' || coalesce(address_zip, 'NA'), '#', '') AS address_key
  FROM (SELECT DISTINCT address_line1, address_city, address_state, address_zip, address_country FROM cur))"""

PARTICIPANT_POINTS_SQL = f"""WITH {_ADDRESSES}
SELECT a.address_key, CASE WHEN p.lon IS NOT NULL AND p.lat IS NOT NULL
  THEN {{'x': p.lon, 'y': p.lat}} END AS geometry
FROM addr a LEFT JOIN address_points p ON p.address_key = a.address_key"""

GEOCODE_COVERAGE_SQL = f"""WITH {_ADDRESSES}, k AS (
  SELECT address_key, bool_or(lon IS NOT NULL AND lat IS NOT NULL) AS located FROM address_points GROUP BY 1)
SELECT address_country, count(*) AS addresses, count(*) FILTER (WHERE k.located) AS located,
  count(*) FILTER (WHERE k.address_key IS NULL) AS unmatched
FROM addr a LEFT JOIN k USING (address_key) GROUP BY address_country"""
