"""Addresses as typed, matched to the ZIP directory's city, state and ZIP."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.functions import trim_blank, trim_text, zip5
from talkreach.operators.versions import current_registrations
from talkreach.plans.sql_fragments import CURRENT, trim_blank as _trim
from talkreach.settings import HOME_COUNTRY
from talkreach.sources.tables import Tables

ADDRESS = ("address_line1", "address_city", "address_state", "address_zip")


def repaired_zip(text) -> Column:
    """Five-character ZIP without white space; three or four lone digits get their leading zeros back."""
    typed = trim_text(text)
    return F.when(typed.rlike(r"^[0-9]{3,4}\z"), F.lpad(typed, 5, "0")).otherwise(zip5(typed))


def place_name(text) -> Column:
    """Text to compare without regard to letter case, accents and outer white space; blank is null."""
    return F.collate(trim_blank(text), "UNICODE_CI_AI")


def places(zip_codes: DataFrame, county_fips: DataFrame) -> DataFrame:
    """(city_name, state_name, place): the first ZIP row of each city, under its state's abbreviation and full name."""
    entry = zip_codes.select("state", "city", F.struct("zipcode", "city", "state").alias("place"))
    full = county_fips.select("state", "state_name").distinct()
    named = entry.withColumn("state_name", F.col("state")).unionByName(entry.join(full, "state"))
    return named.groupBy(place_name("city").alias("city_name"), place_name("state_name").alias("state_name")).agg(F.min("place").alias("place"))


def standardise_addresses(registrations: DataFrame, zip_codes: DataFrame, county_fips: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Every distinct domestic address with the directory's ZIP, city and state.

    The ZIP decides where the directory has it. Otherwise city and state do; they
    can span several ZIPs, so ``std_zip`` stays null. ``matched_by`` says which
    it was, and is null for addresses that neither finds.
    """
    typed = current_registrations(registrations).where(F.col("address_country") == home).select(*ADDRESS).distinct()
    by_zip = typed.withColumn("std_zip", repaired_zip("address_zip")).join(
        zip_codes.select(F.col("zipcode").alias("std_zip"), F.struct("zipcode", "city", "state").alias("at")), "std_zip", "left")
    # Only addresses without a ZIP match look for their city.
    unplaced = F.col("at").isNull()
    by_city = by_zip.select(
        *ADDRESS, "at", F.when(unplaced, place_name("address_city")).alias("city_name"), F.when(unplaced, place_name("address_state")).alias("state_name"),
    ).join(places(zip_codes, county_fips), ["city_name", "state_name"], "left")
    found = F.coalesce("at", "place")
    return by_city.select(
        *ADDRESS, F.col("at.zipcode").alias("std_zip"), found["city"].alias("std_city"), found["state"].alias("std_state"),
        F.when(F.col("at").isNotNull(), "zip").when(F.col("place").isNotNull(), "city").alias("matched_by"))


def run_standardise_addresses(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return standardise_addresses(t.registrations, t.zip_codes, t.county_fips)


def _plain(c: str) -> str:
    return f"lower(strip_accents({_trim(c)}))"


# Reference SQL (DuckDB) for the tests.
STANDARDISE_ADDRESSES_SQL = f"""WITH {CURRENT},
a AS (SELECT DISTINCT address_line1, address_city, address_state, address_zip, {_trim('address_zip')} AS z
  FROM cur WHERE address_country = 'United States'),
b AS (SELECT * EXCLUDE z, CASE WHEN regexp_full_match(z, '[0-9]{{3,4}}') THEN lpad(z, 5, '0') ELSE substr(z, 1, 5) END AS z FROM a),
p AS (SELECT DISTINCT zipcode, city, state, {_plain('city')} AS c, s FROM (
  SELECT *, {_plain('state')} AS s FROM zip_codes
  UNION ALL SELECT z.*, {_plain('f.state_name')} FROM zip_codes z JOIN (SELECT DISTINCT state, state_name FROM county_fips) f ON f.state = z.state)),
m AS (SELECT c, s, min_by(city, zipcode) AS city, min_by(state, zipcode) AS state FROM p GROUP BY c, s)
SELECT address_line1, address_city, address_state, address_zip, d.zipcode AS std_zip,
  coalesce(d.city, m.city) AS std_city, coalesce(d.state, m.state) AS std_state,
  CASE WHEN d.zipcode IS NOT NULL THEN 'zip' WHEN m.city IS NOT NULL THEN 'city' END AS matched_by
FROM b LEFT JOIN zip_codes d ON d.zipcode = b.z
LEFT JOIN m ON m.c = {_plain('address_city')} AND m.s = {_plain('address_state')}"""
