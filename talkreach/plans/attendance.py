"""Attendance through the ZIP-to-county crosswalk.

Each cleaned domestic registration joins every county its ZIP area touches,
so a ZIP spanning counties counts in full in each. Rows are first reduced to
(zip5, talk, date) with row counts and guest sums; only those partial rows
fan out through the broadcast crosswalk, which keeps a busy ZIP or talk from
multiplying raw rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.functions import county_id
from talkreach.plans.registrations import clean_registrations, domestic_clean
from talkreach.settings import HOME_COUNTRY
from talkreach.sources.shared import output_dir
from talkreach.sources.sinks import write_csv_report, write_report
from talkreach.plans.sql_fragments import CLEAN as _CLEAN
from talkreach.plans.sql_fragments import CURRENT as _CURRENT
from talkreach.sources.tables import Tables

def attendance_order() -> list:
    """Report order: county, state, date ascending, nulls last."""
    return [F.asc_nulls_last("county"), F.asc_nulls_last("state"), F.asc_nulls_last("date")]


def _strict_int(total, rows, known):
    """Guest total: null when any guest count was null or outside int range."""
    return F.when(F.col(known) == F.col(rows), F.col(total)).try_cast("int")


def zip_talk_partials(clean: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Per (zip5, event, event_date): rows, rows with a guest count, guest sum."""
    return domestic_clean(clean, home).groupBy("zip5", "event", "event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("participants").alias("known"),
        F.try_sum("participants").alias("total"),
    )


def zip_counties(zip_county: DataFrame, county_fips: DataFrame) -> DataFrame:
    """(zcta5, id, county, state): every county of every ZIP area, names null if the code is unknown."""
    fips = county_fips.select(
        F.col("state_code").alias("f_state_code"), F.col("county_code").alias("f_county_code"),
        F.col("county").alias("county_name"), F.col("state").alias("state_abbr"))
    named = zip_county.join(
        fips, (zip_county["state"] == fips["f_state_code"]) & (zip_county["county"] == fips["f_county_code"]), "left")
    return named.select(
        "zcta5", county_id(zip_county["state"], zip_county["county"]).alias("id"),
        F.col("county_name").alias("county"), F.col("state_abbr").alias("state"))


def placed_attendance(parts: DataFrame, zips: DataFrame) -> DataFrame:
    """Sums per (zip5, event, event_date) added up per (id, county, state, event, date).

    A ZIP counts in each of its counties, one without any under the id ``NANA``.
    """
    placed = parts.join(zips, parts["zip5"] == zips["zcta5"], "left")
    return placed.groupBy(
        F.coalesce("id", F.lit("NANA")).alias("id"), "county", "state", "event", F.col("event_date").alias("date"),
    ).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("known").cast("bigint").alias("known"),
        F.try_sum("total").alias("total"),
    )


def finish_attendance(parts: DataFrame) -> DataFrame:
    """Attendance rows from summed partials: households = rows; guests null
    when any count was null or the total leaves the int range."""
    return parts.select(
        "id", "county", "state", "event", "date",
        F.col("rows").cast("bigint").alias("households"),
        _strict_int("total", "rows", "known").alias("participants"),
    )


def attendance_by_county_event(clean: DataFrame, zip_county: DataFrame, county_fips: DataFrame,
                               home: str = HOME_COUNTRY) -> DataFrame:
    """Households (rows) and guests per county id, county, state, talk and date."""
    return finish_attendance(placed_attendance(zip_talk_partials(clean, home), zip_counties(zip_county, county_fips)))


def attendance_by_state_event(attendance: DataFrame) -> DataFrame:
    """Rolls county attendance up to (state, talk, date)."""
    return attendance.groupBy("state", "event", "date").agg(
        F.sum("households").cast("bigint").alias("households"),
        F.when(F.count("participants") == F.count(F.lit(1)), F.try_sum("participants"))
        .try_cast("int").alias("participants"),
    )


def county_attendance_totals(attendance: DataFrame) -> DataFrame:
    """Per county over the whole series: talks, households and guests."""
    return attendance.groupBy("id", "county", "state").agg(
        F.count_distinct(F.struct("event", "date")).alias("events"),
        F.sum("households").cast("bigint").alias("households"),
        F.when(F.count("participants") == F.count(F.lit(1)), F.try_sum("participants"))
        .try_cast("int").alias("participants"),
    )


def zip_county_fanout(zip_county: DataFrame) -> DataFrame:
    """ZIP areas mapped to two or more counties, with the sorted county ids."""
    return (
        zip_county.groupBy("zcta5")
        .agg(
            F.count_distinct("geoid").alias("counties"),
            F.sort_array(F.collect_set("geoid")).alias("geoids"),
        )
        .where(F.col("counties") >= 2)
    )


def _attendance(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return attendance_by_county_event(
        clean_registrations(t.registrations), t.zip_county, t.county_fips
    )


def run_attendance_by_county_event(spark: SparkSession, tables: str,
                                   out: str | None = None) -> DataFrame:
    folder = output_dir(spark, "attendance_by_county_event", out, tables)
    result = write_report(_attendance(spark, tables), f"{folder}/table")
    write_csv_report(result, f"{folder}/csv", attendance_order())
    return result.orderBy(*attendance_order())


def run_attendance_by_state_event(spark: SparkSession, tables: str) -> DataFrame:
    return attendance_by_state_event(_attendance(spark, tables))


def run_county_attendance_totals(spark: SparkSession, tables: str) -> DataFrame:
    return county_attendance_totals(_attendance(spark, tables))


def run_zip_county_fanout(spark: SparkSession, tables: str) -> DataFrame:
    return zip_county_fanout(Tables(spark, tables).zip_county)


# Reference SQL (DuckDB) for the tests: the same rules stated independently.
_ATTENDANCE = f"""{_CURRENT}, {_CLEAN},
dom AS (SELECT *, substr(zip, 1, 5) AS zip5 FROM clean
  WHERE country = 'United States' AND (city IS NOT NULL OR zip IS NOT NULL)),
att AS (
  SELECT coalesce(x.state, 'NA') || coalesce(x.county, 'NA') AS id, f.county, f.state, d.event,
    d.event_date AS date, count(*) AS households,
    CASE WHEN count(d.participants) = count(*) AND sum(d.participants) BETWEEN -2147483648 AND 2147483647
      THEN CAST(sum(d.participants) AS INTEGER) END AS participants
  FROM dom d LEFT JOIN zip_county x ON x.zcta5 = d.zip5
  LEFT JOIN county_fips f ON f.state_code = x.state AND f.county_code = x.county
  GROUP BY ALL)"""

ATTENDANCE_BY_COUNTY_EVENT_SQL = f"WITH {_ATTENDANCE} SELECT * FROM att"

ATTENDANCE_BY_STATE_EVENT_SQL = f"""WITH {_ATTENDANCE}
SELECT state, event, date, CAST(sum(households) AS BIGINT) AS households,
  CASE WHEN count(participants) = count(*) AND sum(participants) BETWEEN -2147483648 AND 2147483647
    THEN CAST(sum(participants) AS INTEGER) END AS participants
FROM att GROUP BY ALL"""

COUNTY_ATTENDANCE_TOTALS_SQL = f"""WITH {_ATTENDANCE}
SELECT id, county, state, count(DISTINCT (event, date)) AS events, CAST(sum(households) AS BIGINT) AS households,
  CASE WHEN count(participants) = count(*) AND sum(participants) BETWEEN -2147483648 AND 2147483647
    THEN CAST(sum(participants) AS INTEGER) END AS participants
FROM att GROUP BY ALL"""

ZIP_COUNTY_FANOUT_SQL = """SELECT zcta5, count(DISTINCT geoid) AS counties, list(DISTINCT geoid ORDER BY geoid) AS geoids
FROM zip_county GROUP BY zcta5 HAVING count(DISTINCT geoid) >= 2"""
