"""Household reports: distinct domestic addresses of current registrations.

A household is a distinct (street, city, state, zip5, country) tuple of
current registrations in the home country with a city or ZIP. Text is
compared exactly and untrimmed, as typed; nulls are equal. ZIP lookups are
broadcast after a size check, so the only large shuffles are the latest-
version window and the household ``distinct``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkreach.functions import iso_event_date, month_start, title_case, trim_text
from talkreach.operators.aggregates import count_if
from talkreach.operators.households import HOUSEHOLD, distinct_households, domestic_rows
from talkreach.operators.versions import current_registrations
from talkreach.plans.sql_fragments import CURRENT as _CURRENT
from talkreach.plans.sql_fragments import DOMESTIC as _DOMESTIC
from talkreach.plans.sql_fragments import HH_KEY as _HH
from talkreach.plans.sql_fragments import HOUSEHOLDS as _HOUSEHOLDS
from talkreach.plans.sql_fragments import title_case as _title
from talkreach.settings import HOME_COUNTRY
from talkreach.sources.shared import output_dir
from talkreach.sources.sinks import write_report
from talkreach.sources.tables import Tables


def households(registrations: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """The distinct domestic household tuples."""
    return distinct_households(current_registrations(registrations), home)


def zip_places(zip_codes: DataFrame) -> DataFrame:
    """ZIP directory reduced to (zipcode, title-cased city, state)."""
    return zip_codes.select(
        "zipcode", title_case("city").alias("zip_city"), F.col("state").alias("zip_state")
    )


def _with_zip_place(hh: DataFrame, zip_codes: DataFrame) -> DataFrame:
    places = zip_places(zip_codes)
    return hh.join(places, hh["zip5"] == places["zipcode"], "left")


def households_by_city(registrations: DataFrame, zip_codes: DataFrame,
                       home: str = HOME_COUNTRY) -> DataFrame:
    """Households per city and state of their ZIP code (null when unknown),
    largest first."""
    return count_by_city(households(registrations, home), zip_codes)


def count_by_city(hh: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Households, one row each, counted per city and state of their ZIP code."""
    return (
        _with_zip_place(hh, zip_codes).groupBy(F.col("zip_city").alias("city"), F.col("zip_state").alias("state"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last("city"), F.asc_nulls_last("state"))
    )


def households_by_state(registrations: DataFrame, zip_codes: DataFrame,
                        home: str = HOME_COUNTRY) -> DataFrame:
    """Households per state of their ZIP code (null when unknown)."""
    hh = _with_zip_place(households(registrations, home), zip_codes)
    return hh.groupBy(F.col("zip_state").alias("state")).agg(F.count(F.lit(1)).alias("n"))


def households_by_zip(registrations: DataFrame, zip_codes: DataFrame,
                      home: str = HOME_COUNTRY) -> DataFrame:
    """Households per five-character ZIP, flagging ZIPs not in the directory."""
    counts = households(registrations, home).groupBy("zip5").agg(F.count(F.lit(1)).alias("n"))
    known = zip_codes.select("zipcode").distinct()
    return counts.join(known, counts["zip5"] == known["zipcode"], "left").select(
        "zip5", "n", F.col("zipcode").isNotNull().alias("in_lookup")
    )


def households_by_event(registrations: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Distinct households per talk name, ranked densely (1 = largest).

    The rank runs over the aggregated rows, one per talk name.
    """
    rows = domestic_rows(current_registrations(registrations), home)
    counts = (
        rows.select("event_name", *HOUSEHOLD).distinct().groupBy("event_name")
        .agg(F.count(F.lit(1)).alias("households"))
    )
    rank = F.dense_rank().over(Window.orderBy(F.desc("households")))
    return counts.withColumn("event_rank", rank.cast("int"))


def top_cities_by_state(by_city: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities with most households in each state (ties by city text)."""
    w = Window.partitionBy("state").orderBy(F.desc("n"), F.asc_nulls_last("city"))
    return (
        by_city.where(F.col("state").isNotNull())
        .withColumn("city_rank", F.row_number().over(w).cast("int"))
        .where(F.col("city_rank") <= k)
        .select("state", "city_rank", "city", "n")
    )


def city_zip_mismatch(registrations: DataFrame, zip_codes: DataFrame,
                      home: str = HOME_COUNTRY) -> DataFrame:
    """Per ZIP state: households with a typed city, and those whose trimmed,
    upper-cased city differs from the ZIP directory's city."""
    hh = households(registrations, home).where(F.col("address_city").isNotNull())
    places = (
        zip_codes.select("zipcode", F.col("city").alias("zip_city"), F.col("state").alias("zip_state"))
    )
    joined = hh.join(places, hh["zip5"] == places["zipcode"])
    differs = F.upper(trim_text("address_city")) != F.col("zip_city")
    return joined.groupBy(F.col("zip_state").alias("state")).agg(
        F.count(F.lit(1)).alias("households"), count_if(differs).alias("mismatched")
    )


def _household_talks(registrations: DataFrame, home: str, dated_only: bool) -> DataFrame:
    rows = domestic_rows(current_registrations(registrations), home)
    if dated_only:
        rows = rows.where(F.col("event_date").isNotNull())
    return rows.select(*HOUSEHOLD, "event_name", "event_date")


def repeat_attendance_distribution(registrations: DataFrame,
                                   home: str = HOME_COUNTRY) -> DataFrame:
    """Households by the number of distinct talks (name and date) they came to."""
    per_household = _household_talks(registrations, home, False).groupBy(*HOUSEHOLD).agg(
        F.count_distinct(F.struct("event_name", "event_date")).alias("events_attended")
    )
    return per_household.groupBy("events_attended").agg(F.count(F.lit(1)).alias("households"))


def _household_history(registrations: DataFrame, home: str) -> DataFrame:
    """One row per household: first talk date and its distinct dated talks.

    The set per household is bounded by the number of talks in the series.
    """
    return _household_talks(registrations, home, True).groupBy(*HOUSEHOLD).agg(
        F.min("event_date").alias("first_date"),
        F.collect_set(F.struct("event_name", "event_date")).alias("talks"),
    )


def new_households_by_event(registrations: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Per talk: households, those new to the series and those returning."""
    talks = _household_history(registrations, home).select(
        "first_date", F.inline("talks")
    )
    return (
        talks.groupBy("event_name", "event_date")
        .agg(
            F.count(F.lit(1)).alias("households"),
            count_if(F.col("event_date") == F.col("first_date")).alias("new_households"),
        )
        .withColumn("returning_households", F.col("households") - F.col("new_households"))
    )


def cumulative_households_over_time(registrations: DataFrame,
                                    home: str = HOME_COUNTRY) -> DataFrame:
    """Households reached up to each talk date, and those first seen on it.

    The running sum runs over one row per distinct talk date.
    """
    rows = _household_talks(registrations, home, True)
    firsts = rows.groupBy(*HOUSEHOLD).agg(F.min("event_date").alias("event_date"))
    new = firsts.groupBy("event_date").agg(F.count(F.lit(1)).alias("new_on_date"))
    dates = rows.select("event_date").distinct()
    daily = dates.join(new, "event_date", "left").select(
        "event_date", F.coalesce(F.col("new_on_date"), F.lit(0)).cast("bigint").alias("new_on_date")
    )
    running = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "event_date",
        F.sum("new_on_date").over(running).cast("bigint").alias("households_to_date"),
        "new_on_date",
    )


def monthly_cohort_retention(registrations: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Households by month of first talk, counted in each month they came."""
    per_household = _household_talks(registrations, home, True).groupBy(*HOUSEHOLD).agg(
        month_start(F.min("event_date")).alias("cohort_month"),
        F.collect_set(month_start("event_date")).alias("months"),
    )
    return (
        per_household.select("cohort_month", F.explode("months").alias("activity_month"))
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("households"))
    )


def household_fingerprint(*cols) -> F.Column:
    """64-bit hash of a tuple that tells a null apart from any text."""
    parts = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def approx_households_by_event(registrations: DataFrame, home: str = HOME_COUNTRY,
                               rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct households per talk name.

    ``rsd`` 0.005 puts the 2% tolerance at four standard errors; each talk's
    sketch is a few kilobytes however many rows it has.
    """
    rows = domestic_rows(current_registrations(registrations), home)
    return rows.groupBy("event_name").agg(
        F.approx_count_distinct(household_fingerprint(*HOUSEHOLD), rsd).cast("bigint")
        .alias("households_estimate")
    )


def run_distinct_households(spark: SparkSession, tables: str) -> DataFrame:
    return households(Tables(spark, tables).registrations)


def run_households_by_city(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, tables)
    result = households_by_city(t.registrations, t.zip_codes)
    stored = write_report(result, output_dir(spark, "households_by_city", out, tables))
    return stored.orderBy(F.desc("n"), F.asc_nulls_last("city"), F.asc_nulls_last("state"))


def run_households_by_state(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return households_by_state(t.registrations, t.zip_codes)


def run_households_by_zip(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return households_by_zip(t.registrations, t.zip_codes)


def talk_audience_overlap(registrations: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Households that registered for both talks, for every pair that shares any.

    Households with the same set of talks are counted before sets are paired,
    so the pairs made depend on the number of different sets, not of households.
    """
    rows = domestic_rows(current_registrations(registrations), home)
    talks = rows.groupBy(*HOUSEHOLD).agg(F.array_sort(F.collect_set("event_name")).alias("talks"))
    sets = talks.groupBy("talks").agg(F.count(F.lit(1)).alias("n"))
    one = sets.select(F.explode("talks").alias("event_a"), "talks", "n")
    sizes = one.groupBy("event_a").agg(F.sum("n").alias("households"))
    later = F.explode(F.filter("talks", lambda talk: talk > F.col("event_a")))
    pairs = one.select("event_a", later.alias("event_b"), "n").groupBy("event_a", "event_b").agg(F.sum("n").alias("shared_households"))
    either = F.col("households_a") + F.col("households_b") - F.col("shared_households")
    return (
        pairs.join(sizes.toDF("event_a", "households_a"), "event_a").join(sizes.toDF("event_b", "households_b"), "event_b")
        .select("event_a", "event_b", "households_a", "households_b", "shared_households",
                (F.col("shared_households") / either).alias("overlap"))
    )


def run_talk_audience_overlap(spark: SparkSession, tables: str) -> DataFrame:
    return talk_audience_overlap(Tables(spark, tables).registrations)


def run_households_by_event(spark: SparkSession, tables: str) -> DataFrame:
    return households_by_event(Tables(spark, tables).registrations)


def run_top_cities_by_state(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return top_cities_by_state(households_by_city(t.registrations, t.zip_codes))


def run_city_zip_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return city_zip_mismatch(t.registrations, t.zip_codes)


def run_repeat_attendance_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return repeat_attendance_distribution(Tables(spark, tables).registrations)


def run_new_households_by_event(spark: SparkSession, tables: str) -> DataFrame:
    return new_households_by_event(Tables(spark, tables).registrations)


def run_cumulative_households_over_time(spark: SparkSession, tables: str) -> DataFrame:
    return cumulative_households_over_time(Tables(spark, tables).registrations)


def run_monthly_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_cohort_retention(Tables(spark, tables).registrations)


def run_approx_households_by_event(spark: SparkSession, tables: str) -> DataFrame:
    return approx_households_by_event(Tables(spark, tables).registrations)


# Reference SQL (DuckDB) for the tests: the same rules stated independently.
_BASE = f"WITH {_CURRENT}, {_DOMESTIC}, {_HOUSEHOLDS}"

DISTINCT_HOUSEHOLDS_SQL = f"{_BASE} SELECT * FROM hh"

HOUSEHOLDS_BY_CITY_SQL = f"""{_BASE}
SELECT {_title('z.city')} AS city, z.state, count(*) AS n
FROM hh LEFT JOIN zip_codes z ON hh.zip5 = z.zipcode GROUP BY 1, 2"""

HOUSEHOLDS_BY_STATE_SQL = f"""{_BASE}
SELECT z.state, count(*) AS n FROM hh LEFT JOIN zip_codes z ON hh.zip5 = z.zipcode GROUP BY 1"""

HOUSEHOLDS_BY_ZIP_SQL = f"""{_BASE}
SELECT zip5, count(*) AS n, coalesce(bool_or(zip5 IN (SELECT zipcode FROM zip_codes)), false) AS in_lookup
FROM hh GROUP BY zip5"""

HOUSEHOLDS_BY_EVENT_SQL = f"""WITH {_CURRENT}, {_DOMESTIC},
per_event AS (SELECT event_name, count(*) AS households
  FROM (SELECT DISTINCT event_name, {_HH} FROM dom) GROUP BY event_name)
SELECT event_name, households, CAST(dense_rank() OVER (ORDER BY households DESC) AS INTEGER) AS event_rank
FROM per_event"""

TALK_AUDIENCE_OVERLAP_SQL = f"""WITH {_CURRENT}, {_DOMESTIC}, {_HOUSEHOLDS},
named AS (SELECT row_number() OVER () AS h, * FROM hh),
came AS (SELECT DISTINCT n.h, d.event_name FROM dom d JOIN named n ON d.address_country = n.address_country
  AND d.address_line1 IS NOT DISTINCT FROM n.address_line1 AND d.address_city IS NOT DISTINCT FROM n.address_city
  AND d.address_state IS NOT DISTINCT FROM n.address_state AND d.zip5 IS NOT DISTINCT FROM n.zip5),
sizes AS (SELECT event_name, count(*) AS n FROM came GROUP BY 1)
SELECT a.event_name AS event_a, b.event_name AS event_b, any_value(x.n) AS households_a, any_value(y.n) AS households_b,
  count(*) AS shared_households, count(*) / (any_value(x.n) + any_value(y.n) - count(*)) AS overlap
FROM came a JOIN came b ON a.h = b.h AND a.event_name < b.event_name
  JOIN sizes x ON x.event_name = a.event_name JOIN sizes y ON y.event_name = b.event_name
GROUP BY 1, 2"""

TOP_CITIES_BY_STATE_SQL = f"""{_BASE}, by_city AS (
  SELECT {_title('z.city')} AS city, z.state, count(*) AS n
  FROM hh LEFT JOIN zip_codes z ON hh.zip5 = z.zipcode GROUP BY 1, 2)
SELECT state, city_rank, city, n FROM (
  SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY n DESC, city COLLATE C ASC NULLS LAST) AS INTEGER) AS city_rank,
    city, n FROM by_city WHERE state IS NOT NULL) WHERE city_rank <= 5"""

CITY_ZIP_MISMATCH_SQL = f"""{_BASE}
SELECT z.state, count(*) AS households,
  count(*) FILTER (WHERE upper(regexp_replace(hh.address_city, '^[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]+|[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]+$', '', 'g')) <> z.city) AS mismatched
FROM hh JOIN zip_codes z ON hh.zip5 = z.zipcode WHERE hh.address_city IS NOT NULL GROUP BY z.state"""

REPEAT_ATTENDANCE_DISTRIBUTION_SQL = f"""WITH {_CURRENT}, {_DOMESTIC},
per_hh AS (SELECT count(DISTINCT (event_name, event_date)) AS events_attended FROM dom GROUP BY {_HH})
SELECT CAST(events_attended AS BIGINT) AS events_attended, count(*) AS households FROM per_hh GROUP BY 1"""

NEW_HOUSEHOLDS_BY_EVENT_SQL = f"""WITH {_CURRENT}, {_DOMESTIC},
dated AS (SELECT DISTINCT {_HH}, event_name, event_date FROM dom WHERE event_date IS NOT NULL),
firsts AS (SELECT *, min(event_date) OVER (PARTITION BY {_HH}) AS first_date FROM dated)
SELECT event_name, event_date, count(*) AS households,
  count(*) FILTER (WHERE event_date = first_date) AS new_households,
  count(*) FILTER (WHERE event_date <> first_date) AS returning_households
FROM firsts GROUP BY event_name, event_date"""

CUMULATIVE_HOUSEHOLDS_OVER_TIME_SQL = f"""WITH {_CURRENT}, {_DOMESTIC},
dated AS (SELECT * FROM dom WHERE event_date IS NOT NULL),
firsts AS (SELECT min(event_date) AS d FROM dated GROUP BY {_HH}),
dates AS (SELECT DISTINCT event_date FROM dated)
SELECT event_date,
  (SELECT count(*) FROM firsts WHERE d <= event_date) AS households_to_date,
  (SELECT count(*) FROM firsts WHERE d = event_date) AS new_on_date
FROM dates"""

MONTHLY_COHORT_RETENTION_SQL = f"""WITH {_CURRENT}, {_DOMESTIC},
dated AS (SELECT {_HH}, CAST(date_trunc('month', event_date) AS DATE) AS m,
  CAST(date_trunc('month', min(event_date) OVER (PARTITION BY {_HH})) AS DATE) AS cohort
  FROM dom WHERE event_date IS NOT NULL)
SELECT cohort AS cohort_month, m AS activity_month, count(*) AS households
FROM (SELECT DISTINCT {_HH}, cohort, m FROM dated) GROUP BY 1, 2"""
