"""Registration cleaning and per-talk registration reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkreach.functions import floor_at, iso_event_date, month_start, trim_blank, utc_date, zip5
from talkreach.operators.aggregates import count_if, sum_or_zero_as
from talkreach.operators.versions import current_registrations
from talkreach.plans.sql_fragments import CLEAN as _CLEAN
from talkreach.plans.sql_fragments import CURRENT as _CURRENT
from talkreach.plans.sql_fragments import iso_date as _iso
from talkreach.settings import HOME_COUNTRY
from talkreach.sources.tables import Tables

_ADDRESS = (
    ("street", "address_line1"),
    ("city", "address_city"),
    ("state", "address_state"),
    ("zip", "address_zip"),
    ("country", "address_country"),
)


def clean_columns() -> list:
    """Cleaned columns of a registrations row: parsed talk date, guests
    floored at one, address text trimmed (empty text becomes null)."""
    return [
        "registration_id",
        F.col("event_name").alias("event"),
        iso_event_date("event_start_date").alias("event_date"),
        floor_at("number_of_guests").alias("participants"),
        *[trim_blank(src).alias(name) for name, src in _ADDRESS],
    ]


def clean_registrations(registrations: DataFrame) -> DataFrame:
    """Current registrations with parsed talk dates, guest counts floored at
    one and address text trimmed at both ends (empty text becomes null)."""
    return current_registrations(registrations).select(*clean_columns())


def international_registrations(clean: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Cleaned rows whose country is known and is not ``home`` (exact text)."""
    return clean.where(F.col("country").isNotNull() & (F.col("country") != F.lit(home)))


def international_by_country(clean: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Registrations and guests per foreign country text, case kept."""
    return international_registrations(clean, home).groupBy("country").agg(
        F.count(F.lit(1)).alias("registrations"),
        sum_or_zero_as("participants", "bigint").alias("participants"),
    )


def event_audience_summary(clean: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Per talk: registrations split by domestic, international and unknown
    country, with guest totals."""
    country = F.col("country")
    return clean.groupBy("event", "event_date").agg(
        F.count(F.lit(1)).alias("registrations"),
        count_if(country == F.lit(home)).alias("domestic"),
        count_if(country.isNotNull() & (country != F.lit(home))).alias("international"),
        count_if(country.isNull()).alias("unknown_country"),
        sum_or_zero_as("participants", "bigint").alias("participants"),
        count_if(F.col("participants").isNull()).alias("missing_participants"),
    )


def monthly_registrations(clean: DataFrame) -> DataFrame:
    """Registrations, distinct talks and guests per month of the talk date."""
    return (
        clean.where(F.col("event_date").isNotNull())
        .groupBy(month_start("event_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.count_distinct(F.struct("event", "event_date")).alias("talks"),
            sum_or_zero_as("participants", "bigint").alias("participants"),
        )
    )


def party_size_distribution(registrations: DataFrame) -> DataFrame:
    """Share of current registrations by party size (guests floored at one).

    The share divides by a total taken over the aggregated rows, one per
    distinct party size, so the window holds a few hundred rows at most.
    """
    cur = current_registrations(registrations)
    counts = cur.groupBy(floor_at("number_of_guests").alias("party")).agg(
        F.count(F.lit(1)).alias("registrations")
    )
    total = F.sum("registrations").over(Window.partitionBy())
    return counts.withColumn("share", F.col("registrations") / total)


def registration_lead_time(registrations: DataFrame) -> DataFrame:
    """Days between registering and the talk: median and late sign-ups per talk."""
    cur = current_registrations(registrations)
    rows = cur.select(
        "event_name", iso_event_date("event_start_date").alias("event_date"), "registered_at"
    ).where(F.col("event_date").isNotNull())
    lead = F.datediff(F.col("event_date"), utc_date("registered_at"))
    return rows.withColumn("lead_days", lead).groupBy("event_name", "event_date").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.median("lead_days").cast("double").alias("median_lead_days"),
        count_if(F.col("lead_days") < 0).alias("late"),
    )


def event_date_parse_failures(registrations: DataFrame) -> DataFrame:
    """Talk start texts of current rows that are not ISO dates, with counts."""
    cur = current_registrations(registrations)
    return (
        cur.where(iso_event_date("event_start_date").isNull())
        .groupBy("event_name", "event_start_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def registration_duplicates_report(registrations: DataFrame) -> DataFrame:
    """Per talk: rows, distinct registrations, repeated rows and updated ids.

    Three aggregations, each shrinking the data before the next shuffle:
    whole rows with their multiplicity, then per (talk, registration), then
    per talk.
    """
    whole = registrations.groupBy(*registrations.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = whole.groupBy("event_name", "registration_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("modified_at").alias("versions"),
    )
    return per_id.groupBy("event_name").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("registrations"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("repeated_rows"),
        count_if(F.col("versions") > 1).alias("updated_ids"),
    )


def domestic_clean(clean: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Cleaned rows in ``home`` with a city or ZIP, with ``zip5`` added."""
    return clean.where(
        (F.col("country") == F.lit(home)) & (F.col("city").isNotNull() | F.col("zip").isNotNull())
    ).withColumn("zip5", zip5("zip"))


def registrations_nested_by_zip(clean: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """One row per domestic ZIP with its registrations as a sorted list.

    The list is the output itself: a ZIP holding many registrations becomes
    one large row, built by partial ``collect_list`` merges.
    """
    dom = domestic_clean(clean, home)
    return dom.groupBy(F.col("zip5").alias("zip")).agg(
        F.sort_array(F.collect_list(F.struct("event", "event_date", "participants"))).alias("events")
    )


def constituent_attendance(registrations: DataFrame, donations: DataFrame) -> DataFrame:
    """Per registrant record: registrations, talks, first and last talk, gifts."""
    cur = current_registrations(registrations).where(F.col("constituent_id").isNotNull())
    rows = cur.select(
        "constituent_id", "event_name", iso_event_date("event_start_date").alias("talk_date")
    )
    attendance = rows.groupBy("constituent_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_distinct(F.struct("event_name", "talk_date")).alias("talks"),
        F.min("talk_date").alias("first_talk_date"),
        F.max("talk_date").alias("last_talk_date"),
    )
    gifts = (
        donations.where(F.col("constituent_id").isNotNull())
        .groupBy("constituent_id")
        .agg(F.count_distinct("gift_id").alias("gifts"))
    )
    return attendance.join(gifts, "constituent_id", "left").select(
        "constituent_id",
        "registrations",
        "talks",
        "first_talk_date",
        "last_talk_date",
        F.coalesce(F.col("gifts"), F.lit(0)).cast("bigint").alias("gifts"),
    )


def run_clean_registrations(spark: SparkSession, tables: str) -> DataFrame:
    return clean_registrations(Tables(spark, tables).registrations)


def run_international_registrations(spark: SparkSession, tables: str) -> DataFrame:
    return international_registrations(clean_registrations(Tables(spark, tables).registrations))


def run_international_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return international_by_country(clean_registrations(Tables(spark, tables).registrations))


def run_event_audience_summary(spark: SparkSession, tables: str) -> DataFrame:
    return event_audience_summary(clean_registrations(Tables(spark, tables).registrations))


def run_monthly_registrations(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_registrations(clean_registrations(Tables(spark, tables).registrations))


def run_party_size_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return party_size_distribution(Tables(spark, tables).registrations)


def run_registration_lead_time(spark: SparkSession, tables: str) -> DataFrame:
    return registration_lead_time(Tables(spark, tables).registrations)


def run_event_date_parse_failures(spark: SparkSession, tables: str) -> DataFrame:
    return event_date_parse_failures(Tables(spark, tables).registrations)


def run_registration_duplicates_report(spark: SparkSession, tables: str) -> DataFrame:
    return registration_duplicates_report(Tables(spark, tables).registrations)


def run_registrations_nested_by_zip(spark: SparkSession, tables: str) -> DataFrame:
    return registrations_nested_by_zip(clean_registrations(Tables(spark, tables).registrations))


def run_constituent_attendance(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return constituent_attendance(t.registrations, t.donations)


def approx_top_zips(registrations: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest ZIPs by current registrations.

    Counting per ZIP is a map-side-combined aggregation over a domain of at
    most 100,000 five-digit codes, so exact counts cost no more than a
    sketch and meet any error bound; the top ``k`` is taken by Spark's
    distributed take-ordered (ties broken by ZIP text).
    """
    cur = current_registrations(registrations)
    z = trim_blank("address_zip")
    counts = (
        cur.where(z.isNotNull())
        .groupBy(zip5(z).alias("zip5"))
        .agg(F.count(F.lit(1)).alias("count_estimate"))
    )
    return counts.orderBy(F.desc("count_estimate"), F.asc("zip5")).limit(k)


def run_approx_top_zips(spark: SparkSession, tables: str) -> DataFrame:
    return approx_top_zips(Tables(spark, tables).registrations)


# Reference SQL (DuckDB) for the tests: the same rules stated independently.

CLEAN_REGISTRATIONS_SQL = f"WITH {_CURRENT}, {_CLEAN} SELECT * FROM clean"

INTERNATIONAL_REGISTRATIONS_SQL = (
    f"WITH {_CURRENT}, {_CLEAN} SELECT * FROM clean "
    "WHERE country IS NOT NULL AND country <> 'United States'"
)

INTERNATIONAL_BY_COUNTRY_SQL = f"""WITH {_CURRENT}, {_CLEAN}
SELECT country, count(*) AS registrations, CAST(coalesce(sum(participants), 0) AS BIGINT) AS participants
FROM clean WHERE country IS NOT NULL AND country <> 'United States' GROUP BY country"""

EVENT_AUDIENCE_SUMMARY_SQL = f"""WITH {_CURRENT}, {_CLEAN}
SELECT event, event_date, count(*) AS registrations,
  count(*) FILTER (WHERE country = 'United States') AS domestic,
  count(*) FILTER (WHERE country IS NOT NULL AND country <> 'United States') AS international,
  count(*) FILTER (WHERE country IS NULL) AS unknown_country,
  CAST(coalesce(sum(participants), 0) AS BIGINT) AS participants,
  count(*) FILTER (WHERE participants IS NULL) AS missing_participants
FROM clean GROUP BY event, event_date"""

MONTHLY_REGISTRATIONS_SQL = f"""WITH {_CURRENT}, {_CLEAN}
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS registrations,
  count(DISTINCT (event, event_date)) AS talks,
  CAST(coalesce(sum(participants), 0) AS BIGINT) AS participants
FROM clean WHERE event_date IS NOT NULL GROUP BY 1"""

PARTY_SIZE_DISTRIBUTION_SQL = f"""WITH {_CURRENT}
SELECT CASE WHEN number_of_guests < 1 THEN 1 ELSE number_of_guests END AS party,
  count(*) AS registrations, count(*) / sum(count(*)) OVER () AS share
FROM cur GROUP BY 1"""

REGISTRATION_LEAD_TIME_SQL = f"""WITH {_CURRENT}, rows AS (
  SELECT event_name, {_iso('event_start_date')} AS event_date,
    CAST(timezone('UTC', registered_at) AS DATE) AS reg_date FROM cur)
SELECT event_name, event_date, count(*) AS registrations,
  CAST(median(event_date - reg_date) AS DOUBLE) AS median_lead_days,
  count(*) FILTER (WHERE event_date - reg_date < 0) AS late
FROM rows WHERE event_date IS NOT NULL GROUP BY event_name, event_date"""

EVENT_DATE_PARSE_FAILURES_SQL = f"""WITH {_CURRENT}
SELECT event_name, event_start_date, count(*) AS n FROM cur
WHERE {_iso('event_start_date')} IS NULL GROUP BY event_name, event_start_date"""

REGISTRATION_DUPLICATES_REPORT_SQL = """WITH per_id AS (
  SELECT event_name, registration_id, count(*) AS rows,
    count(DISTINCT modified_at) AS versions FROM registrations GROUP BY ALL),
whole AS (SELECT event_name, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM registrations) GROUP BY ALL)
SELECT p.event_name, CAST(sum(rows) AS BIGINT) AS row_count, count(*) AS registrations,
  CAST(sum(rows) - any_value(w.distinct_rows) AS BIGINT) AS repeated_rows,
  count(*) FILTER (WHERE versions > 1) AS updated_ids
FROM per_id p JOIN whole w USING (event_name) GROUP BY p.event_name"""

CONSTITUENT_ATTENDANCE_SQL = f"""WITH {_CURRENT}, rows AS (
  SELECT constituent_id, event_name, {_iso('event_start_date')} AS talk_date FROM cur
  WHERE constituent_id IS NOT NULL),
gifts AS (SELECT constituent_id, count(DISTINCT gift_id) AS gifts FROM donations
  WHERE constituent_id IS NOT NULL GROUP BY 1)
SELECT r.constituent_id, count(*) AS registrations, count(DISTINCT (event_name, talk_date)) AS talks,
  min(talk_date) AS first_talk_date, max(talk_date) AS last_talk_date,
  CAST(coalesce(any_value(g.gifts), 0) AS BIGINT) AS gifts
FROM rows r LEFT JOIN gifts g USING (constituent_id) GROUP BY r.constituent_id"""

REGISTRATIONS_NESTED_BY_ZIP_SQL = f"""WITH {_CURRENT}, {_CLEAN}
SELECT substr(zip, 1, 5) AS zip,
  list({{'event': event, 'event_date': event_date, 'participants': participants}}
       ORDER BY event NULLS FIRST, event_date NULLS FIRST, participants NULLS FIRST) AS events
FROM clean WHERE country = 'United States' AND (city IS NOT NULL OR zip IS NOT NULL)
GROUP BY 1"""

APPROX_TOP_ZIPS_SQL = f"""WITH {_CURRENT},
z AS (SELECT substr(regexp_replace(address_zip, '^[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]+|[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]+$', '', 'g'), 1, 5) AS zip5
  FROM cur WHERE nullif(regexp_replace(address_zip, '^[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]+|[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]+$', '', 'g'), '') IS NOT NULL)
SELECT zip5, count(*) AS count_estimate FROM z GROUP BY zip5 ORDER BY count_estimate DESC, zip5 LIMIT 20"""
