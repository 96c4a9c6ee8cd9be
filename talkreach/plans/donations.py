"""Donation reports: totals and spread per talk date, gifts by method.

Gift lines are reduced per gift date with partial aggregation before any
join, so a date holding a large share of gifts costs one small row per map
task; only then does the result meet the talk calendar.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.functions import (
    censor_range,
    iso_event_date,
    join_lines,
    month_start,
    plain_decimal,
    plain_double,
    utc_date,
)
from talkreach.operators.aggregates import count_if, sum_or_zero_as
from talkreach.operators.versions import current_registrations, unique_by
from talkreach.plans.viewing import talks_since
from talkreach.settings import DONATION_SPREAD_LIMITS, DONATION_TOTAL_LIMITS, METRICS_CUTOFF
from talkreach.sources.shared import output_dir
from talkreach.sources.sinks import write_report
from talkreach.plans.sql_fragments import CURRENT as _CURRENT
from talkreach.plans.sql_fragments import iso_date as _iso
from talkreach.plans.sql_fragments import plain_decimal as _plain
from talkreach.sources.tables import Tables

MONEY = "decimal(18,2)"


def talk_calendar(viewing_metrics: DataFrame, cutoff=METRICS_CUTOFF) -> DataFrame:
    """Distinct (date, name) talks on or after ``cutoff``."""
    return talks_since(viewing_metrics, cutoff).select(
        "date", F.col("event_name").alias("name")
    ).distinct()


def daily_totals(donations: DataFrame) -> DataFrame:
    """Per gift date (null a date): sum of amounts, 0 when all are null."""
    return donations.groupBy(utc_date("event_date").alias("gift_date")).agg(
        sum_or_zero_as("donation_amount", MONEY).alias("donations")
    )


def _on_calendar(calendar: DataFrame, per_date: DataFrame) -> DataFrame:
    joined = calendar.join(per_date, calendar["date"].eqNullSafe(per_date["gift_date"]), "left")
    return joined.drop("gift_date")


def donation_totals(donations: DataFrame, viewing_metrics: DataFrame, cutoff=METRICS_CUTOFF,
                    limits=DONATION_TOTAL_LIMITS) -> DataFrame:
    """Total donations per talk on the calendar, chart value and label."""
    rows = _on_calendar(talk_calendar(viewing_metrics, cutoff), daily_totals(donations))
    day = F.date_format("date", "yyyy-MM-dd")
    amount = F.coalesce(plain_decimal("donations"), F.lit("NA"))
    return rows.select(
        "date",
        "name",
        "donations",
        censor_range("donations", *limits).alias("plotted"),
        join_lines("name", day, F.concat(F.lit("Amount: "), amount)).alias("label"),
    ).orderBy("date", "name")


def daily_spread(donations: DataFrame) -> DataFrame:
    """Per gift date: min, exact median and max of non-null amounts.

    A date whose amounts are all null gets +Infinity, null and -Infinity.
    The exact median keeps one entry per distinct amount of a date.
    """
    amount = F.col("donation_amount").cast("double")
    some = F.count(amount) > 0
    return donations.groupBy(utc_date("event_date").alias("gift_date")).agg(
        F.when(some, F.min(amount)).otherwise(F.lit(float("inf"))).alias("min"),
        F.median(amount).cast("double").alias("median"),
        F.when(some, F.max(amount)).otherwise(F.lit(float("-inf"))).alias("max"),
    )


def donation_distribution(donations: DataFrame, viewing_metrics: DataFrame,
                          cutoff=METRICS_CUTOFF, limits=DONATION_SPREAD_LIMITS) -> DataFrame:
    """Min, median and max gift per talk on the calendar, chart values, label."""
    rows = _on_calendar(talk_calendar(viewing_metrics, cutoff), daily_spread(donations))
    day = F.date_format("date", "yyyy-MM-dd")

    def shown(c):
        return F.coalesce(plain_double(c), F.lit("NA"))

    label = join_lines(
        "name", day,
        F.concat(F.lit("Median: "), shown("median")),
        F.concat(F.lit("Min: "), shown("min")),
        F.concat(F.lit("Max: "), shown("max")),
    )
    return rows.select(
        "date", "name", "min", "median", "max",
        censor_range("min", *limits).alias("plotted_min"),
        censor_range("median", *limits).alias("plotted_median"),
        censor_range("max", *limits).alias("plotted_max"),
        label.alias("label"),
    ).orderBy("date", "name")


def donations_per_view(donations: DataFrame, viewing_metrics: DataFrame,
                       cutoff=METRICS_CUTOFF) -> DataFrame:
    """Donations per view of each talk on the calendar."""
    sheet = talks_since(viewing_metrics, cutoff).distinct()
    views = sheet.groupBy("date", F.col("event_name").alias("name")).agg(
        F.sum(
            F.coalesce(F.col("zoom_unique_viewers"), F.lit(0))
            + F.coalesce(F.col("youtube_views"), F.lit(0))
            + F.coalesce(F.col("facebook_views"), F.lit(0))
        ).cast("bigint").alias("views")
    )
    rows = _on_calendar(views, daily_totals(donations))
    ratio = F.when(
        F.col("donations").isNotNull() & (F.col("views") != 0),
        F.col("donations").cast("double") / F.col("views").cast("double"),
    )
    return rows.select("date", "name", "donations", "views", ratio.alias("donations_per_view"))


def dedupe_gift_lines(donations: DataFrame) -> DataFrame:
    """One row per gift_id (rows sharing a gift_id are identical copies)."""
    return unique_by(donations, "gift_id")


def donations_by_payment_method(donations: DataFrame) -> DataFrame:
    """Gifts, money and refunds per month received and payment method."""
    gifts = dedupe_gift_lines(donations)
    return gifts.groupBy(
        month_start(utc_date("received_at")).alias("month"), "payment_method"
    ).agg(
        F.count(F.lit(1)).alias("gifts"),
        sum_or_zero_as("donation_amount", MONEY).alias("amount"),
        count_if(F.col("donation_amount") < 0).alias("refunds"),
    )


def donation_totals_by_appeal(donations: DataFrame) -> DataFrame:
    """Gifts and money per talk date (null a date) and appeal, every gift line counted."""
    return donations.groupBy(utc_date("event_date").alias("gift_date"), "appeal").agg(
        F.count(F.lit(1)).alias("gifts"), sum_or_zero_as("donation_amount", MONEY).alias("total")
    )


def gift_receipt_lag(donations: DataFrame) -> DataFrame:
    """Days from talk to gift receipt: median and maximum per talk date."""
    gifts = dedupe_gift_lines(donations).where(F.col("event_date").isNotNull())
    lag = F.datediff(utc_date("received_at"), utc_date("event_date"))
    return gifts.withColumn("lag_days", lag).groupBy(utc_date("event_date").alias("gift_date")).agg(
        F.count(F.lit(1)).alias("gifts"),
        F.median("lag_days").cast("double").alias("median_lag_days"),
        F.max("lag_days").cast("bigint").alias("max_lag_days"),
    )


def approx_donation_median(donations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median gift per date, rank error at most 1/``accuracy``.

    Each date keeps a fixed-size quantile sketch instead of its amounts.
    """
    rows = donations.where(F.col("event_date").isNotNull())
    amount = F.col("donation_amount").cast("double")
    return rows.groupBy(utc_date("event_date").alias("gift_date")).agg(
        F.count(amount).alias("amounts"),
        F.percentile_approx(amount, 0.5, accuracy).alias("median_estimate"),
    )


def donor_registrant_overlap(donations: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per gift date: gifts and money, and those from people registered for a
    talk that day.

    Gifts without a donor id cannot match, so they skip the join; that keeps
    anonymous gifts, possibly a large share, from piling onto one join key.
    """
    gifts = dedupe_gift_lines(donations).where(F.col("event_date").isNotNull()).select(
        "constituent_id", utc_date("event_date").alias("gift_date"), "donation_amount"
    )
    attended = (
        current_registrations(registrations)
        .where(F.col("constituent_id").isNotNull())
        .select("constituent_id", iso_event_date("event_start_date").alias("gift_date"))
        .where(F.col("gift_date").isNotNull())
        .distinct()
        .withColumn("registrant", F.lit(True))
    )
    known = gifts.where(F.col("constituent_id").isNotNull()).join(
        attended, ["constituent_id", "gift_date"], "left"
    )
    anonymous = gifts.where(F.col("constituent_id").isNull()).withColumn(
        "registrant", F.lit(None).cast("boolean")
    )
    flagged = known.unionByName(anonymous).withColumn(
        "registrant", F.coalesce(F.col("registrant"), F.lit(False))
    )
    reg_amount = F.when(F.col("registrant"), F.col("donation_amount"))
    return flagged.groupBy("gift_date").agg(
        F.count(F.lit(1)).alias("gifts"),
        count_if(F.col("registrant")).alias("registrant_gifts"),
        sum_or_zero_as("donation_amount", MONEY).alias("amount"),
        sum_or_zero_as(reg_amount, MONEY).alias("registrant_amount"),
    )


def run_donation_totals(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return donation_totals(t.donations, t.viewing_metrics)


def run_donation_distribution(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return donation_distribution(t.donations, t.viewing_metrics)


def run_donations_per_view(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return donations_per_view(t.donations, t.viewing_metrics)


def run_dedupe_gift_lines(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    result = dedupe_gift_lines(Tables(spark, tables).donations)
    return write_report(result, output_dir(spark, "dedupe_gift_lines", out, tables))


def run_donations_by_payment_method(spark: SparkSession, tables: str) -> DataFrame:
    return donations_by_payment_method(Tables(spark, tables).donations)


def run_donation_totals_by_appeal(spark: SparkSession, tables: str) -> DataFrame:
    return donation_totals_by_appeal(Tables(spark, tables).donations)


def run_gift_receipt_lag(spark: SparkSession, tables: str) -> DataFrame:
    return gift_receipt_lag(Tables(spark, tables).donations)


def run_approx_donation_median(spark: SparkSession, tables: str) -> DataFrame:
    return approx_donation_median(Tables(spark, tables).donations)


def run_donor_registrant_overlap(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return donor_registrant_overlap(t.donations, t.registrations)


# Reference SQL (DuckDB) for the tests: the same rules stated independently.
_CALENDAR = """cal AS (
  SELECT DISTINCT CAST(timezone('UTC', event_date) AS DATE) AS date, event_name AS name
  FROM viewing_metrics WHERE CAST(timezone('UTC', event_date) AS DATE) >= DATE '2020-04-01')"""

_TOTALS = """tot AS (
  SELECT CAST(timezone('UTC', event_date) AS DATE) AS gift_date,
    CAST(coalesce(sum(donation_amount), 0) AS DECIMAL(18,2)) AS donations
  FROM donations GROUP BY 1)"""

DONATION_TOTALS_SQL = f"""WITH {_CALENDAR}, {_TOTALS}
SELECT c.date, c.name, t.donations,
  CASE WHEN t.donations BETWEEN 0 AND 3000 THEN t.donations END AS plotted,
  c.name || chr(10) || strftime(c.date, '%Y-%m-%d') || chr(10) || 'Amount: ' || coalesce({_plain('t.donations')}, 'NA') AS label
FROM cal c LEFT JOIN tot t ON t.gift_date = c.date"""

DONATION_DISTRIBUTION_SQL = """WITH """ + _CALENDAR + """,
st AS (
  SELECT CAST(timezone('UTC', event_date) AS DATE) AS gift_date,
    CASE WHEN count(donation_amount) > 0 THEN min(CAST(donation_amount AS DOUBLE)) ELSE 'inf'::DOUBLE END AS min,
    median(CAST(donation_amount AS DOUBLE)) AS median,
    CASE WHEN count(donation_amount) > 0 THEN max(CAST(donation_amount AS DOUBLE)) ELSE '-inf'::DOUBLE END AS max
  FROM donations GROUP BY 1)
SELECT c.date, c.name, s.min, s.median, s.max,
  CASE WHEN s.min BETWEEN 0 AND 1050 THEN s.min END AS plotted_min,
  CASE WHEN s.median BETWEEN 0 AND 1050 THEN s.median END AS plotted_median,
  CASE WHEN s.max BETWEEN 0 AND 1050 THEN s.max END AS plotted_max
FROM cal c LEFT JOIN st s ON s.gift_date = c.date"""

DONATIONS_PER_VIEW_SQL = f"""WITH {_TOTALS},
v AS (SELECT date, name, CAST(sum(coalesce(zoom_unique_viewers, 0) + coalesce(youtube_views, 0)
    + coalesce(facebook_views, 0)) AS BIGINT) AS views
  FROM (SELECT DISTINCT CAST(timezone('UTC', event_date) AS DATE) AS date, event_name AS name,
    zoom_unique_viewers, youtube_views, facebook_views, registered, event_date FROM viewing_metrics)
  WHERE date >= DATE '2020-04-01' GROUP BY ALL)
SELECT v.date, v.name, t.donations, v.views,
  CASE WHEN t.donations IS NOT NULL AND v.views <> 0 THEN CAST(t.donations AS DOUBLE) / v.views END AS donations_per_view
FROM v LEFT JOIN tot t ON t.gift_date = v.date"""

_GIFTS = "gifts AS (SELECT * FROM donations QUALIFY row_number() OVER (PARTITION BY gift_id) = 1)"

DEDUPE_GIFT_LINES_SQL = f"WITH {_GIFTS} SELECT * FROM gifts"

DONATIONS_BY_PAYMENT_METHOD_SQL = f"""WITH {_GIFTS}
SELECT CAST(date_trunc('month', CAST(timezone('UTC', received_at) AS DATE)) AS DATE) AS month, payment_method,
  count(*) AS gifts, CAST(coalesce(sum(donation_amount), 0) AS DECIMAL(18,2)) AS amount,
  count(*) FILTER (WHERE donation_amount < 0) AS refunds
FROM gifts GROUP BY ALL"""

DONATION_TOTALS_BY_APPEAL_SQL = """SELECT CAST(timezone('UTC', event_date) AS DATE) AS gift_date, appeal, count(*) AS gifts,
  CAST(coalesce(sum(donation_amount), 0) AS DECIMAL(18,2)) AS total
FROM donations GROUP BY ALL"""

GIFT_RECEIPT_LAG_SQL = f"""WITH {_GIFTS}, lags AS (
  SELECT CAST(timezone('UTC', event_date) AS DATE) AS gift_date,
    CAST(timezone('UTC', received_at) AS DATE) - CAST(timezone('UTC', event_date) AS DATE) AS lag_days
  FROM gifts WHERE event_date IS NOT NULL)
SELECT gift_date, count(*) AS gifts, CAST(median(lag_days) AS DOUBLE) AS median_lag_days,
  CAST(max(lag_days) AS BIGINT) AS max_lag_days FROM lags GROUP BY gift_date"""

DONOR_REGISTRANT_OVERLAP_SQL = f"""WITH {_GIFTS}, {_CURRENT},
att AS (SELECT DISTINCT constituent_id, {_iso('event_start_date')} AS d FROM cur WHERE constituent_id IS NOT NULL),
g AS (SELECT constituent_id, CAST(timezone('UTC', event_date) AS DATE) AS gift_date, donation_amount
  FROM gifts WHERE event_date IS NOT NULL),
flagged AS (SELECT g.*, EXISTS (SELECT 1 FROM att a WHERE a.constituent_id = g.constituent_id AND a.d = g.gift_date) AS reg FROM g)
SELECT gift_date, count(*) AS gifts, count(*) FILTER (WHERE reg) AS registrant_gifts,
  CAST(coalesce(sum(donation_amount), 0) AS DECIMAL(18,2)) AS amount,
  CAST(coalesce(sum(donation_amount) FILTER (WHERE reg), 0) AS DECIMAL(18,2)) AS registrant_amount
FROM flagged GROUP BY gift_date"""
