"""Registrations of a talk forecast from its early sign-ups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkreach.functions import iso_event_date, utc_date
from talkreach.operators.aggregates import count_if
from talkreach.operators.versions import current_registrations
from talkreach.plans.sql_fragments import CURRENT, iso_date
from talkreach.plans.sql_fragments import utc_date as _utc
from talkreach.sources.tables import Tables


def forecast_talk_registrations(registrations: DataFrame, days_ahead: int = 7) -> DataFrame:
    """Per talk: sign-ups ``days_ahead`` days before it, those up to its day, and their forecast.

    Early sign-ups are scaled by how earlier talks grew from that point on. Only
    talks that were over when the forecast was due count, so no forecast ever
    changes; without such talks it is null.
    """
    ahead = F.datediff(F.col("event_date"), utc_date("registered_at"))
    talks = current_registrations(registrations).withColumn("event_date", iso_event_date("event_start_date")).where("event_date is not null").groupBy(
        "event_name", "event_date").agg(count_if(ahead >= days_ahead).alias("early"), count_if(ahead >= 0).alias("registrations"))
    # One row per calendar day, however many registrations there are.
    days = talks.groupBy("event_date").agg(F.sum("early").alias("early"), F.sum("registrations").alias("registrations"))
    earlier = Window.orderBy(F.unix_date("event_date")).rangeBetween(Window.unboundedPreceding, -days_ahead - 1)
    growth = days.select("event_date", F.try_divide(F.sum("registrations").over(earlier), F.sum("early").over(earlier)).alias("growth"))
    return talks.join(growth, "event_date").select(
        "event_name", "event_date", "early", "registrations", (F.col("early") * F.col("growth")).alias("forecast"))


def run_forecast_talk_registrations(spark: SparkSession, tables: str) -> DataFrame:
    return forecast_talk_registrations(Tables(spark, tables).registrations)


# Reference SQL (DuckDB) for the tests: each talk beside all earlier ones.
FORECAST_TALK_REGISTRATIONS_SQL = f"""WITH {CURRENT},
r AS (SELECT event_name, {iso_date('event_start_date')} AS event_date, {_utc('registered_at')} AS day FROM cur),
t AS (SELECT event_name, event_date, count(*) FILTER (WHERE event_date - day >= 7) AS early,
  count(*) FILTER (WHERE day <= event_date) AS registrations FROM r WHERE event_date IS NOT NULL GROUP BY ALL)
SELECT t.event_name, t.event_date, t.early, t.registrations,
  t.early * (CAST(sum(o.registrations) AS DOUBLE) / nullif(sum(o.early), 0)) AS forecast
FROM t LEFT JOIN t o ON o.event_date < t.event_date - 7 GROUP BY 1, 2, 3, 4"""
