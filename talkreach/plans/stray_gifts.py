"""Gifts that no talk date accounts for, credited to a talk of their donor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.functions import iso_event_date, utc_date
from talkreach.operators.versions import current_registrations, unique_by
from talkreach.plans.sql_fragments import CURRENT, iso_date
from talkreach.plans.sql_fragments import utc_date as _utc
from talkreach.sources.tables import Tables


def stray_gifts(donations: DataFrame, viewing_metrics: DataFrame) -> DataFrame:
    """Gifts without a date, or dated on a day without a talk; copies count once."""
    days = viewing_metrics.select(utc_date("event_date").alias("day")).distinct()
    gifts = unique_by(donations, "gift_id").select(
        "gift_id", "constituent_id", "donation_amount", utc_date("received_at").alias("received"), utc_date("event_date").alias("day"))
    return gifts.join(days, "day", "left_anti").drop("day")


def talks_of_registrants(registrations: DataFrame, viewing_metrics: DataFrame) -> DataFrame:
    """(constituent_id, talks): each registrant's talks on the calendar, latest first.

    A registrant has at most as many talks as the calendar, so the list is short.
    """
    calendar = viewing_metrics.select("event_name", utc_date("event_date").alias("talk_date")).distinct()
    signed_up = current_registrations(registrations).where("constituent_id is not null").select(
        "constituent_id", "event_name", iso_event_date("event_start_date").alias("talk_date"))
    talk = F.struct((-F.unix_date("talk_date")).alias("order"), "event_name", "talk_date")
    return signed_up.join(calendar, ["event_name", "talk_date"], "left_semi").groupBy("constituent_id").agg(
        F.sort_array(F.collect_set(talk)).alias("talks"))


def credit_stray_gifts(donations: DataFrame, registrations: DataFrame, viewing_metrics: DataFrame) -> DataFrame:
    """Each stray gift with the last talk its donor signed up for by the day it arrived.

    Of talks on one day the first by name counts. Gifts without a donor can't be
    credited; they skip the join, so that they don't gather in one task.
    """
    gifts = stray_gifts(donations, viewing_metrics)
    known = gifts.where("constituent_id is not null").join(talks_of_registrants(registrations, viewing_metrics), "constituent_id", "left")
    last = F.get(F.filter("talks", lambda t: t["talk_date"] <= F.col("received")), F.lit(0))
    credited = known.select("gift_id", "donation_amount", last["talk_date"].alias("talk_date"), last["event_name"].alias("event_name"))
    anonymous = gifts.where("constituent_id is null").select(
        "gift_id", "donation_amount", F.lit(None).cast("date").alias("talk_date"), F.lit(None).cast("string").alias("event_name"))
    return credited.unionByName(anonymous)


def run_credit_stray_gifts(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return credit_stray_gifts(t.donations, t.registrations, t.viewing_metrics)


# Reference SQL (DuckDB) for the tests: every candidate talk of a gift, ranked.
CREDIT_STRAY_GIFTS_SQL = f"""WITH {CURRENT},
vm AS (SELECT DISTINCT event_name, {_utc('event_date')} AS d FROM viewing_metrics),
g AS (SELECT gift_id, any_value(constituent_id) AS who, any_value(donation_amount) AS donation_amount,
    any_value({_utc('event_date')}) AS d, any_value({_utc('received_at')}) AS got FROM donations GROUP BY gift_id),
r AS (SELECT constituent_id AS who, event_name, {iso_date('event_start_date')} AS talk_date FROM cur)
SELECT g.gift_id, g.donation_amount, t.talk_date, t.event_name
FROM g LEFT JOIN (SELECT r.* FROM r JOIN vm ON vm.event_name = r.event_name AND vm.d = r.talk_date) t
  ON t.who = g.who AND t.talk_date <= g.got
WHERE g.d IS NULL OR g.d NOT IN (SELECT d FROM vm WHERE d IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY g.gift_id ORDER BY t.talk_date DESC NULLS LAST, t.event_name COLLATE C) = 1"""
