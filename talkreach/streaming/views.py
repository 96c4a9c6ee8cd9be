"""Views maintained next to the registration store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkreach.functions import floor_at
from talkreach.operators.households import HOUSEHOLD, domestic, with_zip5
from talkreach.plans.attendance import zip_talk_partials
from talkreach.plans.households import count_by_city
from talkreach.plans.registrations import clean_columns
from talkreach.streaming.store import View


def event_counts() -> View:
    """Per-talk registrations and guests (below 1 counted as 1)."""

    def parts(rows: DataFrame) -> DataFrame:
        return rows.groupBy("event_name").agg(
            F.count(F.lit(1)).alias("registrations"), F.sum(floor_at("number_of_guests")).alias("participants"))

    return View("event_counts", ["event_name"], ["registrations", "participants"], parts, lambda groups: groups)


def zip_attendance() -> View:
    """Rows, known guest counts and guests per ZIP, talk and date. Lookups come later, as they may change."""

    def parts(rows: DataFrame) -> DataFrame:
        return zip_talk_partials(rows.select(*clean_columns()))

    return View("attendance", ["zip5", "event", "event_date"], ["rows", "known", "total"], parts, lambda groups: groups)


def city_households(zip_codes: DataFrame) -> View:
    """Households per city: a household counts while it has a registration."""

    def parts(rows: DataFrame) -> DataFrame:
        return with_zip5(domestic(rows)).groupBy(*HOUSEHOLD).agg(F.count(F.lit(1)).alias("registrations"))

    return View("households", HOUSEHOLD, ["registrations"], parts,
                lambda groups: count_by_city(groups.select(*HOUSEHOLD), zip_codes))
