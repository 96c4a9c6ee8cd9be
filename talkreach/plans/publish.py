"""A whole reporting round, published at once.

Registrations are brought up to date from the saved feed pages and stored as one
table, and all reports are built from it. Each round writes into a folder of its
own. A manifest, written last, names the folder that counts, so readers see the
reports of one round together, and a stop leaves those of the round before.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.plans.attendance import attendance_by_county_event
from talkreach.plans.donations import donation_distribution, donation_totals
from talkreach.plans.geography import county_choropleth, households_by_county
from talkreach.plans.households import households_by_city
from talkreach.plans.registrations import clean_registrations
from talkreach.plans.viewing import participation_series, views_by_platform
from talkreach.sources.input_files import state_folder
from talkreach.sources.shared import output_dir
from talkreach.sources.sinks import write_report
from talkreach.sources.tables import Tables, table_path
from talkreach.streaming.manifests import last_manifest, publish_manifest
from talkreach.streaming.store import RegistrationStore

# Reports in the order in which they are built, and the column that their log adds up.
REPORTS = {
    "households_by_city": "n",
    "households_by_county": "n",
    "attendance_by_county_event": "households",
    "county_choropleth": "n",
    "participation_series": "views",
    "donation_totals": "donations",
    "donation_distribution": None,
}


def publish_reports(registrations: DataFrame, t: Tables, folder: str) -> DataFrame:
    """Builds and publishes all reports from these registrations; returns their log.

    The log has one row for each report: ``row_count`` and ``total``, the sum of its
    main column, 0 if there is nothing to add and null if it has none.
    """
    spark, name = t.spark, uuid.uuid4().hex
    round_folder = f"{folder}/rounds/{name}"
    merged = write_report(registrations, f"{round_folder}/registrations")
    written = {}

    def publish(report: str, rows: DataFrame) -> None:
        written[report] = write_report(rows, f"{round_folder}/{report}")

    publish("households_by_city", households_by_city(merged, t.zip_codes))
    publish("households_by_county", households_by_county(merged, t.zip_codes, t.county_shapes, t.county_fips))
    publish("attendance_by_county_event", attendance_by_county_event(clean_registrations(merged), t.zip_county, t.county_fips))
    publish("county_choropleth", county_choropleth(written["households_by_county"], t.county_shapes, t.county_fips))
    publish("participation_series", participation_series(views_by_platform(t.viewing_metrics)))
    publish("donation_totals", donation_totals(t.donations, t.viewing_metrics))
    publish("donation_distribution", donation_distribution(t.donations, t.viewing_metrics))

    log = None
    for report, column in REPORTS.items():
        total = F.coalesce(F.sum(F.col(column).cast("decimal(28,2)")), F.lit(0)) if column else F.lit(None)
        row = written[report].agg(F.count(F.lit(1)).alias("row_count"), total.cast("decimal(38,2)").alias("total"))
        row = row.select(F.lit(report).alias("report"), "row_count", "total")
        log = row if log is None else log.unionByName(row)
    log = write_report(log, f"{round_folder}/log")
    last = last_manifest(spark, folder)
    publish_manifest(spark, folder, last["number"] + 1 if last else 1, round=name)
    return log


def published_report(spark: SparkSession, folder: str, report: str) -> DataFrame:
    """A report, or the ``log`` or ``registrations``, of the last round published under ``folder``."""
    last = last_manifest(spark, folder)
    if last is None:
        raise FileNotFoundError(f"no reports have been published under {folder}")
    return spark.read.parquet(f"{folder}/rounds/{last['round']}/{report}")


def run_publish_audience_reports(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    folder = output_dir(spark, "publish_audience_reports", out, tables)
    registrations, feed = table_path(tables, "registrations"), table_path(tables, "registration_feed")
    store = RegistrationStore(spark, state_folder(spark, f"{folder}/state", {"registrations": registrations, "registration_feed": feed}))
    store.merge_files(registrations, feed)
    return publish_reports(store.read(), Tables(spark, tables), f"{folder}/reports")
