"""Incremental refresh of the stored county-and-talk attendance table.

The registration store keeps sums per ZIP and talk. The attendance table adds
them up per county, and is stored as signed changes to its groups. A refresh adds
two kinds of changes:

* what new or changed registrations take from their ZIP's old sums and add to the
  new ones, placed by the present lookups;
* for ZIPs whose counties or county names changed since the last refresh, all
  that they counted, taken out of the old counties and added to the new ones.

No other group is written or computed. A manifest, written last, names the
changes, the commits of the store that they cover and the lookups they used,
so a stop before it repeats the same step.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.plans.attendance import finish_attendance, placed_attendance, zip_counties
from talkreach.sources.feed import feed_records
from talkreach.sources.input_files import read_log, state_folder
from talkreach.sources.shared import output_dir
from talkreach.sources.tables import Tables, table_path
from talkreach.streaming.manifests import last_manifest, publish_manifest
from talkreach.streaming.store import MOST_COMMITS, RegistrationStore
from talkreach.streaming.views import zip_attendance

GROUP = ["id", "county", "state", "event", "date"]
SUMS = ["rows", "known", "total"]


def _added_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*GROUP).agg(*[F.sum(c).cast("bigint").alias(c) for c in SUMS])


def _taken_out(groups: DataFrame) -> DataFrame:
    return groups.select(*GROUP, *[(-F.col(c)).alias(c) for c in SUMS])


def place_attendance(store: RegistrationStore, folder: str, zip_county: DataFrame, county_fips: DataFrame) -> DataFrame:
    """Brings the attendance table under ``folder`` up to the store and the lookups; returns its rows."""
    spark, view, commits = store.spark, zip_attendance(), store.commits()
    last = last_manifest(spark, folder)
    name = uuid.uuid4().hex
    zip_counties(zip_county, county_fips).write.parquet(f"{folder}/{name}/zips")
    zips = spark.read.parquet(f"{folder}/{name}/zips")
    parts, changes = [], []
    if last and commits[:len(last["commits"])] == last["commits"]:
        parts, new, before = last["parts"], commits[len(last["commits"]):], spark.read.parquet(f"{folder}/{last['zips']}/zips")
        moved = zips.exceptAll(before).unionByName(before.exceptAll(zips)).select(F.col("zcta5").alias("zip5")).distinct()
        if not moved.isEmpty():
            counted = view.added_up(store.view_part(last["commits"], view.name)).join(moved, "zip5", "left_semi")
            changes += [_taken_out(placed_attendance(counted, before)), placed_attendance(counted, zips)]
    else:  # the first refresh, or the store has folded its commits
        new = commits
    if new:
        changes.append(placed_attendance(view.added_up(store.view_part(new, view.name)), zips))
    if changes:
        union = changes[0]
        for more in changes[1:]:
            union = union.unionByName(more)
        if len(parts) >= MOST_COMMITS:
            union, parts = union.unionByName(spark.read.parquet(*[f"{folder}/{p}/groups" for p in parts])), []
        _added_up(union).where("rows != 0 or known != 0 or total != 0").write.parquet(f"{folder}/{name}/groups")
        parts = [*parts, name]
        publish_manifest(spark, folder, last["number"] + 1 if last else 1, parts=parts, commits=commits, zips=name)
    return finish_attendance(_added_up(spark.read.parquet(*[f"{folder}/{p}/groups" for p in parts])).where("rows > 0"))


def refresh_attendance(spark: SparkSession, folder: str, registrations: DataFrame,
                       pages: DataFrame, zip_county: DataFrame, county_fips: DataFrame) -> DataFrame:
    """The attendance table after the given registrations and those feed pages that weren't applied before."""
    store = RegistrationStore(spark, f"{folder}/store", [zip_attendance()])
    store.load(registrations)
    log = f"{folder}/applied_pages"
    fresh = pages.join(read_log(spark, log, "response_id bigint"), "response_id", "left_anti").persist()
    try:
        store.upsert(feed_records(fresh))
        fresh.select("response_id").write.mode("append").parquet(log)
    finally:
        fresh.unpersist()
    return place_attendance(store, f"{folder}/counties", zip_county, county_fips)


def run_incremental_attendance_refresh(spark: SparkSession, tables: str,
                                       out: str | None = None) -> DataFrame:
    """Reads only files of the registrations and feed tables that no earlier run has merged."""
    t, folder = Tables(spark, tables), output_dir(spark, "incremental_attendance_refresh", out, tables)
    registrations, feed = table_path(tables, "registrations"), table_path(tables, "registration_feed")
    state = state_folder(spark, folder, {"registrations": registrations, "registration_feed": feed})
    store = RegistrationStore(spark, f"{state}/store", [zip_attendance()])
    store.merge_files(registrations, feed)
    return place_attendance(store, f"{state}/counties", t.zip_county, t.county_fips)
