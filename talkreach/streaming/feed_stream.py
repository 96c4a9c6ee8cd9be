"""Registration feed pages applied as a stream.

Pages land as Parquet files. A file-source stream picks them up
(``maxFilesPerTrigger`` bounds a micro-batch) and ``foreachBatch`` validates
each batch, quarantines bad pages under the batch id, and merges records into
the registration store. The query's checkpoint records which files were
applied; a replayed batch merges records that change nothing and rewrites its
own quarantine partition, so a stop at any point neither loses nor
double-applies pages. Live results are views of the store, which change with
the same commit. If a file of either table was replaced or removed, store and
stream start over (see ``sources.input_files``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.sources.feed import page_records, parse_pages, quarantined_pages
from talkreach.sources.input_files import state_folder
from talkreach.sources.shared import output_dir
from talkreach.sources.tables import read_table, table_path, table_stream
from talkreach.streaming.store import RegistrationStore
from talkreach.streaming.views import city_households, event_counts


def apply_feed_stream(pages: DataFrame, store: RegistrationStore, state_dir: str) -> None:
    """Runs the stream until no input is left (``availableNow``)."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_pages(batch).persist()
        try:
            (
                quarantined_pages(parsed).withColumn("batch_id", F.lit(batch_id))
                .write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
                .partitionBy("batch_id").parquet(f"{state_dir}/quarantine")
            )
            store.upsert(page_records(parsed))
        finally:
            parsed.unpersist()

    query = (
        pages.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_store(spark: SparkSession, tables: str, state_dir: str, feed: str | None = None, views=()) -> RegistrationStore:
    """The registration store after all landed feed pages.

    ``feed`` is the file or folder where pages land, by default the feed table.
    """
    registrations, feed = table_path(tables, "registrations"), feed or table_path(tables, "registration_feed")
    state_dir = state_folder(spark, state_dir, {"registrations": registrations, "registration_feed": feed})
    store = RegistrationStore(spark, f"{state_dir}/store", views)
    store.merge_files(registrations)
    apply_feed_stream(table_stream(spark, feed, "registration_feed"), store, state_dir)
    return store


def stream_registration_feed(spark: SparkSession, tables: str, state_dir: str, feed: str | None = None) -> DataFrame:
    """Applies all landed feed pages to the registrations table; returns it."""
    return current_store(spark, tables, state_dir, feed).read()


def live_event_registrations(spark: SparkSession, tables: str, state_dir: str, feed: str | None = None) -> DataFrame:
    """Per-talk registrations and guests."""
    return current_store(spark, tables, state_dir, feed, [event_counts()]).result("event_counts")


def live_households_by_city(spark: SparkSession, tables: str, state_dir: str, feed: str | None = None) -> DataFrame:
    """City household counts."""
    view = city_households(read_table(spark, tables, "zip_codes"))
    return current_store(spark, tables, state_dir, feed, [view]).result("households")


def run_stream_registration_feed(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return stream_registration_feed(spark, tables, output_dir(spark, "stream_registration_feed", out, tables))


def run_live_event_registrations(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return live_event_registrations(spark, tables, output_dir(spark, "live_event_registrations", out, tables))


def run_live_households_by_city(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return live_households_by_city(spark, tables, output_dir(spark, "live_households_by_city", out, tables))
