"""Feed jobs: ingest saved pages, audit them, merge records into registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.operators.aggregates import count_if
from talkreach.operators.versions import latest_versions
from talkreach.sources.feed import (
    REGISTRATION_COLUMNS,
    feed_records,
    page_records,
    parse_pages,
    quarantined_pages,
)
from talkreach.sources.input_files import state_folder
from talkreach.sources.shared import output_dir
from talkreach.sources.tables import Tables, table_path

RECORD_SCHEMA = (
    "response_id bigint, fetched_at timestamp, record_index int, registration_id bigint, "
    "constituent_id bigint, event_name string, event_start_date string, number_of_guests bigint, "
    "address_line1 string, address_city string, address_state string, address_zip string, "
    "address_country string, registered_at timestamp, modified_at timestamp"
)
QUARANTINE_SCHEMA = "response_id bigint, query_id string, fetched_at timestamp, reason string"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def ingest_feed_pages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Appends records of pages not seen before to ``folder/records`` and
    their invalid pages to ``folder/quarantine``; returns all staged records.

    Pages already staged or quarantined (by response_id) are skipped, so a
    rerun after a stop adds no page twice.
    """
    records_path, quarantine_path = f"{folder}/records", f"{folder}/quarantine"
    seen = (
        _read_or_empty(spark, records_path, RECORD_SCHEMA).select("response_id")
        .unionByName(_read_or_empty(spark, quarantine_path, QUARANTINE_SCHEMA).select("response_id"))
        .distinct()
    )
    fresh = pages.join(seen, "response_id", "left_anti")
    parsed = parse_pages(fresh).persist()
    try:
        quarantined_pages(parsed).write.mode("append").parquet(quarantine_path)
        page_records(parsed).write.mode("append").parquet(records_path)
    finally:
        parsed.unpersist()
    return spark.read.schema(RECORD_SCHEMA).parquet(records_path)


def feed_page_audit(pages: DataFrame) -> DataFrame:
    """Per feed query: pages, valid pages, records, and repeated pages.

    A repeated page has the same body as an earlier page of its query; all
    but the first of k identical bodies are repeats. Bodies are compared by
    their SHA-256 digest, so page bodies themselves are never shuffled.
    """
    parsed = parse_pages(pages).select(
        "query_id",
        "valid",
        F.when(F.col("valid"), F.size("page.value")).alias("records"),
        F.sha2(F.col("body"), 256).alias("digest"),
    )
    per_body = parsed.groupBy("query_id", "digest").agg(
        F.count(F.lit(1)).alias("pages"),
        count_if(F.col("valid")).alias("valid_pages"),
        F.sum("records").alias("records"),
    )
    repeats = F.when(F.col("digest").isNotNull(), F.col("pages") - 1).otherwise(F.lit(0))
    return per_body.groupBy("query_id").agg(
        F.sum("pages").cast("bigint").alias("pages"),
        F.sum("valid_pages").cast("bigint").alias("valid_pages"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
        F.sum(repeats).cast("bigint").alias("repeated_pages"),
    )


def version_order():
    """Precedence of versions of one registration, best first: latest
    modified_at (null loses), then a feed record over a table row, then later
    fetched_at, higher response_id, later position in the page."""
    return [
        F.col("modified_at").desc_nulls_last(),
        F.col("_from_feed").desc(),
        F.col("fetched_at").desc_nulls_last(),
        F.col("response_id").desc_nulls_last(),
        F.col("record_index").desc_nulls_last(),
    ]


def as_versions(rows: DataFrame, from_feed: bool) -> DataFrame:
    """Registration rows tagged with their source for ``version_order``."""
    if from_feed:
        return rows.select(
            *REGISTRATION_COLUMNS, F.lit(True).alias("_from_feed"),
            "fetched_at", "response_id", "record_index",
        )
    return rows.select(
        *REGISTRATION_COLUMNS, F.lit(False).alias("_from_feed"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("bigint").alias("response_id"),
        F.lit(None).cast("int").alias("record_index"),
    )


def merge_registration_updates(registrations: DataFrame, records: DataFrame) -> DataFrame:
    """Registrations with feed records applied: one row per registration_id,
    its best version under ``version_order``. Applying the same records
    again changes nothing."""
    versions = as_versions(registrations, False).unionByName(as_versions(records, True))
    return latest_versions(versions, "registration_id", version_order()).select(*REGISTRATION_COLUMNS)


def run_ingest_registration_feed(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    pages = Tables(spark, tables).registration_feed
    return ingest_feed_pages(spark, pages, output_dir(spark, "ingest_registration_feed", out, tables))


def run_feed_page_audit(spark: SparkSession, tables: str) -> DataFrame:
    return feed_page_audit(Tables(spark, tables).registration_feed)


def run_merge_registration_updates(spark: SparkSession, tables: str,
                                   out: str | None = None) -> DataFrame:
    """Upserts the feed's records into a stored registrations table."""
    from talkreach.streaming.store import RegistrationStore

    registrations, pages = table_path(tables, "registrations"), table_path(tables, "registration_feed")
    folder = output_dir(spark, "merge_registration_updates", out, tables)
    store = RegistrationStore(spark, state_folder(spark, folder, {"registrations": registrations, "registration_feed": pages}))
    store.merge_files(registrations, pages)
    return store.read()


# Reference SQL (DuckDB) for the tests: the same rules stated independently.
FEED_PAGE_AUDIT_SQL = """WITH p AS (
  SELECT query_id, body,
    coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
      AND coalesce(json_type(body, '$.value') = 'ARRAY', false) ELSE false END, false) AS valid
  FROM registration_feed),
r AS (SELECT *, CASE WHEN body IS NOT NULL
  THEN row_number() OVER (PARTITION BY query_id, body) > 1 ELSE false END AS repeated FROM p)
SELECT query_id, count(*) AS pages, count(*) FILTER (WHERE valid) AS valid_pages,
  CAST(coalesce(sum(CASE WHEN valid THEN json_array_length(CASE WHEN valid THEN body END, '$.value') END), 0)
    AS BIGINT) AS records,
  count(*) FILTER (WHERE repeated) AS repeated_pages
FROM r GROUP BY query_id"""
