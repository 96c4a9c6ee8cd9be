"""Typed access to the input tables.

Inputs live in one folder with one Parquet dataset per table
(``<folder>/<name>.parquet``). Each reader pins the schema, so a drifted file
fails loudly instead of changing a join key's type, and Catalyst prunes the
scan to the columns a pipeline actually uses.
"""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "registrations": (
        "registration_id bigint, constituent_id bigint, event_name string, "
        "event_start_date string, number_of_guests bigint, address_line1 string, "
        "address_city string, address_state string, address_zip string, "
        "address_country string, registered_at timestamp, modified_at timestamp"
    ),
    "registration_history": (
        "registration_id bigint, version int, event_name string, event_start_date string, "
        "number_of_guests bigint, changed_at timestamp"
    ),
    "registration_feed": (
        "response_id bigint, query_id string, page_number int, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "donations": (
        "gift_id bigint, constituent_id bigint, event_date timestamp, "
        "donation_amount decimal(18,2), received_at timestamp, payment_method string, "
        "appeal string, export_file string"
    ),
    "address_points": (
        "address_key string, lon double, lat double, match_type string, geocoded_at timestamp"
    ),
    "zip_codes": (
        "zipcode string, zip_code_type string, city string, state string, "
        "location_type string, lat double, lon double, decommissioned boolean, "
        "tax_returns_filed bigint, estimated_population bigint, total_wages bigint"
    ),
    "zip_county": (
        "zcta5 string, state string, county string, geoid string, poppt bigint, "
        "hupt bigint, arealandpt bigint, zpoppct double, copoppct double"
    ),
    "county_fips": (
        "state string, state_code string, state_name string, county_code string, county string"
    ),
    "county_shapes": (
        "geoid string, statefp string, countyfp string, countyns string, affgeoid string, "
        "name string, lsad string, aland bigint, awater bigint, srid int, geometry string"
    ),
    "viewing_metrics": (
        "event_date timestamp, event_name string, registered bigint, "
        "zoom_unique_viewers bigint, youtube_views bigint, facebook_views bigint"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads input table ``name`` from ``folder`` with its pinned schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def table_stream(spark: SparkSession, path: str, name: str, files_per_batch: int = 16) -> DataFrame:
    """Stream of table ``name`` from ``path``, which may be one file or a folder of part files.

    The last letter stands in brackets, as a pattern: a file source takes a
    single file only by a pattern, and a pattern fits a folder as well.
    """
    path = path.rstrip("/")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{path[:-1]}[{path[-1]}]")
    )


class Tables:
    """Lazy accessor: ``Tables(spark, folder).registrations``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
