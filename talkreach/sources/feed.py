"""Saved pages of the CRM registration feed.

A page is valid when its HTTP status is 200 and its body is a JSON object
whose ``value`` member is an array. Records are parsed with a fixed schema
(every member read as text, so numbers sent as text or as numbers both
survive). Valid pages flatten into typed rows; the rest go to
quarantine with a reason.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkreach.functions import parse_utc_text

# Record members of the feed and the registrations columns they fill.
RECORD_MEMBERS = (
    ("registration_id", "RegistrationId"),
    ("constituent_id", "ConstituentId"),
    ("event_name", "RegistrantEventEventname"),
    ("event_start_date", "RegistrantEventEventstartdate"),
    ("number_of_guests", "RegistrantNumberofguests"),
    ("address_line1", "AddressPrimaryAddressline1"),
    ("address_city", "AddressPrimaryCity"),
    ("address_state", "AddressPrimaryState"),
    ("address_zip", "AddressPrimaryZIP"),
    ("address_country", "AddressPrimaryCountry"),
    ("registered_at", "DateAdded"),
    ("modified_at", "DateChanged"),
)

_RECORD = ", ".join(f"{member}: string" for _, member in RECORD_MEMBERS)
PAGE_SCHEMA = "value array<string>"

REGISTRATION_COLUMNS = [name for name, _ in RECORD_MEMBERS]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Adds ``page`` (parsed body), ``valid`` and ``reason`` (null if valid)."""
    # A parser stops behind the first value. Put in a list before a mark, a body
    # with anything after its value loses the mark or adds an element.
    listed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(',"end"]')), "array<string>")
    whole = F.when((F.size(listed) == 2) & (F.try_element_at(listed, F.lit(2)) == "end"), F.try_element_at(listed, F.lit(1)))
    df = pages.withColumn("_whole", whole).withColumn("page", F.from_json("_whole", PAGE_SCHEMA))
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200),
               F.concat(F.lit("http status "), F.coalesce(F.col("http_status").cast("string"), F.lit("NA"))))
        .when(F.col("body").isNull(), F.lit("missing body"))
        .when(F.col("_whole").isNull(), F.lit("malformed json"))
        .when(F.col("page.value").isNull(), F.lit("no value array"))
    )
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_whole")


def _whole_number(text):
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def page_records(parsed: DataFrame) -> DataFrame:
    """One typed row per record of a valid page, copies included.

    ``record_index`` is the 1-based position in ``value``; an empty array and
    members that are no objects give no rows.
    """
    texts = parsed.where(F.col("valid")).select(
        "response_id", "fetched_at", F.posexplode("page.value").alias("pos", "text")
    )
    valid = texts.where("text like '{%'").withColumn("r", F.from_json("text", f"struct<{_RECORD}>"))
    r = F.col("r")
    return valid.select(
        "response_id",
        "fetched_at",
        (F.col("pos") + 1).cast("int").alias("record_index"),
        r["RegistrationId"].try_cast("bigint").alias("registration_id"),
        r["ConstituentId"].try_cast("bigint").alias("constituent_id"),
        r["RegistrantEventEventname"].alias("event_name"),
        r["RegistrantEventEventstartdate"].alias("event_start_date"),
        _whole_number(r["RegistrantNumberofguests"]).alias("number_of_guests"),
        r["AddressPrimaryAddressline1"].alias("address_line1"),
        r["AddressPrimaryCity"].alias("address_city"),
        r["AddressPrimaryState"].alias("address_state"),
        r["AddressPrimaryZIP"].alias("address_zip"),
        r["AddressPrimaryCountry"].alias("address_country"),
        parse_utc_text(r["DateAdded"]).alias("registered_at"),
        parse_utc_text(r["DateChanged"]).alias("modified_at"),
    )


def quarantined_pages(parsed: DataFrame) -> DataFrame:
    """Invalid pages: response_id, query_id, fetched_at and reason."""
    return parsed.where(~F.col("valid")).select("response_id", "query_id", "fetched_at", "reason")


def feed_records(pages: DataFrame) -> DataFrame:
    """Typed records of the valid pages of a feed table."""
    return page_records(parse_pages(pages))
