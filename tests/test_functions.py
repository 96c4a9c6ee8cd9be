import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from talkreach.functions import (
    address_key,
    county_id,
    floor_at,
    iso_event_date,
    plain_decimal,
    plain_double,
    title_case,
    trim_blank,
    utc_date,
    zip5,
)


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_title_case_splits_at_space_hyphen_period_not_apostrophe(spark):
    rows = spark.createDataFrame(
        [("WINSTON-SALEM",), ("O'DARA",), ("ST.LOUIS PARK",), (None,), ("",)], "c string"
    )
    got = [r["t"] for r in rows.select(title_case("c").alias("t")).collect()]
    assert got == ["Winston-Salem", "O'dara", "St.Louis Park", None, ""]


def test_trim_blank_removes_unicode_space_and_tabs(spark):
    values = ["\t Main St  ", "　", "", "a  b", None, "x\n"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r["t"] for r in df.select(trim_blank("c").alias("t")).collect()]
    assert got == ["Main St", None, None, "a  b", None, "x"]


def test_iso_event_date_accepts_only_iso_forms(spark):
    values = ["2020-05-14", "2020-05-14T19:00:00", "2020-02-30", "05/14/2020", "", "TBD", None,
              "2020-5-14", "2020-05-14T25:00:00", " 2020-05-14"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r["d"] for r in df.select(iso_event_date("c").alias("d")).collect()]
    d = datetime.date(2020, 5, 14)
    assert got == [d, d, None, None, None, None, None, None, None, None]


def test_utc_date_ignores_session_zone(spark):
    ts = datetime.datetime(2020, 4, 1, 23, 30, tzinfo=datetime.timezone.utc)
    assert one(spark, utc_date("c"), ts, "c timestamp") == datetime.date(2020, 4, 1)


def test_floor_zip_and_county_id(spark):
    df = spark.createDataFrame([(0, "01001-1234", None, "001"), (None, None, "08", None), (-1, "M5V", "08", "003")],
                               "g long, z string, s string, c string")
    got = df.select(floor_at("g").alias("g"), zip5("z").alias("z"), county_id("s", "c").alias("id")).collect()
    assert [tuple(r) for r in got] == [(1, "01001", "NA001"), (None, None, "08NA"), (1, "M5V", "08003")]


def test_address_key_removes_first_hash_only(spark):
    df = spark.createDataFrame([("1 A St #2 #3", None, "CO", "01001")], "a string, b string, c string, d string")
    assert df.select(address_key("a", "b", "c", "d")).first()[0] == "1 A St 2 #3, NA, CO, 01001"


def test_plain_numbers(spark):
    df = spark.createDataFrame([(Decimal("185.50"), 37.5), (Decimal("185.00"), 100.0), (Decimal("-0.50"), float("inf")),
                                (Decimal("100.00"), float("-inf"))], "d decimal(18,2), x double")
    got = [tuple(r) for r in df.select(plain_decimal("d"), plain_double("x")).collect()]
    assert got == [("185.5", "37.5"), ("185", "100"), ("-0.5", "Inf"), ("100", "-Inf")]
    assert one(spark, plain_double(F.col("c")), 12345678.25, "c double") == "12345678.25"
