"""County and gift reports on small tables worked out by hand."""

import datetime
from decimal import Decimal

import pytest

from talkreach.plans import donations, households
from talkreach.sources.sinks import write_csv_report, write_geojson_lines
from talkreach.sources.tables import SCHEMAS

UTC = datetime.timezone.utc


def square(x):
    return f'{{"type":"Polygon","coordinates":[[[{x},40],[{x + 1},40],[{x + 1},41],[{x},41],[{x},40]]]}}'


@pytest.fixture(scope="module")
def t(spark):
    """Three square counties in a row: A and B in Colorado, C in Hawaii. ZIP 3 lies on the border of A and B."""
    shapes = [(g, g[:2], g[2:], "", "", n, "", 1, 0, 4269, square(x)) for g, n, x in (("08001", "A", -105), ("08003", "B", -104), ("15001", "C", -103))]
    fips = [("CO", "08", "Colorado", "001", "A County"), ("CO", "08", "Colorado", "003", "B County"),
            ("HI", "15", "Hawaii", "001", "C County"), ("HI", "15", "Hawaii", "009", "D County")]
    zips = [(z, "STANDARD", "X", "CO", "", lat, lon, False, None, None, None) for z, lat, lon in (
        ("00001", 40.5, -104.5), ("00002", 40.5, -103.5), ("00003", 40.5, -104.0), ("00004", 60.0, -104.5), ("00005", None, None), ("00006", 40.5, -102.5))]
    xwalk = [("00001", "08", "001", "08001", 5000, 0, 0, 0.0, 0.0), ("00001", "08", "003", "08003", 20000, 0, 0, 0.0, 0.0)]
    # Made-up households: the street tells them apart.
    people = [(1, "E1", "a", "00001"), (2, "E2", "a", "00001"), (3, "E1", "b", "00002"), (4, "E1", "c", "00003"), (5, "E1", "d", "00004"),
              (6, "E1", "e", "00005"), (7, "E1", "f", "99999"), (8, "E2", "g", "00006")]
    t0 = datetime.datetime(2020, 3, 1, tzinfo=UTC)
    regs = [(k, None, e, "2020-04-02", 1, s, "X", "CO", z, "United States", t0, t0) for k, e, s, z in people]
    made = {"county_shapes": shapes, "county_fips": fips, "zip_codes": zips, "zip_county": xwalk, "registrations": regs}
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in made.items()}


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns or df.columns).collect()}


def test_gift_statistics_and_labels(spark):
    def day(n):
        return datetime.datetime(2020, 4, n, tzinfo=UTC)

    sheet = spark.createDataFrame([(day(n), f"T{n}", None, None, None, None) for n in (1, 2, 3)], SCHEMAS["viewing_metrics"])
    # Gifts on the 1st, only missing amounts on the 2nd, none on the 3rd.
    given = [(1, day(1), "10.50"), (2, day(1), "2000.00"), (3, day(1), "20.00"), (4, day(2), None)]
    gifts = spark.createDataFrame([(k, None, d, a and Decimal(a), d, "Card", "x", "f") for k, d, a in given], SCHEMAS["donations"])
    got = {r.name: (r.min, r.median, r.max, r.plotted_max, r.label) for r in donations.donation_distribution(gifts, sheet).collect()}
    inf = float("inf")
    assert got == {
        "T1": (10.5, 20.0, 2000.0, None, "T1\n2020-04-01\nMedian: 20\nMin: 10.5\nMax: 2000"),
        "T2": (inf, None, -inf, None, "T2\n2020-04-02\nMedian: NA\nMin: Inf\nMax: -Inf"),
        "T3": (None, None, None, None, "T3\n2020-04-03\nMedian: NA\nMin: NA\nMax: NA")}
    assert rows(donations.approx_donation_median(gifts), "amounts", "median_estimate") == {(3, 20.0), (0, None)}


def test_written_csv_and_features(spark, scratch_dir):
    df = spark.createDataFrame([("01001", None, 'say "x", y'), ("00002", 5, "")], "zip string, n long, note string")
    write_csv_report(df, f"{scratch_dir}/csv", ["zip"])
    lines = [r[0] for r in spark.read.text(f"{scratch_dir}/csv").collect()]
    assert lines.count("zip,n,note") >= 1 and '01001,NA,"say ""x"", y"' in lines and any(x.startswith("00002,5,") for x in lines)
    points = spark.sql("SELECT 'k' AS address_key, named_struct('x', -104.5D, 'y', 40.0D) AS geometry")
    write_geojson_lines(points, f"{scratch_dir}/geo")
    assert [r[0] for r in spark.read.text(f"{scratch_dir}/geo").collect()] == [
        '{"type":"Feature","geometry":{"type":"Point","coordinates":[-104.5,40.0]},"properties":{"address_key":"k"}}']
