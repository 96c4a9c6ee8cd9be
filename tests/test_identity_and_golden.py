import datetime

from talkreach.operators.components import components_by_shared_keys, connected_components
from talkreach.plans.attendance import attendance_by_county_event
from talkreach.plans.households import households_by_city
from talkreach.plans.registrations import clean_registrations, international_registrations
from talkreach.plans.viewing import participation_series, views_by_platform
from talkreach.sources.tables import SCHEMAS

UTC = datetime.timezone.utc
T0 = datetime.datetime(2020, 3, 1, tzinfo=UTC)

# Made-up registrations: the hand-worked case of the city and county reports.
GOLDEN = [
    ("E1", "2020-04-02", 0, "1 A St", "Aville", "CO", "01001-1234", "United States"),
    ("E2", "2020-04-09", 2, "1 A St", "Aville", "CO", "01001", "United States"),
    ("E1", "2020-04-02", 3, "2 B St", None, None, "01002", "United States"),
    ("E1", "2020-04-02", None, "3 C St", "Cville", "CO", None, "United States"),
    ("E1", "2020-04-02", 1, "4 D St", None, "CO", None, "United States"),
    ("E1", "2020-04-02", 1, "5 E St", "Aville", "CO", " 01001", "United States"),
    ("E1", "2020-04-02", 1, "6 F St", "Toronto", "ON", "M5V", "Canada"),
    ("E1", "2020-04-02", 1, "7 G St", "Aville", "CO", "01001", None),
]


def golden_registrations(spark):
    rows = [(i, None, e, d, g, s, c, st, z, co, T0, T0) for i, (e, d, g, s, c, st, z, co) in enumerate(GOLDEN, 1)]
    return spark.createDataFrame(rows, SCHEMAS["registrations"])


def zip_codes(spark):
    rows = [("01001", "STANDARD", "WINSTON-SALEM", "CO", "PRIMARY", 37.0, -109.0, False, None, None, None),
            ("01002", "STANDARD", "BVILLE", "CO", "PRIMARY", 37.0, -108.0, False, None, None, None)]
    return spark.createDataFrame(rows, SCHEMAS["zip_codes"])


def test_households_by_city_golden(spark):
    got = [tuple(r) for r in households_by_city(golden_registrations(spark), zip_codes(spark)).collect()]
    assert got == [(None, None, 2), ("Bville", "CO", 1), ("Winston-Salem", "CO", 1)]


def test_attendance_golden(spark):
    xwalk = spark.createDataFrame(
        [("01001", "08", "001", "08001"), ("01002", "08", "001", "08001"), ("01002", "08", "003", "08003")],
        "zcta5 string, state string, county string, geoid string")
    fips = spark.createDataFrame(
        [("CO", "08", "Colorado", "001", "Alpha County"), ("CO", "08", "Colorado", "003", "Beta County")],
        SCHEMAS["county_fips"])
    att = attendance_by_county_event(clean_registrations(golden_registrations(spark)), xwalk, fips)
    got = {(r.id, r.event, r.households, r.participants) for r in att.collect()}
    assert got == {("08001", "E1", 3, 5), ("08001", "E2", 1, 2), ("08003", "E1", 1, 3), ("NANA", "E1", 1, None)}


def test_international_excludes_null_country(spark):
    got = international_registrations(clean_registrations(golden_registrations(spark))).collect()
    assert [r.street for r in got] == ["6 F St"]


def test_participation_stack(spark):
    rows = [(datetime.datetime(2020, 4, 2, tzinfo=UTC), "A", 100, 60, None, 5),
            (datetime.datetime(2020, 3, 26, tzinfo=UTC), "Early", 1, 1, 1, 1)]
    vm = spark.createDataFrame(rows, SCHEMAS["viewing_metrics"])
    got = {r.platform: (r.views, r.ymin, r.ymax) for r in participation_series(views_by_platform(vm)).collect()}
    assert got == {"Zoom": (60, 0, 60), "Youtube": (0, 60, 60), "Facebook": (5, 60, 65)}


def test_connected_components_chain_and_singletons(spark):
    rows = [(1, "c1", None), (2, "c1", "addr-x"), (3, None, "addr-x"), (4, "c2", "addr-y"), (5, None, None),
            (6, "c3", "addr-y"), (0, None, "addr-z")]
    df = spark.createDataFrame(rows, "id long, c string, a string")
    got = {r.id: r.component for r in components_by_shared_keys(df, "id", ["c", "a"]).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 6: 4, 5: 5, 0: 0}


def test_a_long_chain_is_one_component(spark):
    links = spark.range(0, 300).selectExpr("id * 8 % 301 AS a", "(id + 1) * 8 % 301 AS b")
    got = connected_components(links).collect()
    assert len(got) == 301 and {r.component for r in got} == {0}


def test_components_ignore_loops_repeats_and_nulls(spark):
    links = spark.createDataFrame([(5, 5), (3, 2), (2, 3), (3, 2), (None, 1), (9, 2)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {2: 2, 3: 2, 9: 2}
    assert connected_components(links.limit(0)).collect() == []
