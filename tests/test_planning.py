"""Gift credits, standard addresses, forecasts, host cities and the season report."""

import datetime as dt
import math
import os
from decimal import Decimal

import pytest

from compare import diff, duck
from talkreach.plans import forecast, host_cities, standard_addresses, stray_gifts

CASES = [
    (stray_gifts.run_credit_stray_gifts, stray_gifts.CREDIT_STRAY_GIFTS_SQL),
    (standard_addresses.run_standardise_addresses, standard_addresses.STANDARDISE_ADDRESSES_SQL),
    (forecast.run_forecast_talk_registrations, forecast.FORECAST_TALK_REGISTRATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=["stray_gifts", "standard_addresses", "forecast"])
def test_report_equals_reference_sql(spark, data_root, folder, job, sql):
    if not os.path.isdir(f"{data_root}/{folder}"):
        pytest.skip(f"no {folder} tables")
    assert diff(job(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), sql) == ""


def test_host_cities_equal_a_plain_search(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.001"
    con = duck(tables)
    from talkreach.plans.sql_fragments import CURRENT, DOMESTIC, HOUSEHOLDS
    homes = con.execute(f"""WITH {CURRENT}, {DOMESTIC}, {HOUSEHOLDS} SELECT zipcode, lat, lon, count(*) FROM hh JOIN zip_codes ON zipcode = zip5
        WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL""").fetchall()
    points = con.execute("SELECT zipcode, lat, lon FROM zip_codes WHERE lat IS NOT NULL AND lon IS NOT NULL").fetchall()

    def near(a, b):
        (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(h)) <= 80

    reach = {z: {home: n for home, c, d, n in homes if abs(a - c) < 1 and near((a, b), (c, d))} for z, a, b in points}
    want, covered = [], set()
    for stop in range(1, 11):
        n, z = max(((sum(n for h, n in r.items() if h not in covered), z) for z, r in reach.items()), key=lambda x: (x[0], [-ord(c) for c in x[1]]))
        if n:
            want.append((stop, z, n))
            covered |= reach[z].keys()
    got = host_cities.run_plan_host_cities(spark, tables, scratch_dir).orderBy("stop").collect()
    assert [(r.stop, r.zipcode, r.households) for r in got] == want


def test_places_meet_across_the_date_line_and_at_the_poles(spark):
    places = spark.createDataFrame([("a", 0.0, 179.9), ("b", 0.0, -179.9), ("c", 89.9, 0.0), ("d", 89.9, 180.0), ("e", 10.0, 10.0)], "name string, lat double, lon double")
    pairs = {(r.a.name, r.b.name) for r in host_cities.places_within(places, places, 80.0).collect()}
    assert pairs == {(x, x) for x in "abcde"} | {("a", "b"), ("b", "a"), ("c", "d"), ("d", "c")}
