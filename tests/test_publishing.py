"""The participant map's tiles and the published set of reports."""

from decimal import Decimal

import pytest

from compare import diff, duck
from test_feed import registrations_df, table_row, ts
from talkreach.plans.churn import REGISTRATION_CHURN_BY_EVENT_SQL, run_registration_churn_by_event
from talkreach.plans.map_tiles import PARTICIPANT_MAP_TILES_SQL, participant_map_tiles, run_participant_map_tiles
from talkreach.sources.tables import SCHEMAS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tiles_equal_reference_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert diff(run_participant_map_tiles(spark, tables), duck(tables), PARTICIPANT_MAP_TILES_SQL) == ""


def test_an_address_counts_once_in_each_tile(spark):
    regs = registrations_df(spark, [table_row(1, ts(2020, 3, 1)), table_row(2, ts(2020, 3, 1), city="Bville")])
    a, b = "1 A St, Aville, CO, 01001", "1 A St, Bville, CO, 01001"
    points = [(a, -100.0, 40.0), (a, -100.0, 40.0), (a, -99.0, 40.0), (a, 100.0, -40.0), (b, -100.0, 40.0), (b, 180.0, 0.0), (b, None, None), (b, 0.0, 90.0)]
    found = participant_map_tiles(regs, spark.createDataFrame([(*p, "ROOFTOP", None) for p in points], SCHEMAS["address_points"]), 2).collect()
    assert {tuple(r) for r in found} == {(0, 0, 0, 2), (1, 0, 0, 2), (1, 1, 1, 1), (2, 0, 1, 2), (2, 3, 2, 1)}


def test_churn_equals_reference_sql(spark, data_root, scratch_dir):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        assert diff(run_registration_churn_by_event(spark, tables, f"{scratch_dir}/{folder}"), duck(tables), REGISTRATION_CHURN_BY_EVENT_SQL) == ""
