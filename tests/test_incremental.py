"""Stored results after their inputs changed: new, replaced and removed files, and other lookups."""

from decimal import Decimal

import pytest

from test_feed import page, pages_df, record, registrations_df, table_row, ts

from talkreach.plans.attendance import run_attendance_by_county_event
from talkreach.plans.feed import run_merge_registration_updates
from talkreach.plans.refresh import run_incremental_attendance_refresh
from talkreach.sources.input_files import FileLog, state_folder
from talkreach.sources.tables import SCHEMAS
from talkreach.streaming.donation_stream import run_stream_donation_totals
from talkreach.streaming.feed_stream import run_live_event_registrations, run_stream_registration_feed
from talkreach.streaming.store import RegistrationStore


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def tables(spark, scratch_dir):
    """A folder of made-up tables; returned with a function that writes one of them."""
    folder = f"{scratch_dir}/tables"

    def write(name, df, mode="overwrite"):
        df.coalesce(1).write.mode(mode).parquet(f"{folder}/{name}.parquet")

    write("registrations", registrations_df(spark, [table_row(k, ts(2020, 3, 1), guests=k, event=f"E{k % 2}") for k in range(1, 9)]))
    write("registration_feed", pages_df(spark, []))
    write("zip_county", spark.createDataFrame([("01001", "08", "001"), ("99999", "08", "003")], "zcta5 string, state string, county string"))
    write("county_fips", spark.createDataFrame([("CO", "08", "Colorado", "001", "A County")], SCHEMAS["county_fips"]))
    return folder, write


def test_attendance_follows_changed_lookups(spark, scratch_dir, tables):
    folder, write = tables
    out = f"{scratch_dir}/out"

    def check():
        full = run_attendance_by_county_event(spark, folder, f"{scratch_dir}/full")
        assert rows(run_incremental_attendance_refresh(spark, folder, out)) == rows(full)

    check()
    # The ZIP area now spans two counties, and one got a name.
    write("zip_county", spark.createDataFrame([("01001", "08", "001"), ("01001", "08", "003")], "zcta5 string, state string, county string"))
    write("county_fips", spark.createDataFrame([("CO", "08", "Colorado", "003", "B County")], SCHEMAS["county_fips"]))
    check()
    # New registrations and an unknown ZIP area at once.
    write("registrations", registrations_df(spark, [table_row(20, ts(2020, 3, 2), guests=5, event="E1")]), "append")
    write("zip_county", spark.createDataFrame([("99999", "08", "001")], "zcta5 string, state string, county string"))
    check()
    parts = len(list(spark.read.text(f"{out}/state-1/counties/manifests/*").collect()))
    check()
    assert len(spark.read.text(f"{out}/state-1/counties/manifests/*").collect()) == parts == 3


def test_gift_totals_follow_replaced_files(spark, scratch_dir, tables):
    folder, write = tables

    def gifts(n, amount="5.00"):
        return spark.createDataFrame([(k, None, ts(2020, 4, 2), Decimal(amount), ts(2020, 4, 3), "Card", "a", "f") for k in range(n)], SCHEMAS["donations"])

    def total():
        return [(float(r.total), r.gifts) for r in run_stream_donation_totals(spark, folder, f"{scratch_dir}/out").collect()]

    write("donations", gifts(3))
    assert total() == [(15.0, 3)]
    write("donations", gifts(2, "1.00"), "append")
    assert total() == [(17.0, 5)]
    write("donations", gifts(4))
    assert total() == [(20.0, 4)] == total()
    # One file under one name, written anew.
    single = f"{folder}/single"
    for n in (2, 7):
        gifts(n).toPandas().to_parquet(f"{scratch_dir}/donations.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
        got = run_stream_donation_totals(spark, scratch_dir, single).collect()
        assert [(float(r.total), r.gifts) for r in got] == [(5.0 * n, n)]


def test_registrations_follow_removed_rows_and_pages(spark, scratch_dir, tables):
    folder, write = tables
    write("registration_feed", pages_df(spark, [page(1, ts(2021, 1, 1), [record(2, "2020-04-01T00:00:00"), record(30, "2020-04-01T00:00:00")])]))

    def ids():
        merged = run_merge_registration_updates(spark, folder, f"{scratch_dir}/merge")
        assert rows(merged) == rows(run_stream_registration_feed(spark, folder, f"{scratch_dir}/stream"))
        live = run_live_event_registrations(spark, folder, f"{scratch_dir}/live")
        assert sum(r.registrations for r in live.collect()) == merged.count()
        return sorted(r.registration_id for r in merged.collect())

    assert ids() == [*range(1, 9), 30]
    write("registrations", registrations_df(spark, [table_row(k, ts(2020, 3, 1)) for k in (1, 2, 3)]))
    assert ids() == [1, 2, 3, 30]
    write("registration_feed", pages_df(spark, [page(2, ts(2021, 1, 1), [record(3, "2020-04-01T00:00:00")])]))
    assert ids() == [1, 2, 3]


def test_only_new_files_and_touched_blocks_are_read(spark, scratch_dir, tables):
    folder, write = tables
    path = f"{folder}/registrations.parquet"
    loaded = []

    class Watched(RegistrationStore):
        def load(self, registrations):
            loaded.append(registrations.count())
            return super().load(registrations)

    def store():
        return Watched(spark, f"{scratch_dir}/store", block_bits=1)

    store().merge_files(path)
    store().merge_files(path)
    assert loaded == [8] and FileLog(spark, f"{scratch_dir}/store/merged/registrations", path).new_files() == []
    write("registrations", registrations_df(spark, [table_row(4, ts(2020, 5, 1), guests=40)]), "append")
    store().merge_files(path)
    assert loaded == [8, 1]
    assert {r.registration_id: r.number_of_guests for r in store().read().collect()} == {**{k: k for k in range(1, 9)}, 4: 40}
    blocks = spark.read.parquet(f"{scratch_dir}/store/rows").groupBy("commit").agg({"id_block": "count"}).collect()
    assert sorted(r[1] for r in blocks) == [1, 8]


def test_state_stays_while_files_are_only_added(spark, scratch_dir, tables):
    folder, write = tables
    inputs = {"registrations": f"{folder}/registrations.parquet"}
    first = state_folder(spark, scratch_dir, inputs)
    write("registrations", registrations_df(spark, [table_row(9, ts(2020, 3, 1))]), "append")
    assert first == state_folder(spark, scratch_dir, inputs) == state_folder(spark, scratch_dir, inputs)
    write("registrations", registrations_df(spark, [table_row(9, ts(2020, 3, 1))]))
    assert first != state_folder(spark, scratch_dir, inputs)
