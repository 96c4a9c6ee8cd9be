import datetime
import json
from decimal import Decimal

import pytest

from talkreach.plans.attendance import attendance_by_county_event
from talkreach.plans.feed import feed_page_audit, ingest_feed_pages, merge_registration_updates
from talkreach.plans.refresh import refresh_attendance
from talkreach.plans.registrations import clean_registrations
from talkreach.sources.feed import feed_records
from talkreach.sources.tables import SCHEMAS
from talkreach.streaming.donation_stream import stream_donation_totals
from talkreach.streaming.feed_stream import live_event_registrations, live_households_by_city, stream_registration_feed
from talkreach.streaming.store import RegistrationStore
from talkreach.streaming.views import event_counts

UTC = datetime.timezone.utc


def ts(*a):
    return datetime.datetime(*a, tzinfo=UTC)


def record(rid, changed, guests=1, event="E1", city="Aville"):
    # Made-up feed record for the tests.
    return {"RegistrationId": rid, "ConstituentId": None, "RegistrantEventEventname": event,
            "RegistrantEventEventstartdate": "2020-04-02T00:00:00", "RegistrantNumberofguests": guests,
            "AddressPrimaryAddressline1": "1 A St", "AddressPrimaryCity": city, "AddressPrimaryState": "CO",
            "AddressPrimaryZIP": "01001", "AddressPrimaryCountry": "United States",
            "DateAdded": "2020-03-01T00:00:00", "DateChanged": changed}


def page(response_id, fetched, records, status=200, query="q1", raw=None):
    body = raw if raw is not None else json.dumps({"@odata.context": "x", "value": records})
    return (response_id, query, 1, fetched, status, body)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["registration_feed"])


def registrations_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["registrations"])


def table_row(rid, modified, guests=1, event="E1", city="Aville"):
    return (rid, None, event, "2020-04-02", guests, "1 A St", city, "CO", "01001", "United States",
            ts(2020, 3, 1), modified)


FEED = [
    page(1, ts(2021, 1, 1), [record(10, "2020-03-05T00:00:00", guests="4"), record(11, "2020-03-05T00:00:00", None)]),
    page(2, ts(2021, 1, 2), [], ),
    page(3, ts(2021, 1, 3), None, status=500, raw='{"error":{"code":"500"}}'),
    page(4, ts(2021, 1, 4), None, raw='{"value":[{"RegistrationId":12'),
    (5, "q1", 1, ts(2021, 1, 5), 200, None),
    page(6, ts(2021, 1, 6), [record(10, "2020-03-05T00:00:00", guests="4"), record(11, "2020-03-05T00:00:00", None)]),
    # An older version of 12 on a later page must not win.
    page(7, ts(2021, 1, 7), [record(12, "2020-03-01T00:00:00", guests=9, city="Old"), record(13, "bad date", 2)]),
    page(8, ts(2021, 1, 8), [record(14, "2020-03-09T00:00:00", guests=" 5")], query="q2"),
]


def test_records_flatten_and_validate(spark):
    recs = feed_records(pages_df(spark, FEED)).orderBy("response_id", "record_index").collect()
    assert [(r.response_id, r.record_index, r.registration_id, r.number_of_guests) for r in recs] == [
        (1, 1, 10, 4), (1, 2, 11, None), (6, 1, 10, 4), (6, 2, 11, None), (7, 1, 12, 9), (7, 2, 13, 2),
        (8, 1, 14, None),
    ]
    assert recs[5].modified_at is None
    assert recs[0].modified_at == datetime.datetime(2020, 3, 5)


def test_audit_counts_pages_and_repeats(spark):
    got = {r.query_id: tuple(r)[1:] for r in feed_page_audit(pages_df(spark, FEED)).collect()}
    assert got == {"q1": (7, 4, 6, 1), "q2": (1, 1, 1, 0)}


def test_merge_precedence_and_idempotence(spark):
    regs = registrations_df(spark, [
        table_row(10, ts(2020, 3, 5), guests=1),
        table_row(12, ts(2020, 3, 3), guests=3, city="New"),
        table_row(12, ts(2020, 3, 3), guests=3, city="New"),
        table_row(15, ts(2020, 3, 3)),
    ])
    recs = feed_records(pages_df(spark, FEED))
    merged = merge_registration_updates(regs, recs)
    got = {r.registration_id: (r.number_of_guests, r.address_city) for r in merged.collect()}
    assert got == {10: (4, "Aville"), 11: (None, "Aville"), 12: (3, "New"), 13: (2, "Aville"),
                   14: (None, "Aville"), 15: (1, "Aville")}
    again = merge_registration_updates(merged, recs)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_ingest_rerun_adds_no_page_twice(spark, scratch_dir):
    pages = pages_df(spark, FEED)
    first = ingest_feed_pages(spark, pages, scratch_dir).count()
    second = ingest_feed_pages(spark, pages, scratch_dir).count()
    assert first == second == 7
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert {r.response_id: r.reason for r in quarantine.collect()} == {
        3: "http status 500", 4: "malformed json", 5: "missing body"}


def _write_tables(spark, folder, regs):
    registrations_df(spark, regs).write.parquet(f"{folder}/tables/registrations.parquet")


def test_stream_survives_restart_and_matches_batch_merge(spark, scratch_dir):
    regs = [table_row(10, ts(2020, 3, 1)), table_row(12, ts(2020, 3, 3), guests=3, city="New")]
    _write_tables(spark, scratch_dir, regs)
    landing = f"{scratch_dir}/landing"
    pages_df(spark, FEED[:4]).write.mode("append").parquet(landing)
    state = f"{scratch_dir}/state"
    tables = f"{scratch_dir}/tables"
    stream_registration_feed(spark, tables, state, feed=landing)
    # A restart picks up newly landed files only.
    pages_df(spark, FEED[4:]).write.mode("append").parquet(landing)
    final = stream_registration_feed(spark, tables, state, feed=landing)
    batch = merge_registration_updates(registrations_df(spark, regs), feed_records(pages_df(spark, FEED)))
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, batch.collect()))


def test_live_event_counts(spark, scratch_dir):
    regs = [table_row(10, ts(2020, 3, 1), event="E2"), table_row(12, ts(2020, 3, 3), guests=0, event="E2")]
    _write_tables(spark, scratch_dir, regs)
    pages_df(spark, FEED).write.parquet(f"{scratch_dir}/landing")
    got = live_event_registrations(spark, f"{scratch_dir}/tables", f"{scratch_dir}/state",
                                   feed=f"{scratch_dir}/landing")
    # 10 moves from E2 to E1 (newer feed version); 12 keeps E2 with 0 guests counted as 1.
    assert {r.event_name: (r.registrations, r.participants) for r in got.collect()} == {
        "E1": (4, 4 + 1 + 1), "E2": (1, 1)}


def test_stream_donation_totals_counts_late_rows(spark, scratch_dir):
    schema = SCHEMAS["donations"]
    d = ts(2020, 4, 2)
    early = [(1, None, d, None, ts(2020, 4, 3), "Card", "a", "f1"), (2, None, d, None, ts(2020, 4, 3), "Card", "a", "f1")]
    late = [(3, None, d, Decimal("25.00"), ts(2021, 1, 1), "Card", "a", "f2"),
            (4, None, None, Decimal("5.00"), ts(2021, 1, 2), "Card", "a", "f2")]
    folder = f"{scratch_dir}/gifts"
    spark.createDataFrame(early, schema).write.mode("append").parquet(folder)
    first = stream_donation_totals(spark, "unused", f"{scratch_dir}/state", gifts=folder)
    assert {(r.gift_date, float(r.total), r.gifts) for r in first.collect()} == {(d.date(), 0.0, 2)}
    spark.createDataFrame(late, schema).write.mode("append").parquet(folder)
    final = stream_donation_totals(spark, "unused", f"{scratch_dir}/state", gifts=folder)
    assert {(r.gift_date, float(r.total), r.gifts) for r in final.collect()} == {(d.date(), 25.0, 3), (None, 5.0, 1)}


def test_odd_page_bodies(spark):
    # Made-up bodies: text after the value, members that are no records, digits with a line feed.
    bodies = ['{"value":[]} trailing', '{"value":[]}]', '{"value":[1,2]}', json.dumps({"value": [record(1, None, guests="5\n")]})]
    pages = pages_df(spark, [(k, "q", 1, ts(2021, 1, 1), 200, b) for k, b in enumerate(bodies)])
    audit = feed_page_audit(pages).first()
    assert (audit.pages, audit.valid_pages, audit.records) == (4, 2, 3)
    assert [(r.response_id, r.number_of_guests) for r in feed_records(pages).collect()] == [(3, None)]


@pytest.mark.parametrize("parts", [0, 3])
def test_streams_read_a_table_of_one_file_or_of_many(spark, scratch_dir, parts):
    tables = f"{scratch_dir}/tables"
    regs = [table_row(k, ts(2020, 3, 1), event="E2") for k in range(10, 14)]
    _write_tables(spark, scratch_dir, regs)
    spark.createDataFrame([("01001", "AVILLE", "CO")], "zipcode string, city string, state string").write.parquet(f"{tables}/zip_codes.parquet")
    gifts = [(k, None, ts(2020, 4, 2), Decimal("5.00"), ts(2020, 4, 3), "Card", "a", "f") for k in range(6)]
    for name, df in (("registration_feed", pages_df(spark, FEED)), ("donations", spark.createDataFrame(gifts, SCHEMAS["donations"]))):
        if parts:
            df.repartition(parts).write.parquet(f"{tables}/{name}.parquet")
        else:
            df.toPandas().astype({"response_id": "int64"} if name != "donations" else {}).to_parquet(
                f"{tables}/{name}.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    batch = merge_registration_updates(registrations_df(spark, regs), feed_records(pages_df(spark, FEED)))
    want = sorted(map(str, batch.collect()))
    assert sorted(map(str, stream_registration_feed(spark, tables, f"{scratch_dir}/a").collect())) == want
    live = live_event_registrations(spark, tables, f"{scratch_dir}/b").collect()
    assert {r.event_name: r.registrations for r in live} == {"E1": 4, "E2": 1}
    assert [tuple(r) for r in live_households_by_city(spark, tables, f"{scratch_dir}/c").collect()] == [("Aville", "CO", 2)]  # record 12 comes from another typed city
    assert [(float(r.total), r.gifts) for r in stream_donation_totals(spark, tables, f"{scratch_dir}/d").collect()] == [(30.0, 6)]


def test_store_loses_nothing_when_stopped(spark, scratch_dir):
    regs = registrations_df(spark, [table_row(k, ts(2020, 3, 1)) for k in range(1, 6)])
    updates = feed_records(pages_df(spark, [page(1, ts(2021, 1, 1), [record(5, "2020-04-01T00:00:00"), record(6, "2020-04-01T00:00:00")])]))

    class Stopped(Exception):
        pass

    class StopsBeforePublishing(RegistrationStore):
        def _publish(self, commits, number):
            raise Stopped

    views = [event_counts()]
    with pytest.raises(Stopped):
        StopsBeforePublishing(spark, scratch_dir, views).load(regs)
    store = RegistrationStore(spark, scratch_dir, views)
    store.load(regs)
    assert store.read().count() == 5
    with pytest.raises(Stopped):
        StopsBeforePublishing(spark, scratch_dir, views).upsert(updates)
    assert store.read().count() == 5 and store.result("event_counts").first().registrations == 5
    assert store.upsert(updates) and not store.upsert(updates) and not store.load(regs)
    assert store.read().count() == 6 and store.result("event_counts").first().registrations == 6
    # A row that reaches the registrations table later appears with the next run.
    assert store.load(regs.unionByName(registrations_df(spark, [table_row(9, ts(2020, 3, 2))])))
    assert store.read().count() == 7


def test_refresh_writes_only_the_groups_that_changed(spark, scratch_dir):
    regs = registrations_df(spark, [table_row(k, ts(2020, 3, 1), event=f"E{k}") for k in range(1, 6)])
    xwalk = spark.createDataFrame([("01001", "08", "001")], "zcta5 string, state string, county string")
    fips = spark.createDataFrame([("CO", "08", "Colorado", "001", "A County")], SCHEMAS["county_fips"])
    none = pages_df(spark, [])
    refresh_attendance(spark, scratch_dir, regs, none, xwalk, fips)
    moved = pages_df(spark, [page(1, ts(2021, 1, 1), [record(2, "2020-04-01T00:00:00", guests=4, event="E3")])])
    got = refresh_attendance(spark, scratch_dir, regs, moved, xwalk, fips).collect()
    merged = merge_registration_updates(regs, feed_records(moved))
    want = attendance_by_county_event(clean_registrations(merged), xwalk, fips).collect()
    assert sorted(map(str, got)) == sorted(map(str, want)) and len(got) == 4
    commits = RegistrationStore(spark, f"{scratch_dir}/store").commits()
    assert len(commits) == 2
    changed = spark.read.parquet(f"{scratch_dir}/store/commits/{commits[-1]}/attendance").collect()
    assert {(r.event, r.rows, r.total) for r in changed} == {("E2", -1, -1), ("E3", 1, 4)}
    again = refresh_attendance(spark, scratch_dir, regs, moved, xwalk, fips)
    assert sorted(map(str, again.collect())) == sorted(map(str, want))
    assert len(RegistrationStore(spark, f"{scratch_dir}/store").commits()) == 2
