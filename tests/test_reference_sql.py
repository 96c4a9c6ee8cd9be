"""Every report with reference SQL equals it, on the regular and the odd tables."""

import os

import pytest

from compare import diff, duck
from talkreach.plans import attendance, donations, feed, geocoding, households, registrations, viewing

CASES = [
    ("clean_registrations", registrations.run_clean_registrations, registrations.CLEAN_REGISTRATIONS_SQL),
    ("international_registrations", registrations.run_international_registrations,
     registrations.INTERNATIONAL_REGISTRATIONS_SQL),
    ("international_by_country", registrations.run_international_by_country,
     registrations.INTERNATIONAL_BY_COUNTRY_SQL),
    ("event_audience_summary", registrations.run_event_audience_summary,
     registrations.EVENT_AUDIENCE_SUMMARY_SQL),
    ("monthly_registrations", registrations.run_monthly_registrations, registrations.MONTHLY_REGISTRATIONS_SQL),
    ("party_size_distribution", registrations.run_party_size_distribution,
     registrations.PARTY_SIZE_DISTRIBUTION_SQL),
    ("registration_lead_time", registrations.run_registration_lead_time, registrations.REGISTRATION_LEAD_TIME_SQL),
    ("event_date_parse_failures", registrations.run_event_date_parse_failures,
     registrations.EVENT_DATE_PARSE_FAILURES_SQL),
    ("registration_duplicates_report", registrations.run_registration_duplicates_report,
     registrations.REGISTRATION_DUPLICATES_REPORT_SQL),
    ("registrations_nested_by_zip", registrations.run_registrations_nested_by_zip,
     registrations.REGISTRATIONS_NESTED_BY_ZIP_SQL),
    ("constituent_attendance", registrations.run_constituent_attendance, registrations.CONSTITUENT_ATTENDANCE_SQL),
    ("distinct_households", households.run_distinct_households, households.DISTINCT_HOUSEHOLDS_SQL),
    ("households_by_state", households.run_households_by_state, households.HOUSEHOLDS_BY_STATE_SQL),
    ("households_by_zip", households.run_households_by_zip, households.HOUSEHOLDS_BY_ZIP_SQL),
    ("households_by_event", households.run_households_by_event, households.HOUSEHOLDS_BY_EVENT_SQL),
    ("talk_audience_overlap", households.run_talk_audience_overlap, households.TALK_AUDIENCE_OVERLAP_SQL),
    ("top_cities_by_state", households.run_top_cities_by_state, households.TOP_CITIES_BY_STATE_SQL),
    ("city_zip_mismatch", households.run_city_zip_mismatch, households.CITY_ZIP_MISMATCH_SQL),
    ("repeat_attendance_distribution", households.run_repeat_attendance_distribution,
     households.REPEAT_ATTENDANCE_DISTRIBUTION_SQL),
    ("new_households_by_event", households.run_new_households_by_event, households.NEW_HOUSEHOLDS_BY_EVENT_SQL),
    ("cumulative_households_over_time", households.run_cumulative_households_over_time,
     households.CUMULATIVE_HOUSEHOLDS_OVER_TIME_SQL),
    ("monthly_cohort_retention", households.run_monthly_cohort_retention, households.MONTHLY_COHORT_RETENTION_SQL),
    ("attendance_by_state_event", attendance.run_attendance_by_state_event,
     attendance.ATTENDANCE_BY_STATE_EVENT_SQL),
    ("county_attendance_totals", attendance.run_county_attendance_totals, attendance.COUNTY_ATTENDANCE_TOTALS_SQL),
    ("zip_county_fanout", attendance.run_zip_county_fanout, attendance.ZIP_COUNTY_FANOUT_SQL),
    ("views_by_platform", viewing.run_views_by_platform, viewing.VIEWS_BY_PLATFORM_SQL),
    ("platform_monthly_views", viewing.run_platform_monthly_views, viewing.PLATFORM_MONTHLY_VIEWS_SQL),
    ("registrations_vs_metrics", viewing.run_registrations_vs_metrics, viewing.REGISTRATIONS_VS_METRICS_SQL),
    ("donation_totals", donations.run_donation_totals, donations.DONATION_TOTALS_SQL),
    ("donations_per_view", donations.run_donations_per_view, donations.DONATIONS_PER_VIEW_SQL),
    ("donations_by_payment_method", donations.run_donations_by_payment_method,
     donations.DONATIONS_BY_PAYMENT_METHOD_SQL),
    ("donation_totals_by_appeal", donations.run_donation_totals_by_appeal, donations.DONATION_TOTALS_BY_APPEAL_SQL),
    ("gift_receipt_lag", donations.run_gift_receipt_lag, donations.GIFT_RECEIPT_LAG_SQL),
    ("donor_registrant_overlap", donations.run_donor_registrant_overlap, donations.DONOR_REGISTRANT_OVERLAP_SQL),
    ("geocode_coverage", geocoding.run_geocode_coverage, geocoding.GEOCODE_COVERAGE_SQL),
    ("approx_top_zips", registrations.run_approx_top_zips, registrations.APPROX_TOP_ZIPS_SQL),
    ("feed_page_audit", feed.run_feed_page_audit, feed.FEED_PAGE_AUDIT_SQL),
]

WRITING = [
    ("households_by_city", households.run_households_by_city, households.HOUSEHOLDS_BY_CITY_SQL),
    ("attendance_by_county_event", attendance.run_attendance_by_county_event,
     attendance.ATTENDANCE_BY_COUNTY_EVENT_SQL),
    ("dedupe_gift_lines", donations.run_dedupe_gift_lines, donations.DEDUPE_GIFT_LINES_SQL),
    ("participant_points", geocoding.run_participant_points, geocoding.PARTICIPANT_POINTS_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_equals_reference_sql(spark, data_root, folder, name, job, sql):
    tables = f"{data_root}/{folder}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    assert diff(job(spark, tables), duck(tables), sql) == ""


@pytest.mark.parametrize("name,job,sql", WRITING, ids=[c[0] for c in WRITING])
def test_writing_report_equals_reference_sql(spark, data_root, scratch_dir, name, job, sql):
    tables = f"{data_root}/sf0.01"
    assert diff(job(spark, tables, f"{scratch_dir}/{name}"), duck(tables), sql) == ""
