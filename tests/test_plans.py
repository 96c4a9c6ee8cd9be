"""Plan shape: scans are pruned, no Python runs inside the report plans."""

from talkreach.plans.households import run_households_by_city
from talkreach.plans.registrations import run_event_audience_summary


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.01"
    for df in (run_event_audience_summary(spark, tables),
               run_households_by_city(spark, tables, f"{scratch_dir}/city")):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(run_event_audience_summary(spark, f"{data_root}/sf0.01"))
    assert "registered_at" not in text.split("ReadSchema")[1].split("\n")[0]
