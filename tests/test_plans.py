"""Plan checks: one pruned, filtered snapshot scan for the report, and no Python in any job plan."""

from __future__ import annotations

import pytest

from vendorwatch.plans import analytics_jobs, notify_jobs, scoring_jobs, tracking_jobs


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def scans_of(text: str, table: str) -> list[str]:
    """The text of each Parquet scan node that reads `table` (a node may span lines)."""
    chunks = text.split("FileScan parquet")[1:]
    return [c.split("ReadSchema:")[0] + "ReadSchema:" + c.split("ReadSchema:")[1].split(">")[0] for c in chunks if f"/{table}" in c.split("ReadSchema:")[0]]


def test_report_scans_snapshots_once_with_pushed_filters(spark, sf001):
    text = plan_text(scoring_jobs.weekly_report_rows(spark, sf001))
    scans = scans_of(text, "kpi_snapshots")
    assert len(scans) == 1
    scan = scans[0]
    assert "EqualTo(market,JP)" in scan
    assert "GreaterThanOrEqual(date_kpi,2025-03-10)" in scan and "LessThanOrEqual(date_kpi,2025-06-16)" in scan
    assert "product_line" not in scan and "loaded_at" not in scan


def test_backfill_reads_snapshots_once(spark, sf001):
    text = plan_text(scoring_jobs.seller_status_timeline(spark, sf001))
    assert len(scans_of(text, "kpi_snapshots")) == 1


@pytest.mark.parametrize("name", ["seller_history", "notice_funnel"])
def test_jobs_on_both_ledgers_parse_the_log_once(spark, sf001, name):
    """What is planned after the log was parsed reads the ledgers alone."""
    text = plan_text(getattr(analytics_jobs, name)(spark, sf001))
    assert not scans_of(text, "requests") and scans_of(text, "notices")


JOBS = [
    (scoring_jobs, ["current_sellers", "issue_rates", "breach_streaks", "latest_streaks", "report_priority", "weekly_action_counts"]),
    (notify_jobs, ["dispatch_triage", "recipient_explode", "tracking_ids", "html_bodies", "report_contact_gaps"]),
    (tracking_jobs, ["open_tracking", "response_targets", "response_tracking", "unknown_opens"]),
    (analytics_jobs, ["seller_lookup", "seller_history", "follow_up_queue", "notice_funnel", "engagement_by_type"]),
]


@pytest.mark.parametrize("module,name", [(m, n) for m, names in JOBS for n in names])
def test_no_python_evaluation(spark, sf001, module, name):
    text = plan_text(getattr(module, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text, f"{name} evaluates Python: {marker}"
