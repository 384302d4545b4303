"""Stored tables are replaced exactly, jobs read what other jobs wrote, and streams accept any log.

Sellers, addresses and requests are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from tests.tables import write_tables
from vendorwatch.plans import notify_jobs, scoring_jobs, tracking_jobs

ANCHOR = date(2025, 6, 16)
SENT = datetime(2025, 6, 16, tzinfo=timezone.utc)
LATER = SENT + timedelta(hours=5)


def snapshot(seller, issues, day=ANCHOR):
    return (day, "JP", seller, "line-1", issues, 0, 100, None)


def message(tracking_id):
    return (tracking_id, "a@example.com", "7", "Send First Warning", SENT, None, False, 0)


def notice(seq):
    return ("7", "Shop", "a@example.com", 0.1, "Critical", 0.0, "", 1, 0, SENT, None, False, "Pending", "", "Send First Warning", seq)


def plain(frame):
    return sorted(repr(tuple(r)) for r in frame.collect())


def test_week_that_becomes_empty(spark, scratch):
    out = f"{scratch}/report"
    bad = write_tables(spark, f"{scratch}/bad", {"kpi_snapshots": [snapshot("7", 10), snapshot("7", 10, ANCHOR - timedelta(7))]})
    restated = write_tables(spark, f"{scratch}/good", {"kpi_snapshots": [snapshot("7", 0)]})
    first = scoring_jobs.weekly_escalation_report(spark, bad, ANCHOR, out_dir=out)
    assert [r.seller_id for r in first.collect()] == ["7"]
    assert scoring_jobs.weekly_escalation_report(spark, restated, ANCHOR, out_dir=out).count() == 0
    assert scoring_jobs.current_report(spark, restated, ANCHOR, out_dir=out).count() == 0
    assert first.count() == 1
    scoring_jobs.escalation_backfill(spark, bad, out_dir=out)
    assert scoring_jobs.current_report(spark, bad, ANCHOR, out_dir=out).count() == 1
    assert scoring_jobs.escalation_backfill(spark, restated, out_dir=out).count() == 0
    assert scoring_jobs.current_report(spark, bad, ANCHOR - timedelta(7), out_dir=out).count() == 0


def test_repaired_id_leaves_quarantine(spark, scratch):
    out = f"{scratch}/intake"
    other_day = snapshot(" ", 2, ANCHOR - timedelta(7))
    broken = write_tables(spark, f"{scratch}/1", {"kpi_snapshots": [snapshot("", 1), other_day]})
    repaired = write_tables(spark, f"{scratch}/2", {"kpi_snapshots": [snapshot("7", 1)]})
    assert scoring_jobs.kpi_snapshot_intake(spark, broken, out_dir=out).count() == 0
    assert scoring_jobs.quarantined_snapshots(spark, broken, out_dir=out).count() == 2
    assert scoring_jobs.kpi_snapshot_intake(spark, repaired, out_dir=out).count() == 1
    assert [r.nb_defective_issue for r in scoring_jobs.quarantined_snapshots(spark, repaired, out_dir=out).collect()] == [2]


def test_from_snapshots_to_a_response(spark, scratch):
    """Report, notices, an open and a response, each from the table that the job before it wrote."""
    inputs = {"kpi_snapshots": [snapshot("7", 10), snapshot("8", 0)], "contacts": [("7", "a@example.com")]}
    folder = write_tables(spark, f"{scratch}/in", inputs)
    paths = {name: f"{scratch}/{name}" for name in ("tracking", "notices", "outbox")}
    scoring_jobs.weekly_escalation_report(spark, folder, ANCHOR, out_dir=f"{scratch}/report")
    report = scoring_jobs.current_report(spark, folder, ANCHOR, out_dir=f"{scratch}/report")
    assert notify_jobs.notification_run(spark, folder, SENT, paths=paths, report=report).first()["sent"] == 1
    (sent,) = notify_jobs.sent_messages(spark, folder, paths).collect()
    requests = [
        (1, LATER, f"action=open&id={sent.tracking_id}"),
        (2, LATER, "action=updateResponse&sellerId=7&emailType=Send+First+Warning&status=Resolved&notes=done"),
    ]
    log = write_tables(spark, f"{scratch}/log", {"requests": requests})
    (opened,) = tracking_jobs.open_tracking(spark, log, tracking=notify_jobs.sent_messages(spark, folder, paths)).collect()
    assert (opened.seller_id, opened.opened, opened.view_count) == ("7", True, 1)
    (answered,) = tracking_jobs.response_tracking(spark, log, notices=notify_jobs.sent_notices(spark, folder, paths)).collect()
    assert (answered.seller_id, answered.resolution_status, answered.notes) == ("7", "Resolved", "done")
