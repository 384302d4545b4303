"""The weekly cycle over three weeks, worked out by hand."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone

from tests.tables import write_tables
from vendorwatch.plans import cycle_jobs, notify_jobs
from vendorwatch.sources.sinks import append_new_keys

WEEKS = [date(2025, 3, 10) + timedelta(7 * n) for n in range(3)]
MON = [datetime(w.year, w.month, w.day, tzinfo=timezone.utc) for w in WEEKS]


def snapshot(day, seller, issues):
    return (day, "JP", seller, "line-1", issues, 0, 100, None)


def test_three_weeks(spark, scratch):
    # 7 fails, recovers and fails again; 8 fails once, in the first week, and has two addresses of which one is invalid.
    kpi = [snapshot(WEEKS[0], "7AP", 10), snapshot(WEEKS[1], "7AP", 0), snapshot(WEEKS[2], "7AP", 10), snapshot(WEEKS[0], "8", 5)]
    update = "action=updateResponse&sellerId={}&emailType=Send+First+Warning&status={}"
    requests = [
        (1, MON[0] + timedelta(hours=5), update.format("07", "Pending")),
        (2, MON[0] + timedelta(hours=9), update.format("7", "Resolved")),
        (2, MON[0] + timedelta(hours=9), update.format("7", "Resolved")),
        (3, MON[0] - timedelta(hours=1), update.format("8", "Resolved")),
    ]
    contacts = [("7AP", "a@example.com, b@example.com"), ("8", "c@example.com,wrong")]
    folder = write_tables(spark, f"{scratch}/in", {"kpi_snapshots": kpi, "contacts": contacts, "requests": requests})
    first = cycle_jobs.escalation_cycle(spark, folder, out_dir=f"{scratch}/cycle").collect()

    def at(n, hours):
        return (MON[n] + timedelta(hours=hours)).replace(tzinfo=None)

    notice, silent = "Send First Warning", (None, False, 0, None, False, "Pending")
    assert sorted(map(tuple, first), key=repr) == sorted(
        [
            (WEEKS[0], "7", notice, "a@example.com", at(0, 5), True, 2, at(0, 9), True, "Resolved"),
            (WEEKS[0], "7", notice, "b@example.com", at(0, 5), True, 2, None, False, "Pending"),
            (WEEKS[0], "8", notice, "c@example.com", *silent),
            (WEEKS[2], "7", notice, "a@example.com", *silent),
            (WEEKS[2], "7", notice, "b@example.com", *silent),
        ],
        key=repr,
    )
    again = cycle_jobs.escalation_cycle(spark, folder, out_dir=f"{scratch}/cycle").collect()
    assert sorted(again, key=repr) == sorted(first, key=repr)
    assert spark.read.parquet(f"{scratch}/cycle/outbox").count() == 5


def test_an_append_reads_only_its_report_dates(spark, scratch):
    rows = spark.createDataFrame([("a", WEEKS[0]), ("b", WEEKS[1])], "tracking_id string, report_date date")
    path = f"{scratch}/ledger"
    for _ in range(2):
        append_new_keys(rows, path, ["tracking_id"], [notify_jobs.REPORT_DATE], notify_jobs.REPORT_DATE)
    assert spark.read.parquet(path).count() == 2
    # A file that can't be read in another week's partition doesn't disturb the append.
    other = f"{path}/report_date={WEEKS[2]}".removeprefix("file:")
    os.makedirs(other)
    with open(f"{other}/part-0.parquet", "w") as f:
        f.write("deliberately no Parquet file, made up for this test")
    more = rows.filter("tracking_id = 'a'").unionByName(spark.createDataFrame([("c", WEEKS[0])], rows.schema))
    append_new_keys(more, path, ["tracking_id"], [notify_jobs.REPORT_DATE], notify_jobs.REPORT_DATE)
    week = spark.read.schema(rows.schema).parquet(path).filter(f"report_date = '{WEEKS[0]}'")
    assert sorted(r.tracking_id for r in week.collect()) == ["a", "c"]
