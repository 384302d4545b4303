"""Hand-worked cases for breach drivers, corrected snapshots and the suspension register."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from tests.tables import write_tables
from vendorwatch.plans import review_jobs, snapshot_jobs

DAY = date(2025, 6, 16)
T0 = datetime(2025, 6, 16, tzinfo=timezone.utc)


def snapshot(seller, line, defective, delivered, loaded=T0, day=DAY):
    return (day, "JP", seller, line, defective, 0, delivered, loaded)


def test_breach_drivers(spark, scratch):
    rows = [
        snapshot(" a ", "x", 9, 100), snapshot("a", "y", 0, 100), snapshot("a", "z", None, 0),
        snapshot("only", "x", 5, 50), snapshot("fine", "x", 1, 100),
    ]
    folder = write_tables(spark, scratch, {"kpi_snapshots": rows})
    found = {(r.seller_id, r.product_line): tuple(r)[3:] for r in snapshot_jobs.breach_drivers(spark, folder).collect()}
    assert found == {
        ("a", "x"): (9, 100, 0.09, 1.0, True),
        ("a", "y"): (0, 100, 0.0, 0.0, False),
        ("a", "z"): (0, 0, None, 0.0, False),
        ("only", "x"): (5, 50, 0.1, 1.0, True),
    }


def test_snapshot_correction(spark, scratch):
    later = T0 + timedelta(days=1)
    rows = [
        snapshot("twice", "x", 1, 20), snapshot("twice", "x", 1, 20),  # two issues only because of the double load
        snapshot("restated", "x", 0, 200), snapshot("restated", "x", 5, 100, later),  # 5 of 300 hides 5 of 100
        snapshot("same", "x", 9, 100), snapshot("same", "x", 9, 100), snapshot("once", "x", 9, 100),
    ]
    folder = write_tables(spark, f"{scratch}/in", {"kpi_snapshots": rows})
    found = sorted(tuple(r)[1:] for r in snapshot_jobs.snapshot_correction(spark, folder, out_dir=f"{scratch}/out").collect())
    assert found == [
        ("restated", "No Action", "Send First Warning", "missed"),
        ("twice", "Send First Warning", "No Action", "unfounded"),
    ]


def test_suspension_register(spark, scratch):
    def notice(seq, seller, days, response=None, status="Pending"):
        sent = T0 + timedelta(days=days)
        answer = sent + timedelta(hours=response) if response is not None else None
        return (seller, "Shop", "a@example.com", 0.1, "Critical", 0.0, "", 5, 0, sent, answer, answer is not None, status, "", "Send Suspension Notice", seq)

    notices = [
        notice(1, " 7", 0), notice(2, "7", 0), notice(3, "7", 30), notice(4, "7", 61),  # the second begins as the first ends
        notice(5, "8", 0, 48, "Resolved"), notice(6, "9", 0, 49, "Resolved"), notice(7, "10", 0),
    ]
    update = "action=updateResponse&sellerId=010&emailType=Send+Suspension+Notice&status=Resolved"
    folder = write_tables(spark, scratch, {"notices": notices, "requests": [(1, T0, update)]})
    found = sorted((r.seller_id, (r.suspended_from - T0.replace(tzinfo=None)).days, (r.earliest_return - T0.replace(tzinfo=None)).days)
                   for r in review_jobs.suspension_register(spark, folder).collect())
    assert found == [("7", 2, 62), ("7", 63, 93), ("9", 2, 32)]
