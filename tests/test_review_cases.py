"""Hand-built cases for the reviews of the escalation process, with expected rows worked out by hand.

Sellers, addresses and notices are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from tests.tables import write_tables
from vendorwatch.plans import review_jobs, scoring_jobs

FIRST = date(2025, 3, 10)


def week(n: int) -> date:
    return FIRST + timedelta(days=7 * n)


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def snapshots(seller: str, pattern: str, late: dict[int, int] | None = None) -> list[tuple]:
    """One row per week: F fails on defects, any other mark passes; `late` gives days from the week to its load."""
    return [
        (week(n), "JP", seller, "line-1", 10 if mark == "F" else 0, 0, 100, midnight(week(n) + timedelta(days=(late or {}).get(n, 0))))
        for n, mark in enumerate(pattern)
    ]


def test_outcomes_of_notices(spark, scratch):
    rows = snapshots("a", "F.F") + snapshots("b", "FFFF.") + snapshots("c", "FFFFFF")
    folder = write_tables(spark, scratch, {"kpi_snapshots": rows})
    found = {r.email_type: tuple(r)[1:] for r in review_jobs.notice_effectiveness(spark, folder).collect()}
    assert found == {
        "Send First Warning": (4, 1, 2, 1, 1.0),
        "Send Last Warning": (2, 1, 1, 0, 1.0),
        "Send Suspension Notice": (1, 0, 0, 1, None),
    }
    nobody = write_tables(spark, f"{scratch}/empty", {})
    assert sorted(tuple(r)[1:] for r in review_jobs.notice_effectiveness(spark, nobody).collect()) == [(0, 0, 0, 0, None)] * 3


def test_failing_again_after_a_suspension(spark, scratch):
    def notice(seller, day):
        return (seller, "Shop", "a@example.com", 0.1, "", 0.0, "", 5, 0, midnight(day), None, False, "Pending", "", "Send Suspension Notice", 1)

    rows = snapshots("7AP", "FFFFFF.F.F") + snapshots("7", "F.F") + snapshots("8", "F.F")
    folder = write_tables(spark, scratch, {"kpi_snapshots": rows, "notices": [notice(" 7 ", week(4)), notice("7", week(6)), notice("8", week(2))]})
    found = [(r.seller_id, r.failed_again_on, r.new_runs) for r in review_jobs.repeat_offenders(spark, folder).collect()]
    assert found == [("7AP", week(7), 2)]


def test_late_rows_change_notices(spark, scratch):
    rows = snapshots("missed", "F", {0: 2}) + snapshots("in time", "F", {0: 1}) + snapshots("unfounded", ".F", {0: 9})
    # The passing rows of the last seller load after the run, so it looked like four failures in a row.
    rows += snapshots("changed", "FFF.F", {3: 30})
    folder = write_tables(spark, scratch, {"kpi_snapshots": rows})
    found = {(r.seller_id, r.date_kpi): (r.known_action, r.final_action, r.impact) for r in review_jobs.late_data_impact(spark, folder).collect()}
    assert found == {
        ("missed", week(0)): ("No Action", "Send First Warning", "missed"),
        ("changed", week(4)): ("Send Last Warning", "Send First Warning", "changed"),
    }


def test_stricter_thresholds(spark, scratch):
    # 3.5 % of defects is a breach but not critical.
    rows = [(week(0), "JP", "x", "line-1", 35, 0, 1000, None), (week(0), "JP", "y", "line-1", 50, 0, 1000, None)]
    folder = write_tables(spark, scratch, {"kpi_snapshots": rows})
    found = review_jobs.policy_what_if(spark, folder).collect()
    assert len(found) == 16
    warned = {(r.defective_threshold, r.appearance_threshold): (r.listed_rows, r.sellers) for r in found if r.final_email_action == "Send First Warning"}
    assert warned == {(0.03, 0.0075): (2, 2), (0.03, 0.01): (2, 2), (0.04, 0.0075): (1, 1), (0.04, 0.01): (1, 1)}


def test_edited_report_against_scoring(spark, scratch):
    def edited(seller, action):
        return (week(0), "", seller, "", "", "", "", 0.0, 0, 0, "", "", 0.0, 0, 0, "", "", "", action, "a@example.com")

    rows = snapshots("1AP", "F") + snapshots("2", "F") + snapshots("3", "F") + snapshots("4", ".")
    report = [edited(" 1 ", "Send First Warning"), edited("2", "Send Last Warning"), edited("3", "send first warning"), edited("4", "Send Last Warning")]
    folder = write_tables(spark, scratch, {"kpi_snapshots": rows, "report": report * 2})
    assert {r.seller_id: r.difference for r in review_jobs.report_audit(spark, folder).collect()} == {"2": "changed", "3": "removed", "4": "added"}


def test_changed_address_lists(spark, scratch):
    runs = [["a@x.com", "B@x.com"], ["b@x.com", "a@x.com", "a@x.com", "bad"], ["a@x.com"], ["a@x.com"]]
    rows = [(n, midnight(week(n)), " 7", "Send First Warning", address) for n, run in enumerate(runs) for address in run]
    folder = write_tables(spark, scratch, {"outbox": [*rows, (9, midnight(week(0)), "8", "Send First Warning", None)]})
    (row,) = review_jobs.outbox_recipients_per_seller(spark, folder).collect()
    assert tuple(row) == ("7", 4, 2, 1, midnight(week(2)).replace(tzinfo=None))


def test_weekly_counts_of_a_known_pattern(spark, scratch):
    """Week numbers, runs, streaks and the latest streak of one seller that fails, passes, then fails twice."""
    folder = write_tables(spark, scratch, {"kpi_snapshots": snapshots("s", "F.FF")})
    last = week(3)
    numbers = sorted((r.date_kpi, r.week_num_relative) for r in scoring_jobs.week_numbers(spark, folder, last).collect())
    assert numbers == [(week(n), n + 1) for n in range(4)]
    breaches = sorted((r.date_kpi, r.nb_defective, r.defective_rate, r.had_defective_issue) for r in scoring_jobs.weekly_breaches(spark, folder, last).collect())
    assert breaches == [(week(0), 10, 0.1, True), (week(1), 0, 0.0, False), (week(2), 10, 0.1, True), (week(3), 10, 0.1, True)]
    runs = sorted((r.date_kpi, r.defective_group, r.appearance_group) for r in scoring_jobs.breach_runs(spark, folder, last).collect())
    assert runs == [(week(0), 0, 1), (week(1), 1, 2), (week(2), 1, 3), (week(3), 1, 4)]
    streaks = sorted((r.date_kpi, r.metric, r.run_id, r.streak_length) for r in scoring_jobs.breach_streaks(spark, folder, last).collect())
    assert streaks == [(week(0), "defective", 0, 1), (week(2), "defective", 1, 1), (week(3), "defective", 1, 2)]
    assert [tuple(r) for r in scoring_jobs.latest_streaks(spark, folder, last).collect()] == [("s", "defective", last, 2)]
    counts = sorted(tuple(r) for r in scoring_jobs.weekly_action_counts(spark, folder).collect())
    assert counts == [(week(0), "Send First Warning", 1, 1), (week(2), "Send First Warning", 1, 1), (week(3), "No Action", 1, 1)]
