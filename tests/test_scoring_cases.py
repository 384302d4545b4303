"""Hand-built scoring cases: thresholds, streak shapes, calendar, display IDs and contacts.

All sellers, names and addresses below are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from glob import glob

import pytest
from pyspark.sql import functions as F

from tests.tables import write_tables
from vendorwatch.config import Policy
from vendorwatch.functions.dates import anchor_monday, period_label, week_label
from vendorwatch.functions.ids import display_id, trim_ws
from vendorwatch.plans import scoring_jobs as sj
from vendorwatch.schemas import REPORT
from vendorwatch.sources.sinks import current_rows

ANCHOR = date(2025, 6, 16)
POLICY = Policy(tracking_start=date(2025, 3, 10))


def kpi(day, seller, d, a, n, market="JP"):
    return (day, market, seller, "line-1", d, a, n, None)


def mondays_ending(anchor: date, count: int) -> list[date]:
    return [anchor - timedelta(days=7 * (count - 1 - i)) for i in range(count)]


def pattern_rows(seller: str, defective: str, appearance: str) -> list[tuple]:
    """One KPI row per Monday ending on the anchor; F fails, '.' passes, '_' has no row."""
    rows = []
    days = mondays_ending(ANCHOR, len(defective))
    for day, dc, ac in zip(days, defective, appearance):
        if dc == "_":
            continue
        rows.append(kpi(day, seller, 10 if dc == "F" else 0, 10 if ac == "F" else 0, 100))
    return rows


STREAK_CASES = [
    # seller, defective, appearance, effective streaks, final action or None when not listed
    ("s1", "....F", ".....", (1, 0), "Send First Warning"),
    ("s2", "...FF", ".....", (2, 0), "No Action"),
    ("s3", ".FFFF", ".....", (4, 0), "Send Last Warning"),
    ("s4", "FFFFF", ".FFFF", (5, 4), "Send Suspension Notice"),
    ("s5", "FFFFFF", ".....F", (6, 1), None),
    ("s6", "FFF.F", ".....", (1, 0), "Send First Warning"),
    ("s7", "FF_FF", ".._..", (4, 0), "Send Last Warning"),
    ("s8", "..FFF", "....F", (3, 1), "Send First Warning"),
    ("s9", "FF...", "....F", (0, 1), "Send First Warning"),
    ("s10", "FFFF.", ".....", (0, 0), None),
    ("s11", "FFFF_", "...._", None, None),
]


@pytest.fixture(scope="module")
def streak_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("streaks"))
    rows = []
    for seller, d, a, _, _ in STREAK_CASES:
        rows += pattern_rows(seller, d, a)
    sellers = [("s1", "JP", "Seller One", "Owner", "Gold", "Repairer", None)]
    contacts = [("s1", "one@example.com"), ("s4", "four@example.com"), ("s4", "four-b@example.com")]
    return write_tables(spark, folder, {"kpi_snapshots": rows, "sellers": sellers, "contacts": contacts})


def test_streak_shapes(spark, streak_dir):
    eff = {r.seller_id: r for r in sj.effective_streaks(spark, streak_dir, ANCHOR, POLICY).collect()}
    acts = {r.seller_id: r.final_email_action for r in sj.escalation_actions(spark, streak_dir, ANCHOR, POLICY).collect()}
    listed = {r.seller_id: r.final_email_action for r in sj.watchlist(spark, streak_dir, ANCHOR, POLICY).collect()}
    suppressed = {r.seller_id for r in sj.suppressed_sellers(spark, streak_dir, ANCHOR, POLICY).collect()}
    for seller, _, _, streaks, final in STREAK_CASES:
        if streaks is None:
            assert seller not in eff
            continue
        got = (eff[seller].effective_defective_streak, eff[seller].effective_appearance_streak)
        assert got == streaks, seller
        if final is None:
            assert seller not in listed
        else:
            assert listed[seller] == final, seller
    assert suppressed == {"s5"}
    assert acts["s5"] == "Send First Warning"
    assert eff["s10"].historical_defective_streak == 4


def test_historical_label(spark, streak_dir):
    labels = {r.seller_id: r for r in sj.severity_labels(spark, streak_dir, ANCHOR, POLICY).collect()}
    assert labels["s9"].defective_30d_label == "Historical"
    assert labels["s9"].appearance_issue_label == "Critical"
    assert labels["s10"].defective_30d_label == "Historical"


def test_report_rows_and_contacts(spark, streak_dir, scratch):
    report = sj.weekly_escalation_report(spark, streak_dir, ANCHOR, POLICY, out_dir=scratch).collect()
    by_seller = {}
    for r in report:
        by_seller.setdefault(r.seller_id, []).append(r)
    assert sorted(r.email for r in by_seller["s4"]) == ["four-b@example.com", "four@example.com"]
    assert by_seller["s2"][0].email is None
    assert by_seller["s1"][0].seller_name == "Seller One"
    assert report[0].final_email_action == "Send Suspension Notice"
    assert {r.week_number for r in report} == {"Week 15"}
    assert {r.time_period for r in report} == {"2025-06-09 to 2025-06-15"}


def test_thresholds(spark, scratch):
    cases = [
        ("d1", 1, 2, False, ""),
        ("d2", 3, 100, False, ""),
        ("d3", 4, 100, True, "Alerting"),
        ("d4", 5, 100, True, "Critical"),
        ("d5", 2, 0, False, ""),
        ("d6", 300004, 10000000, False, ""),
    ]
    rows = [kpi(ANCHOR, s, i, 0, n) for s, i, n, _, _ in cases]
    rows += [kpi(ANCHOR, "a1", 0, 3, 400), kpi(ANCHOR, "a2", 0, 4, 400), kpi(ANCHOR, "a3", 0, 5, 400)]
    folder = write_tables(spark, scratch, {"kpi_snapshots": rows})
    rates = {r.seller_id: r for r in sj.issue_rates(spark, folder, ANCHOR, POLICY).collect()}
    labels = {r.seller_id: r for r in sj.severity_labels(spark, folder, ANCHOR, POLICY).collect()}
    for s, _, _, flag, label in cases:
        assert rates[s].current_defective_status is flag, s
        assert labels[s].defective_30d_label == label, s
    assert rates["d5"].defective_rate_30d is None
    assert rates["d6"].defective_rate_30d == 0.03
    assert [labels[s].appearance_issue_label for s in ("a1", "a2", "a3")] == ["", "Alerting", "Critical"]


def test_rates_sum_rows_and_round_half_up(spark, scratch):
    # Two rows for one seller and day, one exact duplicate and one NULL count; 41/640 ties at the 7th place.
    rows = [kpi(ANCHOR, " x1\t", 20, None, 320), kpi(ANCHOR, "x1", 21, 1, 320), kpi(ANCHOR, "x1", 21, 1, 320)]
    rows += [kpi(ANCHOR, "x1", 0, 0, 0, market="KR"), kpi(ANCHOR, None, 5, 5, 5), kpi(ANCHOR, "　", 5, 5, 5)]
    folder = write_tables(spark, scratch, {"kpi_snapshots": rows})
    (r,) = sj.issue_rates(spark, folder, ANCHOR, POLICY).collect()
    assert r.seller_id == "x1"
    assert (r.nb_defective_30d, r.nb_appearance_issue_30d, r.nb_orderline_delivered_30d) == (62, 2, 960)
    assert r.defective_rate_30d == 0.064583
    rows = [kpi(ANCHOR, "y", 41, 0, 640)]
    folder = write_tables(spark, scratch, {"kpi_snapshots": rows})
    (r,) = sj.issue_rates(spark, folder, ANCHOR, POLICY).collect()
    assert r.defective_rate_30d == 0.064063


def test_calendar_and_ids(spark):
    df = spark.createDataFrame(
        [(date(2025, 4, 13),), (date(2025, 4, 14),), (date(2025, 4, 19),)], "d date"
    ).select(anchor_monday("d").alias("a"))
    out = df.select("a", period_label("a").alias("p"), week_label("a", date(2025, 3, 10)).alias("w")).collect()
    assert {(r.a, r.p, r.w) for r in out} == {(date(2025, 4, 14), "2025-04-07 to 2025-04-13", "Week 6")}
    ids = spark.createDataFrame([(" 12AP ",), ("12ap",), ("12APAP",), ("AP",), ("\t12AP　",)], "s string")
    got = [r[0] for r in ids.select(display_id(trim_ws("s"))).collect()]
    assert got == ["12", "12ap", "12AP", "", "12"]


def test_contact_on_suffixed_id_only(spark, scratch):
    rows = pattern_rows("12AP", "....F", ".....")
    folder = write_tables(spark, scratch, {"kpi_snapshots": rows, "contacts": [("12", "twelve@example.com")]})
    (r,) = sj.weekly_report_rows(spark, folder, ANCHOR, POLICY).collect()
    assert r.seller_id == "12" and r.email is None


def brute_force_streaks(flags: list[bool | None]) -> tuple[int, int]:
    """Effective and historical streak by a plain loop; None marks a Monday without a row."""
    run, latest = 0, 0
    for f in flags:
        if f is None:
            continue
        if f:
            run += 1
            latest = run
        else:
            run = 0
    current = flags[-1]
    effective = latest if current else 0
    return effective, latest


def test_streaks_match_plain_loop(spark, scratch):
    rng = random.Random(7)
    rows, expected = [], {}
    weeks = mondays_ending(ANCHOR, 15)
    for i in range(300):
        seller = f"r{i}"
        flags = [rng.choice([True, False, None]) if w != ANCHOR else rng.choice([True, False]) for w in weeks]
        for w, f in zip(weeks, flags):
            if f is not None:
                rows.append(kpi(w, seller, 10 if f else 0, 0, 100))
        expected[seller] = brute_force_streaks(flags)
    folder = write_tables(spark, scratch, {"kpi_snapshots": rows})
    results = []
    for partitions in ("1", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        got = {
            r.seller_id: (r.effective_defective_streak, r.historical_defective_streak)
            for r in sj.effective_streaks(spark, folder, ANCHOR, POLICY).collect()
        }
        results.append(got)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == expected
    assert results[1] == expected


def test_backfill_rows_equal_weekly_report(spark, streak_dir, scratch):
    backfill = sj.escalation_backfill(spark, streak_dir, policy=POLICY, out_dir=scratch)
    week = sj.weekly_report_rows(spark, streak_dir, ANCHOR, POLICY)
    a = sorted(map(repr, backfill.filter(F.col("date_kpi") == F.lit(ANCHOR)).collect()))
    b = sorted(map(repr, week.collect()))
    assert a == b
    # Rewriting one anchor replaces only its partition.
    before = backfill.groupBy("date_kpi").count().collect()
    again = sj.escalation_backfill(spark, streak_dir, anchors=[ANCHOR], policy=POLICY, out_dir=scratch)
    assert {r.date_kpi for r in again.collect()} == {ANCHOR}
    after = current_rows(spark, scratch, REPORT, ["date_kpi"]).groupBy("date_kpi").count().collect()
    assert sorted(before) == sorted(after)


def test_intake_splits_every_row(spark, scratch):
    rows = [kpi(ANCHOR, " a ", 1, 1, 1), kpi(ANCHOR, " a ", 1, 1, 1), kpi(ANCHOR, None, 1, 1, 1), kpi(ANCHOR, "  ", 1, 1, 1)]
    folder = write_tables(spark, scratch + "/in", {"kpi_snapshots": rows})
    accepted = sj.kpi_snapshot_intake(spark, folder, out_dir=scratch + "/out").collect()
    quarantined = sj.quarantined_snapshots(spark, folder, out_dir=scratch + "/out").collect()
    assert [r.seller_id for r in accepted] == ["a", "a"]
    assert glob(f"{scratch}/out/rows/version=*/intake=accepted/date_kpi={ANCHOR.isoformat()}")
    assert sorted(repr(r.seller_id) for r in quarantined) == sorted([repr(None), repr("  ")])
