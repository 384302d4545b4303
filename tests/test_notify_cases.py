"""Hand-built notify cases: triage order, recipients, formatting, deadlines and reruns.

Seller names and addresses are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st


from tests.tables import write_tables
from vendorwatch.functions.numbers import percent_text, two_decimals
from vendorwatch.functions.text import html_escape, is_valid_email, uri_component
from vendorwatch.plans import notify_jobs as nj

SEND = datetime(2025, 6, 16, 0, 0, tzinfo=timezone.utc)


def report_row(seller, action, email, name="Shop", d_label="Critical", a_label="", day=date(2025, 6, 16)):
    return (
        day, "2025-06-09 to 2025-06-15", seller, name, "Owner", "Gold", "Repairer",
        0.05, 5, 1, d_label, action, 0.0, 0, 0, a_label, "No Action", "Week 15", action, email,
    )


def test_triage_rules(spark, scratch):
    rows = [
        report_row("m1", "No Action", None),
        report_row("m2", "No Action", "x@example.com"),
        report_row("m3", "Send Reminder", "x@example.com"),
        report_row("m4", "Send First Warning", "bad"),
        report_row("m5", "Send First Warning", "a@example.com, bad,a@example.com"),
        report_row("m6", "send first warning", "x@example.com"),
        report_row("m7", None, "x@example.com"),
        report_row("m8", "Send Last Warning", " "),
    ]
    folder = write_tables(spark, scratch + "/in", {"report": rows})
    out = {r.seller_id: (r.outcome, r.valid_recipients) for r in nj.dispatch_triage(spark, folder).collect()}
    assert out == {
        "m1": ("missing_email", 0),
        "m2": ("no_action", 1),
        "m3": ("error", 1),
        "m4": ("error", 0),
        "m5": ("ready", 2),
        "m6": ("error", 1),
        "m7": ("no_action", 1),
        "m8": ("error", 0),
    }
    exploded = nj.recipient_explode(spark, folder).collect()
    assert [(r.recipient, r.recipient_pos) for r in exploded] == [("a@example.com", 0), ("a@example.com", 2)]
    (summary,) = nj.dispatch_summary(spark, folder).collect()
    assert summary.asDict() == {
        "processed": 8, "sent": 1, "first_warnings": 1, "last_warnings": 0, "suspensions": 0, "errors": 4, "missing_email": 1
    }


def test_run_is_idempotent(spark, scratch):
    rows = [
        report_row("m5", "Send First Warning", "a@example.com, bad,a@example.com"),
        report_row("m4", "Send Suspension Notice", "bad"),
        report_row("m9", "Send Suspension Notice", "z@example.com", name="A $& B \\ <x>"),
        report_row("m9", "Send Suspension Notice", "z@example.com", name="A $& B \\ <x>"),
    ]
    folder = write_tables(spark, scratch + "/in", {"report": rows})
    paths = {k: f"{scratch}/{k}" for k in ("outbox", "tracking", "notices")}
    first = nj.notification_run(spark, folder, SEND, paths=paths).collect()
    counts = {k: spark.read.parquet(v).count() for k, v in paths.items()}
    second = nj.notification_run(spark, folder, SEND, paths=paths).collect()
    assert first == second
    assert counts == {k: spark.read.parquet(v).count() for k, v in paths.items()}
    # One tracking row per message, also without a valid recipient; duplicate rows are two messages.
    assert counts == {"tracking": 4, "outbox": 4, "notices": 4}
    tracking = spark.read.parquet(paths["tracking"]).collect()
    assert len({r.tracking_id for r in tracking}) == 4
    outbox = spark.read.parquet(paths["outbox"]).collect()
    html = [r.html_body for r in outbox if r.recipient == "z@example.com"][0]
    assert "A $&amp; B \\ &lt;x&gt;" in html and html.count("<img ") == 1
    subjects = {r.subject for r in outbox}
    assert "Account suspension notice for A $& B \\ <x>" in subjects
    notices = spark.read.parquet(paths["notices"]).orderBy("notice_seq").collect()
    assert [r.email_address for r in notices] == ["a@example.com", "a@example.com", "z@example.com", "z@example.com"]
    assert len({r.notice_seq for r in notices}) == 4


def test_empty_report_returns_zeros(spark, scratch):
    folder = write_tables(spark, scratch + "/in", {})
    paths = {k: f"{scratch}/{k}" for k in ("outbox", "tracking", "notices")}
    (row,) = nj.notification_run(spark, folder, SEND, paths=paths).collect()
    assert set(row.asDict().values()) == {0}


def test_deadlines_in_local_time(spark, scratch):
    folder = write_tables(spark, scratch + "/in", {"report": [report_row("s", "Send Suspension Notice", "s@example.com")]})
    sent = datetime(2025, 4, 13, 15, 0, tzinfo=timezone.utc)
    (r,) = nj.suspension_deadlines(spark, folder, sent).collect()
    assert (r.suspension_date, r.appeal_deadline) == ("2025年04月16日", "2025年04月19日")


def test_percent_examples(spark):
    df = spark.createDataFrame([(None,), (0.0,), (0.00015,), (0.00125,)], "r double")
    assert [r[0] for r in df.select(percent_text("r")).collect()] == ["0%", "0.00%", "0.01%", "0.13%"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=1_000_000), min_size=50, max_size=200))
def test_two_decimals_round_exact_value_half_up(spark, micro):
    values = [m / 1_000_000 * 100 for m in micro] + [k / 8 for k in range(0, 80)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(two_decimals("x")).collect()]
    expected = [str(Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for v in values]
    assert got == expected


def test_address_rules_and_encoding(spark):
    cases = [
        ("a@example.com", True), (" a@example.com　", True), ("a@@example.com", False), ("a＠example.com", False),
        ("a b@example.com", False), ("@example.com", False), ("a@example", False), ("a@.com", False),
        ("a@com.", False), ("a@.b.c", True), ("", False), (None, False), ("a@b.c\n", True),
    ]
    df = spark.createDataFrame(cases, "s string, ok boolean")
    for r in df.select("ok", is_valid_email("s").alias("got")).collect():
        assert r.ok == r.got
    enc = spark.createDataFrame([("Send First Warning",), ("a b!~*'()é&=",)], "s string")
    assert [r[0] for r in enc.select(uri_component("s")).collect()] == [
        "Send%20First%20Warning", "a%20b!~*'()%C3%A9%26%3D"
    ]
    esc = spark.createDataFrame([("<a href='x'>&\"",)], "s string").select(html_escape("s")).first()[0]
    assert esc == "&lt;a href=&#39;x&#39;&gt;&amp;&quot;"


def test_tracking_ids_are_stable(spark, scratch):
    rows = [report_row("t", "Send First Warning", "t@example.com")] * 2 + [report_row("u", "Send Last Warning", "bad")]
    folder = write_tables(spark, scratch + "/in", {"report": rows})
    a = sorted((r.dup_ordinal, r.tracking_id) for r in nj.tracking_ids(spark, folder).collect())
    b = sorted((r.dup_ordinal, r.tracking_id) for r in nj.tracking_ids(spark, folder).collect())
    assert a == b and len({t for _, t in a}) == 3
    assert all(len(t) == 64 for _, t in a)
    assert sorted(o for o, _ in a) == [0, 0, 1]



def test_rendered_bodies_follow_the_variant(spark, scratch):
    rows = [
        report_row("b1", "Send First Warning", "b1@example.com", name="<Both & Co>", d_label="Critical", a_label="Historical"),
        report_row("b2", "Send Last Warning", "b2@example.com", d_label="", a_label="Alerting"),
        report_row("b3", "Send Suspension Notice", "b3@example.com", d_label="Critical", a_label=""),
        report_row("b4", "No Action", "b4@example.com"),
    ]
    folder = write_tables(spark, scratch + "/in", {"report": rows})
    html = {r.seller_id: r for r in nj.html_bodies(spark, folder, SEND).collect()}
    ids = {r.seller_id: r.tracking_id for r in nj.tracking_ids(spark, folder).collect()}
    text = {r.seller_id: r.text_body for r in nj.text_bodies(spark, folder, SEND).collect()}
    assert set(html) == {"b1", "b2", "b3"} == set(text)
    b1, b2, b3 = html["b1"].html_body, html["b2"].html_body, html["b3"].html_body
    assert "&lt;Both &amp; Co&gt;" in b1 and "<Both" not in b1
    assert "Defective items" in b1 and "Appearance issues" in b1
    assert "Defective items" not in b2 and "Appearance issues" in b2
    assert "Consecutive weeks" in b2 and "Consecutive weeks" not in b1
    assert "Suspension date: 2025年06月18日" in b3 and "Appeal deadline: 2025年06月21日" in b3
    assert "Suspension date" not in b1 and "Suspension date" not in b2
    for seller, body in (("b1", b1), ("b2", b2), ("b3", b3)):
        assert body.count("<img ") == 1 and f"id={ids[seller]}" in body
    assert text["b1"].startswith("Dear <Both & Co>,") and "final warning" in text["b2"]


def test_run_keeps_existing_ledger_rows(spark, scratch):
    from vendorwatch.schemas import TRACKING

    folder = write_tables(spark, scratch + "/in", {"report": [report_row("k1", "Send First Warning", "k1@example.com")]})
    paths = {k: f"{scratch}/{k}" for k in ("outbox", "tracking", "notices")}
    earlier = [("old-id", "old@example.com", "k0", "Send Last Warning", SEND, None, False, 0)]
    spark.createDataFrame(earlier, TRACKING).write.parquet(paths["tracking"])
    nj.notification_run(spark, folder, SEND, paths=paths).collect()
    ids = sorted(r.tracking_id for r in spark.read.parquet(paths["tracking"]).collect())
    assert len(ids) == 2 and "old-id" in ids
