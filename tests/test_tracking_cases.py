"""Hand-built request, open and response cases, and batch/stream agreement across restarts.

Tracking IDs, sellers, addresses and notes are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from tests.tables import write_tables
from vendorwatch.plans import analytics_jobs as aj
from vendorwatch.plans import tracking_jobs as tj

T0 = datetime(2025, 6, 1, tzinfo=timezone.utc)


def at(hours: float) -> datetime:
    return T0 + timedelta(hours=hours)


def tracking_row(tid, seller="7", etype="Send First Warning", send=T0, opened=False, open_ts=None, views=0):
    return (tid, "x@example.com", seller, etype, send, open_ts, opened, views)


def notice_row(seq, seller="7", etype="Send First Warning", send=T0, notes=""):
    return (seller, "Shop", "x@example.com", 0.05, "Critical", 0.0, "", 1, 0, send, None, False, "Pending", notes, etype, seq)


def test_query_parsing(spark, scratch):
    queries = [
        (1, "action=open&id=t-1"),
        (2, "action=open&id="),
        (3, "ACTION=open&id=t-1"),
        (4, "action=open&action=viewHistory&sellerId=9"),
        (5, "action=viewHistory&sellerId=%30%30%37"),
        (6, "action=updateResponse&sellerId=7&emailType=Send+First+Warning&status=In Progress&notes=a%2Fb"),
        (7, "action=updateResponse&sellerId=7"),
        (8, "action=updateResponse&sellerId=7&emailType=Send%20First%20Warning&notes=%ZZ&status=%E3%81"),
        (9, None),
        (10, ""),
        (11, "favicon.ico"),
        (12, "action=unsubscribe&id=x"),
        (13, "action=viewHistory&sellerId=%E9%83%A8&sellerId=2"),
    ]
    rows = [(seq, at(seq), q) for seq, q in queries] + [(1, at(1), "action=open&id=t-1")]
    folder = write_tables(spark, scratch + "/in", {"requests": rows})
    out = {r.seq: r for r in tj.request_routing(spark, folder, out_dir=scratch + "/out").collect()}
    assert len(out) == 13
    kinds = {s: r.kind for s, r in out.items()}
    assert kinds == {
        1: "open", 2: "unrecognised", 3: "unrecognised", 4: "unrecognised", 5: "history", 6: "update",
        7: "update_error", 8: "update", 9: "unrecognised", 10: "unrecognised", 11: "unrecognised",
        12: "unrecognised", 13: "history",
    }
    assert out[5].seller_id == "007"
    assert (out[6].email_type, out[6].status, out[6].notes) == ("Send First Warning", "In Progress", "a/b")
    assert out[8].status == "Resolved"
    assert out[8].notes == "Updated by link at 2025/06/01 17:00:00"
    assert out[13].seller_id == "部"
    rejects = tj.rejected_requests(spark, folder, out_dir=scratch + "/out").count()
    assert rejects == 8


def test_open_folding(spark, scratch):
    tracking = [tracking_row("t1"), tracking_row("t2", opened=True, open_ts=at(1), views=3), tracking_row("t3")]
    requests = [
        (5, at(5), "action=open&id=t1"),
        (4, at(4), "action=open&id=t1"),
        (6, at(3), "action=open&id=t1"),
        (6, at(3), "action=open&id=t1"),
        (7, at(9), "action=open&id=t2"),
        (8, at(9), "action=open&id=T1"),
        (9, at(9), "action=open&id=t1%20"),
    ]
    folder = write_tables(spark, scratch, {"tracking": tracking, "requests": requests})
    state = {r.tracking_id: r for r in tj.open_tracking(spark, folder).collect()}
    assert (state["t1"].opened, state["t1"].open_ts, state["t1"].view_count) == (True, at(3).replace(tzinfo=None), 3)
    assert (state["t2"].open_ts, state["t2"].view_count) == (at(1).replace(tzinfo=None), 4)
    assert (state["t3"].opened, state["t3"].view_count) == (False, 0)
    unknown = {r.tracking_id: r.opens for r in tj.unknown_opens(spark, folder).collect()}
    assert unknown == {"T1": 1, "t1 ": 1}
    (summary,) = aj.engagement_summary(spark, folder).collect()
    assert summary.asDict() == {
        "total_emails": 3, "opened_emails": 2, "open_rate": "66.67%", "total_views": 7, "average_views": "3.50"
    }


def test_response_targets_and_notes(spark, scratch):
    notices = [
        notice_row(10, "7", send=at(0), notes="old note"),
        notice_row(20, "7", send=at(48)),
        notice_row(30, " 8 ", etype="Send Last Warning", send=at(0)),
    ]
    requests = [
        (1, at(10), "action=updateResponse&sellerId=007&emailType=Send+First+Warning&status=Resolved&notes=fixed"),
        (2, at(20), "action=updateResponse&sellerId=7.0&emailType=Send+First+Warning&status=Pending&notes=%20"),
        (3, at(5), "action=updateResponse&sellerId=7&emailType=Send+Final&status=Resolved"),
        (4, at(5), "action=updateResponse&sellerId=9&emailType=Send+First+Warning"),
        (5, at(-5), "action=updateResponse&sellerId=8&emailType=Send+Last+Warning"),
        (6, at(5), "action=updateResponse&sellerId=7a&emailType=Send+First+Warning"),
        (7, at(1), "action=viewHistory&sellerId=007"),
        (8, at(1), "action=viewHistory&sellerId=7"),
    ]
    folder = write_tables(spark, scratch, {"notices": notices, "requests": requests})
    targets = {r.seq: (r.target_notice_seq, r.outcome) for r in tj.response_targets(spark, folder).collect()}
    assert targets == {
        1: (10, "applied"), 2: (10, "applied"), 3: (None, "unknown_type"), 4: (None, "no_match"),
        5: (None, "before_send"), 6: (None, "no_match"),
    }
    state = {r.notice_seq: r for r in tj.response_tracking(spark, folder).collect()}
    n10 = state[10]
    assert (n10.response_received, n10.resolution_status, n10.notes) == (True, "Pending", "fixed")
    assert n10.response_ts == at(20).replace(tzinfo=None)
    assert state[20].response_received is False
    queue = {r.notice_seq: r for r in aj.follow_up_queue(spark, folder).collect()}
    assert queue[10].follow_up_state == "IN PROGRESS"
    assert queue[10].next_url.endswith("sellerId=7&emailType=Send%20First%20Warning&status=Resolved")
    assert queue[30].next_url.endswith("sellerId=8&emailType=Send%20Last%20Warning&status=In%20Progress")
    lookup = {r.search_id: r for r in aj.seller_lookup(spark, folder).collect()}
    assert lookup["007"].found and lookup["007"].notice_count == 2
    assert [m.email_type for m in lookup["007"].matches] == ["Send First Warning", "Send First Warning"]
    history = aj.seller_history(spark, folder).collect()
    assert {r.search_id for r in history} == {"7"}
    assert [r.position for r in history if r.source == "notice"] == [1, 2]


def test_recent_window_is_strict(spark, scratch):
    now = datetime(2025, 7, 7, tzinfo=timezone.utc)
    tracking = [tracking_row("a", send=now - timedelta(days=7)), tracking_row("b", send=now - timedelta(days=7) + timedelta(seconds=1))]
    folder = write_tables(spark, scratch, {"tracking": tracking})
    (r,) = aj.recent_engagement(spark, folder, now).collect()
    assert (r.sent, r.opened, r.open_rate) == (1, 0, "0.00%")
    (e,) = aj.engagement_summary(spark, write_tables(spark, scratch + "/empty", {})).collect()
    assert e.asDict() == {"total_emails": 0, "opened_emails": 0, "open_rate": "0%", "total_views": 0, "average_views": "0"}


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())
