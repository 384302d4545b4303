"""The latency reports against a plain Python computation over the same ledger state."""

from __future__ import annotations

import math
from collections import defaultdict

from vendorwatch.plans import analytics_jobs as aj
from vendorwatch.plans import tracking_jobs as tj


def brute_force(rows, start, end, reached):
    out = defaultdict(lambda: {"n": 0, "hit": 0, "before": 0, "hours": []})
    for r in rows:
        g = out[r.email_type]
        g["n"] += 1
        if getattr(r, reached):
            g["hit"] += 1
            s, e = getattr(r, start), getattr(r, end)
            if e is not None:
                h = (e - s).total_seconds() / 3600
                if h < 0:
                    g["before"] += 1
                else:
                    g["hours"].append(h)
    return out


def check(result, expected, prefix):
    for r in result:
        e = expected[r.email_type]
        hours = sorted(e["hours"])
        assert r[f"{prefix}_before_send"] == e["before"]
        assert r[f"{prefix}_within_24h"] == sum(h <= 24 for h in hours)
        if hours:
            assert math.isclose(r[f"avg_hours_to_{prefix}"], sum(hours) / len(hours), rel_tol=1e-9)
            lower_median = hours[math.ceil(0.5 * len(hours)) - 1]
            assert math.isclose(r[f"median_hours_to_{prefix}"], lower_median, rel_tol=1e-9)
        else:
            assert r[f"avg_hours_to_{prefix}"] is None
    assert {r.email_type for r in result} == set(expected)


def test_open_latency_matches_plain_computation(spark, sf001):
    state = tj.open_tracking(spark, sf001).collect()
    result = aj.open_latency(spark, sf001).collect()
    expected = brute_force(state, "send_ts", "open_ts", "opened")
    check(result, expected, "open")
    assert {r.email_type: (r.messages, r.opened) for r in result} == {k: (v["n"], v["hit"]) for k, v in expected.items()}


def test_response_latency_matches_plain_computation(spark, sf001):
    state = tj.response_tracking(spark, sf001).collect()
    result = aj.response_latency(spark, sf001).collect()
    expected = brute_force(state, "send_ts", "response_ts", "response_received")
    check(result, expected, "response")
