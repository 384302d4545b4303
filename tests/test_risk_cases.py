"""Hand-worked cases for linked sellers and breach forecasts."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

import pytest

from tests.tables import write_tables
from vendorwatch.operators.groups import connected_groups
from vendorwatch.plans import risk_jobs

T0 = datetime(2025, 6, 16, tzinfo=timezone.utc)
ANCHOR = date(2025, 6, 16)


def snapshot(seller, day, defective):
    return (day, "JP", seller, "x", defective, 0, 100, T0)


def test_groups_equal_union_find(spark):
    """A long chain, a value that half of all members share, repeated pairs and loners."""
    draw = random.Random(3)
    pairs = [(f"c{i:03}", f"link{j}") for i in range(200) for j in (i, i + 1)]
    pairs += [(f"h{i}", "hot") for i in range(500)] * 2
    pairs += [(f"r{draw.randrange(300)}", f"v{draw.randrange(400)}") for _ in range(250)] + [("alone", "own")]
    parent = {x: x for pair in pairs for x in (pair[0], "=" + pair[1])}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for member, value in pairs:
        parent[root(member)] = root("=" + value)
    groups: dict[str, list[str]] = {}
    for member in {m for m, _ in pairs}:
        groups.setdefault(root(member), []).append(member)
    expected = {m: min(g) for g in groups.values() if len(g) > 1 for m in g}
    rows = spark.createDataFrame(pairs, "seller string, address string")
    found = connected_groups(rows, "seller", "address").collect()
    assert len(found) == len(expected) and dict(map(tuple, found)) == expected
    assert connected_groups(rows.filter("seller = 'alone'"), "seller", "address").collect() == []


def test_linked_sellers(spark, scratch):
    failing = [snapshot("b", ANCHOR - timedelta(7 * n), 50) for n in range(5)]
    contacts = [
        (" a ", "X@mail.jp, y@mail.jp"), ("b", "x@mail.jp"), ("c", "y@mail.jp,z@mail.jp"), ("c", "z@mail.jp"),
        ("d", "no address"), ("e", "no address"), (" ", "x@mail.jp"), ("f", None), ("g", "own@mail.jp"),
    ]
    folder = write_tables(spark, scratch, {"kpi_snapshots": failing, "contacts": contacts})
    found = sorted(map(tuple, risk_jobs.linked_sellers(spark, folder).collect()))
    assert found == [("a", "a", 3, False, 1), ("b", "a", 3, True, 1), ("c", "a", 3, False, 1)]


def test_forecast_learns_from_the_past_alone(spark, scratch):
    weeks = [ANCHOR - timedelta(7 * n) for n in range(12)]
    rows = [snapshot(f"bad{i}", day, 50) for i in range(10) for day in weeks]
    rows += [snapshot(f"good{i}", day, 0) for i in range(10) for day in weeks]
    rows += [snapshot("new", ANCHOR, 50), snapshot("gone", weeks[3], 50)]
    folder = write_tables(spark, scratch, {"kpi_snapshots": rows})
    found = dict(map(tuple, risk_jobs.breach_forecast(spark, folder).collect()))
    assert set(found) == {f"{kind}{i}" for kind in ("bad", "good") for i in range(10)} | {"new"}
    assert found["bad0"] > 0.95 and found["good0"] < 0.05 and 0.5 < found["new"] <= 1
    later = [snapshot(f"bad{i}", ANCHOR + timedelta(7), 0) for i in range(10)]
    folder = write_tables(spark, f"{scratch}/later", {"kpi_snapshots": rows + later})
    assert dict(map(tuple, risk_jobs.breach_forecast(spark, folder).collect())) == pytest.approx(found)


def test_forecast_without_history(spark, scratch):
    folder = write_tables(spark, scratch, {"kpi_snapshots": [snapshot("new", ANCHOR, 50)]})
    assert list(map(tuple, risk_jobs.breach_forecast(spark, folder).collect())) == [("new", 0.5)]
