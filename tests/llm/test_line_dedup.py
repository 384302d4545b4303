"""Repeated lines, against a plain version over all lines."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from vendorwatch.llm import line_dedup

EDGE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    """Id, lines before, lines dropped and the remaining text of each row; a missing id comes before all others."""
    holders = defaultdict(set)

    def key(line):
        return line.strip(EDGE).translate(LOWER)

    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        own = -1 if doc_id is None else doc_id
        left = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == own]
        out.append((doc_id, len(lines), len(lines) - len(left), "\n".join(left)))
    return out


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(2)
    lines = [f"Line number {n} of a page that others copy" for n in range(40)] + ["short", "", "É" * 20, "é" * 20, "exactly 20 characters"[:20]]
    made = [lambda s: s, str.upper, lambda s: f" \t{s}\r", lambda s: f" {s}"]
    texts = ["\n".join(chance.choice(made)(chance.choice(lines)) for _ in range(chance.randint(1, 30))) for _ in range(40)]
    long_text = "\n".join(f"own line {n} of a very long text" if n % 97 else lines[n % 40] for n in range(20_000))
    table = [*enumerate(texts), (40, None), (41, ""), (42, "\n\n"), (43, long_text), (7, texts[3]), (7, texts[7]), (None, texts[0]), (None, texts[1])]
    return table


@pytest.mark.parametrize("share", [line_dedup.HOT_SHARE, 0.02, 2.0])
def test_dropped_lines_equal_a_plain_version(spark, rows, monkeypatch, share):
    """With a larger share, more lines are looked up by a shuffled join."""
    monkeypatch.setattr(line_dedup, "HOT_SHARE", share)
    docs = spark.createDataFrame([(i, "x", t, 5) for i, t in rows], "doc_id long, lines string, text string, n_dropped int").repartition(3)
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == ["doc_id", "lines", "text", "n_lines", "n_dropped"]
    result = [(r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in found.collect()]
    assert sorted(result, key=repr) == sorted(plain(rows), key=repr)


def test_digests_of_all_documents(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    expected = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in plain(rows)]
    assert sorted(map(tuple, line_dedup.document_lines(spark, odd_dir).collect())) == sorted(expected)


def test_a_table_without_rows(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_python_runs(spark, sf0001):
    """Built-in functions do all the work."""
    plan = line_dedup.document_lines(spark, sf0001)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
