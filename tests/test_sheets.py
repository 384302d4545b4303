"""Ledgers survive the way through spreadsheet exports, and entries that don't fit are set aside."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql.types import LongType, StructField, StructType

from vendorwatch.config import DEFAULT_POLICY, SUSPENSION
from vendorwatch.plans.import_jobs import LOG, import_ledgers
from vendorwatch.schemas import TRACKING
from vendorwatch.sources.sheets import write_sheet

ZONE = DEFAULT_POLICY.display_tz
AT = datetime(2025, 3, 17, 15, 30, 59, 999_000, tzinfo=timezone.utc)
# Made-up texts that are hard to keep in comma-separated files.
TEXTS = ['a,b', '"', '""x"', " outer ", "line\nbreak", "dos\r\nbreak", "\r", "back\\slash\\", '\\"', "", None, "'", "　日本語 😀", "#", "\n", "=1+1", "\t"]


def entry(text, n=1):
    return (text, text, text, 0.1 + n, text, None, text, n, None, AT, None, n % 2 == 0, text, text)


def written(folder: str) -> str:
    return "".join(p.read_text(encoding="utf-8") for p in sorted(Path(folder).glob("part-*")))


def test_texts_and_order_survive(spark, scratch):
    rows = [(*entry(text, n), n) for n, text in enumerate(TEXTS * 20)]
    log = spark.createDataFrame(rows, StructType([*LOG.fields, StructField("at", LongType())]))
    write_sheet(log.repartition(5), f"{scratch}/log", LOG.names, ["at"], ZONE)
    write_sheet(spark.createDataFrame([], TRACKING), f"{scratch}/tracking", TRACKING.names, ["send_ts"], ZONE)
    found = import_ledgers(spark, {SUSPENSION: f"{scratch}/log"}, f"{scratch}/tracking", scratch)
    got = sorted(map(tuple, found.collect()), key=lambda r: r[1])
    assert [r[1] for r in got] == list(range(1, len(rows) + 1))
    assert [r[2] for r in got] == [r[-1] for r in got] == [t or "" for t in TEXTS * 20]
    assert [r[5] for r in got] == [r[3] for r in rows] and [r[13] for r in got] == [r[11] for r in rows]
    assert found.selectExpr("date_format(send_ts, 'yyyy-MM-dd HH:mm:ss.SSS')").distinct().collect() == [("2025-03-17 15:30:59.000",)]
    write_sheet(found, f"{scratch}/again", LOG.names, ["log_position"], ZONE)
    assert written(f"{scratch}/again").replace(header(), "") == written(f"{scratch}/log").replace(header(), "")


def header() -> str:
    return ",".join(f'"{c}"' for c in LOG.names) + "\n"


def test_entries_that_do_not_fit_are_set_aside(spark, scratch):
    good = 's,n,a@b.jp,0.5,x,,y,1,2,2025/03/18 00:30:59,,Yes,Pending,"kept, whole"'
    bad = [good.replace("0.5", "half"), good.replace("2025/03/18", "18 March"), good.replace("Yes", "maybe"), "too,few"]
    Path(f"{scratch}/log.csv").write_text("\n".join([header().strip(), bad[0], good, *bad[1:], good, ""]), encoding="utf-8")
    write_sheet(spark.createDataFrame([], TRACKING), f"{scratch}/tracking", TRACKING.names, ["send_ts"], ZONE)
    found = import_ledgers(spark, {SUSPENSION: f"{scratch}/log.csv"}, f"{scratch}/tracking", f"{scratch}/out")
    assert sorted((r.log_position, r.notes) for r in found.collect()) == [(2, "kept, whole"), (6, "kept, whole")]
    assert spark.read.parquet(f"{scratch}/out/notices/rows").filter("not fits").count() == 4
