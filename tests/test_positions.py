"""Row numbers are complete and unique whatever the partitions, and notify retries add nothing."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from vendorwatch.operators.common import group_position
from vendorwatch.plans import analytics_jobs, notify_jobs


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_every_row_gets_one_position(spark, coalesce):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesce)
    try:
        rows = spark.range(400_000, numPartitions=7).select(
            F.when(F.col("id") % 10 < 8, "hot").when(F.col("id") % 10 == 8, "b").alias("g"),
            (F.xxhash64("id") % 1_000_003).alias("value"),
            "id",
            F.repeat(F.lit("payload"), 5).alias("payload"),
        )
        numbered = group_position(rows, ["g"], [F.floor(F.col("value") / 5000)], [F.col("value"), F.col("id")])
        found = numbered.groupBy("g").agg(
            F.count("*").alias("n"), F.countDistinct("position").alias("d"), F.min("position").alias("a"), F.max("position").alias("z")
        )
        assert {r.g: tuple(r)[1:] for r in found.collect()} == {
            g: (n, n, 1, n) for g, n in (("hot", 320_000), ("b", 40_000), (None, 40_000))
        }
    finally:
        spark.conf.set(setting, before)


def test_history_keeps_every_row(spark, sf001):
    found = analytics_jobs.seller_history(spark, sf001).groupBy("search_id", "source").agg(
        F.count("*").alias("n"), F.countDistinct("position").alias("d"), F.max("position").alias("z")
    )
    assert found.filter("n <> d or n <> z").count() == 0


def test_a_retry_at_a_later_time_adds_nothing(spark, sf0001, scratch):
    paths = {name: f"{scratch}/{name}" for name in ("outbox", "tracking", "notices")}
    sent = datetime(2025, 6, 16, tzinfo=timezone.utc)
    counts = []
    for minutes in (0, 10):
        notify_jobs.notification_run(spark, sf0001, sent + timedelta(minutes=minutes), paths=paths)
        counts.append([spark.read.parquet(p).count() for p in paths.values()])
    assert counts[0] == counts[1] and min(counts[0]) > 0
