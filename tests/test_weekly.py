"""Weekly scoring from new loads alone, against full passes over all that was loaded by then."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests.tables import write_tables
from vendorwatch.config import DEFAULT_POLICY
from vendorwatch.operators.scoring import weekly_state
from vendorwatch.operators.streaks import SUMMARY, joined, one_week
from vendorwatch.plans.weekly_jobs import score_week
from vendorwatch.schemas import KPI_SNAPSHOTS

START = date(2025, 3, 10)


def test_summaries_join_at_any_cut(spark):
    """Cutting a series of weeks in two anywhere gives the same summary as adding week after week."""
    chance = random.Random(1)
    rows = []
    for n in range(60):
        flags = [chance.random() < 0.6 for _ in range(chance.randint(1, 9))]
        rows += [(n, flags[:cut], flags[cut:]) for cut in range(len(flags) + 1)]
    table = spark.createDataFrame(rows, "n int, a array<boolean>, b array<boolean>")

    def folded(column):
        numbered = F.transform(column, lambda f, i: F.struct(f.alias("f"), F.date_add(F.lit(START), i).alias("d")))
        return F.aggregate(numbered, F.lit(None).cast(SUMMARY), lambda s, w: joined(s, one_week(w["f"], w["d"])))

    both = table.select("n", folded("a").alias("a"), folded("b").alias("b"), folded(F.concat("a", "b")).alias("whole"))
    fields = ["weeks", "passes", "leading", "trailing", "latest"]
    result = both.select("whole", joined(F.col("a"), F.col("b")).alias("cut")).collect()
    assert result and all([r.whole[f] for f in fields] == [r.cut[f] for f in fields] for r in result)


def test_weeks_with_late_rows_equal_full_passes(spark, scratch):
    chance = random.Random(3)
    rows = []
    for week in range(7):
        for seller in range(30):
            for _ in range(chance.choice([0, 1, 1, 2])):
                day = START + timedelta(7 * week)
                late = chance.choice([0] * 12 + [8, 15])
                loaded = datetime(day.year, day.month, day.day, 5, tzinfo=timezone.utc) + timedelta(days=late)
                rows.append((day, "JP", f"s{seller}", "line", chance.choice([0, 3, 9]), chance.choice([0, 0, 4]), 100, loaded))
    folder = write_tables(spark, f"{scratch}/in", {"kpi_snapshots": rows})
    columns = ["seller_id", "date_kpi", "defective_eff", "appearance_eff", "defective_label", "appearance_label", "final_action", "listed"]
    last = None
    for week in (0, 1, 2, 2, 3, 4, 5, 6):
        day = START + timedelta(7 * week)
        until = datetime(day.year, day.month, day.day, 12, tzinfo=timezone.utc)
        after = last if last != until else until - timedelta(days=7)
        found = score_week(spark, folder, day, after, until, out_dir=f"{scratch}/weekly")
        known = spark.createDataFrame([r for r in rows if r[-1] <= until], KPI_SNAPSHOTS)
        full = weekly_state(known, DEFAULT_POLICY, day).filter(F.col("date_kpi") == F.lit(day))
        assert sorted(map(tuple, found.select(*columns).collect())) == sorted(map(tuple, full.select(*columns).collect())), week
        last = until
