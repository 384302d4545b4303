"""Weekly scoring that reads only what was loaded since the last run."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from vendorwatch.config import DEFAULT_POLICY, Policy
from vendorwatch.functions.dates import anchor_monday_py
from vendorwatch.operators.scoring import escalated, summed_counts, tracked_snapshots, with_breaches
from vendorwatch.operators.streaks import SUMMARY, joined, summaries
from vendorwatch.schemas import WEEKLY_COUNTS
from vendorwatch.session import job_dir
from vendorwatch.sources.tables import read_table
from vendorwatch.streaming.batch_tables import BatchTable


def _merged_counts(rows: DataFrame) -> DataFrame:
    counts = WEEKLY_COUNTS.fieldNames()[2:]
    return rows.groupBy("seller_id", "date_kpi").agg(*[F.sum(c).alias(c) for c in counts])


def score_week(
    spark: SparkSession,
    tables_dir: str,
    as_of: date,
    loaded_after: datetime | None,
    loaded_until: datetime,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """The escalation state of every seller in the anchor week, from the snapshots loaded since the last run.

    Give the last run's `loaded_until` as `loaded_after`, and None to the first run.
    Runs go from week to week; a week may be run again. Rows in the window are added
    to stored counts per seller and week. Sellers whose past weeks got late rows are
    summed up again from these counts. For all others the new week joins the stored
    summary of their streaks. The result has the columns of `weekly_state` that the
    report needs, and equals a full pass over everything loaded by then.
    """
    root, anchor = out_dir or job_dir(spark, "score_week", tables_dir), anchor_monday_py(as_of)
    number = (anchor - anchor_monday_py(policy.tracking_start)).days // 7
    names = [m.name for m in policy.metrics]
    fields = [StructField("seller_id", StringType()), StructField("date_kpi", DateType())]
    summary = spark.range(0).select(F.lit(None).cast(SUMMARY).alias("s")).schema["s"].dataType
    streak_schema = StructType([*fields, *[StructField(n, summary) for n in names]])

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("seller_id").agg(F.max(F.struct("date_kpi", "run", *names)).alias("s")).select("seller_id", "s.*")

    counts = BatchTable(spark, f"{root}/counts", WEEKLY_COUNTS, _merged_counts)
    # A seller's summary may be replaced without a new week, so the newest run decides between equal weeks.
    streaks = BatchTable(spark, f"{root}/streaks", StructType([*streak_schema.fields, StructField("run", DateType())]), newest)

    kpi = read_table(spark, tables_dir, "kpi_snapshots").filter(F.col("loaded_at") <= F.lit(loaded_until))
    if loaded_after is not None:
        kpi = kpi.filter(F.col("loaded_at") > F.lit(loaded_after))
    loaded = tracked_snapshots(kpi, policy, None)
    counts.add(summed_counts(loaded, policy), number)

    known = with_breaches(counts.state(number + 1).filter(F.col("date_kpi") <= F.lit(anchor)), policy)
    before = anchor - timedelta(days=7)
    late = counts.batch(number).filter(F.col("date_kpi") <= F.lit(before)).select("seller_id").distinct()
    week = known.filter(F.col("date_kpi") == F.lit(anchor))
    again = summaries(known.join(late, "seller_id", "left_semi"), policy)
    fresh = summaries(week.join(late, "seller_id", "left_anti"), policy)
    earlier = streaks.state(number).select("seller_id", *[F.col(n).alias(f"old_{n}") for n in names])
    grown = fresh.join(earlier, "seller_id", "left").select(
        "seller_id", "date_kpi", *[joined(F.col(f"old_{n}"), F.col(n)).alias(n) for n in names]
    )
    streaks.add(again.unionByName(grown).withColumn("run", F.lit(anchor)), number)
    state = week.join(streaks.state(number + 1).drop("date_kpi", "run"), "seller_id")
    return escalated(state.select("*", *[F.col(f"{n}.latest").alias(f"{n}_latest") for n in names]).drop(*names), policy)
