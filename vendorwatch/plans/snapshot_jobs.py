"""What lies behind the scores: the product lines that cause a breach, and snapshots that were loaded more than once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorwatch.config import DEFAULT_AS_OF, DEFAULT_POLICY, NO_ACTION, Policy
from vendorwatch.functions.dates import anchor_monday_py
from vendorwatch.functions.ids import trim_ws
from vendorwatch.functions.numbers import half_up_rate
from vendorwatch.operators.scoring import breach_flag, tracked_snapshots, weekly_state
from vendorwatch.schemas import KPI_SNAPSHOTS
from vendorwatch.session import job_dir
from vendorwatch.sources.sinks import add_version
from vendorwatch.sources.tables import read_table


def breach_drivers(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Which product lines are behind each current breach, and whether the seller would pass without them.

    One row per breached metric and product line of the seller, lines without issues included.
    """
    anchor = anchor_monday_py(as_of)
    kpi = read_table(spark, tables_dir, "kpi_snapshots").filter(F.col("date_kpi") == F.lit(anchor))
    counts = {"delivered": policy.delivered_column, **{m.name: m.issue_column for m in policy.metrics}}
    lines = tracked_snapshots(kpi, policy, anchor).groupBy("seller_id", "product_line").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(n) for n, c in counts.items()]
    )
    # One row per product line is left, so a seller's window is small however many snapshots it has.
    seller = Window.partitionBy("seller_id")
    lines = lines.select("*", *[F.sum(n).over(seller).alias(f"all_{n}") for n in counts])
    metrics = [
        F.struct(
            F.lit(m.name).alias("metric"), F.lit(m.breach_rate).alias("limit"), F.col(m.name).alias("issues"), F.col(f"all_{m.name}").alias("total")
        )
        for m in policy.metrics
    ]
    rows = lines.select("seller_id", "product_line", "delivered", "all_delivered", F.explode(F.array(*metrics)).alias("m")).select(
        "seller_id", "product_line", "delivered", "all_delivered", "m.*"
    )

    def failed(issues, delivered):
        return breach_flag(issues, half_up_rate(issues, delivered), F.col("limit"), policy.min_issues)

    return rows.filter(failed(F.col("total"), F.col("all_delivered"))).select(
        "seller_id",
        "metric",
        "product_line",
        "issues",
        "delivered",
        half_up_rate(F.col("issues"), F.col("delivered")).alias("line_rate"),
        (F.col("issues") / F.col("total")).alias("issue_share"),
        (~failed(F.col("total") - F.col("issues"), F.col("all_delivered") - F.col("delivered"))).alias("passes_without"),
    )


def snapshot_correction(
    spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY, out_dir: str | None = None
) -> DataFrame:
    """Notices that double loads and restated snapshots had caused, hidden or changed, since scoring sums all rows.

    Of each date, market, seller and product line the row loaded last is right. Those
    rows and the superseded ones are stored apart. Returns the weeks in which a
    seller's action differs between both ways of counting; only sellers with a
    superseded row can differ, so only they are scored twice.
    """
    kpi = read_table(spark, tables_dir, "kpi_snapshots").withColumn("seller", trim_ws("seller_id"))
    order = ["loaded_at", *(m.issue_column for m in policy.metrics), policy.delivered_column]
    same = Window.partitionBy("date_kpi", "market", "seller", "product_line").orderBy(*[F.desc_nulls_last(c) for c in order])
    ranked = kpi.withColumn("superseded", F.row_number().over(same) > 1).drop("seller")
    stored = add_version(ranked, out_dir or job_dir(spark, "snapshot_correction", tables_dir), ["superseded"], [])
    repeated = stored.filter("superseded").select(trim_ws("seller_id").alias("seller")).distinct()
    affected = stored.join(repeated, trim_ws("seller_id") == F.col("seller"), "left_semi")

    def actions(rows: DataFrame, name: str) -> DataFrame:
        action = F.when(F.col("listed"), F.col("final_action")).otherwise(NO_ACTION)
        state = weekly_state(rows.select(*KPI_SNAPSHOTS.fieldNames()), policy, None).filter("in_history")
        return state.select("date_kpi", "seller_id", action.alias(name))

    # Every key keeps a row, so both versions have the same sellers and weeks.
    both = actions(affected, "summed_action").join(actions(affected.filter("not superseded"), "corrected_action"), ["date_kpi", "seller_id"])
    impact = F.when(F.col("corrected_action") == NO_ACTION, "unfounded").when(F.col("summed_action") == NO_ACTION, "missed")
    return both.filter("summed_action <> corrected_action").withColumn("impact", impact.otherwise("changed"))
