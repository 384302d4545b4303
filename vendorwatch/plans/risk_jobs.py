"""What to watch before the next notice: sellers likely to fail soon, and sellers behind more than one ID."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorwatch.config import DEFAULT_AS_OF, DEFAULT_POLICY, SUSPENSION, Policy
from vendorwatch.functions.dates import anchor_monday_py
from vendorwatch.operators.groups import connected_groups
from vendorwatch.operators.notify import audit_addresses
from vendorwatch.operators.scoring import weekly_sums
from vendorwatch.plans.scoring_jobs import seller_status_timeline
from vendorwatch.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: How many observations the estimate of a wider class of sellers weighs in that of a narrower one.
PRIOR_WEIGHT = 20.0


def linked_sellers(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Groups of sellers that share valid contact addresses, directly or through others, and who of them was due for suspension.

    Addresses that differ only in the case of A-Z are the same. Sellers that share none have no row.
    """
    audited = audit_addresses(read_table(spark, tables_dir, "contacts")).filter("is_valid AND seller_id <> ''")
    groups = connected_groups(audited.withColumn("address", F.translate("address", UPPER, LOWER)), "seller_id", "address")
    timeline = seller_status_timeline(spark, tables_dir, policy)
    due = timeline.filter(F.col("listed") & (F.col("final_email_action") == SUSPENSION)).select("seller_id").distinct()
    members = groups.join(due.withColumn("due", F.lit(True)), "seller_id", "left").withColumn("due", F.coalesce("due", F.lit(False)))
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"), F.count_if("due").alias("group_suspensions"))
    return members.join(sizes, "group_id").select(
        "seller_id", "group_id", "group_size", F.col("due").alias("suspension_due"), "group_suspensions"
    )


def breach_forecast(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """How likely each current seller is to fail a quality metric next Monday.

    The estimate is the share of failures a week later among all earlier snapshots
    like the seller's: first those that fail or pass as it does, then those as close
    to the thresholds, then those with the same result the week before. Each narrower
    class starts from the estimate of the wider one, so small classes stay near it.
    """
    anchor = anchor_monday_py(as_of)
    sums = weekly_sums(read_table(spark, tables_dir, "kpi_snapshots"), policy, until=anchor)
    failing = F.greatest(*[F.col(f"{m.name}_flag") for m in policy.metrics])
    # 1 is the point where a metric begins to fail; both its count and its rate must get there.
    pressure = F.greatest(
        *[
            F.least(F.col(f"{m.name}_issues") / policy.min_issues, F.coalesce(f"{m.name}_rate", F.lit(0.0)) / m.breach_rate)
            for m in policy.metrics
        ]
    )
    closeness = F.floor(F.least(pressure, F.lit(4.0)) * 4)
    weeks = sums.select("seller_id", "date_kpi", "in_history", failing.alias("failing"), closeness.alias("pressure"))
    seller = Window.partitionBy("seller_id").orderBy("date_kpi")

    def neighbour(column: Callable[[str], Column], days: int) -> Column:
        return F.when(column("date_kpi").over(seller) == F.date_add("date_kpi", days), column("failing").over(seller))

    weeks = weeks.select(
        "*",
        F.coalesce(neighbour(F.lag, -7).cast("int"), F.lit(-1)).alias("before"),
        neighbour(F.lead, 7).cast("double").alias("fails"),
    )
    seen = weeks.filter("in_history AND fails IS NOT NULL")
    overall = seen.agg(F.coalesce(F.avg("fails"), F.lit(0.5)).alias("probability"))
    result = weeks.filter(F.col("date_kpi") == F.lit(anchor)).join(F.broadcast(overall))
    for keys in (["failing"], ["failing", "pressure"], ["failing", "pressure", "before"]):
        classes = seen.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("fails").alias("failed"))
        estimate = (F.coalesce("failed", F.lit(0.0)) + PRIOR_WEIGHT * F.col("probability")) / (F.coalesce("n", F.lit(0)) + PRIOR_WEIGHT)
        result = result.join(classes, keys, "left").withColumn("probability", estimate).drop("n", "failed")
    return result.select("seller_id", "probability")
