"""Reviews of the escalation process: do notices work, were they right, and what would other thresholds do.

The scoring jobs say what to do each week. These look back over all tracked
weeks, most of them through the sellers' status timeline.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorwatch.config import DEFAULT_POLICY, NO_ACTION, NOTICE_ACTIONS, SUSPENSION, Policy
from vendorwatch.functions.ids import display_id, loose_id_key, trim_ws
from vendorwatch.functions.text import is_valid_email
from vendorwatch.operators.scoring import tracked_snapshots, weekly_state
from vendorwatch.operators.tracking import UPDATE
from vendorwatch.plans.notify_jobs import report_normalization
from vendorwatch.plans.scoring_jobs import seller_status_timeline
from vendorwatch.plans.tracking_jobs import routed_requests
from vendorwatch.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SECONDS_PER_DAY = 86_400
#: Days from an anchor's midnight to the time by which its notices are out.
DAYS_TO_SEND = 2


def _step(action: Column) -> Column:
    """0 for no notice, then 1 to 3 by rising severity; texts that name no notice send nothing."""
    return F.coalesce(F.array_position(F.array(*map(F.lit, NOTICE_ACTIONS)), action), F.lit(0)).cast("int")


def _action(step: Column) -> Column:
    return F.get(F.array(*map(F.lit, (NO_ACTION, *NOTICE_ACTIONS))), step)


def notice_effectiveness(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Of the sellers due each notice, how many recover and how many reach a more severe step first.

    The earliest later week that is free of failures, or listed with a more severe
    notice, decides a case; without one it stays open.
    """
    later = Window.partitionBy("seller_id").orderBy("date_kpi").rowsBetween(1, Window.unboundedFollowing)
    longest = F.greatest("effective_defective_streak", "effective_appearance_streak")
    rows = seller_status_timeline(spark, tables_dir, policy).select(
        "seller_id",
        "date_kpi",
        F.when(F.col("listed"), _step(F.col("final_email_action"))).otherwise(0).alias("step"),
        (longest == 0).alias("clean"),
    )
    worse = [F.min(F.when(F.col("step") > n, F.col("date_kpi"))).over(later) for n in range(1, len(NOTICE_ACTIONS) + 1)]
    decided = rows.select(
        "*", F.min(F.when(F.col("clean"), F.col("date_kpi"))).over(later).alias("clean_on"), F.array(*worse).alias("worse_on")
    )
    cases = decided.filter("step > 0").withColumn("worse_on", F.get("worse_on", F.col("step") - 1))
    recovered = F.col("clean_on").isNotNull() & F.coalesce(F.col("clean_on") < F.col("worse_on"), F.lit(True))
    cases = cases.select(
        _action(F.col("step")).alias("email_type"),
        F.when(recovered, "recovered").when(F.col("worse_on").isNotNull(), "escalated").otherwise("open").alias("outcome"),
        F.when(recovered, F.datediff("clean_on", "date_kpi") / 7).alias("weeks"),
    )
    # A row without an outcome for each notice, so that notices without cases are listed too.
    none = spark.range(1).select(F.explode(F.array(*map(F.lit, NOTICE_ACTIONS))).alias("email_type"))
    return cases.unionByName(none, allowMissingColumns=True).groupBy("email_type").agg(
        F.count("outcome").alias("cases"),
        F.count_if(F.col("outcome") == "recovered").alias("recovered"),
        F.count_if(F.col("outcome") == "escalated").alias("escalated"),
        F.count_if(F.col("outcome") == "open").alias("open_cases"),
        F.avg("weeks").alias("avg_weeks_to_recover"),
    )


def repeat_offenders(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sellers that received a suspension notice and later began to fail again.

    The notice ledger holds display IDs, so a notice counts for every seller shown
    under its ID. Only runs that start after the first notice count.
    """
    notices = read_table(spark, tables_dir, "notices").filter(F.col("email_type") == SUSPENSION)
    first = notices.groupBy(trim_ws("seller_id").alias("shown_as")).agg(F.min("send_ts").alias("first_suspension_ts"))
    starts = seller_status_timeline(spark, tables_dir, policy).filter(
        (F.col("effective_defective_streak") == 1) | (F.col("effective_appearance_streak") == 1)
    )
    starts = starts.select("seller_id", "date_kpi", display_id("seller_id", policy.id_suffix).alias("shown_as"))
    midnight = F.unix_date("date_kpi").cast("long") * (SECONDS_PER_DAY * 1_000_000)
    again = starts.join(first, "shown_as").filter(midnight > F.unix_micros("first_suspension_ts"))
    return again.groupBy("seller_id", "first_suspension_ts").agg(
        F.min("date_kpi").alias("failed_again_on"), F.count("*").alias("new_runs")
    )


def suspension_register(
    spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY, suspended_days: int = 30
) -> DataFrame:
    """Which sellers are suspended, from when and at least until when, by the notices that were not settled in time.

    A suspension starts when the time to settle a notice is over. A response with the
    status 'Resolved', stored or in the request log, settles every notice of the seller
    that it comes in time for. Suspensions that overlap or touch are one.
    """
    notices = read_table(spark, tables_dir, "notices").filter(F.col("email_type") == SUSPENSION)
    updates = routed_requests(spark, tables_dir, policy).filter((F.col("kind") == UPDATE) & (F.col("email_type") == SUSPENSION))
    stored = notices.filter(F.col("response_received") & (F.col("resolution_status") == "Resolved"))
    key = loose_id_key(F.col("seller_id")).alias("key")
    settled = updates.filter(F.col("status") == "Resolved").select(key, F.unix_micros("ts").alias("at"))
    settled = settled.unionByName(stored.select(key, F.unix_micros("response_ts").alias("at"))).distinct()
    # Recipients of one notice share its time, so few rows are left of a seller.
    sent = notices.select(trim_ws("seller_id").alias("seller_id"), key, F.unix_micros("send_ts").alias("at")).distinct()
    events = sent.unionByName(settled.withColumn("settled", F.col("at")), allowMissingColumns=True)
    later = Window.partitionBy("key").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    to_settle, length = policy.suspension_hours * 3_600_000_000, suspended_days * SECONDS_PER_DAY * 1_000_000
    events = events.withColumn("answer", F.min("settled").over(later)).filter("seller_id is not null")
    late = events.filter(F.col("answer").isNull() | (F.col("answer") > F.col("at") + to_settle))
    starts = late.select("seller_id", (F.col("at") + to_settle).alias("start"))
    seller = Window.partitionBy("seller_id").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(seller) > length, F.lit(True)).cast("int")
    numbered = starts.withColumn("new", apart).withColumn("number", F.sum("new").over(seller))
    return numbered.groupBy("seller_id", "number").agg(
        F.timestamp_micros(F.min("start")).alias("suspended_from"), F.timestamp_micros(F.max("start") + length).alias("earliest_return")
    ).drop("number")


def report_audit(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sellers whose notice in the hand-edited report was added, removed or changed against scoring."""
    report = report_normalization(spark, tables_dir).select(
        "date_kpi", trim_ws("seller_id").alias("seller_id"), _step(F.col("final_email_action")).alias("report"), F.lit(0).alias("computed")
    )
    computed = seller_status_timeline(spark, tables_dir, policy).filter("listed").select(
        "date_kpi",
        display_id("seller_id", policy.id_suffix).alias("seller_id"),
        F.lit(0).alias("report"),
        _step(F.col("final_email_action")).alias("computed"),
    )
    both = report.unionByName(computed).groupBy("date_kpi", "seller_id")
    differing = both.agg(F.max("report").alias("report"), F.max("computed").alias("computed")).filter("report <> computed")
    return differing.select(
        "date_kpi",
        "seller_id",
        _action(F.col("report")).alias("report_action"),
        _action(F.col("computed")).alias("computed_action"),
        F.when(F.col("computed") == 0, "added").when(F.col("report") == 0, "removed").otherwise("changed").alias("difference"),
    )


def policy_what_if(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Escalation volume if only critical rates counted as breaches, for either metric, both or none.

    The policies differ after the aggregate by seller and week, so they share its scan and shuffle.
    """
    versions = []
    for rates in product(*[(m.breach_rate, m.critical_rate) for m in policy.metrics]):
        metrics = tuple(replace(m, breach_rate=rate) for m, rate in zip(policy.metrics, rates))
        thresholds = [F.lit(m.breach_rate).alias(f"{m.name}_threshold") for m in metrics]
        listed = seller_status_timeline(spark, tables_dir, replace(policy, metrics=metrics)).filter("listed")
        versions.append(listed.select(*thresholds, "final_email_action", "seller_id"))
        # A row without a seller for each action, so that actions nobody is due are listed too.
        actions = F.explode(F.array(*map(F.lit, (NO_ACTION, *NOTICE_ACTIONS)))).alias("final_email_action")
        versions.append(spark.range(1).select(*thresholds, actions, F.lit(None).cast("string").alias("seller_id")))
    return reduce(DataFrame.unionByName, versions).groupBy(*[f"{m.name}_threshold" for m in policy.metrics], "final_email_action").agg(
        F.count("seller_id").alias("listed_rows"), F.count_distinct("seller_id").alias("sellers")
    )


def late_data_impact(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Notices that a weekly run missed, sent without cause or sent at the wrong step because rows loaded after it.

    Sellers without late rows can't differ and are left out early. For the others
    each week is scored once more from what was loaded by then, as if it were a
    seller of its own. That takes a row per pair of weeks, from sums by week and
    load time, however many snapshots a seller has.
    """
    kpi = read_table(spark, tables_dir, "kpi_snapshots")
    counts = [policy.delivered_column, *(m.issue_column for m in policy.metrics)]
    loaded_on = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / SECONDS_PER_DAY).cast("int"))
    # The first date whose run knows a row; none for rows without a load time.
    known_from = F.when(F.col("loaded_at").isNotNull(), F.greatest("date_kpi", F.date_sub(loaded_on, DAYS_TO_SEND - 1)))
    loads = tracked_snapshots(kpi, policy, None).groupBy("seller_id", F.col("date_kpi").alias("week"), known_from.alias("known_from"))
    loads = loads.agg(*[F.sum(c).alias(c) for c in counts])
    late = loads.filter(F.col("known_from").isNull() | (F.col("known_from") > F.col("week"))).select("seller_id").distinct()

    action = F.when(F.col("listed"), F.col("final_action")).otherwise(NO_ACTION)
    final = weekly_state(kpi, policy, None).join(late, "seller_id", "left_semi")
    final = final.select("date_kpi", "seller_id", action.alias("final_action"))
    at_run = final.select("seller_id", "date_kpi").join(loads, "seller_id").filter("week <= date_kpi and known_from <= date_kpi")
    anchor, seller = F.left("seller_id", F.lit(10)).cast("date"), F.substring("seller_id", 12, 1 << 30)
    at_run = at_run.select(
        F.concat_ws(" ", F.col("date_kpi").cast("string"), "seller_id").alias("seller_id"),
        F.col("week").alias("date_kpi"),
        F.lit(policy.market).alias("market"),
        *counts,
    )
    known = weekly_state(at_run, policy, None).filter(F.col("date_kpi") == anchor)
    known = known.select("date_kpi", seller.alias("seller_id"), action.alias("known_action"))
    both = final.join(known, ["date_kpi", "seller_id"], "left").withColumn("known_action", F.coalesce("known_action", F.lit(NO_ACTION)))
    impact = F.when(F.col("known_action") == NO_ACTION, "missed").when(F.col("final_action") == NO_ACTION, "unfounded")
    return both.filter("known_action <> final_action").select(
        "date_kpi", "seller_id", "known_action", "final_action", impact.otherwise("changed").alias("impact")
    )


def outbox_recipients_per_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid recipients per seller across notify runs, and how often its address list changed.

    A list is the set of valid addresses queued for a seller in one run; the case
    of A-Z, order and repeats don't matter. Only one run's list is ever held in a row.
    """
    queued = read_table(spark, tables_dir, "outbox").filter(is_valid_email("recipient"))
    address = F.translate(trim_ws("recipient"), UPPER, LOWER)
    queued = queued.select(trim_ws("seller_id").alias("seller_id"), "queued_ts", address.alias("recipient"))
    lists = queued.groupBy("seller_id", "queued_ts").agg(F.sort_array(F.collect_set("recipient")).alias("list"))
    before = F.lag("list").over(Window.partitionBy("seller_id").orderBy("queued_ts"))
    runs = lists.select("seller_id", F.lit(1).alias("run"), F.when(F.col("list") != before, F.col("queued_ts")).alias("changed_ts"))
    recipients = queued.select("seller_id", "recipient").distinct()
    return runs.unionByName(recipients, allowMissingColumns=True).groupBy("seller_id").agg(
        F.count("run").alias("runs"),
        F.count("recipient").alias("recipients"),
        F.count("changed_ts").alias("list_changes"),
        F.max("changed_ts").alias("last_change_ts"),
    )
