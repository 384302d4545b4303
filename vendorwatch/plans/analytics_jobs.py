"""Reporting over the ledgers: engagement, lookups, history, follow-ups and exports.

Every job reads the ledger state that the tracking jobs derive (ledger plus
folded events), so its figures follow the request log.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.config import DEFAULT_MESSAGES, DEFAULT_POLICY, DEFAULT_STATS_TIME, MessageSettings, Policy
from vendorwatch.functions.ids import loose_id_key, trim_ws
from vendorwatch.operators.analytics import (
    engagement_per_type,
    engagement_totals,
    follow_up_links,
    follow_up_state,
    funnel,
    history_rows,
    latency_by_type,
    lookup_sellers,
    notice_sheet,
    recent_engagement_totals,
    tracking_sheet,
)
from vendorwatch.operators.tracking import HISTORY
from vendorwatch.plans.tracking_jobs import notice_state, routed_requests, stored_requests, tracking_state
from vendorwatch.sources.tables import read_table


def _search_ids(routed: DataFrame) -> DataFrame:
    history = routed.filter(F.col("kind") == F.lit(HISTORY))
    return history.select(F.col("seller_id").alias("search_id")).distinct()


def engagement_summary(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Overall open statistics of sent messages."""
    return engagement_totals(tracking_state(spark, tables_dir, policy))


def engagement_by_type(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sent, opened and open rate per notice type."""
    return engagement_per_type(tracking_state(spark, tables_dir, policy))


def recent_engagement(
    spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_STATS_TIME, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Open statistics of messages sent in the recent window before `now`."""
    return recent_engagement_totals(tracking_state(spark, tables_dir, policy), now, policy.recent_days)


def seller_lookup(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For each looked-up seller ID: whether notices exist, how many and which."""
    return lookup_sellers(_search_ids(routed_requests(spark, tables_dir, policy)), read_table(spark, tables_dir, "notices"))


def seller_history(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Message and notice timelines of each looked-up seller, newest first.

    The ledgers are reduced to the looked-up sellers before events are folded in.
    The request log says who was looked up and what was opened and answered; it is read once.
    """
    routed = stored_requests(spark, tables_dir, policy)
    search_ids = _search_ids(routed)
    sellers = search_ids.select(loose_id_key(F.col("search_id")).alias("_seller"))

    def of_sellers(ledger: str) -> DataFrame:
        rows = read_table(spark, tables_dir, ledger)
        return rows.join(sellers, loose_id_key(F.col("seller_id")) == F.col("_seller"), "left_semi")

    return history_rows(
        search_ids,
        tracking_state(spark, tables_dir, policy, of_sellers("tracking"), routed),
        notice_state(spark, tables_dir, policy, of_sellers("notices"), routed),
        policy.display_tz,
    )


def follow_up_queue(
    spark: SparkSession, tables_dir: str, settings: MessageSettings = DEFAULT_MESSAGES, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Follow-up state and next action link of every notice."""
    return follow_up_links(notice_state(spark, tables_dir, policy), settings.base_url)


def follow_up_summary(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Notices per type and follow-up state, with distinct sellers and the oldest send time."""
    notices = notice_state(spark, tables_dir, policy).withColumn("follow_up_state", follow_up_state())
    return notices.groupBy("email_type", "follow_up_state").agg(
        F.count(F.lit(1)).alias("notices"),
        F.count_distinct(trim_ws("seller_id")).alias("sellers"),
        F.min("send_ts").alias("oldest_send_ts"),
    )


def notice_funnel(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per notice type: messages sent and opened, notices, responses and resolutions."""
    routed = stored_requests(spark, tables_dir, policy)
    return funnel(tracking_state(spark, tables_dir, policy, routed=routed), notice_state(spark, tables_dir, policy, routed=routed))


def tracking_sheet_export(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The tracking ledger state in sheet form."""
    return tracking_sheet(tracking_state(spark, tables_dir, policy), policy.display_tz)


def notice_sheet_export(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The notice ledger state in sheet form, with the follow-up column."""
    return notice_sheet(notice_state(spark, tables_dir, policy), policy.display_tz)


def open_latency(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How quickly each notice type is opened: opened share and hours from send to first open."""
    state = tracking_state(spark, tables_dir, policy)
    return latency_by_type(state, "send_ts", "open_ts", "open", F.coalesce(F.col("opened"), F.lit(False)))


def response_latency(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How quickly sellers respond to each notice type: responded share and hours to the response."""
    state = notice_state(spark, tables_dir, policy)
    return latency_by_type(state, "send_ts", "response_ts", "response", F.coalesce(F.col("response_received"), F.lit(False)))
