"""Request-log jobs: routing, open tracking and response tracking, in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.config import DEFAULT_POLICY, Policy
from vendorwatch.operators.tracking import (
    REJECTED_KINDS,
    UPDATE,
    apply_opens,
    apply_responses,
    classify_responses,
    first_notices,
    route_requests,
    unknown_open_ids,
)
from vendorwatch.session import job_dir
from vendorwatch.schemas import ROUTED_REQUESTS
from vendorwatch.sources.sinks import add_version, current_rows
from vendorwatch.sources.tables import read_table


def routed_requests(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every logged request typed, one per event ID (nothing written)."""
    return route_requests(read_table(spark, tables_dir, "requests"), policy.display_tz)


def request_routing(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY, out_dir: str | None = None) -> DataFrame:
    """Route the request log and write errors and unrecognised requests to a reject table."""
    routed = routed_requests(spark, tables_dir, policy)
    root = out_dir or job_dir(spark, "request_routing", tables_dir)
    stored = add_version(routed, f"{root}/routed", [], [])
    add_version(stored.filter(F.col("kind").isin(*REJECTED_KINDS)), f"{root}/rejects", [], [])
    return stored


def rejected_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or job_dir(spark, "request_routing", tables_dir)
    return current_rows(spark, f"{root}/rejects", ROUTED_REQUESTS, [])


def stored_requests(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every logged request typed, read and parsed once and then kept for a job that uses the log several times."""
    return routed_requests(spark, tables_dir, policy).checkpoint(eager=True)


def tracking_state(
    spark: SparkSession,
    tables_dir: str,
    policy: Policy = DEFAULT_POLICY,
    tracking: DataFrame | None = None,
    routed: DataFrame | None = None,
) -> DataFrame:
    """The tracking ledger (or the given rows of one) after every open event in the request log (or in the routed one given)."""
    ledger = read_table(spark, tables_dir, "tracking") if tracking is None else tracking
    return apply_opens(ledger, routed_requests(spark, tables_dir, policy) if routed is None else routed)


def notice_state(
    spark: SparkSession,
    tables_dir: str,
    policy: Policy = DEFAULT_POLICY,
    notices: DataFrame | None = None,
    routed: DataFrame | None = None,
) -> DataFrame:
    """The notice ledger (or the given rows of one) after every applied response update in the request log (or in the routed one given).

    An update goes to the oldest notice of its type and seller, so given rows must
    hold all notices of every seller that they hold any of.
    """
    ledger = read_table(spark, tables_dir, "notices") if notices is None else notices
    return apply_responses(ledger, routed_requests(spark, tables_dir, policy) if routed is None else routed)


def open_tracking(
    spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY, tracking: DataFrame | None = None
) -> DataFrame:
    """Fold pixel opens into the tracking ledger: first open time, opened flag and views.

    `tracking` takes the ledger that the notify jobs append to (`notify_jobs.sent_messages`).
    """
    return tracking_state(spark, tables_dir, policy, tracking)


def unknown_opens(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Open events whose tracking ID matches no message."""
    return unknown_open_ids(read_table(spark, tables_dir, "tracking"), routed_requests(spark, tables_dir, policy))


def response_targets(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The notice each response update applies to, or why it is rejected."""
    updates = routed_requests(spark, tables_dir, policy).filter(F.col("kind") == F.lit(UPDATE))
    firsts = first_notices(read_table(spark, tables_dir, "notices"))
    return classify_responses(updates, firsts).select("seq", "target_notice_seq", "outcome")


def response_tracking(
    spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY, notices: DataFrame | None = None
) -> DataFrame:
    """Fold seller responses into the notice ledger.

    `notices` takes the ledger that the notify jobs append to (`notify_jobs.sent_notices`).
    """
    return notice_state(spark, tables_dir, policy, notices)
