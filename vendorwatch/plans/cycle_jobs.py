"""The whole weekly cycle: score, notify, and record what comes back, each step from the table the one before it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vendorwatch.config import DEFAULT_MESSAGES, DEFAULT_POLICY, MessageSettings, Policy
from vendorwatch.operators.tracking import (
    APPLIED,
    UPDATE,
    apply_open_counts,
    apply_winning_responses,
    classify_responses,
    first_notices,
    open_counts,
    winning_responses,
)
from vendorwatch.plans.notify_jobs import notify_weeks, sent_messages
from vendorwatch.plans.scoring_jobs import escalation_backfill
from vendorwatch.plans.tracking_jobs import routed_requests
from vendorwatch.schemas import NOTICES, REPORT
from vendorwatch.session import job_dir
from vendorwatch.sources.sinks import current_rows
from vendorwatch.sources.tables import read_table_or_empty


def escalation_cycle(
    spark: SparkSession,
    tables_dir: str,
    settings: MessageSettings = DEFAULT_MESSAGES,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Score every tracked week, notify its sellers, and fold opens and responses into the ledgers of those runs.

    Weeks are handled in one pass, not one run each, which gives the same tables.
    The log's opens name messages of other ledgers, so a seller that answers a
    notice is taken to have opened its message at that time. A rerun scores again,
    adds no message or notice, and returns the same rows: one per notice.
    """
    root = out_dir or job_dir(spark, "escalation_cycle", tables_dir)
    paths = {ledger: f"{root}/{ledger}" for ledger in ("outbox", "tracking", "notices")}
    escalation_backfill(spark, tables_dir, policy=policy, out_dir=f"{root}/report")
    notify_weeks(spark, current_rows(spark, f"{root}/report", REPORT, ["date_kpi"]), paths, settings, policy)

    notices = read_table_or_empty(spark, paths["notices"], StructType([*NOTICES.fields, StructField("tracking_id", StringType())]))
    updates = routed_requests(spark, tables_dir, policy).filter(F.col("kind") == F.lit(UPDATE))
    applied = classify_responses(updates, first_notices(notices)).filter(F.col("outcome") == F.lit(APPLIED)).checkpoint(eager=True)
    answered = apply_winning_responses(notices, winning_responses(applied))
    message_of = notices.select("notice_seq", "tracking_id")
    opens = applied.join(message_of, applied["target_notice_seq"] == message_of["notice_seq"]).select("ts", "tracking_id")
    opened = apply_open_counts(sent_messages(spark, tables_dir, paths), open_counts(opens))
    return (
        answered.join(message_of, "notice_seq")
        .join(opened.select("tracking_id", "open_ts", "opened", "view_count"), "tracking_id")
        .select(
            F.date_from_unix_date(F.floor(F.unix_seconds("send_ts") / 86_400).cast("int")).alias("date_kpi"),
            "seller_id",
            "email_type",
            F.col("email_address").alias("recipient"),
            "open_ts",
            "opened",
            "view_count",
            "response_ts",
            "response_received",
            "resolution_status",
        )
    )
