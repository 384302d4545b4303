"""Weekly notify jobs: triage the report, queue messages and append ledger rows.

Outputs are keyed deterministically (tracking ID, recipient position, notice
sequence), so each of the three writes can be retried alone and a rerun of
the same report adds nothing.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from vendorwatch.config import (
    DEFAULT_AS_OF,
    DEFAULT_MESSAGES,
    DEFAULT_POLICY,
    DEFAULT_SEND_TIME,
    SUSPENSION,
    MessageSettings,
    Policy,
)
from vendorwatch.functions.text import is_valid_email, split_addresses
from vendorwatch.operators.common import group_position
from vendorwatch.operators.notify import (
    READY,
    action_routes,
    audit_addresses,
    deadline_dates,
    dispatch_counters,
    explode_recipients,
    html_body,
    is_message,
    issue_variant,
    normalize_report,
    preflight_counters,
    subject_line,
    text_body,
    triage,
    with_tracking_ids,
)
from vendorwatch.operators.scoring import priority_lead, priority_order
from vendorwatch.plans.scoring_jobs import weekly_report_rows
from vendorwatch.schemas import NOTICES, OUTBOX, OUTBOX_COLUMNS, SUMMARY_COUNTERS, TRACKING
from vendorwatch.session import job_dir
from vendorwatch.sources.sinks import append_new_keys, ensure_table
from vendorwatch.sources.tables import read_table, read_table_or_empty, stored_files


#: Report rows numbered by one task; recipients of a row stay together.
ROWS_PER_BUCKET = 10_000
#: What makes a notice, or a queued mail, the same one whenever its run is repeated.
NOTICE_KEY = ["tracking_id", "recipient_pos"]
#: The ledgers are partitioned by the date of the report row. A tracking ID depends on that date, so a rerun finds its keys there.
REPORT_DATE = "report_date"
LEDGER_PARTITIONS = {"outbox": [REPORT_DATE], "tracking": [REPORT_DATE], "notices": ["email_type", REPORT_DATE]}
LEDGER_KEYS = {"outbox": NOTICE_KEY, "tracking": ["tracking_id"], "notices": NOTICE_KEY}


def _report(spark: SparkSession, tables_dir: str, report: DataFrame | None = None) -> DataFrame:
    """The report with its stored row order as `report_row` (increasing with file order)."""
    rows = read_table(spark, tables_dir, "report") if report is None else report
    return rows.withColumn("report_row", F.monotonically_increasing_id())


def _normalized(spark, tables_dir, run_date: date, report: DataFrame | None = None) -> DataFrame:
    return normalize_report(_report(spark, tables_dir, report), run_date)


def _triaged(spark, tables_dir, run_date: date, report: DataFrame | None = None) -> DataFrame:
    return triage(_normalized(spark, tables_dir, run_date, report))


def _messages(spark, tables_dir, run_date: date, settings: MessageSettings) -> DataFrame:
    t = _triaged(spark, tables_dir, run_date)
    return with_tracking_ids(t.filter(is_message(t)), settings)


def _ready(spark, tables_dir, run_date: date, settings: MessageSettings) -> DataFrame:
    return _messages(spark, tables_dir, run_date, settings).filter(F.col("outcome") == F.lit(READY))


def ledger_paths(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Where the notify jobs keep the outbox and the two ledgers for these inputs."""
    root = job_dir(spark, "notify", tables_dir)
    return {"outbox": f"{root}/outbox", "tracking": f"{root}/tracking", "notices": f"{root}/notices"}


def _append(rows: DataFrame, paths: dict[str, str], ledger: str) -> None:
    """Append new rows to a ledger; one that was begun without partitions by report date keeps its layout."""
    path, partitions = paths[ledger], LEDGER_PARTITIONS[ledger]
    if any(f"/{REPORT_DATE}=" not in file for file in stored_files(rows.sparkSession, path)):
        undated = [p for p in partitions if p != REPORT_DATE]
        append_new_keys(rows.drop(REPORT_DATE), path, LEDGER_KEYS[ledger], undated)
    else:
        append_new_keys(rows, path, LEDGER_KEYS[ledger], partitions, REPORT_DATE)


def report_normalization(spark: SparkSession, tables_dir: str, run_date: date = DEFAULT_AS_OF) -> DataFrame:
    """Report rows with blanks filled, percent texts and issue flags."""
    return _normalized(spark, tables_dir, run_date).drop("report_row")


def dispatch_triage(spark: SparkSession, tables_dir: str, run_date: date = DEFAULT_AS_OF) -> DataFrame:
    """Outcome and valid-recipient count of every report row."""
    return _triaged(spark, tables_dir, run_date).select("seller_id", "final_email_action", "email", "outcome", "valid_recipients")


def dispatch_summary(spark: SparkSession, tables_dir: str, run_date: date = DEFAULT_AS_OF) -> DataFrame:
    """Counters of a notify run over the report."""
    return dispatch_counters(_triaged(spark, tables_dir, run_date))


def preflight_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of rows that call for a notice, by type, and of those carrying an email."""
    return preflight_counters(read_table(spark, tables_dir, "report"))


def action_routing(spark: SparkSession, tables_dir: str, run_date: date = DEFAULT_AS_OF) -> DataFrame:
    """Each final action in the report with its notice type, or flagged as unroutable."""
    return action_routes(_normalized(spark, tables_dir, run_date))


def recipient_explode(
    spark: SparkSession, tables_dir: str, run_date: date = DEFAULT_AS_OF, settings: MessageSettings = DEFAULT_MESSAGES
) -> DataFrame:
    """The valid recipients of every ready report row."""
    ready = _triaged(spark, tables_dir, run_date).filter(F.col("outcome") == F.lit(READY))
    return explode_recipients(ready).select("seller_id", "final_email_action", "email", "recipient", "recipient_pos")


def contact_address_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address of the contact list with its validity."""
    return audit_addresses(read_table(spark, tables_dir, "contacts"))


def message_subjects(
    spark: SparkSession, tables_dir: str, run_date: date = DEFAULT_AS_OF, settings: MessageSettings = DEFAULT_MESSAGES
) -> DataFrame:
    """The subject line of every ready message."""
    ready = _triaged(spark, tables_dir, run_date).filter(F.col("outcome") == F.lit(READY))
    return ready.select("seller_id", "final_email_action", "seller_name", subject_line(settings).alias("subject"))


def issue_variants(spark: SparkSession, tables_dir: str, run_date: date = DEFAULT_AS_OF) -> DataFrame:
    """Which issue sections each ready message carries."""
    ready = _triaged(spark, tables_dir, run_date).filter(F.col("outcome") == F.lit(READY))
    return ready.select("seller_id", "final_email_action", "has_defective_issue", "has_appearance_issue", issue_variant().alias("variant"))


def tracking_ids(
    spark: SparkSession, tables_dir: str, run_date: date = DEFAULT_AS_OF, settings: MessageSettings = DEFAULT_MESSAGES
) -> DataFrame:
    """The stable tracking ID of every message."""
    return _messages(spark, tables_dir, run_date, settings).select(
        "date_kpi", "seller_id", "final_email_action", "email", "dup_ordinal", "tracking_id"
    )


def html_bodies(
    spark: SparkSession,
    tables_dir: str,
    send_ts: datetime = DEFAULT_SEND_TIME,
    settings: MessageSettings = DEFAULT_MESSAGES,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """The rendered HTML body of every ready message."""
    ready = _ready(spark, tables_dir, send_ts.date(), settings)
    return ready.select("tracking_id", "seller_id", "final_email_action", html_body(settings, policy, send_ts).alias("html_body"))


def text_bodies(
    spark: SparkSession, tables_dir: str, send_ts: datetime = DEFAULT_SEND_TIME, settings: MessageSettings = DEFAULT_MESSAGES
) -> DataFrame:
    """The plain-text fallback body of every ready message."""
    ready = _ready(spark, tables_dir, send_ts.date(), settings)
    return ready.select("tracking_id", "seller_id", "final_email_action", text_body(settings).alias("text_body"))


def suspension_deadlines(
    spark: SparkSession, tables_dir: str, send_ts: datetime = DEFAULT_SEND_TIME, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Suspension date and appeal deadline of every ready suspension notice, as local dates."""
    ready = _triaged(spark, tables_dir, send_ts.date()).filter(
        (F.col("outcome") == F.lit(READY)) & (F.col("final_email_action") == F.lit(SUSPENSION))
    )
    suspension, appeal = deadline_dates(send_ts, policy)
    return ready.select("seller_id", "email", suspension.alias("suspension_date"), appeal.alias("appeal_deadline"))


def _outbox_rows(messages: DataFrame, settings: MessageSettings, policy: Policy, send_ts: datetime | Column) -> DataFrame:
    ready = messages.filter(F.col("outcome") == F.lit(READY))
    rendered = ready.select(
        "*",
        subject_line(settings).alias("subject"),
        text_body(settings).alias("text_body"),
        html_body(settings, policy, send_ts).alias("html_body"),
        F.lit(settings.sender_name).alias("sender_name"),
        F.lit(settings.reply_to).alias("reply_to"),
    )
    return explode_recipients(rendered).select(*OUTBOX_COLUMNS, F.col("date_kpi").alias(REPORT_DATE))


def _tracking_rows(messages: DataFrame, send_ts: datetime | Column) -> DataFrame:
    return messages.select(
        "tracking_id",
        F.col("email").alias("email_address"),
        "seller_id",
        F.col("final_email_action").alias("email_type"),
        F.lit(send_ts).cast("timestamp").alias("send_ts"),
        F.lit(None).cast("timestamp").alias("open_ts"),
        F.lit(False).alias("opened"),
        F.lit(0).cast("long").alias("view_count"),
        F.col("date_kpi").alias(REPORT_DATE),
    )


def _notice_rows(messages: DataFrame, send_ts: datetime | Column, runs: list[str] | None = None) -> DataFrame:
    """One notice per valid recipient; notice_seq orders by report row, then recipient.

    `runs` names the columns that tell several runs apart; without, all messages are of one run.

    notice_seq = send minute x 2^32 + dense position within the run, so runs at
    different times never collide. The message and recipient that a notice belongs
    to are stored with it, so a retry at any time knows which notices exist.
    """
    ready = messages.filter(F.col("outcome") == F.lit(READY))
    recipients = explode_recipients(ready)
    bucket = F.floor(F.col("report_row") / ROWS_PER_BUCKET)
    numbered = group_position(recipients, runs or [], [bucket], [F.col("report_row"), F.col("recipient_pos")], "run_position")
    minute = F.floor(F.unix_seconds(F.lit(send_ts).cast("timestamp")) / 60)
    return numbered.select(
        "seller_id",
        "seller_name",
        F.col("recipient").alias("email_address"),
        F.col("defective_rate_30d").alias("defective_rate"),
        F.col("defective_30d_label").alias("defective_status"),
        F.col("appearance_issue_rate_30d").alias("appearance_rate"),
        F.col("appearance_issue_label").alias("appearance_status"),
        "consecutive_defective_weeks",
        "consecutive_appearance_weeks",
        F.lit(send_ts).cast("timestamp").alias("send_ts"),
        F.lit(None).cast("timestamp").alias("response_ts"),
        F.lit(False).alias("response_received"),
        F.lit("Pending").alias("resolution_status"),
        F.lit("").alias("notes"),
        F.col("final_email_action").alias("email_type"),
        (minute * (1 << 32) + F.col("run_position")).cast("long").alias("notice_seq"),
        "tracking_id",
        "recipient_pos",
        F.col("date_kpi").alias(REPORT_DATE),
    )


def _staged_messages(spark, tables_dir, send_ts: datetime, settings: MessageSettings) -> DataFrame:
    """Triaged messages with tracking IDs, checkpointed so that every output reuses one computation."""
    return _messages(spark, tables_dir, send_ts.date(), settings).checkpoint(eager=True)


def notification_outbox(
    spark: SparkSession,
    tables_dir: str,
    send_ts: datetime = DEFAULT_SEND_TIME,
    settings: MessageSettings = DEFAULT_MESSAGES,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Queue one message per valid recipient; keys already in the outbox are skipped."""
    rows = _outbox_rows(_staged_messages(spark, tables_dir, send_ts, settings), settings, policy, send_ts).checkpoint(eager=True)
    _append(rows, ledger_paths(spark, tables_dir), "outbox")
    return rows.drop(REPORT_DATE)


def tracking_ledger_rows(
    spark: SparkSession, tables_dir: str, send_ts: datetime = DEFAULT_SEND_TIME, settings: MessageSettings = DEFAULT_MESSAGES
) -> DataFrame:
    """Append one tracking row per message (valid recipients or not) and return them."""
    rows = _tracking_rows(_staged_messages(spark, tables_dir, send_ts, settings), send_ts).checkpoint(eager=True)
    _append(rows, ledger_paths(spark, tables_dir), "tracking")
    return rows.drop(REPORT_DATE)


def notice_ledger_rows(
    spark: SparkSession, tables_dir: str, send_ts: datetime = DEFAULT_SEND_TIME, settings: MessageSettings = DEFAULT_MESSAGES
) -> DataFrame:
    """Append one notice row per valid recipient, partitioned by type, and return them."""
    rows = _notice_rows(_staged_messages(spark, tables_dir, send_ts, settings), send_ts).checkpoint(eager=True)
    _append(rows, ledger_paths(spark, tables_dir), "notices")
    return rows.select(*NOTICES.fieldNames())


def notification_run(
    spark: SparkSession,
    tables_dir: str,
    send_ts: datetime = DEFAULT_SEND_TIME,
    settings: MessageSettings = DEFAULT_MESSAGES,
    policy: Policy = DEFAULT_POLICY,
    paths: dict[str, str] | None = None,
    report: DataFrame | None = None,
) -> DataFrame:
    """The weekly notify job; returns the run counters as one row.

    It sends from the table `report`, or from the given rows, such as those of
    `scoring_jobs.current_report`.

    Creates the ledgers when absent, appends tracking rows (one per message),
    notice rows and outbox rows (one per valid recipient), skipping keys that a
    previous run stored. An empty report writes nothing and returns zeros.
    """
    paths = paths or ledger_paths(spark, tables_dir)
    for ledger, schema in (("tracking", TRACKING), ("notices", NOTICES), ("outbox", OUTBOX)):
        dated = StructType([*schema.fields, StructField(REPORT_DATE, DateType())])
        ensure_table(spark, paths[ledger], dated, partition_by=LEDGER_PARTITIONS[ledger])
    triaged = _triaged(spark, tables_dir, send_ts.date(), report)
    counters = dispatch_counters(triaged).checkpoint(eager=True)
    if counters.first()["processed"] == 0:
        return counters.select(*SUMMARY_COUNTERS)
    messages = with_tracking_ids(triaged.filter(is_message(triaged)), settings).checkpoint(eager=True)
    _append(_tracking_rows(messages, send_ts), paths, "tracking")
    _append(_notice_rows(messages, send_ts), paths, "notices")
    _append(_outbox_rows(messages, settings, policy, send_ts), paths, "outbox")
    return counters.select(*SUMMARY_COUNTERS)


def notify_weeks(
    spark: SparkSession,
    report: DataFrame,
    paths: dict[str, str],
    settings: MessageSettings = DEFAULT_MESSAGES,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Notify from the reports of several weeks as if each had been sent on its own Monday, 00:00 UTC, in date order.

    Appends what a `notification_run` for each week would, in one pass over all of
    them. Rows of a week are numbered in the report's priority order.
    """
    ordered = group_position(report, ["date_kpi"], priority_lead(), priority_order(), "report_row")
    triaged = triage(normalize_report(ordered, DEFAULT_AS_OF))
    messages = with_tracking_ids(triaged.filter(is_message(triaged)), settings).checkpoint(eager=True)
    sent = F.timestamp_seconds(F.unix_date("date_kpi").cast("long") * 86_400)
    _append(_tracking_rows(messages, sent), paths, "tracking")
    _append(_notice_rows(messages, sent, ["date_kpi"]), paths, "notices")
    _append(_outbox_rows(messages, settings, policy, sent), paths, "outbox")


def sent_messages(spark: SparkSession, tables_dir: str, paths: dict[str, str] | None = None) -> DataFrame:
    """The tracking ledger that the notify jobs append to; empty before the first run."""
    return read_table_or_empty(spark, (paths or ledger_paths(spark, tables_dir))["tracking"], TRACKING).select(*TRACKING.fieldNames())


def sent_notices(spark: SparkSession, tables_dir: str, paths: dict[str, str] | None = None) -> DataFrame:
    """The notice ledger that the notify jobs append to; empty before the first run."""
    return read_table_or_empty(spark, (paths or ledger_paths(spark, tables_dir))["notices"], NOTICES).select(*NOTICES.fieldNames())


def report_contact_gaps(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Listed sellers of the weekly report that no valid address reaches."""
    rows = weekly_report_rows(spark, tables_dir, as_of, policy)
    pieces_valid = F.exists(split_addresses(F.col("email")), lambda p: is_valid_email(p))
    g = rows.groupBy("seller_id", "final_email_action").agg(
        F.count(F.lit(1)).alias("contact_rows"),
        F.count_if(F.col("email").isNotNull()).alias("with_email"),
        F.count_if(F.coalesce(pieces_valid, F.lit(False))).alias("with_valid"),
    )
    return g.filter(F.col("with_valid") == F.lit(0)).select(
        "seller_id",
        "final_email_action",
        F.when(F.col("with_email") == F.lit(0), F.lit("no_contact")).otherwise(F.lit("no_valid_address")).alias("reason"),
        "contact_rows",
    )

