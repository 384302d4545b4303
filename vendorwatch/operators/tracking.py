"""Request routing and the folding of open and response events into the ledgers.

The ledgers are never updated in place: the current state is the stored
ledger joined to an aggregate of the events, keyed by tracking ID or notice
sequence. The aggregates are partial (map-side) first, so a tracking ID hit by
thousands of scanner opens costs one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorwatch.config import NOTICE_ACTIONS
from vendorwatch.functions.dates import local_timestamp_text
from vendorwatch.functions.ids import is_blank, loose_id_key
from vendorwatch.functions.text import query_param
from vendorwatch.schemas import NOTICE_COLUMNS, ROUTED_COLUMNS, TRACKING_COLUMNS

OPEN = "open"
UPDATE = "update"
UPDATE_ERROR = "update_error"
HISTORY = "history"
UNRECOGNISED = "unrecognised"
REJECTED_KINDS = (UPDATE_ERROR, UNRECOGNISED)

APPLIED = "applied"
UNKNOWN_TYPE = "unknown_type"
NO_MATCH = "no_match"
BEFORE_SEND = "before_send"


def parse_requests(requests: DataFrame, display_tz: str, default_status: str = "Resolved") -> DataFrame:
    """Type every logged request from its raw query string (stateless, so it also runs on streams).

    open needs id; updateResponse needs sellerId and emailType, otherwise it is
    an update_error; viewHistory needs sellerId; everything else is
    unrecognised. Updates default the status and stamp default notes with the
    request time in the display zone.
    """
    q = F.col("query")
    action, tid, sid, etype = (query_param(q, k) for k in ("action", "id", "sellerId", "emailType"))
    status, notes = query_param(q, "status"), query_param(q, "notes")
    # Nested so that each row evaluates only the parameters its action needs.
    kind = (
        F.when(action == F.lit("open"), F.when(tid.isNotNull(), F.lit(OPEN)).otherwise(F.lit(UNRECOGNISED)))
        .when(
            action == F.lit("updateResponse"),
            F.when(sid.isNotNull() & etype.isNotNull(), F.lit(UPDATE)).otherwise(F.lit(UPDATE_ERROR)),
        )
        .when(action == F.lit("viewHistory"), F.when(sid.isNotNull(), F.lit(HISTORY)).otherwise(F.lit(UNRECOGNISED)))
        .otherwise(F.lit(UNRECOGNISED))
    )
    typed = requests.select("seq", "ts", kind.alias("kind"), tid.alias("_id"), sid.alias("_sid"), etype.alias("_etype"),
                            status.alias("_status"), notes.alias("_notes"))
    k = F.col("kind")
    is_update = k == F.lit(UPDATE)
    return typed.select(
        "seq",
        "ts",
        "kind",
        F.when(k == F.lit(OPEN), F.col("_id")).alias("tracking_id"),
        F.when(k.isin(UPDATE, HISTORY), F.col("_sid")).alias("seller_id"),
        F.when(is_update, F.col("_etype")).alias("email_type"),
        F.when(is_update, F.coalesce(F.col("_status"), F.lit(default_status))).alias("status"),
        F.when(
            is_update,
            F.coalesce(F.col("_notes"), F.concat(F.lit("Updated by link at "), local_timestamp_text(F.col("ts"), display_tz))),
        ).alias("notes"),
    )


def route_requests(requests: DataFrame, display_tz: str) -> DataFrame:
    """Typed requests, one per event ID (repeated deliveries of an event ID are copies).

    The log is parsed in the scan stage and then de-duplicated by event ID. The
    `kind` filters of the consumers cannot move below the de-duplication, so
    every consumer of the log within a job shares one exchange, and the parse
    runs once.
    """
    parsed = parse_requests(requests.select("seq", "ts", "query"), display_tz)
    return parsed.dropDuplicates(["seq"]).select(*ROUTED_COLUMNS)


def open_counts(opens: DataFrame) -> DataFrame:
    """Per tracking ID: number of open events and the earliest open time."""
    return opens.groupBy("tracking_id").agg(F.count(F.lit(1)).alias("opens"), F.min("ts").alias("first_open_ts"))


def merge_open_counts(counts: DataFrame) -> DataFrame:
    """One row per tracking ID from the counts of several sets of events."""
    return counts.groupBy("tracking_id").agg(F.sum("opens").alias("opens"), F.min("first_open_ts").alias("first_open_ts"))


def apply_open_counts(tracking: DataFrame, counts: DataFrame) -> DataFrame:
    """Fold open counts into tracking rows.

    Unopened rows with opens take the first open time, the opened flag and the
    count as views; opened rows only add views. Unknown IDs change nothing.
    """
    j = tracking.join(counts, on="tracking_id", how="left")
    n = F.coalesce(F.col("opens"), F.lit(0))
    hit = n > F.lit(0)
    was_open = F.coalesce(F.col("opened"), F.lit(False))
    return j.select(
        "tracking_id",
        "email_address",
        "seller_id",
        "email_type",
        "send_ts",
        F.when(hit & ~was_open, F.col("first_open_ts")).otherwise(F.col("open_ts")).alias("open_ts"),
        (was_open | hit).alias("opened"),
        F.when(hit & ~was_open, n).when(hit, F.col("view_count") + n).otherwise(F.col("view_count")).cast("long").alias("view_count"),
    ).select(*TRACKING_COLUMNS)


def apply_opens(tracking: DataFrame, routed: DataFrame) -> DataFrame:
    """The tracking ledger after every open event of the routed log."""
    return apply_open_counts(tracking, open_counts(routed.filter(F.col("kind") == F.lit(OPEN))))


def unknown_open_ids(tracking: DataFrame, routed: DataFrame) -> DataFrame:
    """Open events whose tracking ID matches no message, per ID."""
    opens = routed.filter(F.col("kind") == F.lit(OPEN))
    per_id = opens.groupBy("tracking_id").agg(
        F.count(F.lit(1)).alias("opens"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return per_id.join(tracking.select("tracking_id"), on="tracking_id", how="left_anti")


def first_notices(notices: DataFrame) -> DataFrame:
    """Per notice type and loose seller key: the oldest notice (smallest notice_seq) and its send time."""
    keyed = notices.select("email_type", loose_id_key(F.col("seller_id")).alias("seller_key"), "notice_seq", "send_ts")
    return keyed.groupBy("email_type", "seller_key").agg(
        F.min("notice_seq").alias("target_seq"), F.min_by("send_ts", "notice_seq").alias("target_send_ts")
    )


def classify_responses(updates: DataFrame, firsts: DataFrame) -> DataFrame:
    """Outcome and target notice of each response update.

    unknown_type (not a notice action), no_match, before_send (earlier than the
    target's send time) or applied.
    """
    u = updates.select("seq", "ts", "email_type", "status", "notes", loose_id_key(F.col("seller_id")).alias("seller_key"))
    j = u.join(firsts, on=["email_type", "seller_key"], how="left")
    outcome = (
        F.when(~F.col("email_type").isin(*NOTICE_ACTIONS), F.lit(UNKNOWN_TYPE))
        .when(F.col("target_seq").isNull(), F.lit(NO_MATCH))
        .when(F.col("ts") < F.col("target_send_ts"), F.lit(BEFORE_SEND))
        .otherwise(F.lit(APPLIED))
    )
    return j.select(
        "seq", "ts", "email_type", "status", "notes", "target_seq", outcome.alias("outcome")
    ).withColumn("target_notice_seq", F.when(F.col("outcome") == F.lit(APPLIED), F.col("target_seq"))).drop("target_seq")


def winning_responses(applied: DataFrame) -> DataFrame:
    """Per target notice, the applied event latest by (ts, seq), and the latest one that says something in its notes."""
    said = F.when(~is_blank("notes"), F.struct("ts", "seq", "notes"))
    return applied.groupBy(F.col("target_notice_seq").alias("notice_seq")).agg(
        F.max(F.struct("ts", "seq", "status")).alias("win"), F.max(said).alias("noted")
    )


def merge_winners(winners: DataFrame) -> DataFrame:
    """One row per notice from the winners of several sets of events, in whatever order these came."""
    return winners.groupBy("notice_seq").agg(F.max("win").alias("win"), F.max("noted").alias("noted"))


def apply_winning_responses(notices: DataFrame, winners: DataFrame) -> DataFrame:
    """Fold the winning response into each notice.

    An update with blank notes leaves the notes of the updates before it, and
    where no update has notes the notice keeps its own.
    """
    j = notices.join(winners, on="notice_seq", how="left")
    has = F.col("win").isNotNull()
    folded = {
        "response_ts": F.when(has, F.col("win.ts")).otherwise(F.col("response_ts")),
        "response_received": F.when(has, F.lit(True)).otherwise(F.col("response_received")),
        "resolution_status": F.when(has, F.col("win.status")).otherwise(F.col("resolution_status")),
        "notes": F.when(F.col("noted").isNotNull(), F.col("noted.notes")).otherwise(F.col("notes")),
    }
    return j.select(*[folded[c].alias(c) if c in folded else F.col(c) for c in NOTICE_COLUMNS])


def apply_responses(notices: DataFrame, routed: DataFrame) -> DataFrame:
    """The notice ledger after every applied response update of the routed log."""
    updates = routed.filter(F.col("kind") == F.lit(UPDATE))
    classified = classify_responses(updates, first_notices(notices))
    applied = classified.filter(F.col("outcome") == F.lit(APPLIED))
    return apply_winning_responses(notices, winning_responses(applied))
