"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, T, B, DT, I = StringType(), LongType(), DoubleType(), TimestampType(), BooleanType(), DateType(), IntegerType()

KPI_SNAPSHOTS = _schema(
    ("date_kpi", DT),
    ("market", S),
    ("seller_id", S),
    ("product_line", S),
    ("nb_defective_issue", L),
    ("nb_appearance_issue", L),
    ("nb_orderline_delivered_30d", L),
    ("loaded_at", T),
)

SELLERS = _schema(
    ("seller_id", S),
    ("market", S),
    ("seller_name", S),
    ("seller_owner_name", S),
    ("seller_tiering", S),
    ("type_of_activity", S),
    ("updated_at", T),
)

CONTACTS = _schema(("seller_id", S), ("email", S))

# The weekly escalation report, in its fixed 20-column order.
REPORT = _schema(
    ("date_kpi", DT),
    ("time_period", S),
    ("seller_id", S),
    ("seller_name", S),
    ("seller_owner_name", S),
    ("seller_tiering", S),
    ("type_of_activity", S),
    ("defective_rate_30d", D),
    ("nb_defective_30d", L),
    ("consecutive_defective_weeks", L),
    ("defective_30d_label", S),
    ("defective_email_action", S),
    ("appearance_issue_rate_30d", D),
    ("nb_appearance_issue_30d", L),
    ("consecutive_appearance_weeks", L),
    ("appearance_issue_label", S),
    ("appearance_email_action", S),
    ("week_number", S),
    ("final_email_action", S),
    ("email", S),
)
REPORT_COLUMNS = [f.name for f in REPORT.fields]

TRACKING = _schema(
    ("tracking_id", S),
    ("email_address", S),
    ("seller_id", S),
    ("email_type", S),
    ("send_ts", T),
    ("open_ts", T),
    ("opened", B),
    ("view_count", L),
)
TRACKING_COLUMNS = [f.name for f in TRACKING.fields]

NOTICES = _schema(
    ("seller_id", S),
    ("seller_name", S),
    ("email_address", S),
    ("defective_rate", D),
    ("defective_status", S),
    ("appearance_rate", D),
    ("appearance_status", S),
    ("consecutive_defective_weeks", L),
    ("consecutive_appearance_weeks", L),
    ("send_ts", T),
    ("response_ts", T),
    ("response_received", B),
    ("resolution_status", S),
    ("notes", S),
    ("email_type", S),
    ("notice_seq", L),
)
NOTICE_COLUMNS = [f.name for f in NOTICES.fields]

REQUESTS = _schema(("seq", L), ("ts", T), ("query", S))

ROUTED_REQUESTS = _schema(
    ("seq", L),
    ("ts", T),
    ("kind", S),
    ("tracking_id", S),
    ("seller_id", S),
    ("email_type", S),
    ("status", S),
    ("notes", S),
)
ROUTED_COLUMNS = [f.name for f in ROUTED_REQUESTS.fields]

#: Per notice, the applied response update that is latest, and the latest one with notes.
WINNING_UPDATES = _schema(
    ("notice_seq", L), ("win", _schema(("ts", T), ("seq", L), ("status", S))), ("noted", _schema(("ts", T), ("seq", L), ("notes", S)))
)
#: Open events per tracking ID.
OPEN_COUNTS = _schema(("tracking_id", S), ("opens", L), ("first_open_ts", T))
#: Which event IDs were seen: a bit for each of the 32,768 IDs of a bucket.
SEEN_EVENTS = _schema(("bucket", L), ("ids", BinaryType()))
#: How much opens have added to the statistics of the stored tracking ledger.
ENGAGEMENT_GAINS = _schema(("opened_emails", L), ("total_views", L))
REJECTED_UPDATES = _schema(("ts", T), ("seq", L), ("status", S), ("notes", S), ("email_type", S), ("outcome", S))

#: Counts per seller and week, as the loads of one run add to them.
WEEKLY_COUNTS = _schema(("seller_id", S), ("date_kpi", DT), ("delivered", L), ("defective_issues", L), ("appearance_issues", L))

OUTBOX = _schema(
    ("tracking_id", S),
    ("recipient_pos", I),
    ("recipient", S),
    ("subject", S),
    ("text_body", S),
    ("html_body", S),
    ("sender_name", S),
    ("reply_to", S),
)
OUTBOX_COLUMNS = [f.name for f in OUTBOX.fields]

#: The mail queue after many runs, one row per message and recipient.
MAIL_QUEUE = _schema(("outbox_seq", L), ("queued_ts", T), ("seller_id", S), ("email_type", S), ("recipient", S))

SUMMARY_COUNTERS = ["processed", "sent", "first_warnings", "last_warnings", "suspensions", "errors", "missing_email"]

MATCH_LIST = ArrayType(_schema(("email_type", S), ("send_ts", T)))

TABLE_SCHEMAS = {
    "kpi_snapshots": KPI_SNAPSHOTS,
    "sellers": SELLERS,
    "contacts": CONTACTS,
    "report": REPORT,
    "tracking": TRACKING,
    "notices": NOTICES,
    "requests": REQUESTS,
    "outbox": MAIL_QUEUE,
}
