"""Notification dataflow: normalise, triage, route, explode recipients and render.

Instead of handling one report row and one recipient at a time, the whole
report is one DataFrame and every step is a column expression,
so a run is a handful of narrow stages plus one small window for duplicate
ordinals.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorwatch.config import (
    FIRST_WARNING,
    LAST_WARNING,
    NO_ACTION,
    NOTICE_ACTIONS,
    NOTICE_TYPES,
    SUSPENSION,
    MessageSettings,
    Policy,
)
from vendorwatch.functions.dates import local_date_text
from vendorwatch.functions.numbers import percent_text
from vendorwatch.functions.text import html_escape, is_valid_email, split_addresses, uri_component, valid_address_count
from vendorwatch.functions.ids import trim_ws
from vendorwatch.schemas import REPORT_COLUMNS

TEXT_COLUMNS = [
    "time_period",
    "seller_id",
    "seller_name",
    "seller_owner_name",
    "seller_tiering",
    "type_of_activity",
    "defective_30d_label",
    "appearance_issue_label",
    "week_number",
    "email",
]
ACTION_COLUMNS = ["defective_email_action", "appearance_email_action", "final_email_action"]
RATE_COLUMNS = ["defective_rate_30d", "appearance_issue_rate_30d"]
COUNT_COLUMNS = ["nb_defective_30d", "consecutive_defective_weeks", "nb_appearance_issue_30d", "consecutive_appearance_weeks"]

READY = "ready"
MISSING_EMAIL = "missing_email"
NO_ACTION_OUTCOME = "no_action"
ERROR = "error"


def normalize_report(report: DataFrame, default_date: date) -> DataFrame:
    """Fill blanks the way the notify job reads a report row.

    Text NULL or empty becomes '' (other text stays untrimmed), rates and counts
    NULL become 0, blank actions become 'No Action', a NULL date becomes the
    run date. Adds percent texts of the stored rates and has-issue flags that
    treat any non-empty label, 'Historical' included, as an issue.
    """
    cols = []
    for c in REPORT_COLUMNS:
        if c == "date_kpi":
            cols.append(F.coalesce(F.col(c), F.lit(default_date)).alias(c))
        elif c in TEXT_COLUMNS:
            cols.append(F.coalesce(F.col(c), F.lit("")).alias(c))
        elif c in ACTION_COLUMNS:
            cols.append(F.when(F.coalesce(F.col(c), F.lit("")) == F.lit(""), F.lit(NO_ACTION)).otherwise(F.col(c)).alias(c))
        elif c in RATE_COLUMNS:
            cols.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
        else:
            cols.append(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c))
    extra = [
        percent_text(F.col("defective_rate_30d")).alias("defective_rate_pct"),
        percent_text(F.col("appearance_issue_rate_30d")).alias("appearance_rate_pct"),
        (F.coalesce(F.col("defective_30d_label"), F.lit("")) != F.lit("")).alias("has_defective_issue"),
        (F.coalesce(F.col("appearance_issue_label"), F.lit("")) != F.lit("")).alias("has_appearance_issue"),
    ]
    # Keep any carried columns (such as a row index) after the report columns.
    carried = [c for c in report.columns if c not in REPORT_COLUMNS]
    return report.select(*cols, *extra, *carried)


def is_notice_action(action: Column) -> Column:
    return action.isin(*NOTICE_ACTIONS)


def triage(normalized: DataFrame) -> DataFrame:
    """Outcome per report row; the first rule that applies wins.

    missing_email (email empty), no_action, error (unknown action or no valid
    recipient), ready. valid_recipients counts valid pieces on every row.
    """
    email = F.col("email")
    action = F.col("final_email_action")
    valid = valid_address_count(email)
    outcome = (
        F.when(email == F.lit(""), F.lit(MISSING_EMAIL))
        .when(action == F.lit(NO_ACTION), F.lit(NO_ACTION_OUTCOME))
        .when(~is_notice_action(action) | (valid == F.lit(0)), F.lit(ERROR))
        .otherwise(F.lit(READY))
    )
    return normalized.select("*", outcome.alias("outcome"), valid.alias("valid_recipients"))


def is_message(triaged: DataFrame) -> Column:
    """Rows that reach routing: an email and one of the three notice actions."""
    return (F.col("email") != F.lit("")) & is_notice_action(F.col("final_email_action"))


def dispatch_counters(triaged: DataFrame) -> DataFrame:
    """Run counters in one aggregate; an empty input gives a row of zeros."""
    o = F.col("outcome")
    a = F.col("final_email_action")
    ready = o == F.lit(READY)
    return triaged.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(ready).alias("sent"),
        F.count_if(ready & (a == F.lit(FIRST_WARNING))).alias("first_warnings"),
        F.count_if(ready & (a == F.lit(LAST_WARNING))).alias("last_warnings"),
        F.count_if(ready & (a == F.lit(SUSPENSION))).alias("suspensions"),
        F.count_if(o == F.lit(ERROR)).alias("errors"),
        F.count_if(o == F.lit(MISSING_EMAIL)).alias("missing_email"),
    )


def preflight_counters(report: DataFrame) -> DataFrame:
    """Counts over stored (not defaulted) values of rows that call for a notice."""
    a = F.col("final_email_action")
    actionable = a.isNotNull() & (a != F.lit("")) & (a != F.lit(NO_ACTION))
    with_email = actionable & F.col("email").isNotNull() & (F.col("email") != F.lit(""))
    out = report.agg(
        F.count_if(actionable).alias("actionable"),
        F.count_if(actionable & (a == F.lit(FIRST_WARNING))).alias("first_warnings"),
        F.count_if(actionable & (a == F.lit(LAST_WARNING))).alias("last_warnings"),
        F.count_if(actionable & (a == F.lit(SUSPENSION))).alias("suspensions"),
        F.count_if(with_email).alias("with_email"),
    )
    return out.withColumn("without_email", F.col("actionable") - F.col("with_email"))


def notice_type(action: Column) -> Column:
    expr = None
    for a, t in NOTICE_TYPES.items():
        expr = F.when(action == F.lit(a), F.lit(t)) if expr is None else expr.when(action == F.lit(a), F.lit(t))
    return expr


def action_routes(normalized: DataFrame) -> DataFrame:
    """Each distinct final action with its row count and notice type."""
    counts = normalized.groupBy("final_email_action").agg(F.count(F.lit(1)).alias("report_rows"))
    t = notice_type(F.col("final_email_action"))
    return counts.select("final_email_action", "report_rows", t.alias("notice_type"), t.isNotNull().alias("routable"))


def explode_recipients(df: DataFrame) -> DataFrame:
    """One row per valid piece of the email list, with its 0-based position.

    Positions count invalid pieces too, so they are unique within a row.
    Pieces are trimmed; duplicates stay.
    """
    exploded = df.select("*", F.posexplode(split_addresses(F.col("email"))).alias("recipient_pos", "_piece"))
    return (
        exploded.filter(is_valid_email(F.col("_piece")))
        .withColumn("recipient", trim_ws("_piece"))
        .withColumn("recipient_pos", F.col("recipient_pos").cast("int"))
        .drop("_piece")
    )


def audit_addresses(contacts: DataFrame) -> DataFrame:
    """Every piece of every contact list with its position and validity."""
    exploded = contacts.select(
        trim_ws("seller_id").alias("seller_id"), F.posexplode(split_addresses(F.col("email"))).alias("position", "piece")
    )
    return exploded.select(
        "seller_id",
        F.col("position").cast("int").alias("position"),
        trim_ws("piece").alias("address"),
        is_valid_email(F.col("piece")).alias("is_valid"),
    )


def subject_line(settings: MessageSettings) -> Column:
    """The action's subject with the first placeholder replaced by the seller name, literally."""
    name = F.coalesce(F.col("seller_name"), F.lit(""))
    expr = None
    for action, template in settings.subjects.items():
        if "{sellerName}" in template:
            head, tail = template.split("{sellerName}", 1)
            value = F.concat(F.lit(head), name, F.lit(tail))
        else:
            value = F.lit(template)
        cond = F.col("final_email_action") == F.lit(action)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def issue_variant() -> Column:
    d, a = F.col("has_defective_issue"), F.col("has_appearance_issue")
    return F.when(d & a, F.lit("both")).when(d, F.lit("defective")).when(a, F.lit("appearance")).otherwise(F.lit("neither"))


def with_tracking_ids(messages: DataFrame, settings: MessageSettings) -> DataFrame:
    """Give every message a stable tracking ID.

    Messages equal in date, seller, action and address list are numbered from 0
    (dup_ordinal); the ID is the SHA-256 of those five values and the
    configured salt, so reruns reproduce it and distinct messages differ.
    """
    key = ["date_kpi", "seller_id", "final_email_action", "email"]
    w = Window.partitionBy(*key).orderBy(*[F.col(c) for c in key])
    numbered = messages.withColumn("dup_ordinal", (F.row_number().over(w) - F.lit(1)).cast("int"))
    payload = F.to_json(
        F.struct(
            F.lit(settings.tracking_salt).alias("salt"),
            F.col("date_kpi").cast("string").alias("date_kpi"),
            F.col("seller_id"),
            F.col("final_email_action"),
            F.col("email"),
            F.col("dup_ordinal"),
        )
    )
    return numbered.withColumn("tracking_id", F.sha2(payload, 256))


def deadline_dates(send_ts: datetime | Column, policy: Policy) -> tuple[Column, Column]:
    ts = F.lit(send_ts)
    suspension = local_date_text(F.timestamp_add("HOUR", F.lit(policy.suspension_hours), ts), policy.display_tz)
    appeal = local_date_text(F.timestamp_add("HOUR", F.lit(policy.appeal_hours), ts), policy.display_tz)
    return suspension, appeal


def _pct(rate: float) -> str:
    return f"{rate * 100:.2f}%"


def text_body(settings: MessageSettings) -> Column:
    """Plain-text fallback: greeting, one action-specific sentence and a footer."""
    name = F.col("seller_name")
    sentence = (
        F.when(
            F.col("final_email_action") == F.lit(FIRST_WARNING),
            F.lit("Your recent quality figures are above our thresholds. Please review them and take corrective action."),
        )
        .when(
            F.col("final_email_action") == F.lit(LAST_WARNING),
            F.lit(
                "Your quality figures have stayed above our thresholds for several weeks. "
                "This is the final warning before your account is suspended."
            ),
        )
        .when(
            F.col("final_email_action") == F.lit(SUSPENSION),
            F.lit("Because your quality figures stayed above our thresholds, your account will be suspended."),
        )
        .otherwise(F.lit("Please review your quality figures."))
    )
    return F.concat(
        F.lit("Dear "),
        name,
        F.lit(",\n\n"),
        sentence,
        F.lit("\n\nPlease open the HTML version of this message for details.\n\n"),
        F.lit(settings.sender_name),
    )


def html_body(settings: MessageSettings, policy: Policy, send_ts: datetime | Column) -> Column:
    """HTML notice with escaped report values, thresholds, advice and a tracking pixel."""
    d_metric, a_metric = policy.metric("defective"), policy.metric("appearance")
    action = F.col("final_email_action")
    is_first = action == F.lit(FIRST_WARNING)
    is_susp = action == F.lit(SUSPENSION)
    with_streaks = action.isin(LAST_WARNING, SUSPENSION)
    heading = (
        F.when(is_first, F.lit("Quality warning"))
        .when(action == F.lit(LAST_WARNING), F.lit("Final quality warning"))
        .otherwise(F.lit("Account suspension notice"))
    )

    def metric_row(label: str, pct: Column, count: Column, status: Column, threshold: float) -> Column:
        return F.concat(
            F.lit(f"<tr><td>{label}</td><td>"),
            html_escape(pct),
            F.lit("</td><td>"),
            html_escape(count),
            F.lit('</td><td class="'),
            html_escape(F.lower(status)),
            F.lit('">'),
            html_escape(status),
            F.lit(f"</td><td>above {_pct(threshold)}</td></tr>"),
        )

    streaks = F.when(
        with_streaks,
        F.concat(
            F.lit("<p>Consecutive weeks above threshold: defective "),
            html_escape(F.col("consecutive_defective_weeks")),
            F.lit(", appearance "),
            html_escape(F.col("consecutive_appearance_weeks")),
            F.lit(" (longest "),
            html_escape(F.greatest("consecutive_defective_weeks", "consecutive_appearance_weeks")),
            F.lit(").</p>"),
        ),
    ).otherwise(F.lit(""))
    defective_advice = F.lit(
        "<li>Defective items: inspect returned units, tighten grading and test every unit before listing.</li>"
    )
    appearance_advice = F.lit(
        "<li>Appearance issues: photograph each unit and describe its cosmetic condition accurately.</li>"
    )
    advice = F.when(
        is_susp,
        F.lit("<ul><li>Listings are paused from the suspension date. You may appeal until the deadline below.</li></ul>"),
    ).otherwise(
        F.concat(
            F.lit("<ul>"),
            F.when(F.col("has_defective_issue"), defective_advice).otherwise(F.lit("")),
            F.when(F.col("has_appearance_issue"), appearance_advice).otherwise(F.lit("")),
            F.when(~F.col("has_defective_issue") & ~F.col("has_appearance_issue"), F.lit("<li>Review your recent orders.</li>")).otherwise(
                F.lit("")
            ),
            F.lit("</ul>"),
        )
    )
    suspension_date, appeal_date = deadline_dates(send_ts, policy)
    deadlines = F.when(
        is_susp,
        F.concat(
            F.lit("<p>Suspension date: "), suspension_date, F.lit(". Appeal deadline: "), appeal_date, F.lit(".</p>")
        ),
    ).otherwise(F.lit(""))
    pixel = F.concat(
        F.lit('<img src="'),
        F.lit(settings.base_url),
        F.lit("?action=open&amp;id="),
        uri_component(F.col("tracking_id")),
        F.lit('" width="1" height="1" alt="" style="display:none">'),
    )
    return F.concat(
        F.lit("<html><body><h1>"),
        heading,
        F.lit("</h1><p>Dear "),
        html_escape(F.col("seller_name")),
        F.lit(" (seller "),
        html_escape(F.col("seller_id")),
        F.lit(")</p><p>Reporting period: "),
        html_escape(F.col("time_period")),
        F.lit(" ("),
        html_escape(F.col("week_number")),
        F.lit(")</p><table><tr><th>Metric</th><th>30-day rate</th><th>Issues</th><th>Status</th><th>Threshold</th></tr>"),
        metric_row("Defective rate", F.col("defective_rate_pct"), F.col("nb_defective_30d"), F.col("defective_30d_label"), d_metric.breach_rate),
        metric_row(
            "Appearance issue rate",
            F.col("appearance_rate_pct"),
            F.col("nb_appearance_issue_30d"),
            F.col("appearance_issue_label"),
            a_metric.breach_rate,
        ),
        F.lit("</table>"),
        streaks,
        advice,
        deadlines,
        F.lit("<p>"),
        html_escape(F.lit(settings.sender_name)),
        F.lit("</p>"),
        pixel,
        F.lit("</body></html>"),
    )
