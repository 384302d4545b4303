"""Engagement statistics, seller lookup and history, follow-up state and sheet exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorwatch.config import FIRST_WARNING, LAST_WARNING, NOTICE_ACTIONS, SUSPENSION
from vendorwatch.functions.dates import local_timestamp_text
from vendorwatch.functions.ids import loose_id_key, trim_ws
from vendorwatch.functions.numbers import ratio_percent_text, two_decimals
from vendorwatch.functions.text import uri_component
from vendorwatch.operators.common import group_position

NEEDS_RESPONSE = "NEEDS RESPONSE"
IN_PROGRESS = "IN PROGRESS"
RESOLVED = "RESOLVED"

# Order of notice types in lookup results.
TYPE_ORDER = {FIRST_WARNING: 1, LAST_WARNING: 2, SUSPENSION: 3}


def engagement_counts(tracking: DataFrame) -> DataFrame:
    """One row: messages, opened messages, and views of opened messages; zeros for an empty ledger."""
    opened = F.coalesce(F.col("opened"), F.lit(False))
    return tracking.agg(
        F.count(F.lit(1)).alias("total_emails"),
        F.count_if(opened).alias("opened_emails"),
        F.coalesce(F.sum(F.when(opened, F.col("view_count"))), F.lit(0)).cast("long").alias("total_views"),
    )


def engagement_totals(tracking: DataFrame) -> DataFrame:
    """One row: messages, opened, open rate, views of opened messages and mean views ('0%' and '0' without any)."""
    return summary_texts(engagement_counts(tracking))


def summary_texts(agg: DataFrame) -> DataFrame:
    return agg.select(
        "total_emails",
        "opened_emails",
        ratio_percent_text(F.col("opened_emails"), F.col("total_emails")).alias("open_rate"),
        "total_views",
        F.when(F.col("opened_emails") == F.lit(0), F.lit("0"))
        .otherwise(two_decimals(F.col("total_views") / F.col("opened_emails")))
        .alias("average_views"),
    )


def _per_type_rows(agg: DataFrame, fields: list[str]) -> Column:
    """Explode a one-row aggregate with per-type columns into one row per notice type."""
    return F.explode(
        F.array(
            *[
                F.struct(F.lit(t).alias("email_type"), *[F.col(f"{f}_{i}").alias(f) for f in fields])
                for i, t in enumerate(NOTICE_ACTIONS)
            ]
        )
    )


def engagement_per_type(tracking: DataFrame) -> DataFrame:
    """Sent, opened and open rate for each of the three notice types, zeros included."""
    opened = F.coalesce(F.col("opened"), F.lit(False))
    aggs = []
    for i, t in enumerate(NOTICE_ACTIONS):
        is_t = F.col("email_type") == F.lit(t)
        aggs += [F.count_if(is_t).alias(f"sent_{i}"), F.count_if(is_t & opened).alias(f"opened_{i}")]
    one = tracking.agg(*aggs)
    rows = one.select(_per_type_rows(one, ["sent", "opened"]).alias("r")).select("r.*")
    return rows.select("email_type", "sent", "opened", ratio_percent_text(F.col("opened"), F.col("sent")).alias("open_rate"))


def recent_engagement_totals(tracking: DataFrame, now: datetime, days: int) -> DataFrame:
    """Sent, opened and open rate over messages sent strictly after now - days."""
    recent = F.col("send_ts") > F.timestamp_add("DAY", F.lit(-days), F.lit(now))
    opened = F.coalesce(F.col("opened"), F.lit(False))
    agg = tracking.filter(recent).agg(F.count(F.lit(1)).alias("sent"), F.count_if(opened).alias("opened"))
    return agg.select("sent", "opened", ratio_percent_text(F.col("opened"), F.col("sent")).alias("open_rate"))


def type_rank(c: Column) -> Column:
    expr = None
    for t, r in TYPE_ORDER.items():
        expr = F.when(c == F.lit(t), F.lit(r)) if expr is None else expr.when(c == F.lit(t), F.lit(r))
    return expr.otherwise(F.lit(len(TYPE_ORDER) + 1))


def lookup_sellers(search_ids: DataFrame, notices: DataFrame) -> DataFrame:
    """Whether notices exist for each search ID, matching as text or as numbers.

    Notices are first reduced to the searched keys (semi join), then grouped per
    key; the match list is ordered by type, then notice_seq.
    """
    search = search_ids.select("search_id", loose_id_key(F.col("search_id")).alias("key"))
    keys = search.select("key").distinct()
    keyed = notices.select(loose_id_key(F.col("seller_id")).alias("key"), "email_type", "send_ts", "notice_seq")
    matched = keyed.join(keys, on="key", how="left_semi")
    grouped = matched.groupBy("key").agg(
        F.count(F.lit(1)).alias("notice_count"),
        F.array_sort(F.collect_list(F.struct(type_rank(F.col("email_type")).alias("r"), "notice_seq", "email_type", "send_ts"))).alias("m"),
    )
    j = search.join(grouped, on="key", how="left")
    return j.select(
        "search_id",
        F.col("notice_count").isNotNull().alias("found"),
        F.coalesce(F.col("notice_count"), F.lit(0)).cast("long").alias("notice_count"),
        F.coalesce(
            F.transform(F.col("m"), lambda x: F.struct(x["email_type"].alias("email_type"), x["send_ts"].alias("send_ts"))),
            F.array().cast("array<struct<email_type:string,send_ts:timestamp>>"),
        ).alias("matches"),
    )


def history_rows(search_ids: DataFrame, tracking: DataFrame, notices: DataFrame, tz: str) -> DataFrame:
    """Message and notice timelines of each search ID, newest first, in display form.

    Matching is by trimmed text only. Positions count within search ID and
    source; ties on send time go to the smaller tracking ID or notice_seq. Both
    timelines are numbered in one skew-safe pass.
    """
    search = search_ids.select("search_id", trim_ws("search_id").alias("key")).distinct()
    null_s = F.lit(None).cast("string")
    messages = tracking.select(trim_ws("seller_id").alias("key"), "send_ts", "tracking_id", "email_type", "open_ts", "view_count").join(
        search, on="key", how="inner"
    ).select(
        "search_id",
        F.lit("message").alias("source"),
        "send_ts",
        F.col("tracking_id").alias("tie_text"),
        F.lit(None).cast("long").alias("tie_number"),
        "email_type",
        F.coalesce(local_timestamp_text(F.col("open_ts"), tz), F.lit("Not opened")).alias("open_time"),
        F.coalesce(F.col("view_count"), F.lit(0)).cast("long").alias("views"),
        null_s.alias("response_time"),
        null_s.alias("status"),
        null_s.alias("notes"),
    )
    notice_rows = notices.select(
        trim_ws("seller_id").alias("key"), "send_ts", "notice_seq", "email_type", "response_ts", "resolution_status", "notes"
    ).join(search, on="key", how="inner").select(
        "search_id",
        F.lit("notice").alias("source"),
        "send_ts",
        null_s.alias("tie_text"),
        F.col("notice_seq").alias("tie_number"),
        "email_type",
        null_s.alias("open_time"),
        F.lit(None).cast("long").alias("views"),
        F.coalesce(local_timestamp_text(F.col("response_ts"), tz), F.lit("No response")).alias("response_time"),
        F.when(F.coalesce(F.col("resolution_status"), F.lit("")) == F.lit(""), F.lit("Pending"))
        .otherwise(F.col("resolution_status"))
        .alias("status"),
        F.when(F.coalesce(F.col("notes"), F.lit("")) == F.lit(""), F.lit("No notes")).otherwise(F.col("notes")).alias("notes"),
    )
    numbered = group_position(
        messages.unionByName(notice_rows),
        ["search_id", "source"],
        [-F.unix_date(F.to_date("send_ts"))],
        [F.col("send_ts").desc(), F.col("tie_text").asc(), F.col("tie_number").asc()],
        "position",
    )
    return numbered.select(
        "search_id",
        "source",
        F.col("position").cast("int").alias("position"),
        "email_type",
        local_timestamp_text(F.col("send_ts"), tz).alias("send_time"),
        "open_time",
        "views",
        "response_time",
        "status",
        "notes",
    )


def follow_up_state() -> Column:
    s = F.col("resolution_status")
    return (
        F.when(~F.coalesce(F.col("response_received"), F.lit(False)), F.lit(NEEDS_RESPONSE))
        .when(s.isin("Pending", "In Progress"), F.lit(IN_PROGRESS))
        .when(s == F.lit("Resolved"), F.lit(RESOLVED))
        .otherwise(F.upper(F.coalesce(s, F.lit(""))))
    )


def follow_up_links(notices: DataFrame, base_url: str) -> DataFrame:
    """Follow-up state, next action and its link for every notice."""
    received = F.coalesce(F.col("response_received"), F.lit(False))
    resolved = F.coalesce(F.col("resolution_status") == F.lit("Resolved"), F.lit(False))
    action = F.when(~received, F.lit("Mark Responded")).when(~resolved, F.lit("Mark Resolved")).otherwise(F.lit("View History"))
    seller = uri_component(trim_ws("seller_id"))
    etype = uri_component(F.col("email_type"))

    def update_link(status: str) -> Column:
        return F.concat(
            F.lit(f"{base_url}?action=updateResponse&sellerId="),
            seller,
            F.lit("&emailType="),
            etype,
            F.lit("&status="),
            uri_component(F.lit(status)),
        )

    url = (
        F.when(~received, update_link("In Progress"))
        .when(~resolved, update_link("Resolved"))
        .otherwise(F.concat(F.lit(f"{base_url}?action=viewHistory&sellerId="), seller))
    )
    return notices.select(
        "notice_seq",
        "seller_id",
        "email_type",
        follow_up_state().alias("follow_up_state"),
        action.alias("next_action"),
        url.alias("next_url"),
    )


def yes_no(c: Column) -> Column:
    return F.when(F.coalesce(c, F.lit(False)), F.lit("Yes")).otherwise(F.lit("No"))


def tracking_sheet(tracking: DataFrame, tz: str) -> DataFrame:
    return tracking.select(
        "tracking_id",
        "email_address",
        "seller_id",
        "email_type",
        F.coalesce(local_timestamp_text(F.col("send_ts"), tz), F.lit("")).alias("send_date"),
        F.coalesce(local_timestamp_text(F.col("open_ts"), tz), F.lit("")).alias("open_date"),
        yes_no(F.col("opened")).alias("opened"),
        F.col("view_count").alias("views"),
    )


def notice_sheet(notices: DataFrame, tz: str) -> DataFrame:
    return notices.select(
        "notice_seq",
        "seller_id",
        "seller_name",
        "email_address",
        "email_type",
        F.coalesce(local_timestamp_text(F.col("send_ts"), tz), F.lit("")).alias("send_date"),
        F.coalesce(local_timestamp_text(F.col("response_ts"), tz), F.lit("")).alias("response_date"),
        yes_no(F.col("response_received")).alias("response_received"),
        F.coalesce(F.col("resolution_status"), F.lit("")).alias("resolution_status"),
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"),
        follow_up_state().alias("follow_up"),
    )


def funnel(tracking: DataFrame, notices: DataFrame) -> DataFrame:
    """Per notice type: messages, opened, notices, responded and resolved (zeros included)."""
    opened = F.coalesce(F.col("opened"), F.lit(False))
    t_aggs, n_aggs = [], []
    for i, t in enumerate(NOTICE_ACTIONS):
        is_t = F.col("email_type") == F.lit(t)
        t_aggs += [F.count_if(is_t).alias(f"messages_{i}"), F.count_if(is_t & opened).alias(f"opened_{i}")]
        n_aggs += [
            F.count_if(is_t).alias(f"notices_{i}"),
            F.count_if(is_t & F.coalesce(F.col("response_received"), F.lit(False))).alias(f"responded_{i}"),
            F.count_if(is_t & (F.col("resolution_status") == F.lit("Resolved"))).alias(f"resolved_{i}"),
        ]
    one = tracking.agg(*t_aggs).crossJoin(notices.agg(*n_aggs))
    rows = one.select(_per_type_rows(one, ["messages", "opened", "notices", "responded", "resolved"]).alias("r")).select("r.*")
    return rows


def _hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)


def latency_by_type(rows: DataFrame, start: str, end: str, prefix: str, reached: Column) -> DataFrame:
    """Per type: rows, rows that reached the event, and hours from `start` to `end`.

    Events earlier than their start (clock skew, migrated rows) are counted apart
    and left out of the hour figures. The median is approximate
    (percentile_approx keeps a bounded sketch per type, never the whole group).
    """
    hours = _hours_between(F.col(start), F.col(end))
    valid = reached & F.col(end).isNotNull() & (hours >= F.lit(0.0))
    return rows.groupBy("email_type").agg(
        F.count(F.lit(1)).alias("messages" if prefix == "open" else "notices"),
        F.count_if(reached).alias("opened" if prefix == "open" else "responded"),
        F.count_if(reached & F.col(end).isNotNull() & (hours < F.lit(0.0))).alias(f"{prefix}_before_send"),
        F.avg(F.when(valid, hours)).alias(f"avg_hours_to_{prefix}"),
        F.percentile_approx(F.when(valid, hours), 0.5, 10000).alias(f"median_hours_to_{prefix}"),
        F.count_if(valid & (hours <= F.lit(24.0))).alias(f"{prefix}_within_24h"),
    )
