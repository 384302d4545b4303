"""Weekly scoring jobs: calendar, current sellers, rates, streaks, actions and the report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vendorwatch.config import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from vendorwatch.functions.dates import anchor_monday, anchor_monday_py, is_monday, period_label, week_label
from vendorwatch.functions.ids import display_id, trim_ws
from vendorwatch.operators.common import group_position, unpivot_metrics
from vendorwatch.operators.scoring import (
    SELLER_ATTRIBUTES,
    priority_lead,
    priority_order,
    report_rows,
    seller_dimension,
    weekly_state,
    weekly_sums,
)
from vendorwatch.schemas import KPI_SNAPSHOTS, REPORT, REPORT_COLUMNS
from vendorwatch.session import job_dir
from vendorwatch.sources.sinks import add_version, covered_parts, current_rows
from vendorwatch.sources.tables import read_table

__all__ = [
    "breach_runs",
    "breach_streaks",
    "current_sellers",
    "display_ids",
    "effective_streaks",
    "escalation_actions",
    "escalation_backfill",
    "issue_rates",
    "kpi_snapshot_intake",
    "latest_streaks",
    "report_priority",
    "reporting_calendar",
    "seller_status_timeline",
    "severity_labels",
    "suppressed_sellers",
    "watchlist",
    "week_numbers",
    "weekly_action_counts",
    "weekly_breaches",
    "weekly_escalation_report",
]


def _kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kpi_snapshots")


def _current_state(spark, tables_dir, as_of: date, policy: Policy) -> DataFrame:
    """State rows of the anchor week: one per seller with a market snapshot on the anchor."""
    anchor = anchor_monday_py(as_of)
    state = weekly_state(_kpi(spark, tables_dir), policy, until=anchor)
    return state.filter(F.col("date_kpi") == F.lit(anchor))


def _history(spark, tables_dir, as_of: date, policy: Policy) -> DataFrame:
    """State rows of the tracked Mondays from the start through the anchor."""
    anchor = anchor_monday_py(as_of)
    return weekly_state(_kpi(spark, tables_dir), policy, until=anchor).filter(F.col("in_history"))


def reporting_calendar(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Anchor Monday, previous week and week label for every distinct snapshot date."""
    dates = _kpi(spark, tables_dir).select(F.col("date_kpi").alias("as_of")).filter(F.col("as_of").isNotNull()).distinct()
    anchor = anchor_monday("as_of")
    return dates.select(
        "as_of",
        anchor.alias("anchor_monday"),
        F.date_sub(anchor, 7).alias("prev_week_monday"),
        F.date_sub(anchor, 1).alias("prev_week_sunday"),
        period_label(anchor).alias("time_period"),
        week_label(anchor, policy.tracking_start).alias("week_number"),
        is_monday("as_of").alias("is_monday"),
    )


def current_sellers(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """One row per seller with a market snapshot on the anchor Monday, with attributes."""
    current = _current_state(spark, tables_dir, as_of, policy).select("seller_id", "date_kpi")
    dim = seller_dimension(read_table(spark, tables_dir, "sellers"), policy)
    return current.join(dim, on="seller_id", how="left").select(
        "seller_id",
        display_id(F.col("seller_id"), policy.id_suffix).alias("display_id"),
        F.lit(policy.market).alias("market"),
        "date_kpi",
        *SELLER_ATTRIBUTES,
    )


def issue_rates(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Current issue counts, rates and breach flags of every current seller."""
    anchor = anchor_monday_py(as_of)
    sums = weekly_sums(_kpi(spark, tables_dir), policy, until=anchor).filter(F.col("date_kpi") == F.lit(anchor))
    return sums.select(
        "seller_id",
        F.col("defective_issues").alias("nb_defective_30d"),
        F.col("appearance_issues").alias("nb_appearance_issue_30d"),
        F.col("delivered").alias("nb_orderline_delivered_30d"),
        F.col("defective_rate").alias("defective_rate_30d"),
        F.col("appearance_rate").alias("appearance_issue_rate_30d"),
        F.col("defective_flag").alias("current_defective_status"),
        F.col("appearance_flag").alias("current_appearance_status"),
    )


def weekly_breaches(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Breach flags per seller and tracked Monday snapshot."""
    anchor = anchor_monday_py(as_of)
    sums = weekly_sums(_kpi(spark, tables_dir), policy, until=anchor).filter(F.col("in_history"))
    return sums.select(
        "seller_id",
        "date_kpi",
        F.col("defective_issues").alias("nb_defective"),
        F.col("appearance_issues").alias("nb_appearance"),
        F.col("delivered").alias("nb_delivered"),
        "defective_rate",
        "appearance_rate",
        F.col("defective_flag").alias("had_defective_issue"),
        F.col("appearance_flag").alias("had_appearance_issue"),
    )


def week_numbers(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each seller's observed tracked Mondays numbered in date order."""
    return _history(spark, tables_dir, as_of, policy).select(
        "seller_id", "date_kpi", F.col("week_num").cast("int").alias("week_num_relative")
    )


def breach_runs(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Run IDs per seller and week: the running count of passing weeks per metric."""
    return _history(spark, tables_dir, as_of, policy).select(
        "seller_id",
        "date_kpi",
        F.col("defective_flag").alias("had_defective_issue"),
        F.col("defective_group"),
        F.col("appearance_flag").alias("had_appearance_issue"),
        F.col("appearance_group"),
    )


def breach_streaks(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Run and position in the run of every failing week, per metric."""
    hist = _history(spark, tables_dir, as_of, policy)
    long = unpivot_metrics(
        hist,
        ["seller_id", "date_kpi"],
        [m.name for m in policy.metrics],
        {"flag": "{m}_flag", "run_id": "{m}_group", "streak_length": "{m}_streak"},
    )
    return long.filter(F.col("flag")).select("seller_id", "metric", "date_kpi", "run_id", "streak_length")


def latest_streaks(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Date and streak of each seller's most recent failing week per metric."""
    hist = _history(spark, tables_dir, as_of, policy)
    names = [m.name for m in policy.metrics]
    last = hist.groupBy("seller_id").agg(
        *[F.max_by(F.struct(F.col(f"{m}_hist_date").alias("d"), F.col(f"{m}_hist").alias("s")), F.col("date_kpi")).alias(m) for m in names]
    )
    long = unpivot_metrics(last, ["seller_id"], names, {"latest_date": "{m}.d", "latest_streak": "{m}.s"})
    return long.filter(F.col("latest_date").isNotNull()).select("seller_id", "metric", "latest_date", "latest_streak")


def effective_streaks(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Current flags, historical and effective streaks of every current seller."""
    return _current_state(spark, tables_dir, as_of, policy).select(
        "seller_id",
        F.col("defective_flag").alias("current_defective_status"),
        F.col("appearance_flag").alias("current_appearance_status"),
        F.col("defective_hist").alias("historical_defective_streak"),
        F.col("appearance_hist").alias("historical_appearance_streak"),
        F.col("defective_eff").alias("effective_defective_streak"),
        F.col("appearance_eff").alias("effective_appearance_streak"),
    )


def escalation_actions(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per-metric ladder actions and the most severe action per current seller."""
    return _current_state(spark, tables_dir, as_of, policy).select(
        "seller_id",
        F.col("defective_action").alias("defective_email_action"),
        F.col("appearance_action").alias("appearance_email_action"),
        F.col("final_action").alias("final_email_action"),
    )


def severity_labels(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Critical, Alerting, Historical or blank per metric and current seller."""
    return _current_state(spark, tables_dir, as_of, policy).select(
        "seller_id",
        F.col("defective_label").alias("defective_30d_label"),
        F.col("appearance_label").alias("appearance_issue_label"),
    )


def watchlist(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Current sellers the report lists: a streak of 1 to 5 and none above 5."""
    return _current_state(spark, tables_dir, as_of, policy).filter(F.col("listed")).select(
        "seller_id",
        F.col("defective_eff").alias("effective_defective_streak"),
        F.col("appearance_eff").alias("effective_appearance_streak"),
        F.col("final_action").alias("final_email_action"),
    )


def suppressed_sellers(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Current sellers hidden from the report because a streak exceeds the cap."""
    return _current_state(spark, tables_dir, as_of, policy).filter(F.col("suppressed")).select(
        "seller_id",
        display_id(F.col("seller_id"), policy.id_suffix).alias("display_id"),
        F.col("defective_eff").alias("effective_defective_streak"),
        F.col("appearance_eff").alias("effective_appearance_streak"),
        F.col("final_action").alias("final_email_action"),
    )


def _report_for(spark, tables_dir, state: DataFrame, policy: Policy) -> DataFrame:
    return report_rows(
        state.filter(F.col("listed")),
        read_table(spark, tables_dir, "sellers"),
        read_table(spark, tables_dir, "contacts"),
        policy,
    )


def report_table_path(spark: SparkSession, tables_dir: str) -> str:
    """The report table (one partition per anchor date) that the report jobs write."""
    return job_dir(spark, "escalation_report", tables_dir)


def current_report(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The stored report of the anchor week, as its newest run left it, in priority order."""
    stored = current_rows(spark, out_dir or report_table_path(spark, tables_dir), REPORT, ["date_kpi"])
    week = stored.filter(F.col("date_kpi") == F.lit(anchor_monday_py(as_of)))
    return week.select(*REPORT_COLUMNS).orderBy(*priority_order())


def weekly_report_rows(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The report rows of one anchor week, computed but not written, in priority order."""
    rows = _report_for(spark, tables_dir, _current_state(spark, tables_dir, as_of, policy), policy)
    return rows.select(*REPORT_COLUMNS).orderBy(*priority_order())


def weekly_escalation_report(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY, out_dir: str | None = None
) -> DataFrame:
    """Write the 20-column report of the anchor week and return it in priority order.

    The report table is partitioned by date_kpi; writing a week replaces only
    that week, also when nobody is listed any more.
    """
    anchor = anchor_monday_py(as_of)
    path = out_dir or report_table_path(spark, tables_dir)
    rows = _report_for(spark, tables_dir, _current_state(spark, tables_dir, as_of, policy), policy).select(*REPORT_COLUMNS)
    week = spark.range(1).select(F.lit(anchor).alias("date_kpi"))
    stored = add_version(rows, path, ["date_kpi"], ["date_kpi"], week)
    return stored.select(*REPORT_COLUMNS).orderBy(*priority_order())


def escalation_backfill(
    spark: SparkSession,
    tables_dir: str,
    anchors: list[date] | None = None,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Replay the weekly report for every tracked Monday, each seeing only its own past.

    One pass computes every anchor: the streak window only looks backwards, so
    the row of each Monday is exactly that week's report state. With `anchors`
    given, only those weeks are recomputed, replaced and returned; without, all
    stored weeks are replaced.
    """
    path = out_dir or report_table_path(spark, tables_dir)
    until = max(anchors) if anchors else None
    state = weekly_state(_kpi(spark, tables_dir), policy, until=until).filter(F.col("in_history"))
    if anchors:
        state = state.filter(F.col("date_kpi").isin([F.lit(a) for a in anchors]))
    rows = _report_for(spark, tables_dir, state, policy).select(*REPORT_COLUMNS)
    if anchors:
        weeks = spark.createDataFrame([(a,) for a in sorted(set(anchors))], "date_kpi date")
    else:
        stored_weeks = covered_parts(spark, path, REPORT, ["date_kpi"]).select("date_kpi")
        weeks = stored_weeks.union(state.select("date_kpi")).distinct()
    stored = add_version(rows, path, ["date_kpi"], ["date_kpi"], weeks)
    return stored.select(*REPORT_COLUMNS).orderBy(*priority_order([F.col("date_kpi").asc()]))


def weekly_action_counts(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per anchor Monday and final action: listed sellers and report rows.

    Report rows are sellers times their contact rows (at least one), so the
    report itself need not be materialised: the contact multiplicity is joined
    as a count.
    """
    state = weekly_state(_kpi(spark, tables_dir), policy, until=None).filter(F.col("in_history") & F.col("listed"))
    contacts = read_table(spark, tables_dir, "contacts")
    per_seller = contacts.groupBy(trim_ws("seller_id").alias("seller_id")).agg(F.count(F.lit(1)).alias("contact_rows"))
    joined = state.select("seller_id", "date_kpi", "final_action").join(per_seller, on="seller_id", how="left")
    return joined.groupBy("date_kpi", F.col("final_action").alias("final_email_action")).agg(
        F.count(F.lit(1)).alias("sellers"), F.sum(F.coalesce(F.col("contact_rows"), F.lit(1))).cast("long").alias("report_rows")
    )


def seller_status_timeline(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every seller's escalation state on every tracked Monday it has a snapshot, listed or not."""
    state = weekly_state(_kpi(spark, tables_dir), policy, until=None).filter(F.col("in_history"))
    return state.select(
        "date_kpi",
        "seller_id",
        F.col("defective_eff").alias("effective_defective_streak"),
        F.col("appearance_eff").alias("effective_appearance_streak"),
        F.col("defective_label").alias("defective_30d_label"),
        F.col("appearance_label").alias("appearance_issue_label"),
        F.col("final_action").alias("final_email_action"),
        F.col("listed"),
    )


def report_priority(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Position of every report row in the report's priority order."""
    rows = _report_for(spark, tables_dir, _current_state(spark, tables_dir, as_of, policy), policy).select(*REPORT_COLUMNS)
    numbered = group_position(rows, [], priority_lead(), priority_order(), "position")
    return numbered.select(F.col("position").cast("int").alias("position"), "seller_id", "email", "final_email_action")


def display_ids(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Trimmed and display forms of every distinct raw seller ID in the snapshots."""
    raw = _kpi(spark, tables_dir).select(F.col("seller_id").alias("raw_id")).filter(F.col("raw_id").isNotNull()).distinct()
    trimmed = trim_ws("raw_id")
    return raw.select("raw_id", trimmed.alias("trimmed_id"), display_id(trimmed, policy.id_suffix).alias("display_id"))


def kpi_snapshot_intake(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw snapshots with the declared schema, trim IDs and store them by date.

    Rows whose ID is NULL or blank go, unchanged, to the quarantine part; all
    others keep every column with the trimmed ID. One scan and one write serve
    both parts: the output is partitioned by intake status and date. Loading a day
    again replaces both of its parts. Rows are dealt out by day before the write,
    and Spark splits large days, so a day gets few files however many tasks read it.
    """
    root = out_dir or job_dir(spark, "kpi_intake", tables_dir)
    raw = _kpi(spark, tables_dir)
    trimmed = trim_ws("seller_id")
    accepted = F.coalesce(trimmed != F.lit(""), F.lit(False))
    staged = raw.select(
        *[F.when(accepted, trimmed).otherwise(F.col("seller_id")).alias(c) if c == "seller_id" else F.col(c) for c in raw.columns],
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("quarantined")).alias("intake"),
    )
    stored = add_version(staged.hint("rebalance", "intake", "date_kpi"), root, ["intake", "date_kpi"], ["date_kpi"])
    return stored.filter(F.col("intake") == F.lit("accepted")).select(*KPI_SNAPSHOTS.fieldNames())


def quarantined_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Of every loaded day, the rows that kpi_snapshot_intake put in quarantine when it last loaded the day."""
    root = out_dir or job_dir(spark, "kpi_intake", tables_dir)
    stored = current_rows(spark, root, StructType([*KPI_SNAPSHOTS.fields, StructField("intake", StringType())]), ["date_kpi"])
    return stored.filter(F.col("intake") == F.lit("quarantined")).select(*KPI_SNAPSHOTS.fieldNames())

