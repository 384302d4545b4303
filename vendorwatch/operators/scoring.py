"""Weekly scoring: issue rates, breach flags, failure streaks, labels and actions.

Plan shape (see ``weekly_state``): one scan of the snapshots with the market
and date range pushed into Parquet, one aggregate by seller and date (partial
aggregation runs map-side, so a seller holding many rows costs nothing extra),
and one window per seller ordered by date that yields run IDs, streaks and the
latest streak for every metric at once. Every row of that window is the state
"as of" its own date, because all window frames look only backwards, so a
backfill over many anchors costs the same single pass as one week.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorwatch.config import (
    ACTION_RANK,
    ALERTING,
    CRITICAL,
    HISTORICAL,
    NO_ACTION,
    OTHER_ACTION_RANK,
    Policy,
)
from vendorwatch.functions.dates import is_monday, period_label, week_label
from vendorwatch.functions.ids import display_id, trim_ws
from vendorwatch.functions.numbers import half_up_rate
from vendorwatch.schemas import REPORT_COLUMNS

SELLER_ATTRIBUTES = ["seller_name", "seller_owner_name", "seller_tiering", "type_of_activity"]


def trimmed_snapshots(kpi: DataFrame) -> DataFrame:
    """Snapshots with seller IDs trimmed of Unicode white space; NULL or blank IDs dropped."""
    return kpi.withColumn("seller_id", trim_ws("seller_id")).filter(
        F.col("seller_id").isNotNull() & (F.col("seller_id") != F.lit(""))
    )


def tracked_snapshots(kpi: DataFrame, policy: Policy, until: date | None) -> DataFrame:
    """Market rows of the tracked Mondays up to `until`, plus `until` itself.

    With `until` None every tracked Monday is kept. The bounds are literals, so
    Parquet receives the market and date filters.
    """
    start = policy.tracking_start
    d = F.col("date_kpi")
    market = F.col("market") == F.lit(policy.market)
    if until is None:
        selected = kpi.filter(market & (d >= F.lit(start)) & is_monday(d))
    else:
        selected = kpi.filter(
            market
            & (d >= F.lit(min(start, until)))
            & (d <= F.lit(until))
            & ((is_monday(d) & (d >= F.lit(start))) | (d == F.lit(until)))
        )
    return trimmed_snapshots(selected)


def weekly_sums(kpi: DataFrame, policy: Policy, until: date | None) -> DataFrame:
    """One row per seller and snapshot date: summed counts, rates and breach flags.

    NULL counts as 0, duplicates and restated rows are summed, and a rate is a
    ratio of sums rounded half up to six places (NULL when nothing was delivered).
    """
    return with_breaches(summed_counts(tracked_snapshots(kpi, policy, until), policy), policy)


def summed_counts(rows: DataFrame, policy: Policy) -> DataFrame:
    """Deliveries and issues per seller and snapshot date."""
    sums = [F.sum(F.coalesce(F.col(policy.delivered_column), F.lit(0))).alias("delivered")]
    sums += [F.sum(F.coalesce(F.col(m.issue_column), F.lit(0))).alias(f"{m.name}_issues") for m in policy.metrics]
    return rows.groupBy("seller_id", "date_kpi").agg(*sums)


def with_breaches(agg: DataFrame, policy: Policy) -> DataFrame:
    """Add each metric's rate and breach flag to summed counts."""
    cols = []
    for m in policy.metrics:
        rate = half_up_rate(F.col(f"{m.name}_issues"), F.col("delivered"))
        cols.append(rate.alias(f"{m.name}_rate"))
    agg = agg.select("*", *cols)
    flags = [breach_flag(F.col(f"{m.name}_issues"), F.col(f"{m.name}_rate"), m.breach_rate, policy.min_issues).alias(
        f"{m.name}_flag"
    ) for m in policy.metrics]
    return agg.select("*", *flags, (F.col("date_kpi") >= F.lit(policy.tracking_start)).alias("in_history"))


def breach_flag(issues: Column, rate: Column, threshold: float | Column, min_issues: int) -> Column:
    """At least `min_issues` issues and a rounded rate strictly above the threshold."""
    return F.coalesce((issues >= F.lit(min_issues)) & (rate > F.lit(threshold)), F.lit(False))


def weekly_state(kpi: DataFrame, policy: Policy, until: date | None) -> DataFrame:
    """Streak state of every seller on every scored date up to `until`.

    Columns per metric m: m_group (passing weeks so far, the run ID), m_streak
    (position in the failing run, NULL on passing weeks), m_hist (streak of the
    latest failing week so far, 0 if none), m_hist_date, m_eff (the effective
    streak the ladder uses), m_label and m_action; plus week_num and the final
    action and listing flags. A missing Monday has no row, so it neither breaks
    nor extends a run.
    """
    w = Window.partitionBy("seller_id").orderBy("date_kpi")
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = weekly_sums(kpi, policy, until)

    step1 = [F.row_number().over(w).alias("week_num")]
    step1 += [
        F.sum(F.when(~F.col(f"{m.name}_flag"), F.lit(1)).otherwise(F.lit(0))).over(frame).cast("long").alias(f"{m.name}_group")
        for m in policy.metrics
    ]
    df = df.select("*", *step1)

    step2 = []
    for m in policy.metrics:
        last_pass = F.max(F.when(~F.col(f"{m.name}_flag"), F.col("week_num"))).over(frame)
        step2.append(
            F.when(F.col(f"{m.name}_flag"), F.col("week_num") - F.coalesce(last_pass, F.lit(0))).cast("long").alias(f"{m.name}_streak")
        )
    df = df.select("*", *step2)

    step3 = []
    for m in policy.metrics:
        step3.append(F.last(F.col(f"{m.name}_streak"), ignorenulls=True).over(frame).alias(f"{m.name}_latest"))
        step3.append(
            F.last(F.when(F.col(f"{m.name}_flag"), F.col("date_kpi")), ignorenulls=True).over(frame).alias(f"{m.name}_hist_date")
        )
    return escalated(df.select("*", *step3), policy)


def escalated(df: DataFrame, policy: Policy) -> DataFrame:
    """Add effective streaks, labels, actions and listing to rows with rates, flags and each metric's latest streak."""
    out = []
    for m in policy.metrics:
        flag = F.col(f"{m.name}_flag")
        hist = F.when(F.col("in_history"), F.coalesce(F.col(f"{m.name}_latest"), F.lit(0))).otherwise(F.lit(0)).cast("long")
        out.append(hist.alias(f"{m.name}_hist"))
    df = df.select("*", *out)

    out = []
    for m in policy.metrics:
        flag = F.col(f"{m.name}_flag")
        hist = F.col(f"{m.name}_hist")
        eff = F.when(flag, F.when(hist > F.lit(0), hist).otherwise(F.lit(1))).otherwise(F.lit(0)).cast("long")
        out.append(eff.alias(f"{m.name}_eff"))
        rate = F.coalesce(F.col(f"{m.name}_rate"), F.lit(0.0))
        label = (
            F.when(flag & (rate > F.lit(m.critical_rate)), F.lit(CRITICAL))
            .when(flag, F.lit(ALERTING))
            .when(hist > F.lit(0), F.lit(HISTORICAL))
            .otherwise(F.lit(""))
        )
        out.append(label.alias(f"{m.name}_label"))
    df = df.select("*", *out)

    actions = [ladder_action(F.col(f"{m.name}_eff"), policy).alias(f"{m.name}_action") for m in policy.metrics]
    df = df.select("*", *actions)
    longest = F.greatest(*[F.col(f"{m.name}_eff") for m in policy.metrics])
    return df.select(
        "*",
        most_severe([F.col(f"{m.name}_action") for m in policy.metrics]).alias("final_action"),
        longest.alias("longest_streak"),
        longest.between(1, policy.streak_cap).alias("listed"),
        (longest > F.lit(policy.streak_cap)).alias("suppressed"),
    )


def ladder_action(streak: Column, policy: Policy) -> Column:
    """The escalation step for an exact streak length; any other length gives no action."""
    expr = None
    for length, action in policy.ladder:
        expr = (F.when(streak == F.lit(length), F.lit(action)) if expr is None else expr.when(streak == F.lit(length), F.lit(action)))
    return expr.otherwise(F.lit(NO_ACTION))


def action_rank(action: Column) -> Column:
    expr = None
    for action_name, rank in ACTION_RANK.items():
        cond = action == F.lit(action_name)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(OTHER_ACTION_RANK))


def most_severe(actions: list[Column]) -> Column:
    """The most severe of several actions: suspension, last warning, first warning, none."""
    best = F.least(*[action_rank(a) for a in actions])
    expr = None
    for action_name, rank in ACTION_RANK.items():
        expr = F.when(best == F.lit(rank), F.lit(action_name)) if expr is None else expr.when(best == F.lit(rank), F.lit(action_name))
    return expr.otherwise(F.lit(NO_ACTION))


def seller_dimension(sellers: DataFrame, policy: Policy) -> DataFrame:
    """One attribute row per trimmed seller ID in the market.

    Among several rows the smallest (name, owner, tier, activity) wins, compared
    as text in that order with NULL after any value.
    """
    s = sellers.select(trim_ws("seller_id").alias("seller_id"), "market", *SELLER_ATTRIBUTES).filter(
        F.col("market") == F.lit(policy.market)
    )
    key = F.struct(*[F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value")).alias(c) for c in SELLER_ATTRIBUTES])
    best = s.groupBy("seller_id").agg(F.min(key).alias("best"))
    return best.select("seller_id", *[F.col(f"best.{c}.value").alias(c) for c in SELLER_ATTRIBUTES])


def contact_lists(contacts: DataFrame) -> DataFrame:
    """Contacts keyed by the trimmed seller ID, suffix kept; email as stored."""
    return contacts.select(trim_ws("seller_id").alias("seller_id"), "email")


def with_attributes(state: DataFrame, sellers: DataFrame, policy: Policy) -> DataFrame:
    """Left-join seller attributes on the trimmed ID (the market is fixed by the policy)."""
    return state.join(seller_dimension(sellers, policy), on="seller_id", how="left")


def report_rows(state: DataFrame, sellers: DataFrame, contacts: DataFrame, policy: Policy) -> DataFrame:
    """The 20 report columns for listed rows of `state`, one per contact row.

    Rows of `state` must already be restricted to anchors (date_kpi is the
    anchor) and to listed sellers. Duplicate contact rows repeat the seller; no
    contact gives one row with a NULL email. `raw_seller_id` (the trimmed ID
    before the suffix is removed) is kept for counting.
    """
    d, a = policy.metrics[0].name, policy.metrics[1].name
    enriched = with_attributes(state, sellers, policy).join(contact_lists(contacts), on="seller_id", how="left")
    return enriched.select(
        F.col("date_kpi"),
        period_label("date_kpi").alias("time_period"),
        display_id(F.col("seller_id"), policy.id_suffix).alias("seller_id"),
        *SELLER_ATTRIBUTES,
        F.coalesce(F.col(f"{d}_rate"), F.lit(0.0)).alias("defective_rate_30d"),
        F.col(f"{d}_issues").alias("nb_defective_30d"),
        F.col(f"{d}_eff").alias("consecutive_defective_weeks"),
        F.col(f"{d}_label").alias("defective_30d_label"),
        F.col(f"{d}_action").alias("defective_email_action"),
        F.coalesce(F.col(f"{a}_rate"), F.lit(0.0)).alias("appearance_issue_rate_30d"),
        F.col(f"{a}_issues").alias("nb_appearance_issue_30d"),
        F.col(f"{a}_eff").alias("consecutive_appearance_weeks"),
        F.col(f"{a}_label").alias("appearance_issue_label"),
        F.col(f"{a}_action").alias("appearance_email_action"),
        week_label("date_kpi", policy.tracking_start).alias("week_number"),
        F.col("final_action").alias("final_email_action"),
        F.col("email"),
        F.col("seller_id").alias("raw_seller_id"),
    )


def _failing() -> Column:
    """How many metrics of a report row fail now."""
    return sum(
        F.when(F.col(c).isin(ALERTING, CRITICAL), F.lit(1)).otherwise(F.lit(0))
        for c in ("defective_30d_label", "appearance_issue_label")
    )


def priority_lead() -> list[Column]:
    """The first values of `priority_order`, ascending and fine enough to cut a report into buckets."""
    streak = F.greatest("consecutive_defective_weeks", "consecutive_appearance_weeks")
    return [action_rank(F.col("final_email_action")), -_failing(), -streak, -F.col("defective_rate_30d")]


def priority_order(prefix: list[Column] | None = None) -> list[Column]:
    """Report order: action rank, metrics failing, longest streak, rates, then the rest."""
    used = {"final_email_action", "seller_id", "email", "defective_rate_30d", "appearance_issue_rate_30d"}
    order = list(prefix or []) + [
        action_rank(F.col("final_email_action")).asc(),
        _failing().desc(),
        F.greatest("consecutive_defective_weeks", "consecutive_appearance_weeks").desc(),
        F.col("defective_rate_30d").desc(),
        F.col("appearance_issue_rate_30d").desc(),
        F.col("seller_id").asc_nulls_last(),
        F.col("email").asc_nulls_last(),
    ]
    order += [F.col(c).asc_nulls_last() for c in REPORT_COLUMNS if c not in used]
    return order
