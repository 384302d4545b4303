"""Failure streaks as summaries of consecutive weeks, which can be joined without looking at the weeks again.

A summary says how many weeks it covers, how long the failing runs at its start
and at its end are, and how long the latest run was. Two summaries of adjoining
periods give that of both, so a new week costs one row per seller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorwatch.config import Policy

#: Weeks, passing weeks, failing weeks at the start and at the end, length and last date of the latest failing run.
FIELDS = {"weeks": "long", "passes": "long", "leading": "long", "trailing": "long", "latest": "long", "latest_date": "date"}
SUMMARY = "struct<" + ",".join(f"{name}:{kind}" for name, kind in FIELDS.items()) + ">"


def one_week(failed: Column, week: Column) -> Column:
    """The summary of a single week."""
    run = failed.cast("long")
    latest, day = F.when(failed, run), F.when(failed, week)
    return F.struct(F.lit(1).alias("weeks"), (1 - run).alias("passes"), run.alias("leading"), run.alias("trailing"), latest.alias("latest"), day.alias("latest_date")).cast(SUMMARY)


def joined(a: Column, b: Column) -> Column:
    """The summary of two adjoining periods; one of them may be missing."""
    # The later period's latest run goes back into the earlier one if nothing passed before that run ended.
    goes_back = (b["leading"] > 0) & (b["latest"] == b["leading"]) & (b["weeks"] - b["passes"] == b["leading"])
    both = F.struct(
        (a["weeks"] + b["weeks"]).alias("weeks"),
        (a["passes"] + b["passes"]).alias("passes"),
        (a["leading"] + F.when(a["passes"] == 0, b["leading"]).otherwise(0)).alias("leading"),
        (b["trailing"] + F.when(b["passes"] == 0, a["trailing"]).otherwise(0)).alias("trailing"),
        F.when(b["latest"].isNull(), a["latest"]).when(goes_back, a["trailing"] + b["latest"]).otherwise(b["latest"]).alias("latest"),
        F.coalesce(b["latest_date"], a["latest_date"]).alias("latest_date"),
    ).cast(SUMMARY)
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(both)


def summaries(weeks: DataFrame, policy: Policy) -> DataFrame:
    """One row per seller: last week, and each metric's summary of all the given weeks with their breach flags."""
    flags = F.sort_array(F.collect_list(F.struct("date_kpi", *[f"{m.name}_flag" for m in policy.metrics])))
    found = weeks.groupBy("seller_id").agg(F.max("date_kpi").alias("date_kpi"), flags.alias("weeks"))

    def of(metric: str) -> Column:
        none = F.lit(None).cast(SUMMARY)
        return F.aggregate("weeks", none, lambda s, w: joined(s, one_week(w[f"{metric}_flag"], w["date_kpi"]))).alias(metric)

    return found.select("seller_id", "date_kpi", *[of(m.name) for m in policy.metrics])
