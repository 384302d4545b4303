"""Calendar and time-display expressions of the weekly report."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def anchor_monday(d) -> Column:
    """The report's Monday for a date: the week's Monday; a Sunday maps to the next day."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - F.lit(2))


def anchor_monday_py(d: date) -> date:
    """Python twin of anchor_monday for run parameters."""
    # isoweekday: Monday 1 .. Sunday 7; Spark's dayofweek: Sunday 1 .. Saturday 7.
    spark_dow = d.isoweekday() % 7 + 1
    return d - timedelta(days=spark_dow - 2)


def is_monday(d) -> Column:
    return F.dayofweek(_col(d)) == F.lit(2)


def period_label(monday) -> Column:
    """'yyyy-MM-dd to yyyy-MM-dd' for the week before the anchor Monday."""
    m = _col(monday)
    return F.concat(
        F.date_format(F.date_sub(m, 7), "yyyy-MM-dd"), F.lit(" to "), F.date_format(F.date_sub(m, 1), "yyyy-MM-dd")
    )


def week_index(monday, start: date) -> Column:
    """Whole weeks from the start's Monday to the anchor, plus one."""
    start_monday = start - timedelta(days=start.isoweekday() - 1)
    return F.floor(F.datediff(_col(monday), F.lit(start_monday)) / F.lit(7)).cast("int") + F.lit(1)


def week_label(monday, start: date) -> Column:
    return F.concat(F.lit("Week "), week_index(monday, start).cast("string"))


def local_wall_clock(ts, tz: str) -> Column:
    """The wall-clock time of an instant in a time zone, independent of the session zone."""
    return F.convert_timezone(None, F.lit(tz), _col(ts))


def local_timestamp_text(ts, tz: str) -> Column:
    """'yyyy/MM/dd HH:mm:ss' in the display zone, seconds truncated; NULL stays NULL."""
    return F.date_format(local_wall_clock(ts, tz), "yyyy/MM/dd HH:mm:ss")


def local_date_text(ts, tz: str) -> Column:
    """'yyyy年MM月dd日' in the display zone."""
    return F.date_format(local_wall_clock(ts, tz), "yyyy年MM月dd日")
