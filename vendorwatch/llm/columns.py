"""Column expressions shared by the operators that run on built-in functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later expressions read instead of computing it again.

    A plain projection would be merged into those that use it; a generator isn't.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def split_words(text: Column, gap: str) -> Column:
    """Words between runs of the gap characters; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{gap}+"), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, UPPER, LOWER)
