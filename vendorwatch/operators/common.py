"""Generic operators shared by the jobs."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_position(
    df: DataFrame, groups: list[str], lead: list[Column], order: list[Column], name: str = "position"
) -> DataFrame:
    """Number rows 1..n within each group in a total order, exactly and without hot groups.

    A window per group would put a group holding a large share of the rows into
    one task. `lead` cuts a group into buckets that depend on row values alone:
    its ascending values must agree with the start of `order`. Rows are numbered
    within their bucket, and a table with one row per bucket supplies how many
    rows of the group come before it. Positions are long.
    """
    keys = [f"_lead_{i}" for i in range(len(lead))]
    keyed = df.withColumns(dict(zip(keys, lead)))
    counts = keyed.groupBy(*groups, *keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    offsets = counts.select(*[F.col(c).alias(f"_of_{c}") for c in groups + keys], before.alias("_before"))
    local = keyed.withColumn("_local", F.row_number().over(Window.partitionBy(*groups, *keys).orderBy(*order)))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in groups + keys])
    numbered = local.join(offsets, same, "inner")
    return numbered.withColumn(name, F.col("_before") + F.col("_local")).select(*df.columns, name)


def unpivot_metrics(df: DataFrame, id_cols: list[str], metrics: list[str], fields: dict[str, str]) -> DataFrame:
    """Long form with one row per id and metric.

    `fields` maps an output column to a pattern such as '{m}_streak'.
    """
    parts = []
    for m in metrics:
        parts.append(
            df.select(*id_cols, F.lit(m).alias("metric"), *[F.col(p.format(m=m)).alias(out) for out, p in fields.items()])
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
