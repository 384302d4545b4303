"""Connected groups of a large set of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorwatch.llm.tables import stored


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of a batch: the same groups with one link for each row but the root."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int, parent: dict[int, int] = parent) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        pairs = [(root(x), x) for x in list(parent)]
        pairs = [p for p in pairs if p[0] != p[1]]
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])


def _first(column: str) -> Column:
    """An id with its place in an order that has nothing to do with how ids were given."""
    return F.struct(F.xxhash64(column).alias("order"), F.col(column).alias("id"))


def connected(links: DataFrame, folder: str) -> DataFrame:
    """The smallest id that each linked id can reach: id, component.

    `links` has a and b, both long and without nulls. Tasks first reduce their own
    links with union-find. Then, round by round, every id joins the neighbour that
    comes first in a random order, and links are carried over to the ids joined,
    which leaves a fraction of them; a hub with many links is one row in the joins.
    Each round is stored in `folder`, so a lost executor repeats one round at most.
    """
    edges = stored(links.select("a", "b").mapInArrow(_forests, "a long, b long").distinct(), folder, "links-0")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        n = len(steps) + 1

        near = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = near.groupBy("a").agg(F.least(F.min(_first("b")), F.first(_first("a"))).alias("best"))
        step = stored(joined.select(F.col("a").alias("id"), F.col("best.id").alias("up")), folder, f"step-{n}")
        steps.append(step)
        ups = edges.join(step.select(F.col("id").alias("a"), F.col("up").alias("x")), "a").join(
            step.select(F.col("id").alias("b"), F.col("up").alias("y")), "b"
        )
        left = ups.filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        edges = stored(left, folder, f"links-{n}")
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = steps[0]
    for step in steps[1:]:
        over = step.select(F.col("id").alias("up"), F.col("up").alias("next"))
        found = found.join(over, "up", "left").select("id", F.coalesce("next", "up").alias("up"))
    least = found.groupBy("up").agg(F.min("id").alias("component"))
    return stored(found.join(least, "up").select("id", "component"), folder, "components")
