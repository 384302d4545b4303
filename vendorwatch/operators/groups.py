"""Connected groups of rows that share something, however long the chain between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _drawn(member: str, turn: int) -> Column:
    """A member with its place in an order that is drawn anew each turn."""
    return F.struct(F.xxhash64(F.col(member), F.lit(turn)).alias("place"), F.col(member).alias("member"))


def connected_groups(rows: DataFrame, member: str, shared: str) -> DataFrame:
    """Groups of members that share a value, directly or through others: member, group_id.

    `rows` pairs members with values, both without NULLs; repeated pairs change
    nothing. Members that share no value have no row. A group is named after its
    smallest member.

    Each value links its members to one of them, so a value that many share costs a
    row for each of them and not for each pair. Turn by turn, every member then joins
    the neighbour drawn first and hands its links over, which leaves a fraction of
    them. Each turn is checkpointed, so a lost executor repeats one turn at most.
    """
    pairs = rows.select(F.col(member).alias("a"), F.col(shared).alias("value"))
    hubs = pairs.groupBy("value").agg(F.min("a").alias("b"))
    links = pairs.join(hubs, "value").filter("a <> b").select("a", "b").distinct().checkpoint()
    turns: list[DataFrame] = []
    while not links.isEmpty():
        turn = len(turns)
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = near.groupBy("a").agg(F.min(_drawn("b", turn)).alias("near"))
        joined = first.select("a", F.least("near", _drawn("a", turn))["member"].alias("up")).checkpoint()
        turns.append(joined)
        ends = links.join(joined.withColumnRenamed("up", "x"), "a").join(joined.select(F.col("a").alias("b"), F.col("up").alias("y")), "b")
        links = ends.filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().checkpoint()
    if not turns:
        return links.select(F.col("a").alias(member), F.col("b").alias("group_id"))
    found = turns[0]
    for joined in turns[1:]:
        found = found.join(joined.select(F.col("a").alias("up"), F.col("up").alias("next")), "up", "left")
        found = found.select("a", F.coalesce("next", "up").alias("up"))
    names = found.groupBy("up").agg(F.min("a").alias("group_id"))
    return found.join(names, "up").select(F.col("a").alias(member), "group_id")
