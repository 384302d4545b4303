"""Token counts of documents in flat token files that have no index.

A file holds nothing but token ids of a fixed width; documents end with a
separator id and may run on from one block, or one file, into the next. Blocks
are searched for separators independently. Each block then needs just two
numbers from those before it, how many separators they hold and how many tokens
follow the last one, and both come from a prefix scan over one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def separators(blocks: DataFrame, separator: int, width: int) -> DataFrame:
    """Positions of the separator in each block, with the block's number of tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block, data in zip(*(batch.column(c) for c in ("file", "block", "data"))):
                tokens = np.frombuffer(data.as_buffer(), f"<u{width}")
                ends = np.flatnonzero(tokens == separator).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([file.as_py()]),
                        pa.array([block.as_py()], pa.int64()),
                        pa.array([len(tokens)], pa.int64()),
                        pa.array([ends], pa.list_(pa.int64())),
                    ],
                    ["file", "block", "n_tokens", "ends"],
                )

    return blocks.mapInArrow(run, "file string, block long, n_tokens long, ends array<long>")


def running(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add `before` and `open`: separators before a row, and tokens since the last one, within its keys."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("before", F.coalesce(F.sum("n_ends").over(earlier), F.lit(0)))
    df = df.withColumn("passed", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    last = F.max(F.when(F.col("n_ends") > 0, F.col("passed") + F.col("n_tokens") - F.col("tail"))).over(earlier)
    return df.withColumn("open", F.col("passed") - F.coalesce(last, F.lit(0))).drop("passed")


def token_counts(spark: SparkSession, path: str, separator: int, width: int = 2, block_tokens: int = 1 << 20) -> DataFrame:
    """Token count of each document in the files of a folder, read in order of their names.

    Returns file and block (where the document ends; no block for one that no
    separator ends), document (its number in
    that file, from 0) and n_tokens, its separator included. Tokens behind the
    last separator of all files form a last document without one. A separator
    right behind another is a document of one token; empty files add nothing. A
    file is read whole, so files should fit a task. The scan runs within files,
    then over one row per file.
    """
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("path", "content")
    size = width * block_tokens
    numbers = F.sequence(F.lit(0).cast("long"), F.floor((F.octet_length("content") - 1) / size))
    blocks = files.select(F.col("path").alias("file"), "content", F.explode(numbers).alias("block"))
    data = F.expr(f"substring(content, cast(block * {size} + 1 as int), {size})")
    found = separators(blocks.select("file", "block", data.alias("data")), separator, width)
    tail = F.col("n_tokens") - F.coalesce(F.element_at("ends", -1) + 1, F.lit(0))
    sized = found.withColumn("n_ends", F.size("ends").cast("long")).withColumn(
        "tail", F.when(F.col("n_ends") > 0, tail).otherwise(F.col("n_tokens"))
    )
    within = running(sized, ["file"], "block")
    last = F.max(F.struct("block", "open", "n_tokens", "tail", "n_ends"))
    ended = F.when(F.col("last.n_ends") > 0, F.col("last.tail")).otherwise(F.col("last.open") + F.col("last.n_tokens"))
    files = within.groupBy("file").agg(F.sum("n_ends").alias("n_ends"), F.sum("n_tokens").alias("n_tokens"), last.alias("last"))
    files = files.select("file", "n_ends", "n_tokens", ended.alias("tail"), F.lit(0).alias("all"))
    across = running(files, ["all"], "file")
    carried = across.select("file", F.col("open").alias("carried"))
    # A file's first document also has the tokens that earlier files left open.
    first = F.col("open") + F.when(F.col("before") == 0, F.col("carried")).otherwise(0)
    length = F.transform("ends", lambda e, i: F.when(i == 0, e + 1 + first).otherwise(e - F.get("ends", i - 1)))
    counted = within.join(carried, "file").select("file", "block", "before", F.posexplode(length).alias("i", "n_tokens"))
    closed = counted.select("file", "block", (F.col("before") + F.col("i")).alias("document"), "n_tokens")
    rest = across.orderBy(F.desc("file")).limit(1).select(
        "file",
        F.lit(None).cast("long").alias("block"),
        F.col("n_ends").alias("document"),
        F.when(F.col("n_ends") > 0, F.col("tail")).otherwise(F.col("open") + F.col("n_tokens")).alias("n_tokens"),
    )
    return closed.unionByName(rest.filter("n_tokens > 0"))
