"""Idempotent writes: keyed appends and tables whose parts are replaced by newer versions."""

from __future__ import annotations

import time
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from vendorwatch.sources.tables import path_exists, read_table_or_empty


def add_version(df: DataFrame, path: str, partition_by: list[str], keys: list[str], covers: DataFrame | None = None) -> DataFrame:
    """Store `df` as a new version of the parts of a table that it covers, and return a scan of that version alone.

    `keys` name the parts that are replaced as a whole, such as the date; without
    keys the version replaces everything. `covers` lists the parts, by default those
    that `df` has rows for; a listed part without rows becomes empty. Stored files
    never change, so frames that an earlier run returned stay readable, and a run
    that fails before its end replaces nothing.
    """
    spark = df.sparkSession
    version = f"version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).parquet(f"{path}/rows/{version}")
    written = spark.read.schema(df.schema).parquet(f"{path}/rows/{version}")
    if covers is None:
        covers = written.select(*keys).distinct() if keys else spark.range(1).select()
    covers.select(*keys, F.current_timestamp().alias("written_at")).write.parquet(f"{path}/covers/{version}")
    return written


def covered_parts(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Each part that a table has held, with the newest version that covers it."""
    fields = [schema[k] for k in keys] + [StructField("written_at", TimestampType()), StructField("version", StringType())]
    covers = read_table_or_empty(spark, f"{path}/covers", StructType(fields))
    return covers.groupBy(*keys).agg(F.max("version").alias("version"))


def current_rows(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The table as it stands: of every part, the rows of the newest version that covers it."""
    stored = StructType([*schema.fields, StructField("version", StringType())])
    rows = read_table_or_empty(spark, f"{path}/rows", stored)
    newest = covered_parts(spark, path, schema, keys).select(*[F.col(k).alias(f"_of_{k}") for k in [*keys, "version"]])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in [*keys, "version"]])
    return rows.join(newest, same, "left_semi").select(*schema.fieldNames())


def append_new_keys(df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None, within: str | None = None) -> None:
    """Append the rows of `df` whose key is not stored yet.

    Keys are deterministic, so a rerun of the same input appends nothing. The
    stored side is only scanned for its key columns. `within` names a partition
    column that equal keys agree on and that `df` has few values of, such as the
    report date; then only those partitions are read, however long the ledger is.
    """
    spark = df.sparkSession
    new_rows = df
    if path_exists(spark, path):
        stored = spark.read.schema(df.schema).parquet(path)
        if within:
            values = [row[0] for row in df.select(within).distinct().collect()]
            stored = stored.filter(F.col(within).isin(values))
        new_rows = df.join(stored.select(*key).distinct(), on=key, how="left_anti")
    writer = new_rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ensure_table(spark, path: str, schema, partition_by: list[str] | None = None) -> None:
    """Create an empty table when absent; an existing table keeps its rows."""
    if path_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
