"""Reading the input tables with declared schemas."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vendorwatch.schemas import TABLE_SCHEMAS


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def _local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system (any scheme) when the JVM is reachable."""
    try:
        fs, p = _hadoop_path(spark, path)
    except Exception:
        # Sessions without JVM access (Spark Connect) can still check local paths.
        return os.path.exists(_local(path))
    return bool(fs.exists(p))


def stored_files(spark: SparkSession, path: str) -> list[str]:
    """The data files of a stored table; none where it is missing or has no rows yet."""
    return spark.read.schema("value string").parquet(path).inputFiles() if path_exists(spark, path) else []


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders whose write has ended, in order; none where the folder is missing."""
    try:
        fs, p = _hadoop_path(spark, f"{path}/*/_SUCCESS")
    except Exception:
        # Sessions without JVM access (Spark Connect) can still look into local folders.
        return sorted(p.parent.name for p in Path(_local(path)).glob("*/_SUCCESS"))
    return sorted(s.getPath().getParent().getName() for s in fs.globStatus(p) or [])


def is_file(spark: SparkSession, path: str) -> bool:
    try:
        fs, p = _hadoop_path(spark, path)
    except Exception:
        return os.path.isfile(_local(path))
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """`<dir>/<name>.parquet` when present, otherwise the folder `<dir>/<name>`."""
    base = tables_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if path_exists(spark, candidate):
        return candidate
    return f"{base}/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(spark, tables_dir, name))


def read_table_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan a ledger; a missing table reads as an empty one of the same schema."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    A table stored as one file is streamed from its folder with a file-name
    filter; a table stored as a folder is streamed from that folder.
    """
    path = table_path(spark, tables_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)
