"""Reading corpus tables and using the session's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vendorwatch.session import shared_dir


def read_columns(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one corpus table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*columns)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run's tables, below the folder all executors share."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table into a run's folder and scan it from there, which cuts its lineage."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


class RunTables:
    """The tables of one run, which takes away those that no later step reads."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = run_folder(spark, job)
        self._names: set[str] = set()

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table of this run and scan it from there, which cuts its lineage."""
        self._names.add(name)
        return stored(df, self._folder, name)

    def remove(self, *names: str) -> None:
        """Delete tables that this run wrote."""
        context = self._spark.sparkContext
        for name in names:
            self._names.remove(name)
            path = context._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a query's shuffle files as soon as the query ends, not when its plan is collected as garbage.

    For steps whose results are stored or collected. A table that is read again
    without being stored should be built outside, so that its shuffles are kept.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
