"""Session construction and the shared work folder.

Jobs that write tables or run streams put them under the shared folder that
the cluster names in ``spark.checkpoint.dir``. That folder must be visible to
every executor (HDFS, object storage or a shared mount).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "vendorwatch", conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables or run streams need a shared folder"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A stable folder for one job over one set of input tables.

    The same job over the same tables always gets the same folder, so reruns
    find their earlier output and stream checkpoints. The library version is
    part of the path, so a version whose plans differ never resumes another
    version's stream checkpoints or appends to its tables.
    """
    from vendorwatch import __version__

    tag = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/vendorwatch-{__version__}/{tag}/{job}"
