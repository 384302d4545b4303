"""Moving the ledgers from spreadsheets into tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vendorwatch.config import DEFAULT_POLICY, Policy
from vendorwatch.operators.common import group_position
from vendorwatch.schemas import NOTICES, TRACKING
from vendorwatch.sources.sheets import BROKEN, FILE, ROW, read_sheet
from vendorwatch.sources.sinks import add_version

#: Columns of a notice log; its type is the log's own, and its order that of the entries.
LOG = StructType([f for f in NOTICES.fields if f.name not in ("email_type", "notice_seq")])


def import_ledgers(
    spark: SparkSession, logs: dict[str, str], tracking: str, out_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Read the exported notice logs, one path for each notice type, and the tracking sheet, and store them as tables.

    Below `out_dir`, `notices` and `tracking` get the entries, those that don't fit
    their columns apart from the others (`fits=false`). Returns the notices that fit.
    `log_position` numbers all entries of a log from 1 in file order.
    """
    sheets = [read_sheet(spark, path, LOG, policy.display_tz).withColumn("email_type", F.lit(kind)) for kind, path in logs.items()]
    # Row numbers depend on how the files are dealt to tasks, so they are stored before they are compared.
    entries = add_version(reduce(DataFrame.unionByName, sheets), f"{out_dir}/entries", ["email_type"], [])
    # A million rows at most are numbered together, however long a file is.
    placed = group_position(entries, ["email_type"], [F.col(FILE), F.shiftright(ROW, 20)], [F.col(ROW)], "log_position")
    columns = ["email_type", "log_position", *LOG.fieldNames()]
    notices = add_version(placed.select(*columns, BROKEN, "fits"), f"{out_dir}/notices", ["fits"], [])
    messages = read_sheet(spark, tracking, TRACKING, policy.display_tz)
    add_version(messages.drop(FILE, ROW), f"{out_dir}/tracking", ["fits"], [])
    return notices.filter("fits").select(*columns)
