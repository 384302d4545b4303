"""Spreadsheet exports: comma-separated text with a header, as written by and read back into typed tables.

A sheet is one file, or a folder of files whose names give their order. Cells are
quoted, so texts keep commas, quotes, line breaks and outer white space. Times are
wall-clock text in the sheet's time zone, and flags are Yes or No.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from vendorwatch.functions.dates import local_timestamp_text

FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
#: Columns that tell where an entry stands in its sheet: the file, then the row.
FILE, ROW = "sheet_file", "sheet_row"
#: The text of an entry that has too many or too few cells.
BROKEN = "broken_entry"


def _to_cell(field: StructField, tz: str) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, TimestampType):
        value = local_timestamp_text(value, tz)
    elif isinstance(field.dataType, BooleanType):
        value = F.when(value, "Yes").when(~value, "No")
    return F.coalesce(value.cast("string"), F.lit("")).alias(field.name)


def _from_cell(field: StructField, tz: str) -> Column:
    """The typed value of a cell; an empty cell is NULL, or the empty text, and so is one that doesn't fit its column."""
    cell = F.coalesce(field.name, F.lit(""))
    if isinstance(field.dataType, StringType):
        return cell
    if isinstance(field.dataType, TimestampType):
        return F.try_to_timestamp(F.concat(cell, F.lit(f" {tz}")), F.lit("yyyy/MM/dd HH:mm:ss VV"))
    if isinstance(field.dataType, BooleanType):
        return F.when(cell == "Yes", True).when(cell == "No", False)
    return cell.try_cast(field.dataType)


def write_sheet(df: DataFrame, path: str, columns: list[str], order: list[str], tz: str) -> None:
    """Write some columns of a table as a sheet, its rows in the given order; large tables become several files."""
    cells = [_to_cell(df.schema[c], tz) for c in columns]
    df.orderBy(*order).select(*cells).write.options(**FORMAT, quoteAll=True).csv(path)


def read_sheet(spark: SparkSession, path: str, schema: StructType, tz: str) -> DataFrame:
    """The entries of a sheet with typed columns, their place in the sheet, and whether they fit the columns.

    `fits` is false where a cell that isn't empty has no value of its column's type,
    or where the number of cells is wrong; the text of such a row is in `broken_entry`.
    """
    texts = StructType([*(StructField(f.name, StringType()) for f in schema.fields), StructField(BROKEN, StringType())])
    raw = spark.read.schema(texts).options(**FORMAT, multiLine=True, columnNameOfCorruptRecord=BROKEN).csv(path)
    values = {f.name: _from_cell(f, tz) for f in schema.fields}
    wrong = [(F.coalesce(name, F.lit("")) != "") & value.isNull() for name, value in values.items()]
    return raw.select(
        *[value.alias(name) for name, value in values.items()],
        BROKEN,
        F.col("_metadata.file_name").alias(FILE),
        F.monotonically_increasing_id().alias(ROW),
        (~reduce(or_, wrong, F.col(BROKEN).isNotNull())).alias("fits"),
    )
