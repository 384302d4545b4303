"""Build small input tables for tests, with the library's declared schemas."""

from __future__ import annotations

from vendorwatch.schemas import TABLE_SCHEMAS


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table as `<folder>/<name>.parquet`; absent tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
