"""Readers of the landed feed tables: one Parquet table per feed with the raw
camelCase columns, the dimension feeds carrying their delivery ``file_date``.

Reports and analytics read these directly. Only the columns a job selects are
read from Parquet, and filters on them are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.dedup import with_file_order

FEED_TABLES = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, data_dir: str, name: str, file_order: bool = False) -> DataFrame:
    """One landed feed table; with ``file_order`` a ``line_order`` column gives
    each row's place in the feed (file, then row within the file)."""
    df = spark.read.parquet(table_path(data_dir, name))
    return with_file_order(df) if file_order else df
