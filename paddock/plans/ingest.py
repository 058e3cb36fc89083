"""Ingestion jobs: one raw feed in, one processed Parquet table out.

The eight feeds differ only in their declarations (``paddock.sources.feeds``),
so one function runs them all:

    read (declared schema) -> markers to NULL -> flatten driver name
    -> drop url -> snake_case names -> lineage columns -> replace the table

The processed results table is partitioned by race; the others are plain
tables. Nothing here shuffles except the rebalance before the partitioned
write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paddock.functions.columns import full_name, race_timestamp
from paddock.operators.transforms import (DEFAULT_AUTHOR, DEFAULT_SOURCE, audit_columns, chain,
                                          drop_columns, null_markers, rename_columns,
                                          tag_data_source, tag_file_date)
from paddock.sources.feeds import DEFAULT_FILE_DATE, FEEDS, Feed, read_feed
from paddock.sources.sinks import read_partitioned, read_table, write_partitioned, write_table


def clean_feed(df: DataFrame, feed: Feed, file_date: str | None, author: str, source: str,
               load_time: dt.datetime | None) -> DataFrame:
    """The processed form of a raw feed (no I/O)."""
    steps = [null_markers()]
    if feed.flatten_name:
        steps.append(lambda d: d.withColumn("name", full_name("name")))
    steps += [drop_columns("url"), rename_columns(feed.renames)]
    if feed.name == "races":
        steps.append(lambda d: d.withColumn("race_timestamp", race_timestamp("date", "time")))
    steps += [audit_columns(author, load_time), tag_data_source(source)]
    if feed.dated:
        steps.append(tag_file_date(file_date or DEFAULT_FILE_DATE))
    return chain(df, steps)


def _read_or_empty(spark: SparkSession, raw_root: str, feed: Feed, file_date: str | None) -> DataFrame:
    """The raw feed, or no rows when the delivery does not exist."""
    try:
        return read_feed(spark, raw_root, feed, file_date)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], StructType.fromDDL(feed.schema))


def processed_path(processed_root: str, feed: Feed | str) -> str:
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    return f"{processed_root.rstrip('/')}/{feed.processed}"


def ingest(spark: SparkSession, feed: Feed | str, raw_root: str, processed_root: str, *,
           file_date: str = DEFAULT_FILE_DATE, author: str = DEFAULT_AUTHOR,
           source: str = DEFAULT_SOURCE, load_time: dt.datetime | None = None) -> DataFrame:
    """Load one feed (one delivery for dated feeds) and replace its processed table.

    Returns the table as written, read back.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    raw = _read_or_empty(spark, raw_root, feed, file_date)
    out = clean_feed(raw, feed, file_date, author, source,
                     load_time or dt.datetime.now(dt.timezone.utc))
    path = processed_path(processed_root, feed)
    if feed.partition_by:
        keys = list(feed.partition_by)
        schema = StructType([f for f in out.schema.fields if f.name not in keys]
                            + [out.schema[k] for k in keys])
        write_partitioned(out, path, keys)
        return read_partitioned(spark, path, schema)
    write_table(out, path)
    return read_table(spark, path)


def processed_schema(spark: SparkSession, feed: Feed | str) -> StructType:
    """Schema of a processed table, in stored column order."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    empty = spark.createDataFrame([], StructType.fromDDL(feed.schema))
    out = clean_feed(empty, feed, DEFAULT_FILE_DATE, DEFAULT_AUTHOR, DEFAULT_SOURCE,
                     dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
    keys = list(feed.partition_by)
    return StructType([f for f in out.schema.fields if f.name not in keys]
                      + [out.schema[k] for k in keys])


def read_processed(spark: SparkSession, processed_root: str, feed: Feed | str) -> DataFrame:
    """Read a processed table with its declared schema."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    path = processed_path(processed_root, feed)
    if feed.partition_by:
        return read_partitioned(spark, path, processed_schema(spark, feed))
    return read_table(spark, path)
