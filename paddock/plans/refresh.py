"""The full refresh: every feed of one delivery to every processed and
presentation table, in dependency order.

ingest (8 tables) -> race_results -> constructor_standings, driver_standings

Each table is replaced whole from its inputs, and every step is a pure
function of the raw zone and the delivery date, so rerunning after a stop at
any point rebuilds all eleven tables with the rows of an uninterrupted run.
One load time is stamped on the whole run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.transforms import DEFAULT_AUTHOR, DEFAULT_SOURCE
from paddock.plans.ingest import ingest
from paddock.plans.presentation import constructor_standings, driver_standings, race_results
from paddock.sources.feeds import DEFAULT_FILE_DATE, FEEDS


def lake_zones(lake_root: str) -> tuple[str, str]:
    """The processed and presentation folders of a lake."""
    root = lake_root.rstrip("/")
    return f"{root}/processed", f"{root}/presentation"


def full_refresh(spark: SparkSession, raw_root: str, lake_root: str, *,
                 file_date: str = DEFAULT_FILE_DATE, author: str = DEFAULT_AUTHOR,
                 source: str = DEFAULT_SOURCE, load_time: dt.datetime | None = None) -> DataFrame:
    """Run the whole pipeline and report the rows each written table holds."""
    processed, presentation = lake_zones(lake_root)
    stamp = load_time or dt.datetime.now(dt.timezone.utc)
    tables = {FEEDS[name].processed: ingest(spark, name, raw_root, processed, file_date=file_date,
                                           author=author, source=source, load_time=stamp)
              for name in FEEDS}
    tables["race_results"] = race_results(spark, processed, presentation, file_date=file_date, created=stamp)
    tables["constructor_standings"] = constructor_standings(spark, presentation)
    tables["driver_standings"] = driver_standings(spark, presentation)
    # Eleven scalar counts, answered from the written Parquet tables.
    report = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(report, "table_name string, rows bigint")
