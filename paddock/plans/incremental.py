"""Keeps the wide race results and both standings current while deliveries arrive.

A delivery of circuits, races, teams or drivers changes few rows, so only the
races with a result that refers to one of them are built again and compared with
what is stored. Races with a difference are rewritten, then the standings of
their seasons. Everything a delivery writes is new folders, and the record that
it was applied comes last: after a stop, the delivery is applied again from the
tables before it, and one that is on record is never applied twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.plans.curated import DIMENSION_COLUMNS, DIMENSION_KEYS, clean_results, dimension_rows
from paddock.plans.deliveries import merge_deliveries
from paddock.plans.presentation import build_constructor_standings, build_driver_standings, build_race_results
from paddock.plans.quality import failing_lines, result_issues
from paddock.session import shared_dir, work_dir
from paddock.sources.feeds import DIMENSION_FEEDS
from paddock.sources.sinks import read_table, table_exists, write_table
from paddock.sources.versions import GroupedTable

RESULT_INPUTS = ["race_id", "constructor_id", "driver_id", "grid", "fastest_lap", "time", "points", "position"]
STANDINGS = {"driver_standings": build_driver_standings, "constructor_standings": build_constructor_standings}
REPORT = "file_date date, inserted bigint, updated bigint, removed bigint, unchanged bigint, races_changed bigint, seasons_changed bigint"
# What quarantined lines may wait for: the reason, the line's column and the feed that may bring the id.
AWAITED = [("unknown_race", "raceId", "races"), ("unknown_driver", "driverId", "drivers"), ("unknown_constructor", "constructorId", "constructors")]


class Store:
    """The tables below ``root`` and how to read them as of a number of applied deliveries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.wide = GroupedTable(f"{self.root}/race_results", "race_id")
        self.standings = {name: GroupedTable(f"{self.root}/{name}", "race_year") for name in STANDINGS}

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/{version}"

    def table(self, table: str, version: int) -> DataFrame:
        return read_table(self.spark, self.path(table, version))

    def applied(self) -> list[dt.date]:
        """The dates of all applied deliveries, in the order in which they were applied."""
        dates = []
        while table_exists(self.spark, path := self.path("report", len(dates) + 1)):
            dates.append(read_table(self.spark, path).first()["file_date"])
        return dates


def incremental_refresh(spark: SparkSession, data_dir: str, root: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Apply every delivery that is not on record yet, and report what each one changed in the wide table.

    The store below ``root`` (a new folder under the shared one by default)
    holds the clean results, the current dimension tables, the quarantine of
    result lines, the wide table and both standings; ``Store`` reads them.
    ``stop_after`` ends the run after so many deliveries.
    """
    shared_dir(spark)
    store = Store(spark, root or work_dir(spark, "incremental_refresh"))
    delivered = {feed: dimension_rows(spark, data_dir, feed) for feed in DIMENSION_FEEDS}
    dates = reduce(DataFrame.union, [rows.select("file_date") for rows in delivered.values()]).distinct()
    applied = store.applied()
    waiting = sorted({row["file_date"] for row in dates.collect()} - set(applied))
    if not applied:
        write_table(clean_results(spark, data_dir, RESULT_INPUTS), f"{store.root}/results")
    for version, date in enumerate(waiting[:stop_after], len(applied) + 1):
        changed = {feed: _merge(store, rows.where(F.col("file_date") == F.lit(date)), feed, version) for feed, rows in delivered.items()}
        _quarantine(store, data_dir, version)
        report = _refresh(store, changed, version)
        write_table(spark.createDataFrame([(date, *report)], REPORT), store.path("report", version))
    return spark.read.schema(REPORT).parquet(*[store.path("report", version) for version in range(1, len(store.applied()) + 1)])


def _merge(store: Store, delivery: DataFrame, feed: str, version: int) -> DataFrame:
    """Merge one delivery into a dimension's current table; returns the ids whose row is new or differs."""
    key, values = DIMENSION_KEYS[feed], F.struct(*DIMENSION_COLUMNS[feed])
    before = store.table(feed, version - 1) if version > 1 else None
    write_table(merge_deliveries(before, delivery, feed), store.path(feed, version))
    now = store.table(feed, version).select(key, values.alias("now"))
    if before is None:
        return now.select(key)
    return (now.join(delivery.select(key).distinct(), key).join(before.select(key, values.alias("before")), key, "left")
            .where(~F.col("now").eqNullSafe(F.col("before"))).select(key))


def _quarantine(store: Store, data_dir: str, version: int) -> None:
    """Keep rejected result lines with their reasons; lines leave once what they refer to has been delivered."""
    known = {feed: store.table(feed, version).select(F.col(DIMENSION_KEYS[feed]).alias("id")) for _, _, feed in AWAITED}
    if version == 1:
        reasons = result_issues(store.spark, data_dir, known).checkpoint(eager=True)
        lines = failing_lines(store.spark, data_dir, reasons)
    else:
        lines = store.table("quarantine", version - 1)
        for reason, column, feed in AWAITED:
            arrived = known[feed].select(F.col("id").alias(column), F.lit(reason).alias("reason"))
            lines = lines.join(arrived, [column, "reason"], "left_anti").select(*lines.columns)
    write_table(lines, store.path("quarantine", version))


def _refresh(store: Store, changed: dict[str, DataFrame], version: int) -> tuple[int, ...]:
    """Rewrite the races and seasons that changed dimension rows bear on; returns the counts of the report."""
    results = read_table(store.spark, f"{store.root}/results")
    dimensions = {feed: store.table(feed, version) for feed in DIMENSION_FEEDS}
    if version > 1:
        touched = reduce(DataFrame.union, [changed["races"], *[rows.join(changed[feed], DIMENSION_KEYS[feed], "left_semi").select("race_id") for rows, feed in
                                                               ((dimensions["races"], "circuits"), (results, "drivers"), (results, "constructors"))]])
        touched = touched.where("race_id IS NOT NULL").distinct().checkpoint(eager=True)
        results = results.join(touched, "race_id", "left_semi")
    now = build_race_results(results, *[dimensions[feed] for feed in ("drivers", "constructors", "races", "circuits")]).drop("create_date").checkpoint(eager=True)
    row = F.struct(*now.columns)
    before = store.wide.read(store.spark, version - 1).join(touched, "race_id", "left_semi") if version > 1 else now.limit(0)
    pairs = now.select("result_id", row.alias("now")).join(before.select("result_id", row.alias("before")), "result_id", "full")
    pairs = (pairs.where(~F.col("now").eqNullSafe(F.col("before")))
             .select(F.col("before").isNull().alias("inserted"), F.col("now").isNull().alias("removed"), F.coalesce("now.race_id", "before.race_id").alias("race_id"),
                     F.array_compact(F.array("now.race_year", "before.race_year")).alias("years")).checkpoint(eager=True))
    races = pairs.select("race_id").distinct()
    seasons = pairs.select(F.explode("years").alias("race_year")).distinct().checkpoint(eager=True)
    store.wide.write(version, now.join(races, "race_id", "left_semi").select(*now.columns), races)
    wide = store.wide.read(store.spark, version).join(seasons, "race_year", "left_semi")
    for name, build in STANDINGS.items():
        store.standings[name].write(version, build(wide), seasons)
    inserted, removed, different, n_races = pairs.agg(F.count_if("inserted"), F.count_if("removed"), F.count("*"), F.count_distinct("race_id")).first()
    updated = different - inserted - removed
    earlier = store.table("report", version - 1).first() if version > 1 else None
    total = sum(earlier[name] for name in ("inserted", "updated", "unchanged")) if earlier else 0
    return inserted, updated, removed, total - removed - updated, n_races, seasons.count()
