"""Dimension deliveries over time: current tables by upsert, version history
(slowly changing dimension, type 2) and an incremental, resumable load.

A delivery is an upsert keyed by id. Merging keeps, per id, the row of the
latest delivery and the first delivery that held it; because that is a
max/min per id, merging the same delivery twice or all deliveries at once
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from paddock.plans.curated import DIMENSION_COLUMNS, DIMENSION_KEYS, dimension_rows
from paddock.session import work_dir
from paddock.sources.feeds import DIMENSION_FEEDS
from paddock.sources.sinks import read_table, table_exists, write_table

HISTORY_ATTRIBUTES = ["code", "dob", "driver_ref", "name", "nationality", "number"]


def merge_deliveries(current: DataFrame | None, delivery: DataFrame, feed: str) -> DataFrame:
    """Upsert one delivery (processed rows with ``file_date``) into a current table.

    ``current`` holds ``first_file_date`` and ``file_date``; ``None`` starts empty.
    """
    key = DIMENSION_KEYS[feed]
    payload = [c for c in DIMENSION_COLUMNS[feed] if c != key]
    incoming = delivery.select(key, *payload, F.col("file_date").alias("first_file_date"), "file_date")
    rows = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    merged = (rows.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.max(F.struct("file_date", *payload)).alias("_best"),
                   F.min("first_file_date").alias("first_file_date")))
    return merged.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c)
                           for c in DIMENSION_COLUMNS[feed]],
                         "first_file_date", F.col("_best.file_date").alias("file_date"))


def upsert_deliveries(spark: SparkSession, data_dir: str, feed: str, stored: str | None, output: str | None) -> DataFrame:
    """Merge all deliveries of ``feed`` into the table at ``stored``, write the result to ``output`` and return it.

    Without ``stored`` the table starts empty; without ``output`` it goes to a
    new folder under the shared folder. The two paths must differ, so a failed
    run leaves the stored table whole.
    """
    output = output or f"{work_dir(spark, feed)}/table"
    before = read_table(spark, stored) if stored else None
    write_table(merge_deliveries(before, dimension_rows(spark, data_dir, feed), feed), output)
    return read_table(spark, output)


def merge_circuit_deliveries(spark: SparkSession, data_dir: str, stored: str | None = None,
                             output: str | None = None) -> DataFrame:
    """Current circuits: each id with the values of its latest delivery."""
    return upsert_deliveries(spark, data_dir, "circuits", stored, output)


def merge_race_deliveries(spark: SparkSession, data_dir: str, stored: str | None = None,
                          output: str | None = None) -> DataFrame:
    """Current races: late history and corrected start times replace earlier rows."""
    return upsert_deliveries(spark, data_dir, "races", stored, output)


def merge_constructor_deliveries(spark: SparkSession, data_dir: str, stored: str | None = None,
                                 output: str | None = None) -> DataFrame:
    """Current constructors: each id with the values of its latest delivery."""
    return upsert_deliveries(spark, data_dir, "constructors", stored, output)


def merge_driver_deliveries(spark: SparkSession, data_dir: str, stored: str | None = None,
                            output: str | None = None) -> DataFrame:
    """Current drivers: each id with the values of its latest delivery."""
    return upsert_deliveries(spark, data_dir, "drivers", stored, output)


def merge_history(history: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """The version history after one or more deliveries of drivers (processed rows with ``file_date``).

    A version starts at a driver's first delivery and whenever an attribute
    differs from the version before (NULL equal to NULL). A changed row closes
    the open version. Deliveries may be replayed, which changes nothing; new
    ones must be later than those already in ``history``, as only the starts of
    versions are kept. ``None`` starts an empty history.
    """
    columns = ["driver_id", *HISTORY_ATTRIBUTES, "file_date"]
    rows = delivered.where(F.col("driver_id").isNotNull()).select(*columns)
    if history is not None:
        rows = rows.unionByName(history.withColumnRenamed("valid_from", "file_date").select(*columns))
    attributes = F.struct(*HISTORY_ATTRIBUTES)
    by_date = Window.partitionBy("driver_id").orderBy("file_date")
    starts = (rows.distinct().withColumn("_before", F.lag(attributes).over(by_date))
              .where(F.col("_before").isNull() | ~attributes.eqNullSafe(F.col("_before"))))
    return (starts.withColumn("valid_to", F.lead("file_date").over(by_date))
            .select("driver_id", *HISTORY_ATTRIBUTES, F.col("file_date").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def driver_history_scd2(spark: SparkSession, data_dir: str, stored: str | None = None,
                        output: str | None = None) -> DataFrame:
    """Every version of each driver's attributes with the deliveries between which it held.

    Merges all deliveries into the history at ``stored`` and writes it to
    ``output``; both work as in ``upsert_deliveries``.
    """
    output = output or f"{work_dir(spark, 'driver_history')}/table"
    before = read_table(spark, stored) if stored else None
    write_table(merge_history(before, dimension_rows(spark, data_dir, "drivers")), output)
    return read_table(spark, output)


def incremental_dimension_load(spark: SparkSession, data_dir: str, state_root: str | None = None,
                               stop_after: int | None = None) -> DataFrame:
    """Apply dimension deliveries one date at a time, resuming after a stop.

    For each delivery date and feed with rows at that date, ids are counted as
    inserted (not held before), updated (values differ from their latest
    earlier row) or unchanged. The state root keeps, per applied date, the
    merged current tables and the report rows, and a marker written last
    records the date as applied; a rerun skips applied dates, so a delivery
    is counted and merged once. ``stop_after`` applies at most that many new
    dates (to stop a run part way). Without ``state_root`` a fresh folder
    under the shared working folder is used.

    The loop runs on the driver over delivery dates only; every step within
    a date is a distributed job, and the marker is written after all four
    feeds of the date.
    """
    root = (state_root or work_dir(spark, "incremental_dimension_load")).rstrip("/")
    rows = {feed: dimension_rows(spark, data_dir, feed) for feed in DIMENSION_FEEDS}
    dates = sorted({r[0] for feed in DIMENSION_FEEDS
                    for r in rows[feed].select("file_date").distinct().collect()})
    applied = 0
    previous = None
    for day in dates:
        tag = day.isoformat()
        done = f"{root}/applied/{tag}"
        if table_exists(spark, done):
            previous = tag
            continue
        if stop_after is not None and applied >= stop_after:
            break
        for feed in DIMENSION_FEEDS:
            _apply_delivery(spark, rows[feed], feed, tag, previous, root)
        write_table(spark.createDataFrame([(tag,)], "file_date string"), done)
        previous = tag
        applied += 1
    return read_report(spark, root)


def _apply_delivery(spark: SparkSession, rows: DataFrame, feed: str, tag: str, previous: str | None,
                    root: str) -> None:
    """Count and merge one feed's delivery of date ``tag`` into its current table."""
    key = DIMENSION_KEYS[feed]
    payload = [c for c in DIMENSION_COLUMNS[feed] if c != key]
    delivery = (rows.where(F.col("file_date") == F.lit(tag).cast("date"))
                .where(F.col(key).isNotNull()).distinct())
    current = spark.read.parquet(f"{root}/current/{feed}/{previous}") if previous else None
    if current is not None:
        old = current.select(key, F.struct(*payload).alias("_old"))
        status = (delivery.select(key, F.struct(*payload).alias("_new")).join(old, key, "left")
                  .groupBy(key).agg(F.max(F.when(F.col("_old").isNull(), "inserted")
                                          .when(F.col("_new").eqNullSafe(F.col("_old")), "unchanged")
                                          .otherwise("updated")).alias("status")))
    else:
        status = delivery.select(key).distinct().withColumn("status", F.lit("inserted"))
    counts = status.agg(
        F.count(F.when(F.col("status") == "inserted", 1)).alias("inserted"),
        F.count(F.when(F.col("status") == "updated", 1)).alias("updated"),
        F.count(F.when(F.col("status") == "unchanged", 1)).alias("unchanged"),
    ).where("inserted + updated + unchanged > 0").select(
        F.lit(tag).cast("date").alias("file_date"), F.lit(feed).alias("table_name"),
        "inserted", "updated", "unchanged")
    write_table(counts, f"{root}/report/{tag}/{feed}")
    write_table(merge_deliveries(current, delivery, feed), f"{root}/current/{feed}/{tag}")


def read_report(spark: SparkSession, state_root: str) -> DataFrame:
    """The per-delivery report of an incremental load so far."""
    report = spark.read.parquet(f"{state_root.rstrip('/')}/report/*/*")
    return report.select("file_date", "table_name", "inserted", "updated", "unchanged")


def current_table(spark: SparkSession, state_root: str, feed: str, file_date: str) -> DataFrame:
    """The current table of ``feed`` after applying ``file_date``."""
    return spark.read.parquet(f"{state_root.rstrip('/')}/current/{feed}/{file_date}")
