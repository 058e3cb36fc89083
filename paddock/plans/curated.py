"""Curated views of the landed feeds that most reports and analytics share.

* clean results: one row per result id, the last line of the feed for that id
  (later lines are corrections, such as disqualifications);
* current dimensions: one row per id, from the latest delivery holding it;
* distinct lap, pit-stop and qualifying rows (repeated lines count once).

All are single aggregations: each map task first reduces its own rows per
key, so a key repeated many times costs one shuffled row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.functions.columns import full_name, race_timestamp
from paddock.operators.dedup import latest_per_key
from paddock.operators.transforms import chain, drop_columns, null_markers, rename_columns
from paddock.sources.feeds import FEEDS
from paddock.sources.landing import read_landing

RESULT_COLUMNS = [
    "result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position",
    "position_text", "position_order", "points", "laps", "time", "milliseconds", "fastest_lap",
    "rank", "fastest_lap_time", "fastest_lap_speed", "status_id",
]

# Processed column names of each dimension, in table order (without lineage).
DIMENSION_COLUMNS = {
    "circuits": ["circuit_id", "circuit_ref", "name", "location", "country", "latitude", "longitude", "altitude"],
    "races": ["race_id", "year", "round", "circuit_id", "name", "date", "time", "race_timestamp"],
    "constructors": ["constructor_id", "constructor_ref", "name", "nationality"],
    "drivers": ["code", "dob", "driver_id", "driver_ref", "name", "nationality", "number"],
}

DIMENSION_KEYS = {"circuits": "circuit_id", "races": "race_id",
                  "constructors": "constructor_id", "drivers": "driver_id"}


def results_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every results line, markers as NULL, snake_case, with its ``line_order``."""
    raw = read_landing(spark, data_dir, "results", file_order=True)
    return chain(raw, [null_markers(), rename_columns(FEEDS["results"].renames)])


def clean_results(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL result id with the values of its last line in file order.

    ``columns`` narrows the output (the key is always kept) so only those are
    read and shuffled.
    """
    wanted = [c for c in (columns or RESULT_COLUMNS) if c != "result_id"]
    lines = (results_lines(spark, data_dir).where(F.col("result_id").isNotNull())
             .select("result_id", "line_order", *wanted))
    return latest_per_key(lines, ["result_id"], ["line_order"]).select("result_id", *wanted)


def dimension_rows(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """All delivered rows of a dimension feed in processed form, with file_date."""
    spec = FEEDS[feed]
    steps = [null_markers()]
    if spec.flatten_name:
        steps.append(lambda d: d.withColumn("name", full_name("name")))
    steps += [drop_columns("url"), rename_columns(spec.renames)]
    df = chain(read_landing(spark, data_dir, feed), steps)
    if feed == "races":
        df = df.withColumn("race_timestamp", race_timestamp("date", "time"))
    return df.select(*DIMENSION_COLUMNS[feed], "file_date")


def current_dimension(spark: SparkSession, data_dir: str, feed: str,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """One row per id from the latest delivery holding it, plus first_file_date.

    Deliveries are upserts by id applied in date order; taking the latest row
    per id in one aggregation gives the same table as applying them one by one,
    and replaying a delivery cannot change it.
    """
    key = DIMENSION_KEYS[feed]
    payload = [c for c in (columns or DIMENSION_COLUMNS[feed]) if c != key]
    rows = dimension_rows(spark, data_dir, feed)
    best = F.max(F.struct("file_date", *payload)).alias("_best")
    current = (rows.where(F.col(key).isNotNull()).groupBy(key)
               .agg(best, F.min("file_date").alias("first_file_date")))
    ordered = [c for c in (columns or DIMENSION_COLUMNS[feed])]
    if key not in ordered:
        ordered = [key] + ordered
    return current.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in ordered],
                          "first_file_date", F.col("_best.file_date").alias("file_date"))


def lap_rows(spark: SparkSession, data_dir: str, columns: Sequence[str] = ()) -> DataFrame:
    """Lap rows as delivered, copies included: race_id, driver_id, lap and the given other columns."""
    return read_landing(spark, data_dir, "lap_times").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", *columns)


def distinct_laps(spark: SparkSession, data_dir: str, columns: Sequence[str], by_driver: bool = False) -> DataFrame:
    """Distinct laps: race_id, driver_id, lap and the given others of position, time and millisecond.

    Rows equal in race, driver and lap are copies, so each distinct row is one
    lap of one driver, whichever columns are read. Copies are removed first,
    partly on the map side, so even a group of copies holding a large share of
    the feed is reduced before it is shuffled. With ``by_driver`` the distinct
    rows are then hash-partitioned once by (race_id, driver_id), and that
    partitioning serves every later window or aggregation over one driver's
    race; a race holding many laps is spread over its drivers.
    """
    laps = lap_rows(spark, data_dir, columns).distinct()
    return laps.repartition("race_id", "driver_id") if by_driver else laps


def distinct_pit_stops(spark: SparkSession, data_dir: str, by_driver: bool = False) -> DataFrame:
    """Distinct pit-stop rows: race_id, driver_id, stop, lap, duration, milliseconds, time.

    Rows equal in race, driver and stop are copies, so each distinct row is
    one stop. ``by_driver`` then partitions by (race_id, driver_id), as for laps.
    """
    stops = read_landing(spark, data_dir, "pit_stops").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        "stop", "lap", "duration", "milliseconds", "time").distinct()
    return stops.repartition("race_id", "driver_id") if by_driver else stops


def distinct_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct qualifying rows in snake_case."""
    quali = read_landing(spark, data_dir, "qualifying")
    return chain(quali, [rename_columns(FEEDS["qualifying"].renames)]).distinct()


def results_in_current_races(spark: SparkSession, data_dir: str, columns: Sequence[str],
                             race_columns: Sequence[str] = ("year",)) -> DataFrame:
    """Clean results whose race is a current race, with the race's columns added."""
    res = clean_results(spark, data_dir, ["race_id", *[c for c in columns if c not in ("race_id", "result_id")]])
    races = current_dimension(spark, data_dir, "races", ["race_id", *race_columns]).drop(
        "first_file_date", "file_date")
    return res.join(races, "race_id")
