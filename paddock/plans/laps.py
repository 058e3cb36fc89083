"""Lap-by-lap analytics over the lap timing feed.

Lap rows are the distinct rows of the feed (a repeated entry counts once).
Per-race extremes are computed as aggregations joined back to the laps, not
as windows over a whole race: one mass-entry race may hold a large share of
all laps, and an aggregate reduces it on the map side, while a window would
sort all of its laps in a single task. Windows are used only over one
driver's laps in one race (on a single partitioning by race and driver made
right after the de-duplication) or over the cars on one lap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from paddock.plans.curated import current_dimension, distinct_laps, distinct_pit_stops, lap_rows


def pit_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """(race_id, driver_id, lap) of every lap with a stop and every lap after one."""
    stops = distinct_pit_stops(spark, data_dir).select("race_id", "driver_id", "lap")
    return (stops.select("race_id", "driver_id", F.explode(F.array("lap", F.col("lap") + 1)).alias("lap"))
            .distinct())


def stop_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each driver and race with a stop: the laps of the stops in order, each once."""
    return (distinct_pit_stops(spark, data_dir).groupBy("race_id", "driver_id")
            .agg(F.array_sort(F.collect_set("lap")).alias("stops")))


def driver_race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and race: laps, best lap, and mean and median of clean racing laps.

    A clean lap has a time, is not lap 1 and is neither a pit lap nor the lap after one.
    """
    laps = distinct_laps(spark, data_dir, ["millisecond"], by_driver=True)
    # Joined on the keys that the laps are partitioned by, so they are not shuffled again.
    marked = laps.join(stop_laps(spark, data_dir), ["race_id", "driver_id"], "left")
    pit = F.array_contains("stops", F.col("lap")) | F.array_contains("stops", F.col("lap") - 1)
    clean = F.col("millisecond").isNotNull() & (F.col("lap") > 1) & ~F.coalesce(pit, F.lit(False))
    clean_ms = F.when(clean, F.col("millisecond"))
    return marked.groupBy("race_id", "driver_id").agg(
        F.count("lap").alias("laps"),
        F.min("millisecond").alias("best_ms"),
        F.count(clean_ms).alias("clean_laps"),
        F.avg(clean_ms).alias("mean_ms"),
        F.median(clean_ms).alias("median_ms"),
    )


def fastest_lap_per_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (race, driver, lap) whose time equals the race's fastest lap."""
    laps = lap_rows(spark, data_dir, ["millisecond"]).where(F.col("millisecond").isNotNull())
    # Copies do not change a minimum, so only the few fastest rows are rid of them.
    best = laps.groupBy("race_id").agg(F.min("millisecond").alias("millisecond"))
    return laps.join(best, ["race_id", "millisecond"]).select("race_id", "driver_id", "lap", "millisecond").distinct()


def lap_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lap with the driver's position on the previous lap and places gained.

    The previous recorded lap of the driver counts only when it is lap - 1,
    so a missing previous lap gives NULL instead of an older lap. The window
    runs on the per-driver partitioning of the distinct laps.
    """
    laps = distinct_laps(spark, data_dir, ["position"], by_driver=True)
    order = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    prev = F.when(F.lag("lap").over(order) == F.col("lap") - 1, F.lag("position").over(order))
    return (laps.withColumn("prev_position", prev)
            .withColumn("gained", F.col("prev_position") - F.col("position"))
            .select("race_id", "driver_id", "lap", "position", "prev_position", "gained"))


def overtakes_per_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race: places gained lap to lap, gaining moves and lead changes."""
    changes = lap_position_changes(spark, data_dir)
    new_leader = ((F.col("lap") > 1) & (F.col("position") == 1)
                  & (F.col("prev_position").isNull() | (F.col("prev_position") != 1)))
    return changes.groupBy("race_id").agg(
        F.max("lap").alias("laps"),
        F.coalesce(F.sum(F.when(F.col("gained") > 0, F.col("gained"))), F.lit(0)).cast("bigint").alias("places_gained"),
        F.count(F.when(F.col("gained") > 0, 1)).alias("gaining_moves"),
        F.count_distinct(F.when(new_leader, F.col("lap"))).alias("lead_changes"),
    )


def elapsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed race time of every driver after every lap: NULL unless all laps from 1 on are recorded with a time."""
    laps = distinct_laps(spark, data_dir, ["millisecond"], by_driver=True)
    so_far = (Window.partitionBy("race_id", "driver_id").orderBy("lap")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timed = F.when(F.col("lap") >= 1, F.col("millisecond"))
    return (laps.withColumn("_sum", F.sum(timed).over(so_far)).withColumn("_timed", F.count(timed).over(so_far))
            .select("race_id", "driver_id", "lap", F.when(F.col("_timed") == F.col("lap"), F.col("_sum")).alias("elapsed_ms")))


def gap_to_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed race time per driver and lap, and the gap to the fastest elapsed time."""
    # The leader time of a lap is a window over the cars on that lap (bounded
    # by the entry list), so the laps are read and shuffled once more at most.
    leader = F.min("elapsed_ms").over(Window.partitionBy("race_id", "lap"))
    return (elapsed_times(spark, data_dir).withColumn("leader_ms", leader)
            .withColumn("gap_ms", F.col("elapsed_ms") - F.col("leader_ms"))
            .select("race_id", "driver_id", "lap", "elapsed_ms", "leader_ms", "gap_ms"))


def lap_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running order of every race lap: driver ids by position, then driver id."""
    laps = lap_rows(spark, data_dir, ["position"])
    per_driver = laps.groupBy("race_id", "lap", "driver_id").agg(F.min("position").alias("position"))
    chart = per_driver.groupBy("race_id", "lap").agg(
        F.array_sort(F.collect_list(F.struct("position", "driver_id"))).alias("_order"))
    drivers = F.transform("_order", lambda s: s.getField("driver_id"))
    return chart.select("race_id", "lap", F.size("_order").cast("int").alias("cars"), drivers.alias("drivers"))


def lap_outliers(spark: SparkSession, data_dir: str, factor: float = 1.5) -> DataFrame:
    """Laps slower than ``factor`` times the driver's median lap in that race."""
    laps = distinct_laps(spark, data_dir, ["millisecond"], by_driver=True).where(F.col("millisecond").isNotNull())
    typical = F.median("millisecond").over(Window.partitionBy("race_id", "driver_id"))
    return (laps.withColumn("driver_median_ms", typical)
            .where(F.col("millisecond") > F.lit(factor) * F.col("driver_median_ms"))
            .withColumn("ratio", F.col("millisecond") / F.col("driver_median_ms"))
            .select("race_id", "driver_id", "lap", "millisecond", "driver_median_ms", "ratio"))


def circuit_lap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fastest lap ever recorded at each circuit, with who set it and when."""
    laps = lap_rows(spark, data_dir, ["millisecond"]).where(F.col("millisecond").isNotNull())
    races = (current_dimension(spark, data_dir, "races", ["race_id", "year", "circuit_id"])
             .where(F.col("circuit_id").isNotNull()).select("race_id", "year", "circuit_id"))
    at_circuit = laps.join(races, "race_id")
    best = at_circuit.groupBy("circuit_id").agg(F.min("millisecond").alias("millisecond"))
    return (at_circuit.join(best, ["circuit_id", "millisecond"])
            .select("circuit_id", "race_id", "year", "driver_id", "lap", "millisecond").distinct())


def laps_led_top(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` drivers by laps led in each season, ties at the cut kept."""
    led = distinct_laps(spark, data_dir, ["position"]).where(F.col("position") == 1).select("race_id", "driver_id", "lap")
    races = current_dimension(spark, data_dir, "races", ["race_id", "year"]).select("race_id", "year")
    counts = led.join(races, "race_id").groupBy("year", "driver_id").agg(F.count("*").alias("laps_led"))
    ranked = counts.withColumn("ranking", F.rank().over(
        Window.partitionBy("year").orderBy(F.desc("laps_led"))).cast("int"))
    return ranked.where(F.col("ranking") <= top).select("year", "driver_id", "laps_led", "ranking")
