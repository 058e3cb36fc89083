"""Pit-stop analytics: per-race summaries, stints, crew rankings and the
position cost of a stop. Stops are the distinct rows of the pit-stop feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from paddock.plans.curated import clean_results, current_dimension, distinct_laps, distinct_pit_stops, lap_rows


def pit_stop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and race: stops, total, fastest and slowest stop time, first and last stop lap."""
    stops = distinct_pit_stops(spark, data_dir, by_driver=True)
    return stops.groupBy("race_id", "driver_id").agg(
        F.count("stop").alias("stops"),
        F.sum("milliseconds").alias("total_ms"),
        F.min("milliseconds").alias("fastest_ms"),
        F.max("milliseconds").alias("slowest_ms"),
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
    )


def stint_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stints between pit stops: first lap, last lap and length of each.

    Stint 1 starts at lap 1; a stop on lap L before the last recorded lap
    starts a stint at L + 1.
    """
    last = lap_rows(spark, data_dir).groupBy("race_id", "driver_id").agg(F.max("lap").alias("max_lap"))
    stop_laps = distinct_pit_stops(spark, data_dir).select("race_id", "driver_id", "lap").distinct()
    later = (stop_laps.join(last, ["race_id", "driver_id"])
             .where(F.col("lap") < F.col("max_lap"))
             .select("race_id", "driver_id", (F.col("lap") + 1).alias("start_lap"), "max_lap"))
    first = last.select("race_id", "driver_id", F.lit(1).cast("bigint").alias("start_lap"), "max_lap")
    starts = first.unionByName(later).distinct()
    order = Window.partitionBy("race_id", "driver_id").orderBy("start_lap")
    return (starts.withColumn("stint", F.row_number().over(order).cast("int"))
            .withColumn("end_lap", F.coalesce(F.lead("start_lap").over(order) - 1, F.col("max_lap")))
            .withColumn("laps", F.col("end_lap") - F.col("start_lap") + 1)
            .select("race_id", "driver_id", "stint", "start_lap", "end_lap", "laps"))


def team_pit_crew_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams ranked within each season by median pit stop time (fastest first)."""
    stops = (distinct_pit_stops(spark, data_dir).where(F.col("milliseconds").isNotNull())
             .select("race_id", "driver_id", "milliseconds"))
    teams = (clean_results(spark, data_dir, ["race_id", "driver_id", "constructor_id"])
             .select("race_id", "driver_id", "constructor_id").distinct())
    races = current_dimension(spark, data_dir, "races", ["race_id", "year"]).select("race_id", "year")
    timed = stops.join(teams, ["race_id", "driver_id"]).join(races, "race_id")
    crews = timed.groupBy("year", "constructor_id").agg(
        F.count("*").alias("stops"),
        F.median("milliseconds").alias("median_ms"),
        F.min("milliseconds").alias("fastest_ms"),
    )
    rank = F.rank().over(Window.partitionBy("year").orderBy("median_ms")).cast("int")
    return crews.withColumn("ranking", rank).select(
        "year", "constructor_id", "stops", "median_ms", "fastest_ms", "ranking")


def pit_stop_position_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position on the lap before and after each stop, and places lost."""
    stops = distinct_pit_stops(spark, data_dir).select("race_id", "driver_id", "stop", "lap").distinct()
    laps = distinct_laps(spark, data_dir, ["position"])
    before = laps.select("race_id", "driver_id", (F.col("lap") + 1).alias("lap"),
                         F.col("position").alias("position_before"))
    after = laps.select("race_id", "driver_id", (F.col("lap") - 1).alias("lap"),
                        F.col("position").alias("position_after"))
    keys = ["race_id", "driver_id", "lap"]
    return (stops.join(before, keys).join(after, keys)
            .withColumn("places_lost", F.col("position_after") - F.col("position_before"))
            .select("race_id", "driver_id", "stop", "lap", "position_before", "position_after", "places_lost"))
