"""Reports that sum up a race weekend over several feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.plans.curated import clean_results, distinct_laps, lap_rows
from paddock.sources.feeds import MISSING_MARKER
from paddock.sources.landing import read_landing


def retirements_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retirements per race and cause, worded in lower case; NULL where the status code has no wording."""
    wording = F.trim("status")
    causes = (read_landing(spark, data_dir, "status").where(~wording.isin("", MISSING_MARKER))
              .groupBy(F.col("statusId").alias("status_id")).agg(F.min(F.lower(wording)).alias("cause")))
    retired = clean_results(spark, data_dir, ["race_id", "position_text", "status_id"]).where(
        (F.col("position_text") == "R") & F.col("race_id").isNotNull())
    # Counted by code first, so the join meets a few rows for each race.
    counts = retired.groupBy("race_id", "status_id").agg(F.count("*").alias("n"))
    return (counts.join(causes, "status_id", "left").groupBy("race_id", "cause")
            .agg(F.sum("n").alias("retirements")))


def race_weekend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pole sitters, winners, fastest lap, most laps led and retirements of every race; ties name everyone."""
    results = clean_results(spark, data_dir, ["race_id", "driver_id", "position", "position_text"])
    qualifying = read_landing(spark, data_dir, "qualifying").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "position")
    laps = lap_rows(spark, data_dir, ["millisecond"])

    fastest = laps.groupBy("race_id").agg(F.min("millisecond").alias("fastest_lap_ms"))
    who_fastest = laps.join(fastest, "race_id").where(F.col("millisecond") == F.col("fastest_lap_ms"))
    led = (distinct_laps(spark, data_dir, ["position"]).where((F.col("position") == 1) & F.col("driver_id").isNotNull())
           .groupBy("race_id", "driver_id").agg(F.count("*").alias("laps_led")))
    most = led.groupBy("race_id").agg(F.max("laps_led").alias("most_laps_led"))
    who_led = led.join(most, "race_id").where(F.col("laps_led") == F.col("most_laps_led"))
    retired = (results.groupBy("race_id").agg(F.count_if(F.col("position_text") == "R").alias("retirements")))

    summary = (results.select("race_id").unionByName(qualifying.select("race_id")).unionByName(laps.select("race_id"))
               .where(F.col("race_id").isNotNull()).distinct())
    for part in (fastest, most, retired):
        summary = summary.join(part, "race_id", "left")
    lists = {"pole_drivers": qualifying.where("position = 1"), "winners": results.where("position = 1"),
             "fastest_lap_drivers": who_fastest, "most_laps_led_drivers": who_led}
    for name, rows in lists.items():
        summary = summary.join(rows.groupBy("race_id").agg(F.array_sort(F.collect_set("driver_id")).alias(name)), "race_id", "left")
    listed = {name: F.coalesce(name, F.array().cast("array<bigint>")) for name in lists}
    return (summary.withColumns(listed | {"retirements": F.coalesce("retirements", F.lit(0).cast("bigint"))})
            .select("race_id", "pole_drivers", "winners", "fastest_lap_ms", "fastest_lap_drivers", "most_laps_led",
                    "most_laps_led_drivers", "retirements"))
