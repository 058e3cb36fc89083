"""Approximate aggregates with stated error bounds, built on Spark's sketches.

Both sketches merge partial results from every map task, so a season or
circuit holding a large share of the rows is summarised where it is read
instead of being shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.plans.curated import current_dimension, results_lines
from paddock.sources.landing import read_landing

# HyperLogLog++ relative standard deviation: 1%, so a 5% error is five
# standard deviations away.
DISTINCT_RSD = 0.01

# Percentile sketch accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_drivers_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct drivers and teams entered per season, with the exact line count."""
    lines = results_lines(spark, data_dir).select("race_id", "driver_id", "constructor_id")
    races = current_dimension(spark, data_dir, "races", ["race_id", "year"]).select("race_id", "year")
    return lines.join(races, "race_id").groupBy("year").agg(
        F.approx_count_distinct("driver_id", DISTINCT_RSD).cast("double").alias("drivers_est"),
        F.approx_count_distinct("constructor_id", DISTINCT_RSD).cast("double").alias("constructors_est"),
        F.count("*").alias("entries"))


def approx_lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit, with the exact lap count."""
    laps = (read_landing(spark, data_dir, "lap_times").where(F.col("millisecond").isNotNull())
            .select(F.col("raceId").alias("race_id"), "millisecond"))
    races = (current_dimension(spark, data_dir, "races", ["race_id", "circuit_id"])
             .select("race_id", "circuit_id"))
    q = F.percentile_approx("millisecond", [0.5, 0.9], QUANTILE_ACCURACY)
    return (laps.join(races, "race_id").groupBy("circuit_id")
            .agg(F.count("*").alias("laps"), q.alias("_q"))
            .select("circuit_id", "laps", F.col("_q")[0].cast("double").alias("p50_ms"),
                    F.col("_q")[1].cast("double").alias("p90_ms")))
