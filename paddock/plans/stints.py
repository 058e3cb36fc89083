"""What happens between pit stops: pace over a stint, undercuts and recurring strategies.

The laps of a driver's stops in a race are few, so they travel as one array, and
a lap finds its stint by looking into it instead of joining intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from paddock.plans.curated import clean_results, distinct_laps, distinct_pit_stops, lap_rows
from paddock.plans.laps import elapsed_times, stop_laps
from paddock.plans.pits import stint_lengths

ENTRY = ["race_id", "driver_id"]


def clean_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed laps after lap 1 that neither have a stop nor follow one, with the number of their stint."""
    laps = distinct_laps(spark, data_dir, ["millisecond"], by_driver=True).where(F.col("millisecond").isNotNull() & (F.col("lap") > 1))
    stops = F.coalesce("stops", F.array().cast("array<bigint>"))
    return (laps.join(stop_laps(spark, data_dir), ENTRY, "left")
            .where(~F.array_contains(stops, F.col("lap")) & ~F.array_contains(stops, F.col("lap") - 1))
            .withColumn("stint", (F.size(F.filter(stops, lambda lap: (lap >= 1) & (lap < F.col("lap")))) + 1).cast("int")).drop("stops"))


def stint_pace_trend(spark: SparkSession, data_dir: str, factor: float = 1.1) -> DataFrame:
    """A least-squares line through the clean laps of each stint: how much slower (or faster) every lap is than the one before.

    Laps slower than ``factor`` times the stint's median are left out, and so
    are stints with fewer than three laps after that.
    """
    typical = F.median("millisecond").over(Window.partitionBy(*ENTRY, "stint"))
    kept = clean_laps(spark, data_dir).withColumn("typical", typical).where(F.col("millisecond") <= factor * F.col("typical"))
    lines = kept.groupBy(*ENTRY, "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count("*").alias("laps"), F.avg("lap").alias("lap"), F.avg("millisecond").alias("ms"),
        F.regr_slope("millisecond", "lap").alias("ms_per_lap")).where("laps >= 3")
    at = lambda lap: F.col("ms") + F.col("ms_per_lap") * (F.col(lap) - F.col("lap"))
    return lines.select(*ENTRY, "stint", "first_lap", "last_lap", "laps", at("first_lap").alias("first_ms"), at("last_lap").alias("last_ms"), "ms_per_lap")


def _laps_wanted(elapsed: DataFrame, wanted: DataFrame) -> DataFrame:
    """Elapsed times on the laps that ``wanted`` lists for a driver's race.

    Joined on the keys that elapsed times are partitioned by, so only the laps found are shuffled later.
    """
    return elapsed.join(wanted, ENTRY).where(F.array_contains("wanted", F.col("lap"))).drop("wanted")


def undercut_outcomes(spark: SparkSession, data_dir: str, window: int = 5) -> DataFrame:
    """Pit stops taken up to ``window`` laps before the car ahead took its own, and whether they won the place.

    The car ahead is the one with the next shorter elapsed time a lap before the
    stop, found by sorting the cars on that lap once. Gaps are measured then and
    on the lap after the rival's stop; the driver must not stop again in between.
    """
    elapsed = elapsed_times(spark, data_dir).where(F.col("elapsed_ms").isNotNull())
    stops = stop_laps(spark, data_dir)
    # Only laps after which somebody stops are sorted.
    stopping = (stops.select("race_id", F.explode("stops").alias("stop_lap")).groupBy("race_id")
                .agg(F.collect_set(F.col("stop_lap") - 1).alias("wanted")))
    entries = lap_rows(spark, data_dir).select(*ENTRY).distinct()
    before = _laps_wanted(elapsed, entries.join(stopping, "race_id"))
    shorter = Window.partitionBy("race_id", "lap").orderBy("elapsed_ms").rangeBetween(Window.unboundedPreceding, -1)
    ahead = F.max(F.struct("elapsed_ms", (-F.col("driver_id")).alias("driver"))).over(shorter)
    behind = (before.withColumn("ahead", ahead).where(F.col("ahead").isNotNull())
              .select(*ENTRY, (F.col("lap") + 1).alias("lap"), (-F.col("ahead.driver")).alias("rival_id"),
                      (F.col("elapsed_ms") - F.col("ahead.elapsed_ms")).alias("gap_before_ms")))
    rivals = stops.select("race_id", F.col("driver_id").alias("rival_id"), F.col("stops").alias("rival_stops"))
    tried = (behind.join(stops, ENTRY).where(F.array_contains("stops", F.col("lap"))).join(rivals, ["race_id", "rival_id"])
             .withColumn("rival_lap", F.array_min(F.filter("rival_stops", lambda lap: lap >= F.col("lap"))))
             .where((F.col("rival_lap") > F.col("lap")) & (F.col("rival_lap") <= F.col("lap") + window)
                    & ~F.exists("stops", lambda lap: (lap > F.col("lap")) & (lap <= F.col("rival_lap") + 1)))
             .withColumn("after", F.col("rival_lap") + 1))
    tried = tried.drop("stops", "rival_stops")
    measured = (tried.select("race_id", F.explode(F.array("driver_id", "rival_id")).alias("driver_id"), "after")
                .groupBy(*ENTRY).agg(F.collect_set("after").alias("wanted")))
    later = _laps_wanted(elapsed, measured)
    own, other = (later.select("race_id", F.col("driver_id").alias(name), F.col("lap").alias("after"), F.col("elapsed_ms").alias(f"{name}_ms"))
                  for name in ("driver_id", "rival_id"))
    gap = F.col("driver_id_ms") - F.col("rival_id_ms")
    return (tried.join(own, [*ENTRY, "after"], "left").join(other, ["race_id", "rival_id", "after"], "left")
            .select(*ENTRY, "lap", "rival_id", "rival_lap", "gap_before_ms", gap.alias("gap_after_ms"), (gap < 0).alias("worked")))


def _runs(items: Column) -> Column:
    """All different runs of neighbouring items of an array."""
    size = F.size(items)
    runs = F.transform(F.sequence(F.lit(1), size), lambda i: F.transform(F.sequence(F.lit(1), size - i + 1), lambda n: F.slice(items, i, n)))
    return F.array_distinct(F.flatten(runs))


def pit_strategy_patterns(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Runs of stint lengths that recur in at least ``min_share`` of all strategies, and the places gained with them.

    Lengths are in tenths of the race, so strategies of long and short races
    compare. A strategy counts once for each different run of stints in it.
    Counted are classified drivers with laps, in races with a pit stop.
    """
    stints = stint_lengths(spark, data_dir)
    longest = lap_rows(spark, data_dir).groupBy("race_id").agg(F.max("lap").alias("race_laps"))
    stopped = distinct_pit_stops(spark, data_dir).select("race_id").distinct()
    tenths = F.expr("(20 * laps + race_laps) div (2 * race_laps)").cast("int")
    strategies = (stints.join(longest.join(stopped, "race_id", "left_semi"), "race_id").groupBy(*ENTRY)
                  .agg(F.array_sort(F.collect_list(F.struct("stint", tenths.alias("tenths")))).alias("stints")))
    gained = F.when(F.col("grid") > 0, F.col("grid") - F.col("position"))
    classified = (clean_results(spark, data_dir, [*ENTRY, "grid", "position"]).where(F.col("position").isNotNull())
                  .groupBy(*ENTRY).agg(F.sum(gained).alias("gained"), F.count(gained).alias("rated")))
    entries = strategies.join(classified, ENTRY).select(F.col("stints.tenths").alias("strategy"), "gained", "rated")
    # Equal strategies are many, so they are counted before they are taken apart.
    counted = entries.groupBy("strategy").agg(F.count("*").alias("entries"), F.sum("gained").alias("gained"), F.sum("rated").alias("rated"))
    total = entries.agg(F.count("*").alias("all_entries"))
    patterns = (counted.withColumn("pattern", F.explode(_runs(F.col("strategy")))).groupBy("pattern")
                .agg(F.sum("entries").alias("entries"), F.sum("gained").alias("gained"), F.sum("rated").alias("rated")))
    return (patterns.join(F.broadcast(total)).withColumn("share", F.col("entries") / F.col("all_entries")).where(F.col("share") >= min_share)
            .select("pattern", "entries", "share", F.when(F.col("rated") > 0, F.col("gained") / F.col("rated")).alias("avg_gained")))
