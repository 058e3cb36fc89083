"""Season and career analytics over clean results (the last line per result
id) in current races (the latest delivery per race id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from paddock.functions.columns import SESSION_TIME_PATTERN, is_finished, lap_time_ms, valid_date
from paddock.plans.curated import (clean_results, current_dimension, distinct_qualifying,
                                   results_in_current_races)

def keys_present() -> F.Column:
    """Race, driver and constructor ids all present."""
    return F.col("race_id").isNotNull() & F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull()


def race_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race: entries, classified, finished, retired, disqualified, withdrawn, pit-lane starts."""
    res = clean_results(spark, data_dir, ["race_id", "position", "position_text", "status_id", "grid"])
    return res.where(F.col("race_id").isNotNull()).groupBy("race_id").agg(
        F.count("*").alias("entries"),
        F.count("position").alias("classified"),
        F.count(F.when(is_finished("status_id"), 1)).alias("finished"),
        F.count(F.when(F.col("position_text") == "R", 1)).alias("retired"),
        F.count(F.when(F.col("position_text") == "D", 1)).alias("disqualified"),
        F.count(F.when(F.col("position_text") == "W", 1)).alias("withdrawn"),
        F.count(F.when(F.col("grid") == 0, 1)).alias("pit_lane_starts"),
    )


def grid_to_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places gained from grid to classified finish, per driver and season."""
    res = results_in_current_races(spark, data_dir, ["driver_id", "grid", "position"])
    moved = res.where((F.col("grid") > 0) & F.col("position").isNotNull()).withColumn(
        "gained", F.col("grid") - F.col("position"))
    return moved.groupBy("year", "driver_id").agg(
        F.count("*").alias("starts"),
        F.sum("gained").alias("total_gained"),
        (F.sum("gained") / F.count("*")).alias("avg_gained"),
        F.max("gained").alias("best_gained"),
    )


def qualifying_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's best qualifying time in a race and its gap to pole."""
    quali = distinct_qualifying(spark, data_dir)
    best = quali.withColumn("best_ms", F.least(*[lap_time_ms(q, SESSION_TIME_PATTERN) for q in ("q1", "q2", "q3")]))
    # Pole is a window over one race's qualifying rows (bounded by its entry list).
    pole = F.min("best_ms").over(Window.partitionBy("race_id"))
    gap = F.col("best_ms") - F.col("pole_ms")
    return (best.withColumn("pole_ms", pole)
            .select("qualify_id", "race_id", "driver_id", "position", "best_ms", "pole_ms",
                    gap.alias("gap_ms"), (F.lit(100.0) * gap / F.col("pole_ms")).alias("gap_pct")))


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, team and pair of its drivers: races together and who finished or qualified ahead.

    Pairs are formed per race and team by an equi-join, so the work is the
    number of teammate pairs the report lists, not all drivers of a race.
    """
    res = (results_in_current_races(spark, data_dir, ["driver_id", "constructor_id", "position_order"])
           .where(keys_present())
           .groupBy("year", "race_id", "constructor_id", "driver_id")
           .agg(F.min("position_order").alias("finish")))
    quali = (distinct_qualifying(spark, data_dir).groupBy("race_id", "driver_id")
             .agg(F.min("position").alias("grid_slot")))
    entries = res.join(quali, ["race_id", "driver_id"], "left")
    a = entries.select("year", "race_id", "constructor_id", F.col("driver_id").alias("driver_a"),
                       F.col("finish").alias("fa"), F.col("grid_slot").alias("qa"))
    b = entries.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"),
                       F.col("finish").alias("fb"), F.col("grid_slot").alias("qb"))
    pairs = a.join(b, ["race_id", "constructor_id"]).where(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("year", "constructor_id", "driver_a", "driver_b").agg(
        F.count("*").alias("races"),
        F.count(F.when(F.col("fa") < F.col("fb"), 1)).alias("a_ahead"),
        F.count(F.when(F.col("fb") < F.col("fa"), 1)).alias("b_ahead"),
        F.count(F.when(F.col("qa") < F.col("qb"), 1)).alias("quali_a_ahead"),
        F.count(F.when(F.col("qb") < F.col("qa"), 1)).alias("quali_b_ahead"),
    )


def grid_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries whose grid slot differs from their qualifying position."""
    res = clean_results(spark, data_dir, ["race_id", "driver_id", "grid"])
    quali = distinct_qualifying(spark, data_dir).select(
        "qualify_id", "race_id", "driver_id", F.col("position").alias("qualifying_position"))
    pit_lane = F.col("grid") == 0
    return (res.join(quali, ["race_id", "driver_id"])
            .where(F.col("grid") != F.col("qualifying_position"))
            .select("result_id", "qualify_id", "race_id", "driver_id", "qualifying_position", "grid",
                    pit_lane.alias("pit_lane"),
                    F.when(~pit_lane, F.col("grid") - F.col("qualifying_position")).alias("places")))


def constructor_season_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season: entries, finishes and the share that did not finish."""
    res = results_in_current_races(spark, data_dir, ["constructor_id", "status_id"])
    return (res.where(F.col("constructor_id").isNotNull())
            .groupBy("year", "constructor_id")
            .agg(F.count("*").alias("entries"), F.count(F.when(is_finished("status_id"), 1)).alias("finished"))
            .withColumn("dnf_rate", F.lit(1.0) - F.col("finished") / F.col("entries")))


def constructor_points_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's share of the season's points."""
    res = results_in_current_races(spark, data_dir, ["constructor_id", "points"])
    teams = (res.where(F.col("constructor_id").isNotNull())
             .groupBy("year", "constructor_id").agg(F.sum("points").alias("points")))
    season = F.sum("points").over(Window.partitionBy("year"))
    return (teams.withColumn("season_points", season)
            .withColumn("share", F.when(F.col("season_points") != 0, F.col("points") / F.col("season_points")))
            .select("year", "constructor_id", "points", "season_points", "share"))


def season_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: races, circuits used, entries, and distinct drivers and teams."""
    races = current_dimension(spark, data_dir, "races", ["race_id", "year", "circuit_id"])
    per_year = races.groupBy("year").agg(F.count("*").alias("races"),
                                         F.count_distinct("circuit_id").alias("circuits"))
    res = clean_results(spark, data_dir, ["race_id", "driver_id", "constructor_id"]).join(
        races.select("race_id", "year"), "race_id")
    entries = res.groupBy("year").agg(F.count("*").alias("entries"),
                                      F.count_distinct("driver_id").alias("drivers"),
                                      F.count_distinct("constructor_id").alias("constructors"))
    return (per_year.join(entries, "year", "left")
            .select("year", "races", "circuits",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("entries", "drivers", "constructors")]))


def circuit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and over which seasons each current circuit hosted races."""
    circuits = current_dimension(spark, data_dir, "circuits", ["circuit_id", "name"]).select("circuit_id", "name")
    races = current_dimension(spark, data_dir, "races", ["race_id", "year", "circuit_id"])
    hosted = races.where(F.col("circuit_id").isNotNull()).groupBy("circuit_id").agg(
        F.count("*").alias("races"), F.count_distinct("year").alias("seasons"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    return (circuits.join(hosted, "circuit_id", "left")
            .select("circuit_id", "name",
                    F.coalesce("races", F.lit(0)).cast("bigint").alias("races"),
                    F.coalesce("seasons", F.lit(0)).cast("bigint").alias("seasons"),
                    "first_year", "last_year"))


def points_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, wins and active drivers per driver nationality and season."""
    res = results_in_current_races(spark, data_dir, ["driver_id", "points", "position"])
    drivers = current_dimension(spark, data_dir, "drivers", ["driver_id", "nationality"]).select(
        "driver_id", F.regexp_replace("nationality", r"^\s+|\s+$", "").alias("nationality"))
    return (res.join(drivers, "driver_id")
            .groupBy("year", "nationality")
            .agg(F.count_distinct("driver_id").alias("drivers"), F.sum("points").alias("points"),
                 F.count(F.when(F.col("position") == 1, 1)).alias("wins")))


def first_win_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each winner's first win and their age in days on that day."""
    wins = (results_in_current_races(spark, data_dir, ["driver_id", "position"], ["date"])
            .where((F.col("position") == 1) & F.col("driver_id").isNotNull())
            .withColumn("day", valid_date("date"))
            .where(F.col("day").isNotNull()))
    first = wins.groupBy("driver_id").agg(F.min(F.struct("day", "race_id")).alias("_first"))
    dob = current_dimension(spark, data_dir, "drivers", ["driver_id", "dob"]).select("driver_id", "dob")
    return (first.join(dob, "driver_id", "left")
            .select("driver_id", F.col("_first.race_id").alias("first_win_race_id"),
                    F.col("_first.day").alias("first_win_date"),
                    F.datediff(F.col("_first.day"), F.col("dob")).cast("int").alias("age_days")))


def driver_career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career totals per driver."""
    res = results_in_current_races(spark, data_dir, ["driver_id", "points", "position"])
    career = (res.where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.count("*").alias("starts"),
        F.count(F.when(F.col("position") == 1, 1)).alias("wins"),
        F.count(F.when(F.col("position").between(1, 3), 1)).alias("podiums"),
        F.sum("points").alias("points"),
        F.count(F.when(F.col("position").isNull(), 1)).alias("not_classified"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year")))
    poles = (distinct_qualifying(spark, data_dir).where(F.col("position") == 1)
             .groupBy("driver_id").agg(F.count_distinct("race_id").alias("poles")))
    names = current_dimension(spark, data_dir, "drivers", ["driver_id", "name"]).select("driver_id", "name")
    return (career.join(names, "driver_id", "left").join(poles, "driver_id", "left")
            .select("driver_id", "name", "starts", "wins", "podiums", "points", "not_classified",
                    F.coalesce("poles", F.lit(0)).cast("bigint").alias("poles"), "first_year", "last_year"))


def _career_entries(spark: SparkSession, data_dir: str, extra: list[str]) -> DataFrame:
    """Clean results of a driver in current races with the race date, for career ordering."""
    return results_in_current_races(spark, data_dir, ["driver_id", *extra], ["date"]).where(
        F.col("driver_id").isNotNull())


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each winner's longest run of consecutive wins, bounded by its first and last race.

    Runs are found with the gaps-and-islands method: within a driver's
    ordered entries, consecutive wins share (entry number - win number).
    """
    entries = _career_entries(spark, data_dir, ["position"]).withColumn("won", F.col("position") == 1)
    career = Window.partitionBy("driver_id").orderBy("date", "race_id", "result_id")
    numbered = entries.withColumn("n", F.row_number().over(career))
    wins = numbered.where("won").withColumn(
        "island", F.col("n") - F.row_number().over(Window.partitionBy("driver_id").orderBy("n")))
    runs = wins.groupBy("driver_id", "island").agg(
        F.count("*").alias("length"),
        F.min(F.struct("n", "race_id")).alias("_start"),
        F.max(F.struct("n", "race_id")).alias("_end"))
    # Longest run; among equal lengths the earliest (smallest start).
    best = runs.groupBy("driver_id").agg(
        F.max(F.struct(F.col("length"), (-F.col("_start.n")).alias("neg_start"),
                       F.col("_start.race_id").alias("start_race_id"),
                       F.col("_end.race_id").alias("end_race_id"))).alias("_best"))
    return best.select("driver_id", F.col("_best.length").alias("longest_streak"),
                       F.col("_best.start_race_id").alias("start_race_id"),
                       F.col("_best.end_race_id").alias("end_race_id"))


def driver_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's career split into unbroken spells with one team."""
    entries = _career_entries(spark, data_dir, ["constructor_id"]).where(F.col("constructor_id").isNotNull())
    career = Window.partitionBy("driver_id").orderBy("date", "race_id", "result_id")
    by_team = Window.partitionBy("driver_id", "constructor_id").orderBy("date", "race_id", "result_id")
    islands = (entries.withColumn("n", F.row_number().over(career))
               .withColumn("island", F.col("n") - F.row_number().over(by_team)))
    spells = islands.groupBy("driver_id", "constructor_id", "island").agg(
        F.min(F.struct("n", "race_id", "date")).alias("_first"),
        F.max(F.struct("n", "race_id", "date")).alias("_last"),
        F.count("*").alias("starts"))
    stint = F.row_number().over(Window.partitionBy("driver_id").orderBy(F.col("_first.n"))).cast("int")
    return spells.select(
        "driver_id", stint.alias("stint"), "constructor_id",
        F.col("_first.race_id").alias("first_race_id"), F.col("_first.date").alias("first_date"),
        F.col("_last.race_id").alias("last_race_id"), F.col("_last.date").alias("last_date"), "starts")


def points_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, wins, entries and drivers per driver, team, season and in all, in one report.

    ``level`` says what a row sums up: a NULL team of level 'driver' or 'team'
    is results without a team, while 'season' and 'all' have no team at all.
    Results are first summed per driver, team and season, so only those sums are
    repeated for the four levels.
    """
    keys = ["year", "constructor_id", "driver_id"]
    results = results_in_current_races(spark, data_dir, ["constructor_id", "driver_id", "points", "position"])
    sums = results.groupBy(*keys).agg(F.sum("points").alias("points"), F.count_if(F.col("position") == 1).alias("wins"), F.count("*").alias("entries"))
    # One bit for each key that a level leaves out.
    levels = F.element_at(F.create_map(*[F.lit(part) for pair in ((0, "driver"), (1, "team"), (3, "season"), (7, "all")) for part in pair]),
                          F.grouping_id().cast("int"))
    return (sums.groupingSets([keys, keys[:2], keys[:1], []], *keys)
            .agg(levels.alias("level"), F.sum("points").alias("points"), F.sum("wins").alias("wins"), F.sum("entries").alias("entries"),
                 F.count_distinct(F.col("driver_id")).alias("drivers"))
            .where("entries > 0").select("level", *keys, "points", "wins", "entries", "drivers"))
