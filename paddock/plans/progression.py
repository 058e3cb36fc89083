"""How championships developed: cumulative scores and ranks after every race.

A rank after a race is one more than the number of entrants with a better
score at that moment. A score holds from one of the entrant's races until the
next, often just one race but sometimes most of a season. Instead of being
repeated for every race in between, such a stretch is stored as a few blocks
of 1, 2, 4, ... races, and a rank adds up the better scores in the blocks
around its race. Rows therefore grow with the entries times the logarithm of
the races in a season, not with entrants times races.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from paddock.plans.curated import results_in_current_races
from paddock.plans.seasons import keys_present


def _block(size_log: Column, number: Column) -> Column:
    return F.struct(size_log.alias("size_log"), number.cast("bigint").alias("number"))


def blocks_of_stretch(start: Column, end: Column, largest: Column) -> Column:
    """The fewest aligned blocks that make up the races from ``start`` to before ``end``."""
    def of_size(size_log: Column) -> Column:
        size = F.pow(F.lit(2), size_log)
        first, last = F.ceil(start / size), F.floor(end / size)
        # A block whose neighbour completes a block of twice the size is left to that size.
        return F.array(F.when((first < last) & (first % 2 == 1), _block(size_log, first)),
                       F.when((first < last) & (last % 2 == 1), _block(size_log, last - 1)))

    return F.filter(F.flatten(F.transform(F.sequence(F.lit(0), largest), of_size)), lambda block: block.isNotNull())


def blocks_around(race: Column, largest: Column) -> Column:
    """The block of each size that holds ``race``."""
    return F.transform(F.sequence(F.lit(0), largest),
                       lambda size_log: _block(size_log, F.floor(race / F.pow(F.lit(2), size_log))))


def progression(entries: DataFrame, entrant: str, gains: dict[str, str], race_date: Column) -> DataFrame:
    """Running totals and rank of every entrant after each of its races.

    ``entries`` has one row per ``year``, ``race_id`` and entrant, with the race's
    ``date``. ``gains`` names the columns to add up and their totals; the first
    total decides the rank and later ones decide between equals. Races follow
    each other by ``race_date``, then id. Equal totals share a rank.
    """
    season = Window.partitionBy("year")
    races = (entries.select("year", "race_id", "date").distinct()
             .select("year", "race_id", F.row_number().over(season.orderBy(race_date, "race_id")).alias("race"),
                     F.count("*").over(season).alias("races")))
    career = Window.partitionBy("year", entrant).orderBy("race")
    so_far = career.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = entries.join(races, ["year", "race_id"]).select(
        *entries.columns, "race", *[F.sum(gain).over(so_far).alias(total) for gain, total in gains.items()],
        F.coalesce(F.lead("race").over(career), F.col("races") + 1).alias("until"),
        F.length(F.bin("races")).alias("largest"))
    score = F.struct(*gains.values()).alias("score")

    held = totals.select("year", score, F.explode(blocks_of_stretch(F.col("race"), F.col("until"), F.col("largest")))
                         .alias("block"), F.lit(1).alias("held"))
    asked = totals.select(*entries.columns, *gains.values(), score,
                          F.explode(blocks_around(F.col("race"), F.col("largest"))).alias("block"))
    # Equal scores are counted before they are sorted, so a mass of entrants without points is one row.
    scores = (held.unionByName(asked.select("year", "score", "block", F.lit(0).alias("held")))
              .groupBy("year", "block", "score").agg(F.sum("held").alias("held")))
    better = Window.partitionBy("year", "block").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = scores.select("year", "block", "score", F.coalesce(F.sum("held").over(better), F.lit(0)).alias("ahead"))
    return (asked.join(ahead, ["year", "block", "score"])
            .groupBy(*entries.columns, *gains.values())
            .agg((F.sum("ahead") + 1).cast("int").alias("rank_after"))
            .withColumnRenamed("date", "race_date"))


def championship_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's cumulative points and championship rank after every race they entered."""
    results = results_in_current_races(spark, data_dir, ["driver_id", "constructor_id", "points"], ["year", "date"])
    entries = (results.where(keys_present()).groupBy("year", "driver_id", "race_id", "date")
               .agg(F.sum("points").alias("points")))
    return progression(entries, "driver_id", {"points": "cumulative_points"}, F.asc("date"))


def constructor_standings_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's cumulative points and wins and its championship rank after every race it entered.

    Teams are told apart by id; races without a date come last in their season.
    """
    results = results_in_current_races(spark, data_dir, ["constructor_id", "points", "position"], ["year", "date"])
    entries = (results.where(F.col("constructor_id").isNotNull()).groupBy("year", "constructor_id", "race_id", "date")
               .agg(F.sum("points").alias("points"), F.count(F.when(F.col("position") == 1, 1)).alias("wins")))
    return progression(entries, "constructor_id", {"points": "cumulative_points", "wins": "cumulative_wins"},
                       F.asc_nulls_last("date")).drop("wins")
