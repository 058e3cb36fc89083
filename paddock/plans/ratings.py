"""Ratings that weigh every result against all others.

Strengths rate drivers by whom they beat: beating strong drivers counts for more.
They come from an iteration in which every race passes on only sums over its
finishing order, so drivers are never compared in pairs. Each step is extrapolated
from the ones before it (Anderson acceleration), which takes far fewer steps.

Effects tell driver and team apart. A driver's finishing record is the sum of what the driver and what the car
contributed, and drivers change teams, so both follow from one large sparse
least-squares problem. It is solved by conjugate gradients: each step is a join of
the driver-team pairs with the current direction and one aggregation, and only
a few sums reach the driver program.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from paddock.plans.curated import results_in_current_races
from paddock.session import shared_dir

PENALTY = 10.0
# How far any effect may be from the exact solution.
PRECISION = 5e-5
STRENGTH_PRIOR = 5.0
# How far any strength may be from the exact one, as a part of it.
STRENGTH_PRECISION = 1e-3
# Earlier steps from which the next one is extrapolated.
REMEMBERED_STEPS = 5


def finishing_scores(entries: DataFrame) -> DataFrame:
    """Add ``score``: the share of the race's other entries that finished behind, equal ones counting half, minus a half.

    Races with a single entry are left out. Only the different positions of a
    race are put in order, not its entries.
    """
    behind = Window.partitionBy("race_id").orderBy(F.desc("position_order")).rowsBetween(Window.unboundedPreceding, -1)
    places = (entries.groupBy("race_id", "position_order").agg(F.count("*").alias("equal"))
              .withColumn("behind", F.coalesce(F.sum("equal").over(behind), F.lit(0)))
              .withColumn("all", F.sum("equal").over(Window.partitionBy("race_id"))).where(F.col("all") > 1))
    score = (F.col("behind") + (F.col("equal") - 1) / 2) / (F.col("all") - 1) - 0.5
    return entries.join(places, ["race_id", "position_order"]).withColumn("score", score).drop("equal", "behind", "all")


def solve_effects(pairs: DataFrame, penalty: float = PENALTY, precision: float = PRECISION) -> DataFrame:
    """Effects of two sides whose sums fit observed scores best, as ``node`` and ``effect``.

    ``pairs`` has ``left`` and ``right`` (names that no node of the other side
    has), ``n`` observations and their summed ``score``. Minimised is the squared
    error of all observations plus ``penalty`` times all squared effects. The
    penalty bounds how far a solution with a given residual can be from the
    exact one, and the loop ends once that is below ``precision``.
    """
    shared_dir(pairs.sparkSession)
    links = (pairs.select(F.col("left").alias("node"), F.col("right").alias("other"), "n", "score")
             .unionByName(pairs.select(F.col("right").alias("node"), F.col("left").alias("other"), "n", "score"))
             .checkpoint(eager=True))
    scale, r = F.sum("n") + F.lit(penalty), F.sum("score")
    state = links.groupBy("node").agg(scale.alias("scale"), F.lit(0.0).alias("x"), r.alias("r"), (r / scale).alias("p"))
    while True:
        flow = (links.join(state.select(F.col("node").alias("other"), "p"), "other").groupBy("node").agg(F.sum(F.col("n") * F.col("p")).alias("flow")))
        state = state.join(flow, "node").withColumn("q", F.col("scale") * F.col("p") + F.col("flow")).drop("flow").checkpoint(eager=True)

        def total(one: str, two: str, scaled: bool) -> Column:
            return F.sum(F.col(one) * F.col(two) / (F.col("scale") if scaled else 1))

        pq, *sums = state.agg(total("p", "q", False), *[total(*names, scaled) for scaled in (True, False) for names in ("rr", "rq", "qq")]).first()
        if not pq:
            return state.select("node", F.col("x").alias("effect"))
        # The sums give the size of the next residual before it is computed.
        step = sums[0] / pq
        weighted, plain = (rr - 2 * step * rq + step * step * qq for rr, rq, qq in (sums[:3], sums[3:]))
        r = F.col("r") - step * F.col("q")
        x = F.col("x") + step * F.col("p")
        if plain <= (penalty * precision) ** 2:
            return state.select("node", x.alias("effect"))
        state = state.select("node", "scale", x.alias("x"), r.alias("r"), (r / F.col("scale") + weighted / sums[0] * F.col("p")).alias("p"))


def driver_team_effects(spark: SparkSession, data_dir: str, penalty: float = PENALTY) -> DataFrame:
    """How much of each driver's finishing record is owed to the driver and how much to the team of that year."""
    shared_dir(spark)
    keys = ["driver_id", "constructor_id", "year"]
    entries = (results_in_current_races(spark, data_dir, ["driver_id", "constructor_id", "position_order"])
               .where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull()))
    pairs = (finishing_scores(entries).groupBy(*keys).agg(F.count("*").alias("n"), F.sum("score").alias("score"))
             .withColumn("left", F.concat_ws("/", F.lit("driver"), "driver_id")).withColumn("right", F.concat_ws("/", F.lit("team"), "constructor_id", "year"))
             .checkpoint(eager=True))
    effects = solve_effects(pairs, penalty)
    driver, team = (effects.select(F.col("node").alias(side), (0.5 + F.col("effect")).alias(name)) for side, name in (("left", "driver_rating"), ("right", "team_rating")))
    return pairs.join(driver, "left").join(team, "right").select(*keys, F.col("n").alias("entries"), "driver_rating", "team_rating")


def _stronger(places: DataFrame, drivers: DataFrame, prior: float) -> DataFrame:
    """One step of minorise-maximise: adds ``better``, log strengths that fit the finishing orders better than ``level``."""
    behind = Window.partitionBy("race_id").orderBy(F.desc("place")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = Window.partitionBy("race_id").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Each place was won against all that finished there or behind; who did must answer for it.
    answers = (places.join(drivers.select("driver_id", F.exp("level").alias("strength")), "driver_id")
               .withColumn("rivals", F.sum("strength").over(behind)).withColumn("answer", F.sum(1 / F.col("rivals")).over(ahead))
               .where(F.col("place").isNotNull()).groupBy("driver_id").agg(F.sum("answer").alias("answer")))
    return drivers.join(answers, "driver_id").withColumn("better", F.log((F.col("races") + prior) / (F.col("answer") + prior))).drop("answer")


def driver_strengths(spark: SparkSession, data_dir: str, prior: float = STRENGTH_PRIOR, precision: float = STRENGTH_PRECISION) -> DataFrame:
    """One strength per driver for all years, from the finishing orders of all races (a Plackett-Luce model).

    ``prior`` pulls strengths towards 1, the average, as that many more races
    would. It also bounds how far strengths can be from the exact ones, given the
    step they would take next; the loop ends once that is below ``precision``.
    """
    shared_dir(spark)
    places = (results_in_current_races(spark, data_dir, ["driver_id", "position_order"]).where(F.col("driver_id").isNotNull())
              .groupBy("race_id", "driver_id").agg(F.min("position_order").alias("place")).checkpoint(eager=True))
    none = F.array().cast("array<double>")
    # Of the remembered steps: how much the result of a step and its length changed, latest first.
    drivers = (places.groupBy("driver_id").agg(F.count("*").alias("races"), F.count("place").alias("placed")).where("placed > 0")
               .select("driver_id", "races", F.lit(0.0).alias("level"), F.lit(0.0).alias("last_better"), F.lit(0.0).alias("last_step"),
                       none.alias("results"), none.alias("lengths")))
    weight, step, remembered, shortest = F.col("races") + prior, F.col("better") - F.col("level"), -1, None
    while True:
        remembered = min(remembered + 1, REMEMBERED_STEPS)
        drivers = _stronger(places, drivers, prior).withColumn("step", step)
        if remembered:
            drivers = drivers.withColumns({kept: F.slice(F.concat(F.array(F.col(now) - F.col(last)), kept), 1, REMEMBERED_STEPS)
                                           for kept, now, last in (("results", "better", "last_better"), ("lengths", "step", "last_step"))})
        drivers = drivers.checkpoint(eager=True)
        terms = [F.col("step"), *[F.col("lengths")[i] for i in range(remembered)]]
        error = F.max(weight / prior * F.abs(F.exp(-F.col("level")) - F.exp(-F.col("better"))))
        bound, *sums = drivers.agg(error, *[F.sum(weight * one * two) for one in terms for two in terms]).first()
        if not bound or bound <= precision:
            return drivers.select("driver_id", "races", F.exp("better").alias("strength"))
        products = np.reshape(sums, (len(terms), len(terms)))
        level = F.col("better")
        if shortest is None or products[0, 0] < shortest:
            shortest = products[0, 0]
            # The mix of remembered steps that would have left the shortest step.
            mix = np.linalg.lstsq(products[1:, 1:], products[1:, 0], rcond=1e-12)[0] if remembered else []
            for i, share in enumerate(mix):
                level -= float(share) * F.col("results")[i]
        else:
            # Extrapolation went too far: plain steps always come closer.
            remembered = -1
            drivers = drivers.withColumns({"results": none, "lengths": none})
        drivers = drivers.select("driver_id", "races", level.alias("level"), F.col("better").alias("last_better"), F.col("step").alias("last_step"),
                                 "results", "lengths")
