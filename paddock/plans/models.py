"""Learned models over the feeds, trained and scored with Spark MLlib.

Features are built with joins and windows over one driver's history, one
team's season or one driver's race; each model then trains on the races of
the training split and scores every row. The split is by race (a hash of the
race id, about one race in five held out), so no race contributes rows to
both sides, and every row is returned with its split and prediction.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from paddock.functions.columns import is_finished
from paddock.plans.curated import distinct_laps, distinct_pit_stops, results_in_current_races
from paddock.plans.laps import pit_laps
from paddock.plans.seasons import keys_present, qualifying_gaps
from paddock.session import work_dir
from paddock.sources.sinks import read_table, write_table

SEED = 7
HOLDOUT_BUCKETS = 5
# Values that trees tell apart in each feature.
BINS = 32
QUANTILE_ERROR = 0.002


def split_of(race_id: Column | str) -> Column:
    """'test' for about one race in ``HOLDOUT_BUCKETS``, else 'train'."""
    race = F.col(race_id) if isinstance(race_id, str) else race_id
    return F.when(F.pmod(F.xxhash64(race), F.lit(HOLDOUT_BUCKETS)) == 0, "test").otherwise("train")


def _fit_and_score(rows: DataFrame, features: list[str], estimator) -> DataFrame:
    """Train on the training split and add a ``prediction`` for every row.

    The features are stored once, under the shared folder, for training and scoring.
    """
    path = f"{work_dir(rows.sparkSession, 'model_features')}/rows"
    write_table(rows, path)
    rows = read_table(rows.sparkSession, path)
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    model = Pipeline(stages=[assembler, estimator]).fit(rows.where(F.col("split") == "train"))
    return model.transform(rows)


def _boost_and_score(rows: DataFrame, features: list[str], label: str, depth: int) -> DataFrame:
    """Train boosted regression trees on the training split and add a ``prediction`` for every row.

    Trees only ask in which of ``BINS`` ranges a feature lies, and with squared
    errors they depend only on the count and mean label of the rows that agree in
    all ranges. So one aggregation takes in every training row, the many passes of
    boosting read its groups instead of the rows, and each group is scored once.
    """
    spark, folder = rows.sparkSession, work_dir(rows.sparkSession, "model_features")
    write_table(rows, f"{folder}/rows")
    rows = read_table(spark, f"{folder}/rows")
    values, bins = [f"{c}_value" for c in features], [f"{c}_bin" for c in features]
    valued = rows.withColumns({v: F.coalesce(F.col(c).cast("double"), F.lit(math.nan)) for c, v in zip(features, values)})
    training = F.col("split") == "train"
    cuts = valued.where(training).approxQuantile(values, [i / (BINS - 1) for i in range(1, BINS)], QUANTILE_ERROR)
    ranges = Bucketizer(inputCols=values, outputCols=bins, handleInvalid="keep",
                        splitsArray=[[-math.inf, *sorted(set(c or [0.0])), math.inf] for c in cuts])
    # The numbers of a row's ranges, as digits of one number.
    group = reduce(lambda key, b: key * (BINS + 1) + F.col(b).cast("long"), bins, F.lit(0).cast("long"))
    # As plain numbers: the ranges are in order, but Bucketizer marks them as categories.
    ranged = ranges.transform(valued).withColumns({b: F.col(b).cast("int") for b in bins}).withColumn("group", group)
    learned = F.when(training, F.col(label))
    write_table(ranged.groupBy("group", *bins).agg(F.avg(learned).alias(label), F.count(learned).cast("double").alias("weight")),
                f"{folder}/groups")
    groups = read_table(spark, f"{folder}/groups")
    trees = GBTRegressor(featuresCol="features", labelCol=label, weightCol="weight", maxIter=30, maxDepth=depth,
                         maxBins=BINS + 1, seed=SEED)
    model = Pipeline(stages=[VectorAssembler(inputCols=bins, outputCol="features"), trees]).fit(groups.where("weight > 0"))
    write_table(model.transform(groups).select("group", "prediction"), f"{folder}/scores")
    return ranged.drop(*values, *bins).join(read_table(spark, f"{folder}/scores"), "group").drop("group")


def _entries(spark: SparkSession, data_dir: str, extra: list[str]) -> DataFrame:
    """Clean results with all keys in current races, with year, date and field size."""
    res = (results_in_current_races(spark, data_dir, ["driver_id", "constructor_id", *extra],
                                    ["year", "date", "circuit_id"])
           .where(keys_present()))
    field = res.groupBy("race_id").agg(F.count("*").alias("field"))
    return res.join(field, "race_id")


def finish_position_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted finishing order from grid, qualifying gap, team form and recent driver form.

    The regression target is the finishing place divided by the field size;
    predictions are ranked within each race to give ``predicted_position``.
    """
    res = _entries(spark, data_dir, ["grid", "position_order"])
    res = res.withColumn("finish_share", F.col("position_order") / F.col("field"))
    gaps = (qualifying_gaps(spark, data_dir).groupBy("race_id", "driver_id")
            .agg(F.min("gap_pct").alias("quali_gap_pct")))
    career = Window.partitionBy("driver_id").orderBy("date", "race_id", "result_id")
    team_races = (res.groupBy("constructor_id", "year", "race_id", "date")
                  .agg(F.avg("finish_share").alias("team_share")))
    team_before = Window.partitionBy("constructor_id", "year").orderBy("date", "race_id").rowsBetween(
        Window.unboundedPreceding, -1)
    team_form = team_races.select("constructor_id", "race_id",
                                  F.avg("team_share").over(team_before).alias("team_form"))
    grid_share = F.when(F.col("grid") > 0, F.col("grid") / F.col("field")).otherwise(F.lit(1.0))
    rows = (res.join(gaps, ["race_id", "driver_id"], "left")
            .join(team_form, ["constructor_id", "race_id"], "left")
            .withColumn("driver_form", F.avg("finish_share").over(career.rowsBetween(-5, -1)))
            .select("result_id", "race_id", "driver_id", "constructor_id", "year", "grid", "position_order",
                    "finish_share", "field",
                    grid_share.alias("grid_share"),
                    F.coalesce("quali_gap_pct", F.lit(10.0)).alias("quali_gap"),
                    F.col("quali_gap_pct").isNotNull().cast("double").alias("has_quali"),
                    F.coalesce("team_form", F.lit(0.5)).alias("team_form"),
                    F.coalesce("driver_form", F.lit(0.5)).alias("driver_form"),
                    split_of("race_id").alias("split")))
    gbt = GBTRegressor(featuresCol="features", labelCol="finish_share", maxIter=30, maxDepth=4, seed=SEED)
    scored = _fit_and_score(rows, ["grid_share", "quali_gap", "has_quali", "team_form", "driver_form", "field"],
                            gbt)
    order = Window.partitionBy("race_id").orderBy("prediction", "grid", "result_id")
    return scored.select("result_id", "race_id", "driver_id", "constructor_id", "year", "grid",
                         F.row_number().over(order).alias("predicted_position"),
                         "position_order", "split")


def _prior_rate(res: DataFrame, key: str, name: str) -> DataFrame:
    """Share of earlier entries of ``key`` that did not finish, and their count.

    Earlier seasons count as whole totals and only the races of one season are
    put in order together, so a long history is never sorted in one task.
    """
    totals = [F.sum("dnf").alias("d"), F.count("*").alias("n")]
    per_race = res.groupBy(key, "year", "race_id", "date").agg(*totals)
    in_season = Window.partitionBy(key, "year").orderBy("date", "race_id").rowsBetween(Window.unboundedPreceding, -1)
    by_season = Window.partitionBy(key).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    seasons = res.groupBy(key, "year").agg(*totals).select(
        key, "year", F.sum("d").over(by_season).alias("earlier_d"), F.sum("n").over(by_season).alias("earlier_n"))

    def before(count: str) -> Column:
        return F.coalesce(F.sum(count).over(in_season), F.lit(0)) + F.coalesce(f"earlier_{count}", F.lit(0))

    return (per_race.join(seasons, [key, "year"])
            .select(key, "race_id", before("d").alias("d"), before("n").alias("n"))
            .select(key, "race_id", F.when(F.col("n") > 0, F.col("d") / F.col("n")).alias(f"{name}_dnf_rate"),
                    F.col("n").cast("double").alias(f"{name}_entries")))


def dnf_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that an entry does not finish, from team, season, circuit and driver history."""
    res = _entries(spark, data_dir, ["status_id"]).withColumn("dnf", (~is_finished("status_id")).cast("double"))
    rows = res
    for key, name in (("constructor_id", "team"), ("driver_id", "driver"), ("circuit_id", "circuit")):
        rows = rows.join(_prior_rate(res.where(F.col(key).isNotNull()), key, name), [key, "race_id"], "left")
    features = []
    for name in ("team", "driver", "circuit"):
        rows = rows.withColumn(f"{name}_rate", F.coalesce(f"{name}_dnf_rate", F.lit(0.5)))
        rows = rows.withColumn(f"{name}_seen", F.log1p(F.coalesce(f"{name}_entries", F.lit(0.0))))
        features += [f"{name}_rate", f"{name}_seen"]
    rows = rows.withColumn("season", F.col("year").cast("double")).withColumn("split", split_of("race_id"))
    features.append("season")
    logit = LogisticRegression(featuresCol="features", labelCol="dnf", maxIter=100, regParam=0.01,
                               standardization=True)
    scored = _fit_and_score(rows, features, logit)
    return scored.select("result_id", "race_id", "driver_id", "constructor_id", "year",
                         vector_to_array("probability")[1].alias("dnf_probability"),
                         F.col("dnf").cast("boolean").alias("did_not_finish"), "split")


def lap_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-lap time from the previous laps, stint age, pit laps and position.

    Features use only what is known before the lap: the previous lap's time
    and position, the mean of the three laps before, laps since the last
    stop, and whether this lap or the previous one had a stop.
    """
    laps = (distinct_laps(spark, data_dir, ["position", "millisecond"], by_driver=True).where(F.col("millisecond").isNotNull())
            .select("race_id", "driver_id", "lap", "position", "millisecond"))
    # Laps with a stop, and laps with a stop or right after one.
    stopped = (distinct_pit_stops(spark, data_dir).select("race_id", "driver_id", "lap").distinct()
               .withColumn("stop_lap", F.lit(1.0)))
    stops = pit_laps(spark, data_dir).withColumn("after_stop", F.lit(1.0))
    driver_race = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    rows = (laps.join(stopped, ["race_id", "driver_id", "lap"], "left")
            .join(stops, ["race_id", "driver_id", "lap"], "left")
            .withColumn("prev_lap", F.lag("lap").over(driver_race))
            .withColumn("prev_ms", F.lag("millisecond").over(driver_race))
            .withColumn("prev_position", F.lag("position").over(driver_race))
            .withColumn("recent_ms", F.avg("millisecond").over(driver_race.rowsBetween(-3, -1)))
            .withColumn("last_stop", F.max(F.when(F.col("stop_lap") == 1.0, F.col("lap")))
                        .over(driver_race.rowsBetween(Window.unboundedPreceding, -1)))
            .where(F.col("prev_lap") == F.col("lap") - 1)
            .select("race_id", "driver_id", "lap", "millisecond",
                    F.col("prev_ms").cast("double").alias("prev_ms"),
                    F.col("recent_ms").alias("recent_ms"),
                    F.col("prev_position").cast("double").alias("prev_position"),
                    (F.col("lap") - F.coalesce("last_stop", F.lit(0))).cast("double").alias("stint_age"),
                    F.coalesce("stop_lap", F.lit(0.0)).alias("pit_lap"),
                    F.coalesce("after_stop", F.lit(0.0)).alias("pit_window"),
                    F.col("millisecond").cast("double").alias("target_ms"),
                    split_of("race_id").alias("split")))
    scored = _boost_and_score(rows, ["prev_ms", "recent_ms", "prev_position", "stint_age", "pit_lap", "pit_window"],
                              "target_ms", depth=5)
    return scored.select("race_id", "driver_id", "lap", "millisecond",
                         F.col("prediction").alias("predicted_ms"), "split")
