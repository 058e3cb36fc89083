"""Held-out checks of the learned models on the sf0.01 tables."""

from pyspark.sql import Window, functions as F

from paddock.plans import models
from paddock.plans.curated import distinct_laps


def test_finish_position_beats_grid_order_on_held_out_races(spark, sf001):
    scored = models.finish_position_model(spark, sf001)
    test = scored.where(F.col("split") == "test").withColumn(
        "grid_order", F.row_number().over(Window.partitionBy("race_id").orderBy("grid", "result_id")))
    row = test.agg(F.avg(F.abs(F.col("predicted_position") - F.col("position_order"))).alias("model"),
                   F.avg(F.abs(F.col("grid_order") - F.col("position_order"))).alias("grid"),
                   F.count("*").alias("n")).first()
    assert row.n > 0 and row.model < row.grid
    assert scored.count() == scored.select("result_id").distinct().count()


def test_dnf_probability_is_calibrated_on_held_out_races(spark, sf001):
    scored = models.dnf_risk_model(spark, sf001)
    row = (scored.where(F.col("split") == "test")
           .agg(F.avg("dnf_probability").alias("p"), F.avg(F.col("did_not_finish").cast("double")).alias("rate"),
                F.min("dnf_probability").alias("lo"), F.max("dnf_probability").alias("hi"),
                F.avg(F.when(F.col("did_not_finish"), F.col("dnf_probability"))).alias("p_failed"),
                F.avg(F.when(~F.col("did_not_finish"), F.col("dnf_probability"))).alias("p_finished")).first())
    assert 0.0 <= row.lo <= row.hi <= 1.0
    assert abs(row.p - row.rate) < 0.05
    # Entries that did not finish were given a higher risk, which no constant does.
    assert row.p_failed > row.p_finished


def test_lap_forecast_beats_the_previous_lap_on_held_out_races(spark, sf001):
    scored = models.lap_time_forecast(spark, sf001)
    before = distinct_laps(spark, sf001, ["millisecond"]).select(
        "race_id", "driver_id", (F.col("lap") + 1).alias("lap"), F.col("millisecond").alias("previous_ms"))
    row = (scored.where(F.col("split") == "test").join(before, ["race_id", "driver_id", "lap"])
           .agg(F.avg(F.abs(F.col("predicted_ms") - F.col("millisecond"))).alias("model"),
                F.avg(F.abs(F.col("previous_ms") - F.col("millisecond"))).alias("previous")).first())
    assert row.model < row.previous


def test_trees_learn_from_one_row_per_group_of_equal_features(spark, monkeypatch):
    read, fit = [], models.Pipeline.fit

    def counted(pipeline, rows):
        read.append(rows.count())
        return fit(pipeline, rows)

    monkeypatch.setattr(models.Pipeline, "fit", counted)
    rows = spark.range(2400).selectExpr("id", "id % 4 AS speed", "IF(id % 3 = 0, NULL, id % 3) AS turn", "IF(id % 5 = 0, 'test', 'train') AS split",
                                        "CAST(10 * (id % 4) + id % 3 + IF(id % 24 < 12, 1, -1) AS DOUBLE) AS target")
    scored = models._boost_and_score(rows, ["speed", "turn"], "target", depth=4).collect()
    assert read == [12]
    assert sorted(r.id for r in scored) == list(range(2400))
    assert all(abs(r.prediction - (10 * (r.id % 4) + r.id % 3)) < 1.2 for r in scored)
