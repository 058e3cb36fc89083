"""Physical plan checks: jobs stay in the JVM, read only the columns they
use, and shuffle no more than they must."""

import contextlib
import io
import os

import pytest

from paddock.plans import approx, geo, laps, seasons, stints
from paddock.plans.ingest import clean_feed
from paddock.sources.feeds import FEEDS, read_feed
from paddock.streaming.live import stops_with_laps


def plan_text(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_unpartitioned_ingestion_does_not_shuffle(spark, scratch):
    raw = os.path.join(scratch, "raw")
    os.makedirs(os.path.join(raw, "lap_times"))
    with open(os.path.join(raw, "lap_times", "a.csv"), "w") as fh:
        fh.write("1,2,1,3,1:30.000,90000\n")
    plan = plan_text(clean_feed(read_feed(spark, raw, "lap_times"), FEEDS["lap_times"], None, "a", "b", None),
                     "simple")
    assert "Exchange" not in plan
    # "*(n)" marks operators compiled into one whole-stage generated function.
    assert "*(1) Project" in plan


def test_scans_read_only_used_columns(spark, sf001):
    plan = plan_text(seasons.race_attrition(spark, sf001))
    schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas
    for line in schemas:
        for unused in ("fastestLapTime", "fastestLapSpeed", "milliseconds", "driverId"):
            assert unused not in line


def test_nearest_circuit_never_compares_all_pairs(spark, sf001):
    plan = plan_text(geo.circuit_nearest(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_race_pace_shuffles_laps_twice_when_stops_are_many(spark, scratch):
    timed = spark.range(1, 6).selectExpr("1L raceId", "1L driverId", "id lap", "1L position", "'1:30.000' time", "90000L + id millisecond")
    timed.write.parquet(os.path.join(scratch, "lap_times.parquet"))
    stops = spark.range(1, 2).selectExpr("1L driverId", "'20' duration", "3L lap", "20000L milliseconds", "1L raceId", "id stop", "'14:00:00' time")
    stops.write.parquet(os.path.join(scratch, "pit_stops.parquet"))
    # Without broadcasts, as when the stops are too many for one.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pace = laps.driver_race_pace(spark, scratch)
        lines = plan_text(pace, "simple").splitlines()
        assert [tuple(r) for r in pace.collect()] == [(1, 1, 5, 90001, 2, 90003.5, 90003.5)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "lap_times" in line)
    assert sum("Exchange" in line for line in lines[:scan]) == 2, lines


def test_undercuts_do_not_shuffle_elapsed_times_to_look_them_up(spark, scratch):
    timed = spark.range(2, 22).selectExpr("1L raceId", "id % 2 + 1 driverId", "id div 2 lap", "1L position", "'1:30.000' time",
                                          "90000L + IF(id % 2 = 1 AND id div 2 > 5, -2000L, 0L) + id % 2 * 100 millisecond")
    timed.write.parquet(os.path.join(scratch, "lap_times.parquet"))
    stops = spark.range(1, 3).selectExpr("3 - id driverId", "'20' duration", "3 + id lap", "20000L milliseconds", "1L raceId", "1L stop", "'14:00:00' time")
    stops.write.parquet(os.path.join(scratch, "pit_stops.parquet"))
    # Without broadcasts, as when the stops are too many for one.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        undercuts = stints.undercut_outcomes(spark, scratch)
        lines = plan_text(undercuts, "simple").splitlines()
        assert [tuple(r) for r in undercuts.collect()] == [(1, 2, 4, 1, 5, 300, -1400, True)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Times are only filtered between the sum over a driver's laps and the join that picks the wanted ones.
    above = [next(line for line in reversed(lines[:i]) if "Join" in line or "Exchange" in line)
             for i, line in enumerate(lines) if "Window" in line and "_sum" in line]
    assert above and all("Join" in line for line in above), lines


def test_laps_meet_stops_before_repeated_laps_are_dropped(spark):
    # Every lap comes three times, every stop twice.
    timed = spark.range(60).selectExpr("1L raceId", "1L driverId", "id div 3 lap", "90000L + id div 3 millisecond", "2L position")
    stops = spark.range(4).selectExpr("1L raceId", "1L driverId", "id div 2 + 1 stop", "15 + id div 2 * 10 lap", "20000L milliseconds")
    found = stops_with_laps(stops, timed)
    lines = plan_text(found, "simple").splitlines()
    assert [tuple(r) for r in found.collect()] == [(1, 1, 1, 15, 20000, 90015, 2)]
    scan = next(i for i, line in enumerate(lines) if "Range (0, 60" in line)
    # What the laps go through, from their scan upwards; steps further up are indented less.
    steps, indent = [], lines[scan].index("- ")
    for line in reversed(lines[:scan]):
        if line.find("- ") < indent:
            steps, indent = [*steps, line], line.find("- ")
    assert "Join" in next(line for line in steps if "Join" in line or "Aggregate" in line), lines
