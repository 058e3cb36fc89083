"""Jobs without a SQL statement, checked against brute force on small rows,
exact round trips or stated error bounds."""

import math
import os

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from paddock.plans import approx, deliveries, geo, graphs
from paddock.streaming import live


def test_pagerank_matches_power_iteration(spark):
    # Made-up graph: a cycle, a weighted pair and a node without out-edges.
    edges = [(1, 2, 1), (2, 3, 1), (3, 1, 2), (3, 4, 1), (5, 1, 3)]
    nodes = [1, 2, 3, 4, 5, 6]
    got = {r.driver_id: r.score for r in graphs.pagerank(
        spark.createDataFrame([(n,) for n in nodes], "driver_id bigint"),
        spark.createDataFrame(edges, "src bigint, dst bigint, weight bigint")).collect()}
    n = len(nodes)
    idx = {v: i for i, v in enumerate(nodes)}
    m = np.zeros((n, n))
    out = {}
    for s, d, w in edges:
        out[s] = out.get(s, 0) + w
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    r = np.full(n, 1 / n)
    for _ in range(2000):
        dangling = sum(r[idx[v]] for v in nodes if v not in out)
        r = (1 - 0.85) / n + 0.85 * (m @ r) + 0.85 * dangling / n
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-8)
    for v in nodes:
        assert math.isclose(got[v], r[idx[v]], abs_tol=1e-8)


def test_connected_components_brute_force(spark):
    edges = [(1, 2), (2, 3), (5, 6), (8, 7)]
    nodes = [1, 2, 3, 4, 5, 6, 7, 8]
    labels = {r.node: r.label for r in graphs.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "driver_id bigint"),
        spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    assert labels == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 7}


def _haversine(a, b):
    lat1, lng1, lat2, lng2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_neighbours_brute_force(spark):
    rng = np.random.default_rng(7)
    pts = [(i, float(rng.uniform(-89, 89)), float(rng.uniform(-180, 180))) for i in range(1, 120)]
    pts += [(500, 10.0, 20.0), (501, 10.0, 20.0), (502, -89.9, 0.0)]
    df = spark.createDataFrame(pts, "id bigint, latitude double, longitude double")
    got = {r.id: (r.nearest_id, r.distance_km) for r in geo.nearest_neighbours(df, 0.2).collect()}
    for i, lat, lng in pts:
        best = min(((_haversine((lat, lng), (b, c)), j) for j, b, c in pts if j != i))
        assert got[i][0] == best[1]
        assert math.isclose(got[i][1], best[0], abs_tol=1e-6)


def _stage_stream(folder, table, pieces):
    """Split a landed table into several files to stream them in batches."""
    os.makedirs(folder, exist_ok=True)
    data = pq.read_table(table)
    size = math.ceil(data.num_rows / pieces)
    for i in range(pieces):
        pq.write_table(data.slice(i * size, size), os.path.join(folder, f"{os.path.basename(table)[:-8]}-{i:03d}.parquet"))


@pytest.mark.parametrize("job, table", [(live.run_live_positions, "lap_times"), (live.run_results_upsert_stream, "results")],
                         ids=lambda v: getattr(v, "__name__", str(v)))
def test_stream_tables_are_read_from_the_last_snapshot(spark, odd, scratch, monkeypatch, job, table):
    monkeypatch.setattr(live, "BATCHES_PER_SNAPSHOT", 2)
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    _stage_stream(src, os.path.join(odd, f"{table}.parquet"), 5)
    split = job(spark, src, out, os.path.join(scratch, "ck"), 1)
    assert len([name for name in os.listdir(os.path.join(out, "snapshots")) if name != "batch=-1"]) == 2
    assert_same(split, job(spark, odd).toPandas())


def test_lap_streams_in_batches(spark, odd, scratch):
    src = os.path.join(scratch, "src")
    _stage_stream(src, os.path.join(odd, "lap_times.parquet"), 3)
    dedup = live.run_lap_stream_dedup(spark, src, os.path.join(scratch, "d"), os.path.join(scratch, "dk"), 1)
    assert dedup.count() == duckdb.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{odd}/lap_times.parquet')").fetchall()[0][0]
    pos = live.run_live_positions(spark, src, os.path.join(scratch, "p"), os.path.join(scratch, "pk"), 1)
    whole = live.run_live_positions(spark, odd)
    assert sorted(pos.collect()) == sorted(whole.collect())


def test_incremental_load_resumes_and_matches_merge(spark, odd, scratch):
    state = os.path.join(scratch, "state")
    partial = deliveries.incremental_dimension_load(spark, odd, state, stop_after=1)
    first_dates = {r.file_date for r in partial.collect()}
    assert len(first_dates) == 1
    full = deliveries.incremental_dimension_load(spark, odd, state)
    fresh = deliveries.incremental_dimension_load(spark, odd, os.path.join(scratch, "fresh"))
    assert sorted(full.collect()) == sorted(fresh.collect())
    again = deliveries.incremental_dimension_load(spark, odd, state)
    assert sorted(again.collect()) == sorted(full.collect())
    last = max(r.file_date for r in full.collect()).isoformat()
    for feed, job in (("drivers", deliveries.merge_driver_deliveries), ("races", deliveries.merge_race_deliveries)):
        current = deliveries.current_table(spark, state, feed, last)
        expected = job(spark, odd)
        assert_same(current, expected.select(*current.columns).toPandas())


def test_scd2_current_rows_equal_merge(spark, odd):
    hist = deliveries.driver_history_scd2(spark, odd)
    current = hist.where("is_current").drop("valid_from", "valid_to", "is_current")
    merged = deliveries.merge_driver_deliveries(spark, odd).select(*current.columns)
    assert sorted(current.collect()) == sorted(merged.collect())
    per_driver = hist.groupBy("driver_id").agg(F.sum(F.col("is_current").cast("int")).alias("n"))
    assert per_driver.where("n <> 1").count() == 0
    versions = {}
    for r in hist.select("driver_id", "valid_from", "valid_to").collect():
        versions.setdefault(r.driver_id, []).append((r.valid_from, r.valid_to))
    for spans in versions.values():
        spans.sort()
        for (start, end), (next_start, _) in zip(spans, spans[1:]):
            assert start < end == next_start
        assert spans[-1][1] is None


def test_merging_driver_deliveries_and_history_in_parts(spark, odd, scratch):
    from paddock.plans.curated import dimension_rows
    rows = dimension_rows(spark, odd, "drivers")
    history = None
    days = sorted(r[0] for r in rows.select("file_date").distinct().collect())
    for day in [*days, days[0], days[-1]]:
        history = deliveries.merge_history(history, rows.where(F.col("file_date") == F.lit(day)))
    first = deliveries.driver_history_scd2(spark, odd, output=os.path.join(scratch, "h1"))
    assert_same(history, first.toPandas())
    again = deliveries.driver_history_scd2(spark, odd, os.path.join(scratch, "h1"), os.path.join(scratch, "h2"))
    assert_same(again, first.toPandas())
    drivers = deliveries.merge_driver_deliveries(spark, odd, output=os.path.join(scratch, "d1"))
    again = deliveries.merge_driver_deliveries(spark, odd, os.path.join(scratch, "d1"), os.path.join(scratch, "d2"))
    assert_same(again, drivers.toPandas())


def test_components_of_a_long_chain(spark):
    # A made-up chain in which labels passed from neighbour to neighbour would need 3,000 rounds.
    links = spark.range(1, 3000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = graphs.connected_components(spark.range(1, 3002).withColumnRenamed("id", "driver_id"), links).groupBy("label").count().collect()
    assert sorted(tuple(r) for r in labels) == [(1, 3000), (3001, 1)]


@pytest.mark.parametrize("job, table", [(live.run_lap_stream_dedup, "lap_times"), (live.run_live_positions, "lap_times"),
                                        (live.run_results_upsert_stream, "results")], ids=lambda v: getattr(v, "__name__", str(v)))
def test_streams_read_folders_of_part_files(spark, odd, scratch, job, table):
    source = pq.read_table(os.path.join(odd, f"{table}.parquet"))
    folder = os.path.join(scratch, "parts", f"{table}.parquet")
    os.makedirs(folder)
    half = source.num_rows // 2
    # The later lines land first.
    for part, rows in ((1, source.slice(half)), (0, source.slice(0, half))):
        pq.write_table(rows, os.path.join(folder, f"part-{part}.parquet"))
        os.utime(os.path.join(folder, f"part-{part}.parquet"), (2e9 - part, 2e9 - part))
    parts = job(spark, os.path.dirname(folder), os.path.join(scratch, "o"), os.path.join(scratch, "c"), 1)
    assert_same(parts, job(spark, odd).toPandas())
    os.makedirs(os.path.join(scratch, "none"))
    assert job(spark, os.path.join(scratch, "none")).count() == 0


@pytest.mark.parametrize("feed", ["circuits", "races", "constructors", "drivers"])
def test_merging_deliveries_one_by_one_with_a_replay_equals_all_at_once(spark, odd, feed):
    from paddock.plans.curated import current_dimension, dimension_rows
    rows = dimension_rows(spark, odd, feed)
    dates = sorted(r[0] for r in rows.select("file_date").distinct().collect())
    current = None
    for day in dates + dates[-1:]:
        delivery = rows.where(F.col("file_date") == F.lit(day))
        current = deliveries.merge_deliveries(current, delivery, feed)
    expected = current_dimension(spark, odd, feed)
    assert_same(current, expected.select(*current.columns).toPandas())


def test_stops_meet_laps_that_arrive_before_or_after_them(spark, odd, scratch):
    src, later, out, ck = (os.path.join(scratch, d) for d in ("src", "later", "out", "ck"))
    _stage_stream(src, os.path.join(odd, "pit_stops.parquet"), 2)
    _stage_stream(later, os.path.join(odd, "lap_times.parquet"), 3)
    os.rename(os.path.join(later, "lap_times-001.parquet"), os.path.join(src, "lap_times-001.parquet"))
    first = live.run_pit_lap_stream(spark, src, out, ck, 1).count()
    for name in ("lap_times-000.parquet", "lap_times-002.parquet"):
        os.rename(os.path.join(later, name), os.path.join(src, name))
    # Stops that were delivered once more meet the same laps again.
    os.link(os.path.join(src, "pit_stops-000.parquet"), os.path.join(src, "pit_stops-again.parquet"))
    both = live.run_pit_lap_stream(spark, src, out, ck, 1)
    assert first < both.count()
    assert_same(both, live.run_pit_lap_stream(spark, odd).toPandas())


def test_lap_dedup_stream_restart_passes_each_lap_once(spark, odd, scratch):
    src, out, ck = (os.path.join(scratch, d) for d in ("src", "out", "ck"))
    os.makedirs(src)
    laps = pq.read_table(os.path.join(odd, "lap_times.parquet"))
    half = laps.num_rows // 2
    pq.write_table(laps.slice(0, half), os.path.join(src, "lap_times-000.parquet"))
    first = live.run_lap_stream_dedup(spark, src, out, ck).count()
    # A later file repeating part of the first one and adding the rest.
    pq.write_table(laps.slice(half // 2, laps.num_rows - half // 2), os.path.join(src, "lap_times-001.parquet"))
    both = live.run_lap_stream_dedup(spark, src, out, ck)
    distinct = duckdb.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{odd}/lap_times.parquet')").fetchall()[0][0]
    assert first < both.count() == both.distinct().count() == distinct


@pytest.mark.parametrize("job, table", [(live.run_live_race_leader, "lap_times"),
                                        (live.run_live_fastest_lap, "lap_times"),
                                        (live.run_pit_stops_per_window, "pit_stops")],
                         ids=lambda v: getattr(v, "__name__", str(v)))
def test_streams_give_the_same_state_in_micro_batches(spark, odd, scratch, job, table):
    src = os.path.join(scratch, "src")
    _stage_stream(src, os.path.join(odd, f"{table}.parquet"), 3)
    split = job(spark, src, os.path.join(scratch, "o"), os.path.join(scratch, "c"), 1)
    whole = job(spark, odd)
    assert_same(split, whole.toPandas())


def test_circuit_nearest_on_tables_brute_force(spark, sf001):
    from paddock.plans.curated import current_dimension
    pts = [(r.circuit_id, r.latitude, r.longitude) for r in
           current_dimension(spark, sf001, "circuits", ["circuit_id", "latitude", "longitude"]).collect()
           if r.latitude is not None and r.longitude is not None]
    got = {r.circuit_id: (r.nearest_id, r.distance_km) for r in geo.circuit_nearest(spark, sf001).collect()}
    assert set(got) == {i for i, _, _ in pts}
    for i, lat, lng in pts:
        best = min((_haversine((lat, lng), (b, c)), j) for j, b, c in pts if j != i)
        assert got[i][0] == best[1] and math.isclose(got[i][1], best[0], abs_tol=1e-6)


@pytest.mark.parametrize("job", [live.run_lap_stream_dedup, live.run_pit_lap_stream], ids=lambda j: j.__name__)
def test_streams_that_remember_every_lap_keep_them_in_tables(spark, scratch, job):
    src, checkpoint = os.path.join(scratch, "src"), os.path.join(scratch, "ck")
    os.makedirs(src)
    for part, first in enumerate((1, 3)):
        laps = spark.range(first, first + 4).selectExpr("7L raceId", "1L driverId", "id lap", "1L position", "'1:30.000' time", "90000L millisecond")
        laps.toPandas().to_parquet(os.path.join(src, f"lap_times-{part}.parquet"))
    stops = spark.range(1, 7).selectExpr("1L driverId", "'20' duration", "id lap", "20000L milliseconds", "7L raceId", "id stop", "'14:00:00' time")
    stops.toPandas().to_parquet(os.path.join(src, "pit_stops-0.parquet"))
    table = job(spark, src, os.path.join(scratch, "out"), checkpoint, 1)
    assert sorted(r.lap for r in table.collect()) == [1, 2, 3, 4, 5, 6]
    # A state store would hold a key for each lap in the executors.
    assert not os.path.exists(os.path.join(checkpoint, "state"))
