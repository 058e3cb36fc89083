"""Each job against its DuckDB statement, on the sf0.01 tables and on the
small tables with nulls, repeated rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from feed_views import duck
from paddock.plans import  sql
from paddock.plans.ingest import clean_feed
from paddock.sources.feeds import DEFAULT_FILE_DATE, FEEDS
from paddock.sources.landing import read_landing
from paddock.streaming import live

STREAM_JOBS = {
    "pit_lap_stream": live.run_pit_lap_stream,
    "live_fastest_lap_stream": live.run_live_fastest_lap,
    "live_race_leader_stream": live.run_live_race_leader,
    "live_positions_stream": live.run_live_positions,
    "lap_stream_dedup": live.run_lap_stream_dedup,
    "pit_stops_per_lap_window_stream": live.run_pit_stops_per_window,
    "live_constructor_points_stream": live.run_constructor_points_stream,
    "results_stream_upsert": live.run_results_upsert_stream,
}


def expected(data_dir, name):
    return duck(data_dir).execute(sql.statement(name)).df()


@pytest.mark.parametrize("name", sorted(STREAM_JOBS))
def test_stream_job_matches_statement(spark, odd, name):
    assert_same(STREAM_JOBS[name](spark, odd), expected(odd, name))


def _processed(spark, data_dir, feed):
    spec = FEEDS[feed]
    df = read_landing(spark, data_dir, feed)
    if spec.dated:
        df = df.where(F.col("file_date") == F.lit(DEFAULT_FILE_DATE).cast("date")).drop("file_date")
    return clean_feed(df, spec, DEFAULT_FILE_DATE, "tests", "tests", None)
