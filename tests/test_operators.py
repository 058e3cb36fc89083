"""Edge cases of the cleaning steps, column functions, readers and writers,
on small rows built by each test."""

import datetime as dt
import os

from pyspark.sql import Row, functions as F

from paddock.functions.columns import SESSION_TIME_PATTERN, full_name, lap_time_ms, race_timestamp
from paddock.operators.dedup import latest_per_key
from paddock.operators.transforms import chain, null_markers, prefix_columns, rename_columns
from paddock.plans.ingest import ingest, read_processed
from paddock.sources.feeds import FEEDS, read_feed
from paddock.sources.sinks import read_partitioned, write_partitioned


def test_null_markers_only_whole_string_cells(spark):
    df = spark.createDataFrame([("\\N", "a\\Nb", "", 5)], "a string, b string, c string, n bigint")
    row = null_markers()(df).first()
    assert (row.a, row.b, row.c, row.n) == (None, "a\\Nb", "", 5)


def test_rename_swaps_and_ignores_missing(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = rename_columns({"a": "b", "b": "a", "zzz": "q"})(df)
    assert out.columns == ["b", "a"] and out.first() == Row(b=1, a=2)


def test_prefix_only_when_not_already_prefixed(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "year int, race_id int, circuit_id int, trace int")
    out = prefix_columns("race", ["year", "race_id", "circuit_id", "trace"])(df)
    assert out.columns == ["race_year", "race_id", "race_circuit_id", "race_trace"]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(("Ada", None),), (None,), (("Bo", "Reyes"),)],
                               "name struct<forename: string, surname: string>")
    assert [r[0] for r in df.select(full_name("name")).collect()] == [None, None, "Bo Reyes"]


def test_race_timestamp_keeps_24_hour_clock(spark):
    times = ["06:00:00", "12:10:00", "14:00:00", "00:30:00", None, "24:30:00"]
    df = spark.createDataFrame([("2021-03-28", t) for t in times], "date string, time string")
    got = [r[0] for r in df.select(race_timestamp("date", "time")).collect()]
    hours = [None if g is None else (g.hour, g.minute) for g in got]
    assert hours == [(6, 0), (12, 10), (14, 0), (0, 30), None, None]


def test_lap_time_parsing(spark):
    df = spark.createDataFrame([("1:23.456",), ("83.456",), ("1:60.000",), ("\\N",), (None,)], "t string")
    assert [r[0] for r in df.select(lap_time_ms("t")).collect()] == [83456, None, None, None, None]


def test_session_times_take_any_two_digits_for_seconds(spark):
    df = spark.createDataFrame([("1:23.456",), ("1:75.000",), ("1:5.000",), ("",)], "t string")
    assert [r[0] for r in df.select(lap_time_ms("t", SESSION_TIME_PATTERN)).collect()] == [83456, 135000, None, None]


def test_latest_per_key_takes_largest_order(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 1, None)], "k int, o int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["o"]).collect()}
    assert got == {1: "c", 2: None}


def test_partitioned_write_keeps_bigint_key_and_reads_empty(spark, scratch):
    df = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (None, 40)], "race_id bigint, v bigint")
    path = os.path.join(scratch, "t")
    write_partitioned(df, path, ["race_id"])
    back = read_partitioned(spark, path, "v bigint, race_id bigint")
    assert dict(back.dtypes)["race_id"] == "bigint"
    assert sorted((r.race_id or 0, r.v) for r in back.collect()) == [(0, 40), (1, 10), (2, 20), (3, 30)]
    write_partitioned(df.limit(0), path, ["race_id"])
    assert read_partitioned(spark, path, "v bigint, race_id bigint").count() == 0


def _write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_reader_quotes_markers_and_short_rows(spark, scratch):
    raw = os.path.join(scratch, "raw")
    _write_text(os.path.join(raw, "2021-03-21", "circuits.csv", "part-0.csv"),
                "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
                '1,ref,"Ring, ""Old""",Zürich,CH,1.5,2.5,\\N,u\n'
                "2,short,Name\n")
    rows = {r.circuitId: r for r in read_feed(spark, raw, "circuits").collect()}
    assert rows[1].name == 'Ring, "Old"' and rows[1].location == "Zürich" and rows[1].alt is None
    assert rows[2].location is None and rows[2].url is None


def test_headerless_folder_keeps_every_first_row(spark, scratch):
    raw = os.path.join(scratch, "raw")
    _write_text(os.path.join(raw, "lap_times", "a.csv"), "1,2,1,3,1:30.000,90000\n1,2,2,3,1:31.000,91000\n")
    _write_text(os.path.join(raw, "lap_times", "b.csv"), "1,3,1,4,1:32.000,92000\n")
    assert read_feed(spark, raw, "lap_times").count() == 3


def test_json_lines_marker_undeclared_key_and_bad_line(spark, scratch):
    raw = os.path.join(scratch, "raw")
    _write_text(os.path.join(raw, "results.json", "p.json"),
                '{"resultId": 1, "position": "\\\\N", "extra": 5, "fastestLapSpeed": 218.300}\n'
                '{"resultId": 2, "position": "7"}\n'
                "not json\n")
    rows = read_feed(spark, raw, "results").collect()
    assert len(rows) == 3
    first = [r for r in rows if r.resultId == 1][0]
    assert first.position is None and first.fastestLapSpeed == "218.300"
    assert [r for r in rows if r.resultId == 2][0].position is None


def test_multiline_document_array(spark, scratch):
    raw = os.path.join(scratch, "raw")
    _write_text(os.path.join(raw, "pit_stops.json", "doc.json"),
                '[\n {"driverId": 1, "raceId": 9, "stop": 1, "lap": 5, "milliseconds": 20000},\n'
                ' {"driverId": 2, "raceId": 9, "stop": 1, "lap": 6, "milliseconds": "\\\\N"},\n'
                ' {"driverId": 3, "raceId": 9, "stop": 2, "lap": 7, "milliseconds": 21000}\n]\n')
    rows = read_feed(spark, raw, "pit_stops").collect()
    assert len(rows) == 3 and sum(r.milliseconds is None for r in rows) == 1


def test_ingest_reads_only_the_requested_delivery_and_replaces(spark, scratch):
    raw, out = os.path.join(scratch, "raw"), os.path.join(scratch, "processed")
    head = "raceId,year,round,circuitId,name,date,time,url\n"
    _write_text(os.path.join(raw, "2021-03-21", "races.csv", "p.csv"), head + "1,2019,1,5,A,2019-06-15,14:00:00,u\n")
    _write_text(os.path.join(raw, "2021-03-28", "races.csv", "p.csv"),
                head + "1,2019,1,5,A,2019-06-15,15:00:00,u\n2,2020,2,5,B,2020-01-01,\\N,u\n")
    stamp = dt.datetime(2021, 4, 1, tzinfo=dt.timezone.utc)
    first = ingest(spark, "races", raw, out, file_date="2021-03-21", load_time=stamp)
    assert first.count() == 1
    second = ingest(spark, "races", raw, out, file_date="2021-03-28", author="me", source="feed", load_time=stamp)
    rows = sorted(second.collect(), key=lambda r: r.race_id)
    assert [r.race_id for r in rows] == [1, 2]
    assert rows[1].time is None and rows[1].race_timestamp is None
    assert rows[0].created_by == "me" and rows[0].data_source == "feed"
    assert str(rows[0].file_date) == "2021-03-28"
    assert second.columns == ["race_id", "year", "round", "circuit_id", "name", "date", "time", "race_timestamp",
                              "create_date", "created_by", "data_source", "file_date"]
    missing = ingest(spark, "races", raw, out, file_date="2030-01-01", load_time=stamp)
    assert missing.count() == 0


def test_ingest_drivers_flattens_name(spark, scratch):
    raw, out = os.path.join(scratch, "raw"), os.path.join(scratch, "processed")
    # Made-up driver lines for the test.
    _write_text(os.path.join(raw, "2021-03-21", "drivers.json", "p.json"),
                '{"code": "\\\\N", "dob": "1990-05-01", "driverId": 7, "driverRef": "x",'
                ' "name": {"forename": " Ada", "surname": "Vale"}, "nationality": "N", "number": 3, "url": "u"}\n'
                '{"driverId": 8, "name": {"forename": "Bo"}}\n')
    df = ingest(spark, "drivers", raw, out)
    rows = {r.driver_id: r for r in df.collect()}
    assert rows[7].name == " Ada Vale" and rows[7].code is None and str(rows[7].dob) == "1990-05-01"
    assert rows[8].name is None
    assert "url" not in df.columns
    assert read_processed(spark, out, "drivers").count() == 2


def test_chain_applies_left_to_right(spark):
    df = spark.createDataFrame([("\\N", 1)], "a string, b int")
    out = chain(df, [null_markers(), rename_columns({"a": "x"}), lambda d: d.withColumn("y", F.lit(2))])
    assert out.columns == ["x", "b", "y"] and out.first().x is None


def test_feeds_declare_every_raw_column():
    assert set(FEEDS) == {"circuits", "races", "constructors", "drivers", "results", "pit_stops",
                          "lap_times", "qualifying"}


def test_ingest_qualifying_keeps_empty_times_and_nulls_markers(spark, scratch):
    raw, out = os.path.join(scratch, "raw"), os.path.join(scratch, "processed")
    _write_text(os.path.join(raw, "qualifying", "a", "doc.json"),
                '[{"qualifyId": 1, "raceId": 9, "driverId": 3, "constructorId": 4, "position": 1,'
                ' "q1": "1:30.100", "q2": "", "q3": "\\\\N"}]')
    _write_text(os.path.join(raw, "qualifying", "b", "doc.json"),
                '[{"qualifyId": 2, "raceId": 9, "driverId": 5, "constructorId": 4, "position": 2, "q1": ""}]')
    rows = {r.qualify_id: r for r in ingest(spark, "qualifying", raw, out).collect()}
    assert rows[1].q1 == "1:30.100" and rows[1].q2 == "" and rows[1].q3 is None
    assert rows[2].q1 == "" and rows[2].q2 is None


def test_ingest_results_replaces_partitions_absent_from_new_input(spark, scratch):
    first, second, out = (os.path.join(scratch, d) for d in ("raw1", "raw2", "processed"))
    _write_text(os.path.join(first, "results.json", "p.json"),
                '{"resultId": 1, "raceId": 10, "points": 1.0}\n{"resultId": 2, "raceId": 20, "points": 2.0}\n'
                '{"resultId": 3, "points": 3.0}\n')
    _write_text(os.path.join(second, "results.json", "p.json"), '{"resultId": 4, "raceId": 10, "points": 4.0}\n')
    rows = ingest(spark, "results", first, out).collect()
    assert sorted((r.race_id or 0) for r in rows) == [0, 10, 20]
    back = ingest(spark, "results", second, out)
    assert dict(back.dtypes)["race_id"] == "bigint"
    assert [(r.result_id, r.race_id) for r in back.collect()] == [(4, 10)]
