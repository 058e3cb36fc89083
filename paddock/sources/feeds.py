"""Declarations of the eight raw feeds and the readers for their file layouts.

A raw zone holds the feeds as delivered: the four dimension feeds in one
folder per delivery date, the four fact feeds at the root.

    <raw>/<file_date>/circuits.csv        CSV with header
    <raw>/<file_date>/races.csv           CSV with header
    <raw>/<file_date>/constructors.json   JSON Lines
    <raw>/<file_date>/drivers.json        JSON Lines, nested name, yyyy-MM-dd dates
    <raw>/results.json                    JSON Lines
    <raw>/pit_stops.json                  multi-line JSON (one array per file)
    <raw>/lap_times/                      folder of headerless CSV files
    <raw>/qualifying/                     folder of multi-line JSON documents

Every path may be a single file or a folder of part files. Schemas are
declared, never inferred; columns of CSV bind by position, of JSON by name.
Parse mode is PERMISSIVE: a value of the wrong type becomes NULL and the rest
of its row survives, and an unparseable JSON line becomes an all-NULL row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Default delivery date of the dimension feeds.
DEFAULT_FILE_DATE = "2021-03-21"

# The missing-value marker of the feeds: a backslash followed by N.
MISSING_MARKER = "\\N"


@dataclass(frozen=True)
class Feed:
    """How one raw feed is stored and how it maps to its processed table."""

    name: str
    path: str
    fmt: str                      # "csv", "json" or "json_multiline"
    schema: str                   # Spark DDL of the raw columns, in file order
    renames: dict[str, str]       # raw name -> processed name
    processed: str                # processed table name
    dated: bool = False           # read from <raw>/<file_date>/...
    header: bool = False          # CSV only
    options: dict[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    flatten_name: bool = False    # drivers: name struct -> "forename surname"


CIRCUITS = Feed(
    name="circuits", path="circuits.csv", fmt="csv", header=True, dated=True,
    schema=("circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
            "lat DOUBLE, lng DOUBLE, alt DOUBLE, url STRING"),
    renames={"circuitId": "circuit_id", "circuitRef": "circuit_ref", "lat": "latitude",
             "lng": "longitude", "alt": "altitude"},
    processed="circuits",
)

RACES = Feed(
    name="races", path="races.csv", fmt="csv", header=True, dated=True,
    schema=("raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date STRING, "
            "time STRING, url STRING"),
    renames={"raceId": "race_id", "circuitId": "circuit_id"},
    processed="races",
)

CONSTRUCTORS = Feed(
    name="constructors", path="constructors.json", fmt="json", dated=True,
    schema="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    renames={"constructorId": "constructor_id", "constructorRef": "constructor_ref"},
    processed="constructors",
)

DRIVERS = Feed(
    name="drivers", path="drivers.json", fmt="json", dated=True,
    schema=("code STRING, dob DATE, driverId BIGINT, driverRef STRING, "
            "name STRUCT<forename: STRING, surname: STRING>, nationality STRING, number INT, url STRING"),
    options={"dateFormat": "yyyy-MM-dd"},
    renames={"driverId": "driver_id", "driverRef": "driver_ref"},
    processed="drivers",
    flatten_name=True,
)

RESULTS = Feed(
    name="results", path="results.json", fmt="json",
    schema=("constructorId BIGINT, driverId BIGINT, fastestLap BIGINT, fastestLapSpeed STRING, "
            "fastestLapTime STRING, grid BIGINT, laps BIGINT, milliseconds BIGINT, number BIGINT, "
            "points DOUBLE, position BIGINT, positionOrder BIGINT, positionText STRING, raceId BIGINT, "
            "rank BIGINT, resultId BIGINT, statusId BIGINT, time STRING"),
    renames={"constructorId": "constructor_id", "driverId": "driver_id", "fastestLap": "fastest_lap",
             "fastestLapSpeed": "fastest_lap_speed", "fastestLapTime": "fastest_lap_time",
             "positionOrder": "position_order", "positionText": "position_text", "raceId": "race_id",
             "resultId": "result_id", "statusId": "status_id"},
    processed="results",
    partition_by=("race_id",),
)

PIT_STOPS = Feed(
    name="pit_stops", path="pit_stops.json", fmt="json_multiline",
    schema=("driverId BIGINT, duration STRING, lap BIGINT, milliseconds BIGINT, raceId BIGINT, "
            "stop BIGINT, time STRING"),
    renames={"driverId": "driver_id", "raceId": "race_id"},
    processed="pitstops",
)

LAP_TIMES = Feed(
    name="lap_times", path="lap_times", fmt="csv", header=False,
    schema="raceId BIGINT, driverId BIGINT, lap BIGINT, position BIGINT, time STRING, millisecond BIGINT",
    renames={"raceId": "race_id", "driverId": "driver_id", "millisecond": "milliseconds"},
    processed="lap_times",
)

QUALIFYING = Feed(
    name="qualifying", path="qualifying", fmt="json_multiline",
    schema=("qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, position BIGINT, "
            "q1 STRING, q2 STRING, q3 STRING"),
    renames={"qualifyId": "qualify_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id"},
    processed="qualifying",
)

FEEDS: dict[str, Feed] = {f.name: f for f in
                          (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)}

DIMENSION_FEEDS = ("circuits", "races", "constructors", "drivers")


def feed_location(raw_root: str, feed: Feed, file_date: str | None = None) -> str:
    """Where a feed lives in the raw zone; dated feeds need the delivery date."""
    root = raw_root.rstrip("/")
    if feed.dated:
        return f"{root}/{file_date or DEFAULT_FILE_DATE}/{feed.path}"
    return f"{root}/{feed.path}"


def read_csv(spark: SparkSession, path: str, schema: str, header: bool, **options: str) -> DataFrame:
    """CSV with a declared schema, binding columns by position.

    With ``header`` the first line of every file is skipped. Short rows get
    NULLs, extra fields are ignored. Quoting follows RFC 4180: a quote inside
    a quoted field is doubled. Files are split across tasks.
    """
    return (spark.read.schema(schema)
            .option("header", str(header).lower())
            .option("escape", options.pop("escape", '"'))
            .option("mode", options.pop("mode", "PERMISSIVE"))
            .options(**options)
            .csv(path))


def read_json_lines(spark: SparkSession, path: str, schema: str, **options: str) -> DataFrame:
    """JSON Lines with a declared schema, binding by field name.

    Undeclared keys are ignored; nested structs and dates follow the schema.
    """
    return (spark.read.schema(schema)
            .option("mode", options.pop("mode", "PERMISSIVE"))
            .options(**options)
            .json(path))


def read_json_documents(spark: SparkSession, path: str, schema: str, **options: str) -> DataFrame:
    """Multi-line JSON: each file is one document, a top-level array gives a row per element.

    A document cannot be split, so one file is one task and parallelism comes
    from the number of files; folders are searched recursively.
    """
    return (spark.read.schema(schema)
            .option("multiLine", "true")
            .option("recursiveFileLookup", "true")
            .option("mode", options.pop("mode", "PERMISSIVE"))
            .options(**options)
            .json(path))


def read_feed(spark: SparkSession, raw_root: str, feed: Feed | str,
              file_date: str | None = None, **options: str) -> DataFrame:
    """Read one raw feed (one delivery for dated feeds) with its declared schema."""
    if isinstance(feed, str):
        feed = FEEDS[feed]
    path = feed_location(raw_root, feed, file_date)
    opts = {**feed.options, **options}
    if feed.fmt == "csv":
        return read_csv(spark, path, feed.schema, feed.header, **opts)
    if feed.fmt == "json":
        return read_json_lines(spark, path, feed.schema, **opts)
    if feed.fmt == "json_multiline":
        return read_json_documents(spark, path, feed.schema, **opts)
    raise ValueError(f"unknown format {feed.fmt!r}")
