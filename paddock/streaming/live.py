"""Structured Streaming jobs over the live timing and results feeds.

Sources are file streams: every Parquet file that lands in a folder is read
once, in file order, with the feed's declared schema. Progress is kept in a
checkpoint folder, so a restarted query resumes after the last committed
micro-batch and neither loses nor repeats input.

Keyed state tables (latest lap per driver, fastest lap per race, ...) are
written as an upsert log: each micro-batch writes the keys it changed into
its own folder ``batch=<id>``, overwriting that folder if the batch is
replayed after a failure. Writes therefore cost the size of a batch, not of
the table. Now and then a batch also stores the whole current table as a
snapshot, so reading takes the last snapshot and the few batches after it.
Older folders are never read again and may be expired.

Each ``run_*`` function drives one query to the end of the available input
(``availableNow``) and returns the resulting table; ``max_files_per_trigger``
splits the input into several micro-batches.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paddock.operators.dedup import latest_per_key
from paddock.operators.transforms import chain, null_markers, rename_columns
from paddock.session import work_dir
from paddock.sources.feeds import FEEDS

BATCHES_PER_SNAPSHOT = 50


def feed_schema(name: str) -> StructType:
    """Declared raw schema of a feed."""
    return StructType.fromDDL(FEEDS[name].schema)


LINE_ORDER = StructType([StructField("file", StringType()), StructField("row", LongType())])
STREAM_RESULT_COLUMNS = ["result_id", "race_id", "driver_id", "constructor_id", "grid", "position",
                         "position_text", "position_order", "points", "laps", "time", "milliseconds",
                         "status_id"]


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one feed, with each row's file order as ``line_order``.

    Takes the Parquet files in ``folder`` whose names begin with the feed's,
    and the part files of folders named so.
    """
    reader = spark.readStream.schema(feed_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
    return df.withColumn("line_order", F.struct(F.col("_metadata.file_path").alias("file"),
                                                F.col("_metadata.row_index").alias("row")))


def _locations(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = work_dir(spark, name) if output is None or checkpoint is None else None
    return output or f"{base}/table", checkpoint or f"{base}/checkpoint"


class UpsertLog(NamedTuple):
    """A table under ``path`` that micro-batches change by key.

    Per key the row with the latest ``order`` counts, by default that of the latest batch.
    """

    path: str
    keys: list[str]
    schema: StructType
    order: str = "batch"

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Store the rows of one micro-batch; writing it again replaces them."""
        changed.write.mode("overwrite").parquet(f"{self.path}/log/batch={batch_id:020d}")
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
            current = self._current(changed.sparkSession, batch_id)
            current.write.mode("overwrite").parquet(f"{self.path}/snapshots/batch={batch_id:020d}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows."""
        return self._current(spark, None)

    def _stored(self, spark: SparkSession, part: str) -> DataFrame:
        # An empty batch is added once, so a log without batches is an empty table.
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(f"{self.path}/{part}/batch=-1")
        schema = StructType([*self.schema.fields, StructField("batch", LongType())])
        return spark.read.schema(schema).parquet(f"{self.path}/{part}")

    def _current(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        """The current rows; while ``batch_id`` is being written, only snapshots before it count."""
        snapshots, log = self._stored(spark, "snapshots"), self._stored(spark, "log")
        usable = snapshots if batch_id is None else snapshots.where(F.col("batch") < batch_id)
        last = usable.agg(F.max("batch")).first()[0]
        rows = log if last is None else log.where(F.col("batch") > last).unionByName(snapshots.where(F.col("batch") == last))
        return latest_per_key(rows, self.keys, [self.order]).select(*self.schema.names)


class BatchLog(NamedTuple):
    """A table under ``path`` to which every micro-batch adds rows in a folder of its own."""

    path: str
    schema: StructType

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of one micro-batch; writing it again replaces them."""
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id:020d}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows, or those of the batches before the given one."""
        # An empty batch is added once, so a log without batches is an empty table.
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(f"{self.path}/batch=-1")
        rows = spark.read.schema(StructType([*self.schema.fields, StructField("batch", LongType())])).parquet(self.path)
        return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")


def _near(rows: DataFrame, batch: DataFrame, race: str) -> DataFrame:
    """The rows from the first to the last race of ``batch``; files of other races are skipped unread."""
    first, last = batch.agg(F.min("raceId"), F.max("raceId")).first()
    return rows.where(F.col(race).between(first, last) | F.col(race).isNull())


def _not_in(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys ``known`` does not have; NULL equals NULL."""
    known = known.select(*[F.col(k).alias(f"known_{k}") for k in keys])
    return rows.join(known, [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in keys], "left_anti")


def _run_upsert_query(updates: DataFrame, log: UpsertLog, checkpoint: str) -> DataFrame:
    """Write what each micro-batch changed until the input ends; returns the table."""
    query = (updates.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(log.write)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return log.read(updates.sparkSession)


def _lap_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return read_stream(spark, data_dir, "lap_times", max_files_per_trigger)


def live_positions(laps: DataFrame) -> DataFrame:
    """Per race and driver: latest lap, position on it and distinct laps seen.

    The state is one entry per driver and race, which holds the lap numbers seen.
    """
    return laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.max(F.struct("lap", "position")).alias("_last"),
        F.size(F.collect_set("lap")).cast("bigint").alias("laps_seen")
    ).select("race_id", "driver_id", F.col("_last.lap").alias("last_lap"),
             F.col("_last.position").alias("position"), "laps_seen")


def run_live_positions(spark: SparkSession, data_dir: str, output: str | None = None,
                       checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    output, checkpoint = _locations(spark, "live_positions", output, checkpoint)
    schema = StructType.fromDDL("race_id bigint, driver_id bigint, last_lap bigint, position bigint, laps_seen bigint")
    updates = live_positions(_lap_stream(spark, data_dir, max_files_per_trigger))
    return _run_upsert_query(updates, UpsertLog(output, ["race_id", "driver_id"], schema), checkpoint)


def live_fastest_lap(laps: DataFrame) -> DataFrame:
    """Per race: the fastest timed lap, smallest driver id and lap among ties."""
    timed = laps.where(F.col("millisecond").isNotNull())
    return timed.groupBy(F.col("raceId").alias("race_id")).agg(
        F.min(F.struct("millisecond", "driverId", "lap")).alias("_best")
    ).select("race_id", F.col("_best.millisecond").alias("best_ms"), F.col("_best.driverId").alias("driver_id"),
             F.col("_best.lap").alias("lap"))


def run_live_fastest_lap(spark: SparkSession, data_dir: str, output: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    output, checkpoint = _locations(spark, "live_fastest_lap", output, checkpoint)
    schema = StructType.fromDDL("race_id bigint, best_ms bigint, driver_id bigint, lap bigint")
    updates = live_fastest_lap(_lap_stream(spark, data_dir, max_files_per_trigger))
    return _run_upsert_query(updates, UpsertLog(output, ["race_id"], schema), checkpoint)


def live_race_leader(laps: DataFrame) -> DataFrame:
    """Per race and lap: the smallest driver id at position 1 and how many drivers were there."""
    leaders = laps.where(F.col("position") == 1).dropDuplicates(["raceId", "lap", "driverId"])
    return leaders.groupBy(F.col("raceId").alias("race_id"), "lap").agg(
        F.min("driverId").alias("leader_id"), F.count("*").alias("leaders"))


def run_live_race_leader(spark: SparkSession, data_dir: str, output: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    output, checkpoint = _locations(spark, "live_race_leader", output, checkpoint)
    schema = StructType.fromDDL("race_id bigint, lap bigint, leader_id bigint, leaders bigint")
    updates = live_race_leader(_lap_stream(spark, data_dir, max_files_per_trigger))
    return _run_upsert_query(updates, UpsertLog(output, ["race_id", "lap"], schema), checkpoint)


def pit_stops_per_window(stops: DataFrame, width: int = 10) -> DataFrame:
    """Per race and window of ``width`` laps: distinct stops, drivers and stop time."""
    distinct = stops.dropDuplicates(["raceId", "driverId", "stop"])
    start = F.lit(width) * F.floor((F.col("lap") - 1) / width) + 1
    return distinct.groupBy(F.col("raceId").alias("race_id"), start.cast("bigint").alias("window_start")).agg(
        F.count("*").alias("stops"), F.size(F.collect_set("driverId")).cast("bigint").alias("drivers"),
        F.sum("milliseconds").alias("total_ms"))


def run_pit_stops_per_window(spark: SparkSession, data_dir: str, output: str | None = None,
                             checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    output, checkpoint = _locations(spark, "pit_stops_per_window", output, checkpoint)
    stops = read_stream(spark, data_dir, "pit_stops", max_files_per_trigger)
    schema = StructType.fromDDL("race_id bigint, window_start bigint, stops bigint, drivers bigint, total_ms bigint")
    updates = pit_stops_per_window(stops)
    return _run_upsert_query(updates, UpsertLog(output, ["race_id", "window_start"], schema), checkpoint)


def run_lap_stream_dedup(spark: SparkSession, data_dir: str, output: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass every distinct lap row on once, to an append-only Parquet table.

    What was passed on is looked up in the table itself, so no executor has to
    hold the keys of all laps. A replayed batch replaces its own rows.
    """
    output, checkpoint = _locations(spark, "lap_stream_dedup", output, checkpoint)
    passed, keys = BatchLog(output, feed_schema("lap_times")), ["raceId", "driverId", "lap"]

    def append(batch: DataFrame, batch_id: int) -> None:
        laps = batch.dropDuplicates(keys)
        if batch_id:
            laps = _not_in(laps, _near(passed.read(batch.sparkSession, batch_id), batch, "raceId"), keys)
        passed.write(laps, batch_id)

    laps = _lap_stream(spark, data_dir, max_files_per_trigger).drop("line_order")
    (laps.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
     .trigger(availableNow=True).start().awaitTermination())
    return passed.read(spark)


def stops_with_laps(stops: DataFrame, laps: DataFrame) -> DataFrame:
    """Each pit stop with the lap it was made on; repeated rows count once.

    Few laps have a stop, so repeated laps are dropped after the join, when most laps are gone.
    """
    stop = (stops.dropDuplicates(["raceId", "driverId", "stop"])
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop", "lap", F.col("milliseconds").alias("stop_ms")))
    lap = laps.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", F.col("millisecond").alias("lap_ms"), "position")
    found = stop.join(lap, ["race_id", "driver_id", "lap"]).dropDuplicates(["race_id", "driver_id", "stop"])
    return found.select("race_id", "driver_id", "stop", "lap", "stop_ms", "lap_ms", "position")


def run_pit_lap_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                       checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every pit stop with its lap to a Parquet table once, however the rows of both feeds arrive.

    Neither feed has an event time that tells when a row can no longer find its
    partner, so the stops and laps of all batches are stored. A batch joins those
    of its own races and appends the stops that had no lap before.
    """
    output, checkpoint = _locations(spark, "pit_lap_stream", output, checkpoint)
    stops_seen = BatchLog(f"{output}/stops", StructType.fromDDL("raceId bigint, driverId bigint, stop bigint, lap bigint, milliseconds bigint"))
    laps_seen = BatchLog(f"{output}/laps", StructType.fromDDL("raceId bigint, driverId bigint, lap bigint, millisecond bigint, position bigint"))
    matched = BatchLog(f"{output}/matched", StructType.fromDDL(
        "race_id bigint, driver_id bigint, stop bigint, lap bigint, stop_ms bigint, lap_ms bigint, position bigint"))

    def append(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stops_seen.write(batch.where("is_stop"), batch_id)
        laps_seen.write(batch.where("not is_stop"), batch_id)
        stops, laps = (log.read(session, batch_id + 1) for log in (stops_seen, laps_seen))
        if batch_id:
            found = stops_with_laps(_near(stops, batch, "raceId"), _near(laps, batch, "raceId"))
            found = _not_in(found, _near(matched.read(session, batch_id), batch, "race_id"), ["race_id", "driver_id", "stop"])
        else:
            found = stops_with_laps(stops, laps)
        matched.write(found, batch_id)

    stops, laps = (read_stream(spark, data_dir, name, max_files_per_trigger).select(*log.schema.names, F.lit(is_stop).alias("is_stop"))
                   for name, log, is_stop in (("pit_stops", stops_seen, True), ("lap_times", laps_seen, False)))
    (stops.unionByName(laps, allowMissingColumns=True).writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
     .trigger(availableNow=True).start().awaitTermination())
    return matched.read(spark)


def _latest_results(batch: DataFrame) -> DataFrame:
    """Per result id, the batch's last line in file order (markers as NULL, snake_case)."""
    lines = chain(batch.where(F.col("resultId").isNotNull()),
                  [null_markers(), rename_columns(FEEDS["results"].renames)])
    return latest_per_key(lines.select(*STREAM_RESULT_COLUMNS, "line_order"), ["result_id"], ["line_order"])


def _results_schema() -> StructType:
    cols = {f.name: f.dataType for f in feed_schema("results").fields}
    names = {v: k for k, v in FEEDS["results"].renames.items()}
    return StructType([StructField(c, cols[names.get(c, c)]) for c in STREAM_RESULT_COLUMNS])


def run_results_upsert_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                              checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert every results line into a results table by result id; the later line wins."""
    output, checkpoint = _locations(spark, "results_upsert_stream", output, checkpoint)
    lines = read_stream(spark, data_dir, "results", max_files_per_trigger)
    # Files may arrive out of name order, so the line's place decides, not its batch.
    schema = StructType([*_results_schema().fields, StructField("line_order", LINE_ORDER)])
    log = UpsertLog(output, ["result_id"], schema, "line_order")

    def apply(batch: DataFrame, batch_id: int) -> None:
        log.write(_latest_results(batch), batch_id)

    (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
     .trigger(availableNow=True).start().awaitTermination())
    return log.read(spark).drop("line_order")


def run_constructor_points_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                                  checkpoint: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Running points, results and wins per team, where a corrected line
    replaces its result's earlier contribution.

    The stream keeps the results upsert log (each micro-batch writes only its
    own latest line per result id); the team totals are an aggregation over
    the latest line per result id in the log, so a correction replaces the
    earlier line by construction and no earlier contribution has to be
    looked up while the stream runs.
    """
    results = run_results_upsert_stream(spark, data_dir, output, checkpoint, max_files_per_trigger)
    teams = results.where(F.col("constructor_id").isNotNull()).groupBy("constructor_id")
    return teams.agg(F.sum("points").alias("points"), F.count("*").alias("results"),
                     F.count(F.when(F.col("position") == 1, 1)).alias("wins"))
