"""End-to-end jobs: each reads its inputs, writes its outputs under a work folder,
and returns its main result read back from what it wrote.

Streaming jobs take ``RunOptions``; the default is a bounded run that drains
the input and stops. With ``bounded=False`` a job goes on, and returns its result
once it is stopped (``spark.streams.active`` lists its queries) or its time is
over. Running a job again with the same ``work_dir`` resumes from its checkpoints.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import readings, text, windows
from tidewater.operators.alerts import alert_lines
from tidewater.operators.cdc import changelog, export
from tidewater.operators.cdc import replica as cdc_replica
from tidewater.operators.cdc.tables import ARCHIVE_WEATHER, CAPTURED, METEO_STATION, METEO_WEATHER
from tidewater.session import new_work_dir
from tidewater.sources.tables import CHANGE_FEED, SENSOR_FEED, read_stream, read_table, table_path
from tidewater.sources.text import text_lines
from tidewater.streaming import jdbc
from tidewater.streaming import lines as line_streams
from tidewater.streaming import sensors as sensor_streams
from tidewater.streaming import text as text_streams
from tidewater.streaming.common import (
    KeyedState,
    RunOptions,
    await_query,
    path_exists,
    read_batches,
    with_trigger,
    write_batch,
)
from tidewater.streaming.replication import ReplicaStore, onboard, replica_rows, replicate, stored_keys, write_compacted


def _work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir.rstrip("/") if work_dir else new_work_dir(spark, name)


# ---------------------------------------------------------------- text


def word_count_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Bounded word count: running totals to ``running_totals/``, final totals to ``word_totals/``.

    The final totals are the largest running count per word, taken from the
    written running totals, so the text is tokenized once.
    """
    work = _work(spark, "word-count", work_dir)
    lines = read_table(spark, tables_dir, "text_lines").select("line_id", "value")
    running = text.running_totals(text.tokenize(lines))
    running.write.mode("overwrite").parquet(f"{work}/running_totals")
    written = spark.read.parquet(f"{work}/running_totals")
    totals = written.groupBy("word").agg(F.max("running_count").alias("count"))
    totals.write.mode("overwrite").parquet(f"{work}/word_totals")
    return written


def word_count_stream_job(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, run: RunOptions = RunOptions(), source: str | DataFrame | None = None
) -> DataFrame:
    """Streaming word count over text lines; per-word totals survive restarts."""
    work = _work(spark, "word-count-stream", work_dir)
    source = table_path(tables_dir, "text_lines") if source is None else source
    return text_streams.word_count_stream(spark, source, f"{work}/totals", f"{work}/checkpoint", run)


def word_running_totals_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    run: RunOptions = RunOptions(),
    source: str | DataFrame | None = None,
) -> DataFrame:
    """Every word occurrence of a stream of lines with the word's total so far, across batches and restarts."""
    work = _work(spark, "running-totals-stream", work_dir)
    source = table_path(tables_dir, "text_lines") if source is None else source
    return text_streams.running_totals_stream(spark, source, work, run)


def text_folder_feed(spark: SparkSession, folder: str, work_dir: str | None = None, run: RunOptions = RunOptions()) -> DataFrame:
    """Number the lines of text files that keep landing in ``folder``: ``n, value``.

    With ``streaming.lines.follow_lines(spark, work_dir)`` as their ``source``, the
    word count and sensor jobs run on the numbered lines.
    """
    work = _work(spark, "text-feed", work_dir)
    return line_streams.number_landed_lines(spark, folder, work, run).select("n", "value")


def live_sensor_windows(
    spark: SparkSession, folder: str, work_dir: str | None = None, run: RunOptions = RunOptions(), size_seconds: int = 10
) -> DataFrame:
    """Sum tem per sensor and window of the job's own clock, straight from sensor lines that land in ``folder``.

    A window is written once the clock has passed its end, whether or not more lines
    come. A bounded run ends when the folder is silent and every window is closed.
    """
    work = _work(spark, "live-windows", work_dir)
    reader = spark.readStream.option("latestFirst", "false")
    if run.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(run.max_files_per_trigger))
    lines = text_lines(reader, folder).select(F.lit(0).alias("seq"), F.col("value").alias("line"))
    parsed = sensor_streams.parsed_stream(lines, timed=False)
    sensor_streams.run_clock_windows(parsed, f"{work}/windows", f"{work}/checkpoint", run, size_seconds)
    return spark.read.schema(sensor_streams.WINDOW_SCHEMA).parquet(f"{work}/windows")


# ---------------------------------------------------------------- landing


def seq_ranges(rows: DataFrame) -> list[tuple[int, int]]:
    """Ranges that hold every ``seq`` of the rows, at most 130 however many rows there are.

    Rows are grouped by the order of magnitude of their distance from the median,
    so that a few old records delivered again do not stretch the range of the new ones.
    """
    middle = rows.agg(F.percentile_approx("seq", 0.5)).first()[0]
    if middle is None:
        return []
    away = F.col("seq").cast("double") - F.lit(float(middle))
    group = F.signum(away) * F.floor(F.log2(F.abs(away) + 1) + 1)
    found = rows.where("seq IS NOT NULL").groupBy(group).agg(F.min("seq"), F.max("seq")).collect()
    return sorted((r[1], r[2]) for r in found)


def _land(spark, source, schema, work, run, first_per_seq):
    """Append each record once per seq to ``<work>/landed``: within a micro-batch one row
    per seq, and seqs landed by earlier batches are skipped. An index of the seq ranges
    of every batch tells which earlier folders can hold them, and only those are read."""
    stream = read_stream(spark, source, schema, run.max_files_per_trigger)
    index = KeyedState(spark, f"{work}/ranges", "batch_id", "batch_id long, ranges array<struct<first: long, last: long>>")
    out_dir = f"{work}/landed"

    def land_batch(df: DataFrame, batch_id: int) -> None:
        fresh = first_per_seq(df).persist()
        try:
            ranges = seq_ranges(fresh)
            index.update(spark.createDataFrame([(batch_id, ranges)], index.schema), batch_id)
            own = F.lit([r[0] for r in ranges]), F.lit([r[1] for r in ranges])
            meets = lambda r: F.exists(F.arrays_zip(*own), lambda o: (r["first"] <= o["1"]) & (o["0"] <= r["last"]))
            earlier = index.before(batch_id).where(F.exists("ranges", meets)).select("batch_id").collect() if ranges else []
            if earlier:
                landed = spark.read.schema("seq long").parquet(*[f"{out_dir}/batch_id={r.batch_id}" for r in earlier])
                write_batch(fresh.join(landed, "seq", "left_anti"), out_dir, batch_id)
            else:
                write_batch(fresh, out_dir, batch_id)
        finally:
            fresh.unpersist()

    writer = stream.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(land_batch)
    await_query(with_trigger(writer, run).start(), run)


def sensor_feed_landing(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, run: RunOptions = RunOptions(), source: str | DataFrame | None = None
) -> DataFrame:
    """Land the raw sensor lines once per seq, unchanged: ``seq, arrived_at, line``."""
    work = _work(spark, "sensor-landing", work_dir)
    source = table_path(tables_dir, "sensor_feed") if source is None else source
    _land(spark, source, SENSOR_FEED, work, run, lambda df: df.dropDuplicates(["seq"]))
    return read_batches(spark, f"{work}/landed", "seq long, arrived_at timestamp, line string").drop("batch_id")


def change_feed_landing(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, run: RunOptions = RunOptions(), source: str | DataFrame | None = None
) -> DataFrame:
    """Land the change records once per seq, first arrival kept, payloads unchanged."""
    work = _work(spark, "change-landing", work_dir)
    source = table_path(tables_dir, "change_feed") if source is None else source
    _land(spark, source, CHANGE_FEED, work, run, changelog.first_arrivals)
    schema = "seq long, topic string, msg_key string, payload string, arrived_at timestamp"
    return read_batches(spark, f"{work}/landed", schema).drop("batch_id")


# ---------------------------------------------------------------- sensor streams


def _window_stream(spark, source, work, run, delay, timed) -> DataFrame:
    feed = sensor_streams.feed_stream(spark, source, run)
    if timed:
        sums = sensor_streams.event_window_sum_stream(feed, delay)
    else:
        sums = sensor_streams.window_sum_stream(feed, delay)
    query = sensor_streams.start_file_sink(sums, f"{work}/windows", f"{work}/checkpoint", run)
    await_query(query, run)
    closed = spark.read.schema(sensor_streams.WINDOW_SCHEMA).parquet(f"{work}/windows")
    return closed.unionByName(sensor_streams.open_windows(spark, f"{work}/checkpoint"))


def processing_time_window_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, run: RunOptions = RunOptions(), source: str | DataFrame | None = None
) -> DataFrame:
    """10-second arrival-time windows per sensor from the feed read as a stream.

    The processing clock is the recorded ``arrived_at``. Windows are emitted
    once when they close; at the end of a bounded run the windows still open
    are flushed from the state store.
    """
    work = _work(spark, "arrival-windows", work_dir)
    source = table_path(tables_dir, "sensor_feed") if source is None else source
    out = _window_stream(spark, source, work, run, "0 seconds", timed=False)
    return out.select("name", "window_start", "window_end", "tem_sum")


def event_time_window_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, run: RunOptions = RunOptions(), source: str | DataFrame | None = None
) -> DataFrame:
    """Event-time window sums per sensor with 3 seconds of allowed disorder.

    Windows are emitted when the watermark passes their end; only readings that
    come after that are dropped. The newest windows are flushed at the end of a
    bounded run. The parts of windows ahead of their arrival are added up.
    """
    work = _work(spark, "event-windows", work_dir)
    source = table_path(tables_dir, "sensor_feed") if source is None else source
    parts = _window_stream(spark, source, work, run, "3 seconds", timed=True)
    return parts.groupBy("name", "window_start", "window_end").agg(
        F.sum("tem_sum").alias("tem_sum"), F.sum("readings").alias("readings")
    )


def count_window_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    run: RunOptions = RunOptions(),
    source: str | DataFrame | None = None,
    size: int = 3,
    slide: int = 5,
) -> DataFrame:
    """At every ``slide``-th reading of a sensor the tem sum of its last ``size``, from the feed read as a stream."""
    work = _work(spark, "count-windows", work_dir)
    source = table_path(tables_dir, "sensor_feed") if source is None else source
    feed = sensor_streams.feed_stream(spark, source, run)
    parsed = sensor_streams.parsed_stream(feed, timed=False)
    writer = parsed.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(
        lambda df, batch_id: sensor_streams.add_count_windows(df, batch_id, f"{work}/windows", f"{work}/state", size, slide)
    )
    await_query(with_trigger(writer, run).start(), run)
    return read_batches(spark, f"{work}/windows", sensor_streams.COUNT_SCHEMA).drop("batch_id")


def jump_alerts_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, run: RunOptions = RunOptions(), source: str | DataFrame | None = None
) -> DataFrame:
    """Jump alerts from the feed read as a stream, per-sensor state kept across restarts."""
    work = _work(spark, "jump-alerts", work_dir)
    source = table_path(tables_dir, "sensor_feed") if source is None else source
    feed = sensor_streams.feed_stream(spark, source, run)
    parsed = sensor_streams.parsed_stream(feed, timed=True)
    writer = parsed.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(
        lambda df, batch_id: sensor_streams.add_jump_alerts(df, batch_id, f"{work}/alerts", f"{work}/state")
    )
    await_query(with_trigger(writer, run).start(), run)
    return read_batches(spark, f"{work}/alerts", sensor_streams.ALERT_SCHEMA).drop("batch_id")


def _quarantine(spark, feed: DataFrame, timed: bool, out_dir: str, checkpoint: str, run: RunOptions):
    """Stream the lines that fail parsing, with their seq and reason, to ``out_dir``."""
    rejects = readings.reading_rejects(
        sensor_streams.drop_copies(feed.select("seq", "line", "arrived_at")), timed=timed, dedupe=False
    )
    return sensor_streams.start_file_sink(rejects, out_dir, checkpoint, run)


def sensor_window_sum_job(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, run: RunOptions = RunOptions(), source: str | DataFrame | None = None
) -> DataFrame:
    """The sensor window job: parse lines, quarantine rejects, sum tem per sensor per
    10-second arrival window, and write one report line per window.

    Outputs under the work folder: ``rejects/`` (parquet), ``windows/``
    (parquet), ``reports/`` (text, one line per closed window) and
    ``open_reports/`` (the same for windows still open when this run ended).
    """
    work = _work(spark, "window-job", work_dir)
    source = table_path(tables_dir, "sensor_feed") if source is None else source
    feed = sensor_streams.feed_stream(spark, source, run)
    quarantine = _quarantine(spark, feed, False, f"{work}/rejects", f"{work}/checkpoint-rejects", run)
    sums = sensor_streams.window_sum_stream(feed, "0 seconds")

    def emit(df: DataFrame, batch_id: int) -> None:
        reported = windows.window_report(df.drop("readings")).select("name", "window_start", "window_end", "tem_sum", "report")
        write_batch(reported, f"{work}/windows", batch_id)
        write_batch(reported.select("report"), f"{work}/reports", batch_id, fmt="text")

    writer = sums.writeStream.outputMode("append").option("checkpointLocation", f"{work}/checkpoint").foreachBatch(emit)
    query = with_trigger(writer, run).start()
    await_query(query, run, quarantine)
    schema = "name string, window_start timestamp, window_end timestamp, tem_sum long, report string"
    closed = read_batches(spark, f"{work}/windows", schema).drop("batch_id")
    still_open = windows.window_report(sensor_streams.open_windows(spark, f"{work}/checkpoint").drop("readings"))
    still_open.select("report").write.mode("overwrite").text(f"{work}/open_reports")
    return closed.unionByName(still_open.select(*closed.columns))


def sensor_jump_alert_job(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, run: RunOptions = RunOptions(), source: str | DataFrame | None = None
) -> DataFrame:
    """The sensor alert job: parse timed lines, log every reading as JSON, quarantine
    rejects, keep each sensor's previous level in checkpointed state, and write alert lines.

    Outputs under the work folder: ``readings_json/`` (text), ``rejects/``,
    ``alerts/`` (parquet) and ``alert_lines/`` (text).
    """
    work = _work(spark, "alert-job", work_dir)
    source = table_path(tables_dir, "sensor_feed") if source is None else source
    feed = sensor_streams.feed_stream(spark, source, run)
    timed = sensor_streams.parsed_stream(feed, timed=True)
    logged = sensor_streams.drop_copies(sensor_streams.parsed_stream(feed, timed=True, keep=("arrived_at",)))
    as_json = readings.readings_json(logged).select("json")
    json_writer = (
        as_json.writeStream.format("text")
        .option("path", f"{work}/readings_json")
        .option("checkpointLocation", f"{work}/checkpoint-json")
    )
    json_query = with_trigger(json_writer, run).start()
    quarantine = _quarantine(spark, feed, True, f"{work}/rejects", f"{work}/checkpoint-rejects", run)

    def emit(df: DataFrame, batch_id: int) -> None:
        found = sensor_streams.add_jump_alerts(df, batch_id, f"{work}/alerts", f"{work}/state")
        write_batch(alert_lines(found).select("line"), f"{work}/alert_lines", batch_id, fmt="text")

    writer = timed.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(emit)
    await_query(with_trigger(writer, run).start(), run, json_query, quarantine)
    found = alert_lines(read_batches(spark, f"{work}/alerts", sensor_streams.ALERT_SCHEMA))
    return found.select("seq", "name", "hum", "previous", F.col("line").alias("alert"))


# ---------------------------------------------------------------- change data capture


def table_replication_job(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    run: RunOptions = RunOptions(),
    source: str | DataFrame | None = None,
    tables: tuple = CAPTURED,
    checkpoint: str | None = None,
) -> DataFrame:
    """Continuously replicate the captured tables: meteo.weather from its initial read,
    every table from the change stream. Replica tables, dead letters and commits
    are written under ``<work>/replicas``; progress is checkpointed every
    trigger (3 s by default when not bounded), in ``<work>/checkpoint`` or the given folder.

    Returns the live rows: ``database, table_name, id, last_seq`` (null for
    rows of the initial read that no change touched).
    """
    work = _work(spark, "replication", work_dir)
    source = table_path(tables_dir, "change_feed") if source is None else source
    store = ReplicaStore(spark, f"{work}/replicas")
    initial = {METEO_WEATHER: read_table(spark, tables_dir, "weather_rows")} if METEO_WEATHER in tables else {}
    replicate(spark, store, source, checkpoint or f"{work}/checkpoint", tables, initial, run)
    return replica_rows(store, tables)


def replica_tombstone_compaction(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, horizon_hours: int = 24
) -> DataFrame:
    """Replicate the captured tables, then write them anew without tombstones older than the horizon.

    The new tables lie under ``<work>/compacted``. Returns their keys with the
    remaining tombstones: ``database, table_name, id, deleted, last_seq``.
    """
    work = _work(spark, "compaction", work_dir)
    table_replication_job(spark, tables_dir, work_dir=work)
    compacted = ReplicaStore(spark, f"{work}/compacted")
    log = read_table(spark, tables_dir, "change_feed").select("seq", "arrived_at")
    write_compacted(ReplicaStore(spark, f"{work}/replicas"), compacted, CAPTURED, log, horizon_hours)
    return stored_keys(compacted, CAPTURED)


def onboard_new_tables(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    run: RunOptions = RunOptions(),
    source: str | None = None,
) -> DataFrame:
    """Add meteo.station and archive.weather to a running replication of meteo.weather.

    The replication first runs with meteo.weather only. The new tables are
    then detected as not yet synced, replicated from their read records and
    later changes in the log, and the stream continues with all three tables;
    the meteo.weather replica is not re-snapshotted. Returns the live rows of
    the new tables.
    """
    work = _work(spark, "onboarding", work_dir)
    source = table_path(tables_dir, "change_feed") if source is None else source
    store = ReplicaStore(spark, f"{work}/replicas")
    initial = {METEO_WEATHER: read_table(spark, tables_dir, "weather_rows")}
    replicate(spark, store, source, f"{work}/checkpoint", (METEO_WEATHER,), initial, replace(run, bounded=True))
    new_tables = (METEO_STATION, ARCHIVE_WEATHER)
    log = spark.read.schema(CHANGE_FEED).parquet(source)
    onboard(store, log, (METEO_WEATHER, *new_tables))
    replicate(spark, store, source, f"{work}/checkpoint", (METEO_WEATHER, *new_tables), None, run)
    return replica_rows(store, new_tables)


def sql_export_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Render every valid change of the captured tables as SQL and export it.

    ``<work>/statements`` holds Parquet (seq, statement) and ``<work>/sql``
    plain statement text, both partitioned by database and table with
    statements in seq order within each table: rows are range-partitioned by
    (database, table_name, seq) and sorted within partitions, so file order
    is seq order and a busy table is spread over many files.
    ``<work>/dead_letters`` holds invalid records with their reason.
    """
    work = _work(spark, "sql-export", work_dir)
    feed = read_table(spark, tables_dir, "change_feed").select("seq", "topic", "payload", "arrived_at")
    decoded = changelog.decode(changelog.first_arrivals(feed)).persist()
    try:
        changelog.dead_letters(decoded).write.mode("overwrite").parquet(f"{work}/dead_letters")
        rendered = export.statements(changelog.valid_changes(decoded)).select("database", "table_name", "seq", "statement")
        ordered = rendered.repartitionByRange("database", "table_name", "seq").sortWithinPartitions(
            "database", "table_name", "seq"
        )
        ordered.write.mode("overwrite").partitionBy("database", "table_name").parquet(f"{work}/statements")
        ordered.drop("seq").write.mode("overwrite").partitionBy("database", "table_name").text(f"{work}/sql")
    finally:
        decoded.unpersist()
    written = spark.read.parquet(f"{work}/statements")
    return written.select("seq", "database", "table_name", "statement")


def mysql_merge_export_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Export one MySQL statement per changed key that brings the replica tables up to date.

    ``<work>/merges`` holds Parquet and ``<work>/sql`` plain statement text, both
    partitioned by database and table. The order of the statements does not matter.
    """
    work = _work(spark, "merge-export", work_dir)
    feed = read_table(spark, tables_dir, "change_feed").select("seq", "topic", "payload", "arrived_at")
    valid = changelog.valid_changes(changelog.decode(changelog.first_arrivals(feed)))
    merges = export.merge_statements(changelog.split_keys(valid))
    merges.write.mode("overwrite").partitionBy("database", "table_name").parquet(f"{work}/merges")
    written = spark.read.parquet(f"{work}/merges").select("database", "table_name", "id", "last_seq", "statement")
    text_rows = written.select("database", "table_name", "statement")
    text_rows.write.mode("overwrite").partitionBy("database", "table_name").text(f"{work}/sql")
    return written


def jdbc_replica_sink(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    run: RunOptions = RunOptions(),
    source: str | DataFrame | None = None,
    url: str | None = None,
) -> DataFrame:
    """Replicate meteo.weather into a database table through staged, transactional merges.

    The initial read is merged first, then every micro-batch of the change
    stream. Without ``url`` the target is an in-memory Derby database that
    only this process can reach. Returns the target table read back.
    """
    work = _work(spark, "jdbc-sink", work_dir)
    source = table_path(tables_dir, "change_feed") if source is None else source
    url = url or f"jdbc:derby:memory:{work.rsplit('/', 1)[-1].replace('-', '_')};create=true"
    target = jdbc.JdbcTarget(url=url, table="weather_replica", staging="weather_staging", spec=METEO_WEATHER)
    seed_events = cdc_replica.events_from_snapshot(read_table(spark, tables_dir, "weather_rows"), METEO_WEATHER)
    if not path_exists(spark, f"{work}/checkpoint"):
        jdbc.apply_batch(spark, target, seed_events)

    def apply(df: DataFrame, batch_id: int) -> None:
        decoded = changelog.decode(changelog.first_arrivals(df), (METEO_WEATHER,))
        split = changelog.split_keys(changelog.valid_changes(decoded))
        jdbc.apply_batch(spark, target, cdc_replica.events_from_changes(split, METEO_WEATHER))

    stream = read_stream(spark, source, CHANGE_FEED, run.max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(apply)
    await_query(with_trigger(writer, run).start(), run)
    return jdbc.read_target(spark, target)
