"""Streaming sensor jobs: arrival-time and event-time windows, count windows and
jump alerts with per-sensor state.

Windowed sums use Spark's streaming aggregation in append mode: a window is
emitted once, when the watermark passes its end. Count windows and jump alerts
need each sensor's readings in sequence order. Every micro-batch is an ordered
scan like the batch form, to which one row per sensor adds what earlier batches
left: the last sequence number and level, or the reading count and the open sum. A
record seen again (same or lower sequence number) is skipped, so copies count once.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewater.operators import readings, sequential
from tidewater.session import ship_package
from tidewater.sources.tables import SENSOR_FEED, read_stream
from tidewater.streaming.common import KeyedState, RunOptions, await_query, open_aggregate_state, with_trigger, write_batch

WINDOW_SCHEMA = "name string, window_start timestamp, window_end timestamp, tem_sum long, readings long"
ALERT_SCHEMA = "seq long, name string, hum int, previous int, time_ms long"
ALERT_STATE = "name string, seq long, hum int"
COUNT_SCHEMA = "name string, n long, seq long, tem_sum long"
COUNT_STATE = "name string, seq long, total long, open_sum long"


def feed_stream(spark: SparkSession, source: str | DataFrame, run: RunOptions) -> DataFrame:
    return read_stream(spark, source, SENSOR_FEED, run.max_files_per_trigger)


@contextmanager
def _kept(frame: DataFrame) -> Iterator[DataFrame]:
    """``frame`` held in memory or on disk for the block, as several steps of a micro-batch read it."""
    frame = frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _after_state(rows: DataFrame, state: DataFrame) -> tuple[DataFrame, sequential.Layout]:
    """The rows of a micro-batch that follow what their sensor sent before, and one row (``held``) with its state.

    The state takes its place in the sensor's order, so what comes before it was
    seen already and is left out. No join by sensor is needed, and a busy sensor is
    cut into pieces like in any ordered scan.
    """
    rows = rows.withColumn("held", F.lit(False)).unionByName(state.withColumn("held", F.lit(True)), allowMissingColumns=True)
    base, layout = sequential.partition_for_scan(rows, ["name"], "seq", dedupe=["seq", "held"])
    seen = sequential.carried(base, layout, ["seq", "held"], {"_seen": F.when(F.col("held"), True)}, "next", from_input=False)
    return seen.where("_seen IS NULL").drop("_seen"), layout


def add_jump_alerts(rows: DataFrame, batch_id: int, out_dir: str, state_dir: str, threshold: int = 10, initial: int = 0) -> DataFrame:
    """Write the jump alerts of a micro-batch of timed readings (``seq, name, hum, time_ms``) and return them as written."""
    spark = rows.sparkSession
    state = KeyedState(spark, state_dir, "name", ALERT_STATE)
    with _kept(rows.select("seq", "name", "hum", "time_ms")) as rows:
        after, layout = _after_state(rows, state.before(batch_id))
        carried = sequential.carried(after, layout, ["seq", "held"], {"previous": F.col("hum")}, from_input=False)
        previous = F.coalesce("previous", F.lit(initial)).cast("int")
        with _kept(sequential.drop_scan_columns(carried.withColumn("previous", previous))) as levels:
            jump = F.abs(F.col("hum").cast("long") - F.col("previous")) > threshold
            write_batch(levels.where(~F.col("held") & jump).select("seq", "name", "hum", "previous", "time_ms"), out_dir, batch_id)
            latest = F.max_by("hum", F.struct("seq", "held")).alias("hum")
            state.update(levels.groupBy("name").agg(F.max("seq").alias("seq"), latest), batch_id)
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out_dir}/batch_id={batch_id}")


def add_count_windows(rows: DataFrame, batch_id: int, out_dir: str, state_dir: str, size: int = 3, slide: int = 5) -> None:
    """Write the count windows that a micro-batch of readings (``seq, name, tem``) completes.

    A sensor's state is its number of readings and the sum so far of its open
    window, so windows may be of any size.
    """
    if not 0 < size <= slide:
        raise ValueError("count windows need 0 < size <= slide")
    state = KeyedState(rows.sparkSession, state_dir, "name", COUNT_STATE)
    with _kept(rows.select("seq", "name", "tem")) as rows:
        after, layout = _after_state(rows, state.before(batch_id))
        counted = sequential.running_sums(after, layout, ["seq", "held"], {"n": F.when(F.col("held"), F.col("total")).otherwise(1)})
        # The window that the next reading belongs to, for a state; the reading's own otherwise.
        window = F.floor(F.when(F.col("held"), F.col("n")).otherwise(F.col("n") - 1) / slide)
        member = F.pmod(F.col("n") - 1, F.lit(slide)) >= slide - size
        windows = counted.groupBy("name", window.alias("window")).agg(
            F.max("n").alias("n"), F.max("seq").alias("seq"),
            F.sum(F.when(F.col("held"), F.col("open_sum")).when(member, F.col("tem").cast("long"))).alias("tem_sum"),
        )
        complete = F.col("n") == (F.col("window") + 1) * slide
        with _kept(windows) as windows:
            write_batch(windows.where(complete).select("name", "n", "seq", "tem_sum"), out_dir, batch_id)
            last = F.max_by(F.struct("seq", "n", F.when(~complete, F.col("tem_sum")).alias("open_sum")), "window")
            latest = windows.groupBy("name").agg(last.alias("s"))
            latest = latest.select("name", "s.seq", F.col("s.n").alias("total"), F.coalesce("s.open_sum", F.lit(0)).alias("open_sum"))
            state.update(latest, batch_id)


def drop_copies(rows: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Drop redelivered copies (same seq and arrival time) of a feed stream.

    State per seq is kept until the arrival watermark passes it by ``delay``;
    a copy arriving after that is behind the watermark and dropped as well.
    """
    return rows.withWatermark("arrived_at", delay).dropDuplicatesWithinWatermark(["seq"])


def parsed_stream(feed: DataFrame, timed: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted readings of a feed stream (copies are left to the stateful step)."""
    cols = ["seq", "name", "tem", "hum"] + (["time_ms"] if timed else []) + list(keep)
    min_fields = readings.TIMED_FIELDS if timed else readings.UNTIMED_FIELDS
    ok = (F.col("n_fields") >= min_fields) & F.col("tem").isNotNull() & F.col("hum").isNotNull()
    if timed:
        ok = ok & F.col("time_ms").isNotNull()
    return readings.split_fields(feed).where(ok).select(*cols)


def _window_sums(rows: DataFrame, *parts: str) -> DataFrame:
    return rows.groupBy("name", *parts).agg(F.sum(F.col("tem").cast("long")).alias("tem_sum"), F.count(F.lit(1)).alias("readings"))


def window_sum_stream(feed: DataFrame, delay: str, size: str = "10 seconds") -> DataFrame:
    """Tem sums per sensor and arrival window over a feed stream, appended once each window closes.

    Copies of a record (same seq) are dropped within the watermark; a copy
    arriving after the watermark passed it is late and dropped as well.
    """
    rows = drop_copies(parsed_stream(feed, timed=False, keep=("arrived_at",)), delay)
    sums = _window_sums(rows.withColumn("window", F.window("arrived_at", size)), "window")
    return sums.select("name", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "tem_sum", "readings")


def event_window_sum_stream(feed: DataFrame, delay: str, size: str = "10 seconds") -> DataFrame:
    """Tem sums per sensor and event-time window over a feed stream, appended once each window closes.

    A reading counts as long as its window is open, even behind the watermark.
    Copies (same seq) are dropped within their window. A clock that runs ahead
    of the arrival by more than ``delay`` does not move the watermark: such
    readings are closed by their arrival time, so one window of theirs can come
    in several parts, and a copy that arrives in another window counts again.
    """
    rows = readings.with_event_time(parsed_stream(feed, timed=True, keep=("arrived_at",))).where("event_ts IS NOT NULL")
    ahead = F.col("event_ts") > F.col("arrived_at") + F.expr(f"INTERVAL {delay}")
    rows = rows.withColumn("counted", F.window("event_ts", size)).withColumn("clock", F.when(ahead, F.col("arrived_at")).otherwise(F.col("event_ts")))
    rows = rows.withWatermark("clock", delay).withColumn("window", F.window("clock", size))
    # Without a time column of their own, rows are late only once their window has closed.
    rows = rows.select("seq", "name", "tem", "counted", "window").dropDuplicates(["seq", "window"])
    sums = _window_sums(rows, "counted", "window")
    return sums.select("name", F.col("counted.start").alias("window_start"), F.col("counted.end").alias("window_end"), "tem_sum", "readings")


class ClockWindows(StatefulProcessor):
    """Sums of a sensor in windows of the processing clock. A timer closes each window at its end."""

    def __init__(self, size_seconds: int):
        self.size = 1000 * size_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.sums = handle.getMapState("sums", "window_start long", "tem_sum long, readings long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        start = now - now % self.size
        tem_sum, readings = self.sums.getValue((start,)) if self.sums.containsKey((start,)) else (0, 0)
        for part in rows:
            tem_sum, readings = tem_sum + int(part["tem_sum"].sum()), readings + int(part["readings"].sum())
        self.sums.updateValue((start,), (tem_sum, readings))
        self.handle.registerTimer(start + self.size)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        end = expiredTimerInfo.getExpiryTimeInMs()
        start = end - self.size
        if self.sums.containsKey((start,)):
            tem_sum, readings = self.sums.getValue((start,))
            self.sums.removeKey((start,))
            bounds = {name: pd.to_datetime([at], unit="ms", utc=True) for name, at in (("window_start", start), ("window_end", end))}
            yield pd.DataFrame({"name": [key[0]], **bounds, "tem_sum": [tem_sum], "readings": [readings]})

    def close(self) -> None:
        pass


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each sensor of an Arrow batch, so that a busy one sends few rows to its state."""
    for batch in batches:
        sums = pa.Table.from_batches([batch]).group_by("name").aggregate([("tem", "sum"), ("tem", "count")])
        yield from sums.select(["name", "tem_sum", "tem_count"]).rename_columns(["name", "tem_sum", "readings"]).to_batches()


def run_clock_windows(rows: DataFrame, out_dir: str, checkpoint: str, run: RunOptions, size_seconds: int = 10) -> None:
    """Write the tem sum of every sensor and window of the processing clock as the clock passes the window's end."""
    spark = rows.sparkSession
    ship_package(spark)
    partial = rows.select("name", F.col("tem").cast("long").alias("tem")).mapInArrow(_partial_sums, "name string, tem_sum long, readings long")
    closed = partial.groupBy("name").transformWithStateInPandas(ClockWindows(size_seconds), WINDOW_SCHEMA, "append", "ProcessingTime")
    # Timers need this kind of state store. Every batch starts a Python function and writes a store for each partition,
    # empty or not, so there are no more of them than can run at once. A query keeps the settings that it started with.
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(4, spark.sparkContext.defaultParallelism))
    settings = {
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.shuffle.partitions": str(partitions),
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        query = start_file_sink(closed, out_dir, checkpoint, replace(run, bounded=False))
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    if not run.bounded:
        await_query(query, run)
        return
    end = None if run.timeout_seconds is None else time.monotonic() + run.timeout_seconds
    try:
        open_until = time.time() + size_seconds
        while query.isActive:
            query.awaitTermination(0.5)
            progress = query.lastProgress
            if progress is None:
                continue
            at = dt.datetime.fromisoformat(progress.timestamp).timestamp()
            if progress.numInputRows:
                open_until = max(open_until, at + size_seconds)
            elif at > open_until:
                # This batch closed the last windows. The next one may have begun: where a batch takes longer than the
                # interval, there is no pause between them.
                break
            if end is not None and time.monotonic() > end:
                raise TimeoutError("the feed did not fall silent in time")
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def start_file_sink(frame: DataFrame, out_dir: str, checkpoint: str, run: RunOptions, mode: str = "append"):
    writer = (
        frame.writeStream.outputMode(mode).format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, run).start()


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still open in a window-sum job's state, as rows of ``WINDOW_SCHEMA``."""
    state = open_aggregate_state(spark, checkpoint)
    if state is None:
        return spark.createDataFrame([], WINDOW_SCHEMA)
    window = "counted" if "counted" in state.schema["key"].dataType.names else "window"
    # The aggregation buffer holds the sum and the count, in aggregate order.
    sum_field, count_field = [f.name for f in state.schema["value"].dataType.fields][:2]
    return state.select(
        F.col("key.name").alias("name"),
        F.col(f"key.{window}.start").alias("window_start"),
        F.col(f"key.{window}.end").alias("window_end"),
        F.col("value").getField(sum_field).cast("long").alias("tem_sum"),
        F.col("value").getField(count_field).cast("long").alias("readings"),
    )
