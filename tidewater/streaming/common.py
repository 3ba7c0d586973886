"""Helpers shared by the streaming jobs: triggers, batch folders and state flushes."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class RunOptions:
    """How a job runs: ``bounded`` drains the available input and stops
    (``availableNow``); otherwise it goes on with a processing-time trigger of
    ``interval`` until it is stopped or ``timeout_seconds`` have passed."""

    bounded: bool = True
    interval: str = "3 seconds"
    max_files_per_trigger: int | None = None
    timeout_seconds: float | None = None


def with_trigger(writer: DataStreamWriter, run: RunOptions) -> DataStreamWriter:
    if run.bounded:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=run.interval)


def await_query(query: StreamingQuery, run: RunOptions, *others: StreamingQuery) -> None:
    """Wait until the queries of a job end; re-raise the failure of any of them.

    Bounded queries end with their input, and one that outlasts
    ``timeout_seconds`` is an error. Other queries run until one of them is
    stopped or fails, or until ``timeout_seconds`` have passed; all are stopped then.
    """
    queries = (query, *others)
    end = None if run.timeout_seconds is None else time.monotonic() + run.timeout_seconds
    try:
        while any(q.isActive for q in queries) if run.bounded else all(q.isActive for q in queries):
            if end is not None and time.monotonic() > end:
                if run.bounded:
                    raise TimeoutError(f"streaming query {query.name or query.id} did not finish in time")
                break
            next(q for q in queries if q.isActive).awaitTermination(0.2)
            if any(q.exception() for q in queries):
                break
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``folder/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All written micro-batches of a folder, with their ``batch_id``; empty when none."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], f"{schema}, batch_id long")
    return spark.read.schema(f"{schema}, batch_id long").parquet(folder)


# The state tables of so many micro-batches are merged into one.
MERGE_EVERY = 16


@dataclass(frozen=True)
class KeyedState:
    """The latest row of every key over the micro-batches of a job, kept as tables under ``root``.

    ``schema`` lists the columns, ``key`` first. A micro-batch writes the rows it
    changed; reading takes the last merged table and the batches since, at most
    ``MERGE_EVERY`` in all, so the cost of a batch does not grow with their number.
    Every table is named by its batch and replaced when the batch is tried again.
    """

    spark: SparkSession
    root: str
    key: str
    schema: str

    def before(self, batch_id: int) -> DataFrame:
        """The rows as all micro-batches before ``batch_id`` left them."""
        merged = batch_id // MERGE_EVERY * MERGE_EVERY
        paths = [f"{self.root}/merged/before={merged}"] if merged else []
        paths += [f"{self.root}/changed/batch={n}" for n in range(merged, batch_id)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return latest_per_key(self.spark.read.schema(f"{self.schema}, as_of long").parquet(*paths), [self.key], "as_of")

    def update(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows that the micro-batch changed, one for each key."""
        rows.withColumn("as_of", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{self.root}/changed/batch={batch_id}")
        if (batch_id + 1) % MERGE_EVERY == 0:
            changed = self.spark.read.schema(self.schema).parquet(f"{self.root}/changed/batch={batch_id}")
            so_far = self.before(batch_id).withColumn("as_of", F.lit(-1)).unionByName(changed.withColumn("as_of", F.lit(0)))
            merged = latest_per_key(so_far, [self.key], "as_of").withColumn("as_of", F.lit(batch_id).cast("long"))
            merged.write.mode("overwrite").parquet(f"{self.root}/merged/before={batch_id + 1}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; its parent is created if needed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(target).getParent())
    if not fs.rename(path(source), path(target)):
        raise OSError(f"cannot move {source} to {target}")


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small folder, such as a checkpoint, to one that does not exist yet."""
    if path_exists(spark, target):
        raise FileExistsError(target)
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    here, there = hadoop.Path(source), hadoop.Path(target)
    there.getFileSystem(conf).mkdirs(there.getParent())
    hadoop.FileUtil.copy(here.getFileSystem(conf), here, there.getFileSystem(conf), there, False, conf)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def folder_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """The sub-folders of ``path`` with the bytes of their files."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [s.getPath() for s in fs.listStatus(hpath) if s.isDirectory()]
    return {f.getName(): fs.getContentSummary(f).getLength() for f in folders}


def open_aggregate_state(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Groups still held in the state of a streaming aggregation (``key``, ``value``).

    A bounded run of an append-mode windowed aggregate leaves the newest
    windows open; reading them from the checkpoint's state store flushes them
    at the end of input without recomputing anything.
    """
    if not path_exists(spark, f"{checkpoint}/state"):
        return None
    return spark.read.format("statestore").load(checkpoint)


def latest_per_key(updates: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """Latest row per key across update batches (``max_by`` over the batch id)."""
    value_cols = [c for c in updates.columns if c not in keys and c != order]
    latest = F.max_by(F.struct(*value_cols), F.col(order))
    return updates.groupBy(*keys).agg(latest.alias("_l")).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in value_cols])
