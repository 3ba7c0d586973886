"""Streaming word counts: totals per word, and a running total at every occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import text
from tidewater.sources.tables import TEXT_LINES, read_stream
from tidewater.streaming.common import RunOptions, await_query, latest_per_key, read_batches, with_trigger, write_batch

TOTALS_SCHEMA = "word string, count long"
RUNNING_SCHEMA = "line_id long, pos int, word string, running_count long"
# The totals of so many micro-batches are merged into one table.
MERGE_EVERY = 16


def start_word_count(
    spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str, run: RunOptions = RunOptions()
):
    """Start the streaming word count over text lines at ``source``.

    Per-word totals live in the streaming aggregation state (one entry per
    distinct word). Each micro-batch writes the totals it changed to
    ``out_dir/batch_id=N`` (update mode); a retried batch overwrites its own
    folder, so totals are never double counted.
    """
    lines = read_stream(spark, source, TEXT_LINES, run.max_files_per_trigger)
    totals = text.tokenize(lines.select("line_id", "value")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, out_dir, batch_id))
    )
    return with_trigger(writer, run).start()


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The word totals as of the last completed micro-batch: ``word, count``."""
    return latest_per_key(read_batches(spark, out_dir, TOTALS_SCHEMA), ["word"])


def word_count_stream(
    spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str, run: RunOptions = RunOptions()
) -> DataFrame:
    """Run (or resume) the streaming word count and return the current totals."""
    await_query(start_word_count(spark, source, out_dir, checkpoint, run), run)
    return current_totals(spark, out_dir)


def totals_before(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """The total of every word after all micro-batches before ``batch_id``.

    Read from the last merged table and the batches since, at most ``MERGE_EVERY``
    in all, so the cost of a batch does not grow with their number.
    """
    merged = batch_id // MERGE_EVERY * MERGE_EVERY
    paths = [f"{state_dir}/merged/before={merged}"] if merged else []
    paths += [f"{state_dir}/changed/batch={n}" for n in range(merged, batch_id)]
    if not paths:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    # Totals only grow, so the largest is the latest.
    return spark.read.schema(TOTALS_SCHEMA).parquet(*paths).groupBy("word").agg(F.max("count").alias("count"))


def add_running_totals(lines: DataFrame, batch_id: int, out_dir: str, state_dir: str) -> None:
    """Write every word occurrence of a micro-batch with its total over all batches so far.

    Every table is named by the batch and replaced when the batch is tried again.
    """
    spark = lines.sparkSession
    before = totals_before(spark, state_dir, batch_id)
    running = text.running_totals(text.tokenize(lines)).join(before, "word", "left")
    total = F.col("running_count") + F.coalesce("count", F.lit(0))
    write_batch(running.select("line_id", "pos", "word", total.alias("running_count")), out_dir, batch_id)
    written = spark.read.schema(RUNNING_SCHEMA).parquet(f"{out_dir}/batch_id={batch_id}")
    changed = written.groupBy("word").agg(F.max("running_count").alias("count"))
    changed.write.mode("overwrite").parquet(f"{state_dir}/changed/batch={batch_id}")
    following = batch_id + 1
    if following % MERGE_EVERY == 0:
        so_far = before.unionByName(spark.read.schema(TOTALS_SCHEMA).parquet(f"{state_dir}/changed/batch={batch_id}"))
        merged = so_far.groupBy("word").agg(F.max("count").alias("count"))
        merged.write.mode("overwrite").parquet(f"{state_dir}/merged/before={following}")


def running_totals_stream(
    spark: SparkSession, source: str | DataFrame, work_dir: str, run: RunOptions = RunOptions()
) -> DataFrame:
    """Run (or resume) the running word totals over lines that arrive in ``line_id`` order."""
    lines = read_stream(spark, source, TEXT_LINES, run.max_files_per_trigger).select("line_id", "value")
    writer = lines.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(
        lambda df, batch_id: add_running_totals(df, batch_id, f"{work_dir}/running_totals", f"{work_dir}/state")
    )
    await_query(with_trigger(writer, run).start(), run)
    return read_batches(spark, f"{work_dir}/running_totals", RUNNING_SCHEMA).drop("batch_id")
