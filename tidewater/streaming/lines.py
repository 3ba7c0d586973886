"""A numbered feed of the lines of text files that land in a folder.

Plain lines carry neither a number nor a time. The feed gives each its position
over all files, in the order in which they landed, and goes on counting across
micro-batches and restarts. Jobs for text lines and sensor lines can read it as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.text import number_lines, text_lines
from tidewater.streaming.common import RunOptions, await_query, move_folder, path_exists, with_trigger

FEED_SCHEMA = "n long, value string, landed_at timestamp"


def _lines_before(spark: SparkSession, work_dir: str, batch_id: int) -> int:
    """The number of lines in all micro-batches before ``batch_id``."""
    return spark.read.parquet(f"{work_dir}/counts/batch={batch_id - 1}").first()["lines"] if batch_id else 0


def add_lines(lines: DataFrame, batch_id: int, work_dir: str) -> None:
    """Write a micro-batch of lines with their numbers.

    The files of a batch appear in the feed all at once, so jobs that follow it never
    see later lines first. A batch that is tried again holds the same lines; if they
    are in the feed already, they stay.
    """
    spark, folder = lines.sparkSession, f"{work_dir}/lines/batch_id={batch_id}"
    before = _lines_before(spark, work_dir, batch_id)
    if not path_exists(spark, folder):
        numbered = number_lines(lines, after=before).select("n", "value", F.col("modified_at").alias("landed_at"))
        staged = f"{work_dir}/staged/batch_id={batch_id}"
        numbered.write.mode("overwrite").parquet(staged)
        move_folder(spark, staged, folder)
    written = spark.read.schema(FEED_SCHEMA).parquet(folder)
    total = written.agg((F.count(F.lit(1)) + before).alias("lines"))
    total.write.mode("overwrite").parquet(f"{work_dir}/counts/batch={batch_id}")


def number_landed_lines(spark: SparkSession, folder: str, work_dir: str, run: RunOptions = RunOptions()) -> DataFrame:
    """Run (or resume) the feed over the text files in ``folder``: ``n``, ``value`` and ``landed_at`` of every line."""
    reader = spark.readStream.option("latestFirst", "false")
    if run.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(run.max_files_per_trigger))
    writer = text_lines(reader, folder).writeStream.option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(
        lambda df, batch_id: add_lines(df, batch_id, work_dir)
    )
    await_query(with_trigger(writer, run).start(), run)
    if not path_exists(spark, f"{work_dir}/lines"):
        return spark.createDataFrame([], FEED_SCHEMA)
    return spark.read.schema(FEED_SCHEMA).parquet(f"{work_dir}/lines")


def follow_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """The numbered feed as a stream with the columns of text lines and of the sensor feed.

    A micro-batch takes all lines that are new, as their order matters to the jobs.

    The number orders the lines and stands for a line's id and a reading's arrival
    position; a reading arrived when its file was written.
    """
    return spark.readStream.schema(FEED_SCHEMA).parquet(f"{work_dir}/lines").select(
        F.col("n").alias("line_id"), F.lit("").alias("file_path"), F.lit(0).alias("line_no"), "value",
        F.col("n").alias("seq"), F.col("landed_at").alias("arrived_at"), F.col("value").alias("line"),
    )
