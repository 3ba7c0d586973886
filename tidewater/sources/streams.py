"""Stream and snapshot readers for the raw inputs.

``line_stream`` reads unbounded newline-delimited text from any streaming
source (a folder of text files by default; ``socket`` and ``kafka`` pass
through their options) as a ``value`` column. ``jdbc_snapshot`` reads a
source table in parallel range partitions, the initial read of a captured
table; ``operators.cdc.replica.snapshot_events`` turns such a read into read
events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def line_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "text",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Unbounded lines as a streaming frame with a ``value`` string column.

    For ``kafka`` the record value is decoded as UTF-8 and the partition and
    offset are kept as ``partition`` and ``offset``, which order the lines of
    one partition.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    frame = reader.load(path) if path else reader.load()
    if fmt == "kafka":
        return frame.select(F.col("value").cast("string").alias("value"), "partition", "offset", "timestamp")
    return frame


def jdbc_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table through JDBC in ``num_partitions`` parallel ranges of ``column``.

    The bounds only shape the ranges; rows outside them are still read by
    the first and last partition. The ranges are separate queries, so the
    read is not one consistent snapshot: record the change log position
    before reading and replay from there with the upsert replica.
    """
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
