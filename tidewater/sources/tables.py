"""Explicit schemas of the raw inputs and readers for a folder of Parquet tables.

Each input table is one Parquet file (or folder) named ``<table>.parquet`` in
a tables folder. Readers always pass an explicit schema so that nothing is
inferred from data and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Lines of text files as read: one row per line, ``line_id`` gives read order.
TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_path", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

# Raw sensor lines as they arrived: ``seq`` is the arrival position.
SENSOR_FEED = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# Change-event records of a database log as landed: ``seq`` is the log position.
CHANGE_FEED = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("topic", T.StringType(), False),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("payload", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), False),
    ]
)

# The captured source table ``meteo.weather`` as read when capture began.
WEATHER_ROWS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("station", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("tem", T.IntegerType(), True),
        T.StructField("hum", T.IntegerType(), True),
        T.StructField("rain", T.DecimalType(10, 2), True),
        T.StructField("counter", T.DecimalType(20, 0), True),
        T.StructField("obs_date", T.DateType(), True),
        T.StructField("obs_time", T.LongType(), True),
        T.StructField("observed_at", T.TimestampNTZType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
        T.StructField("note", T.StringType(), True),
    ]
)

# Documents with free text, one row per document.
DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType(), False),
        T.StructField("text", T.StringType(), True),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "text_lines": TEXT_LINES,
    "sensor_feed": SENSOR_FEED,
    "change_feed": CHANGE_FEED,
    "weather_rows": WEATHER_ROWS,
    "documents": DOCUMENTS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read one table of a tables folder with its explicit schema.

    Tables without a registered schema are read with the schema stored in the
    Parquet footer.
    """
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_stream(
    spark: SparkSession,
    path: str | DataFrame,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a stream of micro-batches.

    A streaming frame (from Kafka, for example) may be given instead of a path; its
    columns are matched to ``schema`` by name and cast.

    ``path`` may be a folder of Parquet files or a single file; a single file
    is read through its folder with a file-name filter, because the streaming
    file source only watches folders. Files are taken oldest first.
    """
    if isinstance(path, DataFrame):
        return path.select(*[path[f.name].cast(f.dataType).alias(f.name) for f in schema])
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_directory(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
