"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the folder
named by ``spark.checkpoint.dir``. On a cluster that setting points at shared
storage; the helpers read it from the session and never fall back to a
machine-local temporary folder.
"""

from __future__ import annotations

import gc
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "tidewater",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession configured for the library's jobs.

    UTC session time, adaptive query execution with skew-join handling, and no
    web UI. ``master`` and ``shuffle_partitions`` are left to the cluster
    defaults when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session setting ``spark.checkpoint.dir`` or, failing that,
    from the SparkContext's checkpoint directory. When neither is set, a
    single-machine session (``local`` master) gets a fresh folder of its own;
    on a cluster the call raises, because every executor must see the folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a shared folder "
                "before running jobs that write intermediate state"
            )
        root = tempfile.mkdtemp(prefix="tidewater-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# The folders handed out inside each open ``discarded_work``, innermost last.
_OPEN_WORK: list[list[str]] = []


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if _OPEN_WORK:
        _OPEN_WORK[-1].append(path)
    return path


@contextmanager
def discarded_work(spark: SparkSession) -> Iterator[None]:
    """Delete the folders that :func:`new_work_dir` hands out inside, once the block ends.

    For steps whose result is written elsewhere: frames that read those folders
    cannot be used afterwards. Shuffle files are deleted when the JVM finds that
    nothing refers to them, so it is asked to look.
    """
    _OPEN_WORK.append([])
    try:
        yield
    finally:
        for path in _OPEN_WORK.pop():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        gc.collect()
        spark._jvm.System.gc()


def number_rows(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as a written table with a number for each row: ``row``, and ``doc`` with all its columns.

    The numbers are assigned once, so they stay the same however often the table is read.
    ``part`` tells which task wrote the row. The table is bucketed by it, so that
    :func:`look_up_rows` can leave the rows where they are.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, name)
    table = "rows_" + uuid.uuid4().hex
    rows = frame.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    rows = rows.select(_part("row").alias("part"), "row", "doc")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(buckets, "part").saveAsTable(table, format="parquet", path=path, compression="zstd")
    written = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the name: the files are those of the work folder
    return written


def look_up_rows(rows: DataFrame, found: DataFrame, value: str) -> DataFrame:
    """The result of :func:`number_rows` with the column ``value`` of ``found``, or null where that has no such ``row``.

    ``found`` has a ``row`` once at most. Its values are moved to the tasks that
    read their rows, in one array for each part: the rows of a part are numbered
    without gaps, so each finds its own by its place.
    """
    places = rows.select("row").join(found.select("row", value), "row", "left")
    values = F.array_sort(F.collect_list(F.struct("row", value)))
    beside = places.groupBy(_part("row").alias("part")).agg(values.alias("_values"))
    own = F.col("_values")[F.col("row").bitwiseAND(F.lit((1 << 33) - 1)).cast("int")]
    joined = rows.join(beside.hint("shuffle_hash"), "part", "left")
    # The explode of one element keeps the array of the whole part out of all later steps.
    return joined.select("row", "doc", F.explode(F.array(own[value])).alias(value))


def _part(row: str) -> Column:
    """The number of the task that :func:`monotonically_increasing_id` puts in the upper bits."""
    return F.shiftright(row, 33)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Operators that run Python on executors (``mapInPandas``,
    ``applyInPandasWithState``) refer to functions of this package; when it is
    not installed on the workers, a zip of it is added with ``addPyFile``
    once per application.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tidewater-py-"), "tidewater.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
