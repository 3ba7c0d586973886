"""Tumbling time windows and count windows over readings.

Time windows are epoch-aligned and half-open, ``[start, start + size)``, and
only windows holding a reading produce a row. Sums are widened to 64 bits
before adding. A time-window aggregate is an ordinary grouped aggregate, so
partial sums are combined before the shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.temporal import format_utc, format_wall_clock, wall_clock_in_zone
from tidewater.operators import sequential

WINDOW_TEXT_PATTERN = "yyyy-MM-dd,HH:mm:ss"
# The window report line of the sensor job: start label, end label, result label.
REPORT_START = "开始时间："
REPORT_END = " 结束时间："
REPORT_RESULT = "结果：["


def window_sums(
    readings: DataFrame,
    time_col: str,
    size: str = "10 seconds",
    value_col: str = "tem",
    key: str = "name",
    with_count: bool = False,
) -> DataFrame:
    """Per key and tumbling window of ``time_col``: ``key, window_start, window_end, tem_sum``."""
    aggs = [F.sum(F.col(value_col).cast("long")).alias("tem_sum")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("readings"))
    out = ["tem_sum", "readings"] if with_count else ["tem_sum"]
    return (
        readings.where(F.col(time_col).isNotNull())
        .groupBy(key, F.window(time_col, size).alias("w"))
        .agg(*aggs)
        .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *out)
    )


def late_corrections(readings: DataFrame, size_seconds: int = 10, disorder_seconds: int = 3) -> DataFrame:
    """Windows of event time whose report missed readings: ``name, window_start, window_end, reported_sum, corrected_sum, late``.

    A window is reported ``disorder_seconds`` after its end by the arrival clock.
    Readings (``name, tem, event_ts, arrived_at``) that arrive later are late; the
    reported sum is null if all were.
    """
    window = F.window("event_ts", f"{size_seconds} seconds")
    tem = F.col("tem").cast("long")
    late = F.unix_micros("arrived_at") > F.unix_micros("w.end") + disorder_seconds * 1_000_000
    return (
        readings.where("event_ts IS NOT NULL")
        .withColumn("w", window)
        .groupBy("name", "w")
        .agg(F.sum(F.when(~late, tem)).alias("reported_sum"), F.sum(tem).alias("corrected_sum"), F.count(F.when(late, 1)).alias("late"))
        .where("late > 0")
        .select("name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "reported_sum", "corrected_sum", "late")
    )


def window_stats(readings: DataFrame, time_col: str = "event_ts", size: str = "10 seconds") -> DataFrame:
    """Per sensor and window: count, 64-bit tem sum, tem and hum extremes and mean hum."""
    return (
        readings.where(F.col(time_col).isNotNull())
        .groupBy("name", F.window(time_col, size).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum(F.col("tem").cast("long")).alias("tem_sum"),
            F.min("tem").alias("tem_min"),
            F.max("tem").alias("tem_max"),
            F.min("hum").alias("hum_min"),
            F.max("hum").alias("hum_max"),
            F.avg(F.col("hum").cast("double")).alias("hum_mean"),
        )
        .select(
            "name",
            F.col("w.start").alias("window_start"),
            "readings",
            "tem_sum",
            "tem_min",
            "tem_max",
            "hum_min",
            "hum_max",
            "hum_mean",
        )
    )


def window_report(sums: DataFrame, pattern: str = WINDOW_TEXT_PATTERN) -> DataFrame:
    """Add ``start_text``, ``end_text`` (UTC, ``pattern``) and the report line of each window."""
    start_text = format_utc(F.col("window_start"), pattern)
    end_text = format_utc(F.col("window_end"), pattern)
    report = F.concat(
        F.lit(REPORT_START),
        start_text,
        F.lit(REPORT_END),
        end_text,
        F.lit(REPORT_RESULT),
        F.col("tem_sum").cast("string"),
        F.lit("]"),
    )
    return sums.withColumn("start_text", start_text).withColumn("end_text", end_text).withColumn("report", report)


def window_report_in_zone(
    sums: DataFrame, zone: str, template: str = "{name}: {start} - {end} = {sum}", pattern: str = WINDOW_TEXT_PATTERN
) -> DataFrame:
    """Add ``report``: the template with ``{name}``, ``{start}``, ``{end}`` and ``{sum}`` filled in.

    The bounds are wall-clock times of ``zone``. Names are inserted as they are,
    also where they look like a placeholder.
    """
    values = {
        "name": F.col("name"),
        "start": format_wall_clock(wall_clock_in_zone(F.col("window_start"), zone), pattern),
        "end": format_wall_clock(wall_clock_in_zone(F.col("window_end"), zone), pattern),
        "sum": F.col("tem_sum").cast("string"),
    }
    # Every second piece is the name of a placeholder.
    pieces = re.split(r"\{(name|start|end|sum)\}", template)
    return sums.withColumn("report", F.concat(*[values[p] if i % 2 else F.lit(p) for i, p in enumerate(pieces)]))


def count_window_sums(
    readings: DataFrame,
    size: int = 3,
    slide: int = 5,
    piece_rows: int | None = None,
) -> DataFrame:
    """Count windows per sensor in ``seq`` order: at every ``slide``-th reading,
    the 64-bit sum of ``tem`` over the last ``size`` readings.

    Columns: ``name, n, seq, tem_sum`` where ``n`` is the reading's 1-based
    ordinal within its sensor. The ordinal is a bucketed running count, and
    the readings of one window are then gathered by a small grouped aggregate
    keyed by (name, window number), so no task holds a whole sensor.
    """
    if not 0 < size <= slide:
        raise ValueError("count windows need 0 < size <= slide")
    base, layout = sequential.partition_for_scan(
        readings.select("seq", "name", "tem"), ["name"], "seq", piece_rows=piece_rows
    )
    ranked = sequential.running_sums(base, layout, ["seq"], {"n": F.lit(1)})
    # Readings n with (n mod slide) among the last `size` positions of a slide.
    member = F.pmod(F.col("n") - F.lit(1), F.lit(slide)) >= F.lit(slide - size)
    window_no = F.floor((F.col("n") - F.lit(1)) / F.lit(slide))
    return (
        ranked.where(member)
        .groupBy("name", window_no.alias("_w"))
        .agg(
            F.max("n").alias("n"),
            F.max_by("seq", "n").alias("seq"),
            F.sum(F.col("tem").cast("long")).alias("tem_sum"),
            F.count(F.lit(1)).alias("_members"),
        )
        .where((F.col("_members") == size) & (F.col("n") % slide == 0))
        .select("name", F.col("n").cast("long").alias("n"), "seq", "tem_sum")
    )
