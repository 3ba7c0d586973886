"""Per-sensor jump alerts: a reading alerts when its level moved by more than a
threshold from the sensor's previous reading.

``previous`` starts at an initial value (0) and every reading updates it,
whether it alerts or not. The comparison is done in 64 bits, so no difference
wraps. The previous value comes from ``operators.sequential.carried``, which
keeps a busy sensor spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.temporal import utc_day
from tidewater.operators import sequential

# The alert line of the sensor job: key label, six spaces, level label.
ALERT_KEY_LABEL = "当前key:"
ALERT_LEVEL_LABEL = "当前水位值:"
ALERT_GAP = "      "


def with_previous(
    readings: DataFrame,
    value_col: str = "hum",
    key: str = "name",
    order: Sequence[str] = ("seq",),
    initial: int = 0,
    piece_rows: int | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Add ``previous``: the key's preceding ``value_col`` in ``order``, ``initial`` for the first.

    ``order`` must be a total order within each key. With ``dedupe`` rows
    sharing (key, order) count once; the duplicates are dropped inside the
    same shuffle that groups the key.
    """
    order = list(order)
    base, layout = sequential.partition_for_scan(
        readings, [key], order[0], dedupe=order if dedupe else None, piece_rows=piece_rows
    )
    out = sequential.carried(base, layout, order, {"previous": F.col(value_col)})
    previous = F.coalesce(F.col("previous"), F.lit(initial)).cast(readings.schema[value_col].dataType)
    return sequential.drop_scan_columns(out.withColumn("previous", previous))


def jump_alerts(
    readings: DataFrame,
    threshold: int = 10,
    value_col: str = "hum",
    initial: int = 0,
    piece_rows: int | None = None,
    dedupe: bool = True,
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Readings whose ``value_col`` differs from the previous one by more than ``threshold``.

    Returns the reading's columns plus ``previous`` and ``step`` (the 64-bit
    absolute difference).
    """
    withprev = with_previous(
        readings, value_col, order=order, initial=initial, piece_rows=piece_rows, dedupe=dedupe
    )
    step = F.abs(F.col(value_col).cast("long") - F.col("previous").cast("long"))
    return withprev.withColumn("step", step).where(F.col("step") > threshold)


def alert_lines(alerts: DataFrame) -> DataFrame:
    """Add ``line``: the alert text naming the sensor and its current level."""
    line = F.concat(
        F.lit(ALERT_KEY_LABEL), F.col("name"), F.lit(ALERT_GAP), F.lit(ALERT_LEVEL_LABEL), F.col("hum").cast("string")
    )
    return alerts.withColumn("line", line)


def daily_alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per sensor per UTC day of arrival: ``name, day, alerts, max_step``."""
    return alerts.groupBy("name", utc_day(F.col("arrived_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"), F.max("step").cast("long").alias("max_step")
    )
