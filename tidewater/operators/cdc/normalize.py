"""Type normalization of captured rows: temporal columns to text, numerics to
double and signed long, empty strings to null, and typing of JSON row images.

Every rewrite is one schema-driven ``select`` decided at plan time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.temporal import MICROS_PER_DAY, format_utc, format_wall_clock, ntz_from_micros, ntz_from_millis
from tidewater.operators.cdc.tables import DATE, DATETIME, STRING, TIME, TIMESTAMP, CaptureTable

LONG_MAX = 9223372036854775807


@dataclass(frozen=True)
class TemporalFormats:
    """Patterns for each temporal SQL type and the fixed offset applied to instants.

    The defaults are the replica conventions: ``yyyy-MM-dd``, ``HH:mm:ss``,
    ``yyyy-MM-dd HH:mm:ss`` for both DATETIME and TIMESTAMP, and TIMESTAMP
    values shifted to UTC+8 (a fixed offset, no daylight rules).
    """

    date: str = "yyyy-MM-dd"
    time: str = "HH:mm:ss"
    datetime: str = "yyyy-MM-dd HH:mm:ss"
    timestamp: str = "yyyy-MM-dd HH:mm:ss"
    timestamp_offset_seconds: int = 8 * 3600

    def __post_init__(self) -> None:
        for name in ("date", "time", "datetime", "timestamp"):
            value = getattr(self, name).strip()
            if not value:
                raise ValueError(f"empty {name} pattern")
            object.__setattr__(self, name, value)
        if abs(self.timestamp_offset_seconds) > 18 * 3600:
            raise ValueError("offset must be within 18 hours")


DEFAULT_FORMATS = TemporalFormats()


def format_date(days_or_date: Column, fmt: TemporalFormats = DEFAULT_FORMATS) -> Column:
    return F.date_format(days_or_date, fmt.date)


def format_time(micros: Column, fmt: TemporalFormats = DEFAULT_FORMATS) -> Column:
    """A duration since midnight in microseconds as a time of day; null outside [0, 24 h)."""
    ok = (micros >= 0) & (micros < F.lit(MICROS_PER_DAY))
    return F.when(ok, F.date_format(ntz_from_micros(micros), fmt.time))


def format_datetime(ntz: Column, fmt: TemporalFormats = DEFAULT_FORMATS) -> Column:
    """A zone-less wall clock, fractions truncated, no zone shift."""
    return format_wall_clock(ntz, fmt.datetime)


def format_timestamp(instant: Column, fmt: TemporalFormats = DEFAULT_FORMATS) -> Column:
    """An instant at the configured fixed offset from UTC, fractions truncated."""
    return format_utc(instant, fmt.timestamp, fmt.timestamp_offset_seconds)


def normalize_temporals(
    df: DataFrame, sql_classes: dict[str, str], fmt: TemporalFormats = DEFAULT_FORMATS
) -> DataFrame:
    """Rewrite each temporal column (by its SQL class) as text; other columns pass through."""
    writers = {
        DATE: lambda c: format_date(c, fmt),
        TIME: lambda c: format_time(c, fmt),
        DATETIME: lambda c: format_datetime(c, fmt),
        TIMESTAMP: lambda c: format_timestamp(c, fmt),
    }
    cols = []
    for name in df.columns:
        cls = sql_classes.get(name)
        cols.append(writers[cls](F.col(name)).alias(name) if cls in writers else F.col(name))
    return df.select(*cols)


def normalize_numerics(df: DataFrame, unsigned: Sequence[str] = ()) -> DataFrame:
    """DECIMAL columns become DOUBLE; the ``unsigned`` (BIGINT UNSIGNED) columns become
    signed BIGINT. A value a signed long cannot hold fails the job; it never wraps."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in unsigned:
            too_big = c > F.lit(LONG_MAX).cast("decimal(20,0)")
            c = F.when(
                too_big,
                F.raise_error(F.concat(F.lit(f"{field.name} exceeds the signed 64-bit range: "), c.cast("string"))),
            ).otherwise(c).cast("bigint")
        elif isinstance(field.dataType, T.DecimalType):
            c = c.cast("double")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def empty_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strings exactly equal to ``''`` become null; the text ``null`` and spaces stay."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    }
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in targets else F.col(c) for c in df.columns])


def typed_value(text: Column, spark_type: str, sql_class: str) -> Column:
    """A JSON image value (as text) typed to the column's Spark type."""
    if sql_class == DATE:
        return F.date_from_unix_date(text.try_cast("int"))
    if sql_class == DATETIME:
        return ntz_from_millis(text.try_cast("bigint"))
    if sql_class == TIMESTAMP:
        return text.try_cast("timestamp")
    if sql_class == STRING:
        return text
    return text.try_cast(spark_type)


def typed_image(image: Column, table: CaptureTable) -> Column:
    """Struct of the table's columns typed from a ``map<string,string>`` image."""
    return F.struct(
        *[
            typed_value(F.try_element_at(image, F.lit(c.name)), c.spark_type, c.sql_class).alias(c.name)
            for c in table.columns
        ]
    )


def text_value(text: Column, sql_class: str, fmt: TemporalFormats = DEFAULT_FORMATS) -> Column:
    """A JSON image value as the replica receives it: temporals formatted, others as written."""
    if sql_class == DATE:
        return format_date(F.date_from_unix_date(text.try_cast("int")), fmt)
    if sql_class == TIME:
        return format_time(text.try_cast("bigint"), fmt)
    if sql_class == DATETIME:
        return format_datetime(ntz_from_millis(text.try_cast("bigint")), fmt)
    if sql_class == TIMESTAMP:
        return format_timestamp(text.try_cast("timestamp"), fmt)
    return text
