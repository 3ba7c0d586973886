"""Descriptions of captured tables.

A change log carries row images as JSON objects. Their Spark types, and the
SQL type that decides quoting and temporal formatting, are fixed per table at
plan time; nothing is inferred from data.
"""

from __future__ import annotations

from dataclasses import dataclass

# SQL type classes of a column: how it is typed, quoted and formatted.
NUMERIC = "numeric"
STRING = "string"
DATE = "date"  # epoch days
TIME = "time"  # microseconds since midnight
DATETIME = "datetime"  # zone-less wall clock, epoch milliseconds in the log
TIMESTAMP = "timestamp"  # an instant, ISO-8601 UTC text in the log
TEMPORAL = (DATE, TIME, DATETIME, TIMESTAMP)


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    spark_type: str
    sql_class: str


@dataclass(frozen=True)
class CaptureTable:
    """A captured table: database, name, key column and columns in image order."""

    database: str
    table: str
    columns: tuple[ColumnSpec, ...]
    key: str = "id"

    @property
    def qualified(self) -> str:
        return f"{self.database}.{self.table}"

    def column(self, name: str) -> ColumnSpec | None:
        for c in self.columns:
            if c.name == name:
                return c
        return None

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.spark_type}" for c in self.columns)


def _weather_columns(with_note: bool) -> tuple[ColumnSpec, ...]:
    cols = [
        ColumnSpec("id", "bigint", NUMERIC),
        ColumnSpec("station", "string", STRING),
        ColumnSpec("city", "string", STRING),
        ColumnSpec("tem", "int", NUMERIC),
        ColumnSpec("hum", "int", NUMERIC),
        ColumnSpec("rain", "decimal(10,2)", NUMERIC),
        ColumnSpec("counter", "decimal(20,0)", NUMERIC),
        ColumnSpec("obs_date", "date", DATE),
        ColumnSpec("obs_time", "bigint", TIME),
        ColumnSpec("observed_at", "timestamp_ntz", DATETIME),
        ColumnSpec("updated_at", "timestamp", TIMESTAMP),
    ]
    if with_note:
        cols.append(ColumnSpec("note", "string", STRING))
    return tuple(cols)


METEO_WEATHER = CaptureTable("meteo", "weather", _weather_columns(with_note=True))
ARCHIVE_WEATHER = CaptureTable("archive", "weather", _weather_columns(with_note=False))
METEO_STATION = CaptureTable(
    "meteo",
    "station",
    (
        ColumnSpec("id", "bigint", NUMERIC),
        ColumnSpec("code", "string", STRING),
        ColumnSpec("label", "string", STRING),
        ColumnSpec("lat", "double", NUMERIC),
        ColumnSpec("lon", "double", NUMERIC),
        ColumnSpec("elevation", "int", NUMERIC),
        ColumnSpec("active", "int", NUMERIC),
    ),
)

CAPTURED: tuple[CaptureTable, ...] = (METEO_WEATHER, METEO_STATION, ARCHIVE_WEATHER)


def by_name(tables: tuple[CaptureTable, ...] = CAPTURED) -> dict[tuple[str, str], CaptureTable]:
    return {(t.database, t.table): t for t in tables}
