"""Change-data-capture queries over ``change_feed`` and the initial table read ``weather_rows``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.temporal import floor_instant, instant_of_wall_clock
from tidewater.operators.cdc import changelog, export, normalize, replica
from tidewater.operators.cdc.tables import CAPTURED, METEO_WEATHER, CaptureTable
from tidewater.session import new_work_dir
from tidewater.sources.tables import read_table

HOUR_MICROS = 3_600_000_000
CAPTURE_DATABASES = ("meteo", "archive")
CAPTURE_TABLES = ("meteo.weather", "meteo.station", "archive.weather")
KEY_SETTINGS = ("weather:id", "station:id", "station:code")
AS_OF = datetime(2026, 3, 3, 12, 0, 0, tzinfo=timezone.utc)


def _raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "change_feed")


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log with one record per seq (the first arrival)."""
    raw = _raw_feed(spark, tables_dir).select("seq", "topic", "payload", "arrived_at")
    return changelog.first_arrivals(raw)


def _topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log position and topic of every record (one per seq); payloads are not read."""
    return changelog.first_arrivals(_raw_feed(spark, tables_dir).select("seq", "topic", "arrived_at")).select("seq", "topic")


def decoded_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record (one per seq) decoded and classified."""
    return changelog.decode(_feed(spark, tables_dir).select("seq", "topic", "payload"))


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.valid_changes(decoded_changes(spark, tables_dir))


def capture_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the captured databases and tables, chosen by topic alone: ``seq, topic``."""
    feed = _topics(spark, tables_dir)
    return changelog.capture_filter(feed, CAPTURE_DATABASES, CAPTURE_TABLES)


def route_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server, database and table of every record whose topic has three non-empty parts."""
    feed = _topics(spark, tables_dir)
    return (
        changelog.with_topic_parts(feed)
        .where("topic_ok")
        .select("seq", "server", "database", "table_name")
    )


def classify_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert, update or delete of each change of a captured table, from its images."""
    return changelog.classify(decoded_changes(spark, tables_dir)).select("seq", "database", "table_name", "op", "kind")


def change_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key each valid change affects (before image for updates and deletes) and its new key."""
    return _valid(spark, tables_dir).select("seq", "database", "table_name", "op", "key_id", "new_id")


def table_key_lookup(spark: SparkSession, tables_dir: str, settings: Sequence[str] = KEY_SETTINGS) -> DataFrame:
    """Key column per table from ``table:key`` settings and each valid change's key value."""
    valid = _valid(spark, tables_dir)
    key_column = changelog.table_keys(F.col("table_name"), settings)
    image = F.when(F.col("op").isin("u", "d"), F.col("before")).otherwise(F.col("after"))
    return valid.select(
        "seq",
        "database",
        "table_name",
        key_column.alias("key_column"),
        F.try_element_at(image, key_column).alias("key_value"),
    )


def empty_strings_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted and updated meteo.weather rows with empty strings as null."""
    valid = _valid(spark, tables_dir).where(
        (F.col("database") == "meteo") & (F.col("table_name") == "weather") & F.col("op").isin("r", "c", "u")
    )
    image = normalize.typed_image(F.col("after"), METEO_WEATHER)
    rows = valid.select("seq", image.alias("_i")).select(
        "seq", F.col("_i.id").alias("id"), "_i.station", "_i.city", "_i.note"
    )
    return normalize.empty_to_null(rows, ["station", "city", "note"])


def column_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that an update of a captured table changed, old and new."""
    return changelog.changed_fields(_valid(spark, tables_dir))


def change_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid records with their reason: ``seq, topic, op, payload, reason``."""
    return changelog.dead_letters(decoded_changes(spark, tables_dir))


def split_key_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid changes with key-moving updates split into a delete and an insert."""
    return changelog.split_keys(_valid(spark, tables_dir)).select("seq", "sub", "database", "table_name", "op", "id")


def _weather_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_rows")


def table_snapshot_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the initial table read as a read event at seq 0."""
    return replica.snapshot_events(_weather_rows(spark, tables_dir), METEO_WEATHER)


def _weather_events(spark: SparkSession, tables_dir: str, table: CaptureTable = METEO_WEATHER) -> DataFrame:
    split = changelog.split_keys(_valid(spark, tables_dir))
    return replica.events_from_snapshot(_weather_rows(spark, tables_dir), table).unionByName(
        replica.events_from_changes(split, table)
    )


def _written_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events as a written table: operators that read them several times parse the log once."""
    path = new_work_dir(spark, "weather-events")
    _weather_events(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def snapshot_then_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot followed by every split change of meteo.weather."""
    return _weather_events(spark, tables_dir).select("seq", "sub", "op", "id", "from_snapshot")


def normalize_temporals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The initial table read with temporal columns written as text by SQL type."""
    classes = {c.name: c.sql_class for c in METEO_WEATHER.columns}
    return normalize.normalize_temporals(_weather_rows(spark, tables_dir), classes)


def normalize_numerics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The initial table read with DECIMAL as DOUBLE and the unsigned counter as BIGINT.

    Fails when a counter does not fit a signed long.
    """
    return normalize.normalize_numerics(_weather_rows(spark, tables_dir), unsigned=["counter"])


def changes_to_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid change rendered as an insert, update or delete statement."""
    return export.statements(_valid(spark, tables_dir), CAPTURED).select("seq", "database", "table_name", "statement")


def apply_changes_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather replica with the last event per key winning."""
    return replica.upsert(_weather_events(spark, tables_dir))


def server_zone_instants(spark: SparkSession, tables_dir: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """The instants of ``observed_at`` in the weather replica, whose database server runs in ``zone``."""
    rows = apply_changes_upsert(spark, tables_dir)
    return rows.select("id", "last_seq", instant_of_wall_clock(F.col("observed_at"), zone).alias("observed_at"))


def apply_changes_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather replica a keyed target database holds after every statement."""
    return replica.strict(_written_events(spark, tables_dir))


def compact_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The net action per key over the log, for every captured table."""
    split = changelog.split_keys(_valid(spark, tables_dir))
    return replica.compact(split)


def replica_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of every weather row."""
    versions = replica.history(_written_events(spark, tables_dir))
    return versions.select(
        "id", "from_seq", "to_seq", "deleted", F.nullif(F.col("image.city"), F.lit("")).alias("city"), F.col("image.hum").alias("hum")
    )


def replica_as_of(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The upsert replica as it stood at commit time ``as_of``."""
    cutoff = int(as_of.timestamp() * 1000)
    events = _weather_events(spark, tables_dir).where(F.col("from_snapshot") | (F.col("ts_ms") <= cutoff))
    return replica.upsert(events).select("id", "hum", "city", "last_seq")


def replica_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where the upsert and the strict replica disagree."""
    events = _written_events(spark, tables_dir)
    strict = replica.strict(events)
    return replica.diff(replica.upsert(events), strict)


def lost_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of meteo.weather that do not fit the row before them, a sign that the log has lost others."""
    changes = replica.with_expected_image(changelog.split_keys(_valid(spark, tables_dir)), METEO_WEATHER)
    first = replica.events_from_snapshot(_weather_rows(spark, tables_dir), METEO_WEATHER)
    path = new_work_dir(spark, "change-audit")
    first.unionByName(changes, allowMissingColumns=True).write.parquet(path)
    return replica.lost_changes(spark.read.parquet(path))


def change_landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replication freshness: per captured table and UTC hour of commit time, the
    number of valid changes and the mean and worst delay in milliseconds from
    commit (``ts_ms``) to first arrival."""
    valid = changelog.valid_changes(
        changelog.decode(_feed(spark, tables_dir).select("seq", "topic", "payload", "arrived_at"))
    )
    lag = F.unix_millis("arrived_at") - F.col("ts_ms")
    hour = floor_instant(F.timestamp_millis(F.col("ts_ms")), HOUR_MICROS)
    return (
        valid.where(F.col("ts_ms").isNotNull())
        .select("database", "table_name", hour.alias("hour"), lag.alias("_lag"))
        .groupBy("database", "table_name", "hour")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.avg(F.col("_lag").cast("double")).alias("mean_lag_ms"),
            F.max("_lag").alias("max_lag_ms"),
        )
    )


def change_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid changes per table, op and commit hour, plus dead letters per reason."""
    decoded = decoded_changes(spark, tables_dir)
    hour = floor_instant(F.timestamp_millis(F.col("ts_ms")), HOUR_MICROS)
    valid = changelog.valid_changes(decoded).select("database", "table_name", F.col("op").alias("kind"), hour.alias("hour"))
    dead = decoded.where(F.col("reason").isNotNull() & ~F.col("reason").isin(*changelog.NOT_DEAD)).select(
        "database",
        "table_name",
        F.concat(F.lit("dead:"), F.col("reason")).alias("kind"),
        F.lit(None).cast("timestamp").alias("hour"),
    )
    return valid.unionByName(dead).groupBy("database", "table_name", "kind", "hour").agg(
        F.count(F.lit(1)).alias("records")
    )


# DuckDB SQL stating what the queries without JSON decoding return, used by the tests.
TABLE_SNAPSHOT_EVENTS_SQL = """
SELECT 'meteo' AS database, 'weather' AS table_name, 'r' AS op, CAST(0 AS BIGINT) AS seq, *
FROM weather_rows
"""

NORMALIZE_TEMPORALS_SQL = """
SELECT id, station, city, tem, hum, rain, counter,
       strftime(obs_date, '%Y-%m-%d') AS obs_date,
       CASE WHEN obs_time >= 0 AND obs_time < 86400000000
            THEN strftime(TIMESTAMP '1970-01-01' + to_microseconds(obs_time), '%H:%M:%S') END AS obs_time,
       strftime(observed_at, '%Y-%m-%d %H:%M:%S') AS observed_at,
       strftime((updated_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS updated_at,
       note
FROM weather_rows
"""

ROUTE_CHANGES_SQL = """
SELECT seq, split_part(topic, '.', 1) AS server, split_part(topic, '.', 2) AS database,
       split_part(topic, '.', 3) AS table_name
FROM (SELECT DISTINCT seq, topic FROM change_feed)
WHERE len(string_split(topic, '.')) = 3
  AND split_part(topic, '.', 1) <> '' AND split_part(topic, '.', 2) <> '' AND split_part(topic, '.', 3) <> ''
"""
