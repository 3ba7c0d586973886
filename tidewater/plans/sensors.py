"""Sensor queries over the raw line feed ``sensor_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.temporal import floor_instant
from tidewater.operators import alerts, readings, windows
from tidewater.sources.tables import read_table

HOUR_MICROS = 3_600_000_000


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_feed")


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of lines ``name tem hum`` (extra fields ignored): ``seq, name, tem, hum``."""
    return readings.parse_readings(_feed(spark, tables_dir).select("seq", "line"))


def parse_timed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of lines ``name tem hum time``: ``seq, name, tem, hum, time_ms``."""
    return readings.parse_readings(_feed(spark, tables_dir).select("seq", "line"), timed=True)


def reading_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that fail timed parsing with the first reason: ``seq, line, reason``."""
    return readings.reading_rejects(_feed(spark, tables_dir).select("seq", "line"))


def fail_fast_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of :func:`parse_readings`, or a failed job if any line is malformed."""
    return readings.fail_on_rejects(_feed(spark, tables_dir).select("seq", "line"))


def unique_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each measurement once, with the number of times its line was sent."""
    return readings.unique_readings(parse_timed_readings(spark, tables_dir))


def sensor_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of over an hour in which a sensor sent nothing, up to the latest line of any sensor."""
    latest = _feed(spark, tables_dir).agg(F.max("arrived_at")).scalar()
    return readings.outages(_arrival_readings(spark, tables_dir), latest)


def readings_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed reading as a JSON object: ``seq, json``."""
    return readings.readings_json(parse_timed_readings(spark, tables_dir))


def sensor_tem_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor the number of readings and the 64-bit sum of tem."""
    return readings.tem_totals(parse_readings(spark, tables_dir))


def _arrival_readings(spark: SparkSession, tables_dir: str, timed: bool = False) -> DataFrame:
    feed = _feed(spark, tables_dir).select("seq", "line", "arrived_at")
    return readings.parse_readings(feed, timed=timed, keep=("arrived_at",))


def window_tem_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of tem per sensor per 10-second window of arrival time."""
    return windows.window_sums(_arrival_readings(spark, tables_dir), "arrived_at")


def window_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report line per sensor window: ``name, start_text, end_text, report``."""
    return windows.window_report(window_tem_sums(spark, tables_dir)).select(
        "name", "start_text", "end_text", "report"
    )


def window_reports_in_zone(
    spark: SparkSession,
    tables_dir: str,
    zone: str = "Asia/Shanghai",
    template: str = "{name}: {start} - {end} = {sum}",
) -> DataFrame:
    """Report per sensor window in the given time zone and wording: ``name, window_start, report``."""
    sums = window_tem_sums(spark, tables_dir)
    return windows.window_report_in_zone(sums, zone, template).select("name", "window_start", "report")


def event_time_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed readings with ``event_ts`` from their epoch-millisecond time."""
    return readings.with_event_time(parse_timed_readings(spark, tables_dir)).select(
        "seq", "name", "tem", "hum", "event_ts"
    )


def event_time_window_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and count of tem per sensor per 10-second event-time window, late rows included."""
    return windows.window_sums(event_time_readings(spark, tables_dir), "event_ts", with_count=True)


def late_window_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time windows whose report, 3 seconds after their end, missed late readings: the sum then and now."""
    rows = readings.with_event_time(_arrival_readings(spark, tables_dir, timed=True))
    return windows.late_corrections(rows)


def sensor_hourly_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean water level per sensor and UTC hour, weighted by how long each level held."""
    latest = _feed(spark, tables_dir).agg(F.max("arrived_at")).scalar()
    return readings.interval_levels(_arrival_readings(spark, tables_dir), latest).withColumnRenamed("start", "hour")


def sensor_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum, extremes and mean per sensor per 10-second event-time window."""
    return windows.window_stats(event_time_readings(spark, tables_dir))


def count_window_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size-3, slide-5 count windows of tem per sensor in seq order."""
    return windows.count_window_sums(parse_readings(spark, tables_dir))


def _alerts(spark: SparkSession, tables_dir: str, keep_arrival: bool = False) -> DataFrame:
    feed = _feed(spark, tables_dir)
    cols = ["seq", "line"] + (["arrived_at"] if keep_arrival else [])
    keep = ("arrived_at",) if keep_arrival else ()
    parsed = readings.split_fields(feed.select(*cols)).where(
        (F.col("n_fields") >= readings.TIMED_FIELDS)
        & F.col("tem").isNotNull()
        & F.col("hum").isNotNull()
        & F.col("time_ms").isNotNull()
    )
    rows = parsed.select("seq", "name", "hum", "time_ms", *keep)
    # Copies share (name, seq); jump_alerts drops them inside its own shuffle.
    return alerts.jump_alerts(rows, threshold=10)


def jump_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose hum moved by more than 10 from the sensor's previous reading."""
    return _alerts(spark, tables_dir).select("seq", "name", "hum", "previous", "time_ms")


def alert_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert text of each jump alert: ``seq, line``."""
    return alerts.alert_lines(_alerts(spark, tables_dir)).select("seq", "line")


def alert_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jump alerts per sensor per UTC day of arrival."""
    return alerts.daily_alert_counts(_alerts(spark, tables_dir, keep_arrival=True))


def sensor_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor its latest timed reading by arrival and its reading count."""
    return readings.latest_reading(_arrival_readings(spark, tables_dir, timed=True))


def late_reading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor how many timed readings arrived over 3 s late or ahead, and the worst delay."""
    return readings.lateness(_arrival_readings(spark, tables_dir, timed=True), allowance_ms=3000)


def reading_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of hum per sensor."""
    return readings.hum_quantiles(parse_readings(spark, tables_dir))


def sensor_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and UTC hour of event time: count, 64-bit tem sum, tem and hum extremes.

    A rollup table a dashboard reads instead of the raw readings; one grouped
    aggregate, combined map-side.
    """
    rows = readings.with_event_time(parse_timed_readings(spark, tables_dir)).where(F.col("event_ts").isNotNull())
    return rows.groupBy("name", floor_instant(F.col("event_ts"), HOUR_MICROS).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("tem").cast("long")).alias("tem_sum"),
        F.min("tem").alias("tem_min"),
        F.max("tem").alias("tem_max"),
        F.min("hum").alias("hum_min"),
        F.max("hum").alias("hum_max"),
    )


def distinct_sensors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct sensors per UTC hour of arrival."""
    rows = _arrival_readings(spark, tables_dir)
    return rows.groupBy(floor_instant(F.col("arrived_at"), HOUR_MICROS).alias("hour_start")).agg(
        F.approx_count_distinct("name", rsd=0.01).cast("double").alias("sensors")
    )


# DuckDB SQL stating what the sensor queries return, used by the tests. Copies of a record are equal
# rows, so DISTINCT keeps one per seq. Fields follow the split rule of the
# text queries; integers must be an optional sign and ASCII digits in range.
_FIELDS_SQL = """
WITH feed AS (SELECT DISTINCT seq, arrived_at, line FROM sensor_feed),
split AS (
  SELECT seq, arrived_at, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM feed),
fields AS (
  SELECT seq, arrived_at, line, len(f) AS n_fields, f[1] AS name,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS tem,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS hum,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS time_ms
  FROM split)
"""

PARSE_READINGS_SQL = _FIELDS_SQL + """
SELECT seq, name, tem, hum FROM fields
WHERE n_fields >= 3 AND tem IS NOT NULL AND hum IS NOT NULL
"""

PARSE_TIMED_READINGS_SQL = _FIELDS_SQL + """
SELECT seq, name, tem, hum, time_ms FROM fields
WHERE n_fields >= 4 AND tem IS NOT NULL AND hum IS NOT NULL AND time_ms IS NOT NULL
"""

READING_REJECTS_SQL = _FIELDS_SQL + """
SELECT seq, line,
       CASE WHEN n_fields < 4 THEN 'too_few_fields' WHEN tem IS NULL THEN 'bad_tem'
            WHEN hum IS NULL THEN 'bad_hum' ELSE 'bad_time' END AS reason
FROM fields
WHERE NOT (n_fields >= 4 AND tem IS NOT NULL AND hum IS NOT NULL AND time_ms IS NOT NULL)
"""

SENSOR_TEM_TOTALS_SQL = f"""
SELECT name, CAST(count(*) AS BIGINT) AS readings, CAST(sum(tem) AS BIGINT) AS tem_sum
FROM ({PARSE_READINGS_SQL}) GROUP BY name
"""

WINDOW_TEM_SUMS_SQL = _FIELDS_SQL + """
SELECT name, to_timestamp(floor(epoch_us(arrived_at) / 10000000) * 10) AS window_start,
       to_timestamp(floor(epoch_us(arrived_at) / 10000000) * 10 + 10) AS window_end,
       CAST(sum(tem) AS BIGINT) AS tem_sum
FROM fields WHERE n_fields >= 3 AND tem IS NOT NULL AND hum IS NOT NULL
GROUP BY ALL
"""

WINDOW_REPORT_LINES_SQL = f"""
SELECT name, s AS start_text, e AS end_text,
       '开始时间：' || s || ' 结束时间：' || e || '结果：[' || CAST(tem_sum AS VARCHAR) || ']' AS report
FROM (SELECT name, tem_sum,
             strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d,%H:%M:%S') AS s,
             strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d,%H:%M:%S') AS e
      FROM ({WINDOW_TEM_SUMS_SQL}))
"""

JUMP_ALERTS_SQL = f"""
SELECT seq, name, hum, previous, time_ms FROM (
  SELECT seq, name, hum, time_ms,
         CAST(lag(hum, 1, 0) OVER (PARTITION BY name ORDER BY seq) AS INTEGER) AS previous
  FROM ({PARSE_TIMED_READINGS_SQL}))
WHERE abs(CAST(hum AS BIGINT) - previous) > 10
"""

ALERT_REPORT_LINES_SQL = f"""
SELECT seq, '当前key:' || name || '      ' || '当前水位值:' || CAST(hum AS VARCHAR) AS line
FROM ({JUMP_ALERTS_SQL})
"""

COUNT_WINDOW_SUMS_SQL = f"""
SELECT name, n, seq, tem_sum FROM (
  SELECT name, seq,
         CAST(row_number() OVER w AS BIGINT) AS n,
         CAST(sum(tem) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS tem_sum
  FROM ({PARSE_READINGS_SQL})
  WINDOW w AS (PARTITION BY name ORDER BY seq))
WHERE n % 5 = 0
"""

EVENT_TIME_WINDOW_SUMS_SQL = f"""
SELECT name, to_timestamp(floor(time_ms / 10000) * 10) AS window_start,
       to_timestamp(floor(time_ms / 10000) * 10 + 10) AS window_end,
       CAST(sum(tem) AS BIGINT) AS tem_sum, CAST(count(*) AS BIGINT) AS readings
FROM ({PARSE_TIMED_READINGS_SQL})
WHERE time_ms BETWEEN -62135596800000 AND 253402300799999
GROUP BY ALL
"""

SENSOR_LATEST_READING_SQL = _FIELDS_SQL + """
SELECT name, arg_max(seq, seq) AS seq, arg_max(tem, seq) AS tem, arg_max(hum, seq) AS hum,
       arg_max(time_ms, seq) AS time_ms, arg_max(arrived_at, seq) AS arrived_at,
       CAST(count(*) AS BIGINT) AS readings
FROM fields
WHERE n_fields >= 4 AND tem IS NOT NULL AND hum IS NOT NULL AND time_ms IS NOT NULL
GROUP BY name
"""

LATE_READING_REPORT_SQL = _FIELDS_SQL + """
SELECT name, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE d > 3000) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE d < 0) AS BIGINT) AS ahead,
       CAST(max(d) AS BIGINT) AS max_delay_ms
FROM (SELECT name, CAST(floor(epoch_us(arrived_at) / 1000) AS BIGINT) - time_ms AS d FROM fields
      WHERE n_fields >= 4 AND tem IS NOT NULL AND hum IS NOT NULL AND time_ms IS NOT NULL)
GROUP BY name
"""

SENSOR_HOURLY_ROLLUP_SQL = f"""
SELECT name, to_timestamp(floor(time_ms / 3600000) * 3600) AS hour_start,
       CAST(count(*) AS BIGINT) AS readings, CAST(sum(tem) AS BIGINT) AS tem_sum,
       min(tem) AS tem_min, max(tem) AS tem_max, min(hum) AS hum_min, max(hum) AS hum_max
FROM ({PARSE_TIMED_READINGS_SQL})
WHERE time_ms BETWEEN -62135596800000 AND 253402300799999
GROUP BY ALL
"""

UNIQUE_READINGS_SQL = f"""
SELECT min(seq) AS seq, name, tem, hum, time_ms, CAST(count(*) AS BIGINT) AS sends
FROM ({PARSE_TIMED_READINGS_SQL}) GROUP BY name, tem, hum, time_ms
"""

SENSOR_OUTAGES_SQL = _FIELDS_SQL + """
SELECT name, arrived_at AS silent_from, back_at FROM (
  SELECT name, arrived_at, lead(arrived_at) OVER (PARTITION BY name ORDER BY arrived_at) AS back_at
  FROM fields WHERE n_fields >= 3 AND tem IS NOT NULL AND hum IS NOT NULL)
WHERE epoch_us(coalesce(back_at, (SELECT max(arrived_at) FROM sensor_feed))) - epoch_us(arrived_at) > 3600000000
"""

WINDOW_REPORTS_IN_ZONE_SQL = f"""
SELECT name, window_start,
       name || ': ' || strftime(window_start AT TIME ZONE 'Asia/Shanghai', '%Y-%m-%d,%H:%M:%S') || ' - '
       || strftime(window_end AT TIME ZONE 'Asia/Shanghai', '%Y-%m-%d,%H:%M:%S') || ' = ' || CAST(tem_sum AS VARCHAR) AS report
FROM ({WINDOW_TEM_SUMS_SQL})
"""

LATE_WINDOW_CORRECTIONS_SQL = rf"""
WITH r AS (
  SELECT name, tem, make_timestamp(1000 * time_ms) AS t, arrived_at AT TIME ZONE 'UTC' AS arrived
  FROM ({PARSE_TIMED_READINGS_SQL}) JOIN (SELECT DISTINCT seq, arrived_at FROM sensor_feed) USING (seq)
  WHERE time_ms BETWEEN -62135596800000 AND 253402300799999
), w AS (SELECT *, time_bucket(INTERVAL 10 SECONDS, t, TIMESTAMP '1970-01-01') AS s FROM r)
SELECT name, s AS window_start, s + INTERVAL 10 SECONDS AS window_end,
       CAST(sum(tem) FILTER (arrived <= s + INTERVAL 13 SECONDS) AS BIGINT) AS reported_sum,
       CAST(sum(tem) AS BIGINT) AS corrected_sum, count(*) FILTER (arrived > s + INTERVAL 13 SECONDS) AS late
FROM w GROUP BY ALL HAVING late > 0
"""
