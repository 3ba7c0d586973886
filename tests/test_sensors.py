"""Sensor operators: parsing, windows, count windows, jump alerts and summaries."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force as bf
from tests.conftest import rows_of, sql_rows
from tidewater.functions.temporal import format_utc
from tidewater.operators import alerts, readings, sequential, windows
from tidewater.plans import sensors

UTC = dt.timezone.utc

# The eight readings of the sensor fixture: (seq, name, tem, hum, time_ms).
FIXTURE = [
    (1, "s1", 20, 5, 1000),
    (2, "s2", 30, 40, 2000),
    (3, "s1", 21, 15, 9999),
    (4, "s1", 22, 26, 10000),
    (5, "s2", -5, 35, 8000),
    (6, "s1", 23, 10, 14000),
    (7, "s2", 31, 46, 25000),
    (8, "s1", 24, 30, 3000),
]


@pytest.fixture(scope="module")
def fixture_readings(spark):
    return spark.createDataFrame(FIXTURE, "seq long, name string, tem int, hum int, time_ms long")


def _feed(spark, lines):
    start = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [(i + 1, start + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "seq long, arrived_at timestamp, line string")


def test_jump_alerts_fixture(spark, fixture_readings):
    got = alerts.jump_alerts(fixture_readings, piece_rows=3).orderBy("seq").collect()
    assert [(r.seq, r.previous) for r in got] == [(2, 0), (4, 15), (6, 26), (7, 35), (8, 10)]


def test_event_time_window_fixture(spark, fixture_readings):
    rows = readings.with_event_time(fixture_readings)
    got = {(r.name, r.window_start.timestamp()): r.tem_sum for r in windows.window_sums(rows, "event_ts").collect()}
    assert got == {("s1", 0.0): 65, ("s2", 0.0): 25, ("s1", 10.0): 45, ("s2", 20.0): 31}


def test_count_window_fixture(spark, fixture_readings):
    got = windows.count_window_sums(fixture_readings, piece_rows=2).collect()
    assert [(r.name, r.n, r.seq, r.tem_sum) for r in got] == [("s1", 5, 8, 69)]


def test_json_and_report_fixture(spark, fixture_readings):
    doc = readings.readings_json(fixture_readings).where("seq = 1").first().json
    assert doc == '{"hum":5,"name":"s1","tem":20,"time":1000}'
    assert list(json.loads(doc)) == ["hum", "name", "tem", "time"]
    start = dt.datetime(1970, 1, 1, tzinfo=UTC)
    sums = spark.createDataFrame(
        [("s1", start, start + dt.timedelta(seconds=10), 41)], "name string, window_start timestamp, window_end timestamp, tem_sum long"
    )
    report = windows.window_report(sums).first()
    assert (report.start_text, report.end_text) == ("1970-01-01,00:00:00", "1970-01-01,00:00:10")
    assert report.report == "开始时间：1970-01-01,00:00:00 结束时间：1970-01-01,00:00:10结果：[41]"


def test_window_report_ignores_session_zone(spark):
    start = dt.datetime(1970, 1, 1, tzinfo=UTC)
    sums = spark.createDataFrame(
        [("s1", start, start + dt.timedelta(seconds=10), 1)], "name string, window_start timestamp, window_end timestamp, tem_sum long"
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        assert windows.window_report(sums).first().start_text == "1970-01-01,00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_rules(spark):
    bad = ["s1 20", "s1 x 5", "s1 1.5 5", "s1  20 5", "s1 2147483648 5", "", "   ", "s1 5\t 7"]
    good = ["s1 +5 007 extra", "s1 -3 4 ", "é 1 2"]
    parsed = readings.parse_readings(_feed(spark, bad + good))
    got = sorted((r.name, r.tem, r.hum) for r in parsed.collect())
    assert got == [("s1", -3, 4), ("s1", 5, 7), ("é", 1, 2)]


def test_timed_parse_and_rejects(spark):
    # Made-up feed lines covering each rejection reason.
    lines = ["s1 1 2 3", "s1 1 2 3\r", "s1 1 2", "s1 a 2 3", "s1 1 b 3", "s1 1 2 9223372036854775808", "s1 1 2 3 "]
    feed = _feed(spark, lines)
    ok = {r.seq for r in readings.parse_readings(feed, timed=True).collect()}
    rejects = {r.seq: r.reason for r in readings.reading_rejects(feed).collect()}
    assert ok == {1, 7}
    assert rejects == {2: "bad_time", 3: "too_few_fields", 4: "bad_tem", 5: "bad_hum", 6: "bad_time"}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_sensor_queries_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    feed = pd.read_parquet(f"{tables}/sensor_feed.parquet")
    p3, p4 = bf.parse_feed(feed, False), bf.parse_feed(feed, True)
    got = {r.seq: (r.name, r.tem, r.hum) for r in sensors.parse_readings(spark, tables).collect()}
    assert got == {s: (r["name"], r["tem"], r["hum"]) for s, r in p3.items() if "reason" not in r}
    got = {r.seq: r.reason for r in sensors.reading_rejects(spark, tables).collect()}
    assert got == {s: r["reason"] for s, r in p4.items() if "reason" in r}
    got = {r.seq: (r.name, r.hum, r.previous, r.time_ms) for r in sensors.jump_alerts(spark, tables).collect()}
    assert got == bf.jump_alerts(p4)
    got = {(r.name, r.n): (r.seq, r.tem_sum) for r in sensors.count_window_sums(spark, tables).collect()}
    assert got == bf.count_windows(p3)
    got = {(r.name, int(r.window_start.timestamp() * 1000)): r.tem_sum for r in sensors.window_tem_sums(spark, tables).collect()}
    assert got == bf.window_sums(p3, "arrived_at")


@pytest.mark.parametrize(
    "query, sql",
    [
        (sensors.parse_readings, sensors.PARSE_READINGS_SQL),
        (sensors.parse_timed_readings, sensors.PARSE_TIMED_READINGS_SQL),
        (sensors.reading_rejects, sensors.READING_REJECTS_SQL),
        (sensors.sensor_tem_totals, sensors.SENSOR_TEM_TOTALS_SQL),
        (sensors.window_tem_sums, sensors.WINDOW_TEM_SUMS_SQL),
        (sensors.window_report_lines, sensors.WINDOW_REPORT_LINES_SQL),
        (sensors.jump_alerts, sensors.JUMP_ALERTS_SQL),
        (sensors.alert_report_lines, sensors.ALERT_REPORT_LINES_SQL),
        (sensors.count_window_sums, sensors.COUNT_WINDOW_SUMS_SQL),
        (sensors.event_time_window_sums, sensors.EVENT_TIME_WINDOW_SUMS_SQL),
        (sensors.sensor_latest_reading, sensors.SENSOR_LATEST_READING_SQL),
        (sensors.late_reading_report, sensors.LATE_READING_REPORT_SQL),
        (sensors.sensor_hourly_rollup, sensors.SENSOR_HOURLY_ROLLUP_SQL),
        (sensors.unique_readings, sensors.UNIQUE_READINGS_SQL),
        (sensors.sensor_outages, sensors.SENSOR_OUTAGES_SQL),
        (sensors.late_window_corrections, sensors.LATE_WINDOW_CORRECTIONS_SQL),
        (sensors.window_reports_in_zone, sensors.WINDOW_REPORTS_IN_ZONE_SQL),
    ],
)
def test_sensor_queries_match_reference_sql(spark, sf001, query, sql):
    assert rows_of(query(spark, sf001)) == sql_rows(sf001, sql)


def test_sequential_operators_do_not_depend_on_hot_key_split(spark, sf001):
    timed = sensors.parse_timed_readings(spark, sf001)
    base = rows_of(alerts.jump_alerts(timed, piece_rows=10**12).select("seq", "previous"))
    assert rows_of(alerts.jump_alerts(timed, piece_rows=5).select("seq", "previous")) == base
    untimed = sensors.parse_readings(spark, sf001)
    base = rows_of(windows.count_window_sums(untimed, piece_rows=10**12))
    assert rows_of(windows.count_window_sums(untimed, piece_rows=5)) == base


@pytest.mark.parametrize(("rows", "cuts", "largest"), [(1000, 256, 110), (5000, 16, 5000 / 16 + 10)])
def test_hot_keys_are_cut_by_their_own_distribution(spark, monkeypatch, rows, cuts, largest):
    """One row of the initial read at 0, all others far away and close together."""
    monkeypatch.setattr(sequential, "MAX_CUTS", cuts)
    log = spark.range(rows).select(F.lit(1).alias("id"), F.when(F.col("id") == 0, 0).otherwise(F.lit(177 * 10**15) + 1000 * F.col("id")).alias("seq"))
    cold = spark.range(50).select(F.lit(2).alias("id"), F.col("id").alias("seq"))
    out = sequential.with_order_bucket(log.union(cold), "seq", "id", piece_rows=100)
    sizes = {(r.id, r[1]): r["count"] for r in out.groupBy("id", sequential.BUCKET).count().collect()}
    assert sizes.pop((2, 0)) == 50
    assert rows / 100 <= len(sizes) <= 1.3 * rows / 100 and max(sizes.values()) <= largest
    ends = out.where("id = 1").groupBy(sequential.BUCKET).agg(F.min("seq"), F.max("seq")).orderBy(sequential.BUCKET).collect()
    assert all(a[2] < b[1] for a, b in zip(ends, ends[1:]))


def test_window_stats_agree_with_window_sums(spark, sf001):
    stats = sensors.sensor_window_stats(spark, sf001)
    sums = sensors.event_time_window_sums(spark, sf001)
    joined = stats.join(sums, ["name", "window_start"], "full_outer")
    assert joined.where(stats.tem_sum.isNull() | sums.tem_sum.isNull()).count() == 0
    assert joined.where((stats.tem_sum != sums.tem_sum) | (stats.readings != sums.readings)).count() == 0
    assert stats.where("hum_mean < hum_min OR hum_mean > hum_max OR tem_min > tem_max").count() == 0


def test_alert_counts_daily_totals(spark, sf001):
    daily = sensors.alert_counts_daily(spark, sf001)
    assert daily.agg(F.sum("alerts")).first()[0] == sensors.jump_alerts(spark, sf001).count()
    assert daily.where("max_step <= 10").count() == 0


def test_quantiles_within_rank_error(spark, sf001):
    feed = pd.read_parquet(f"{sf001}/sensor_feed.parquet")
    p3 = bf.parse_feed(feed, False)
    hums: dict[str, list[int]] = {}
    for r in p3.values():
        if "reason" not in r:
            hums.setdefault(r["name"], []).append(r["hum"])
    for r in sensors.reading_quantiles_approx(spark, sf001).collect():
        values = sorted(hums[r.name])
        n = len(values)
        assert r.readings == n
        for q, got in ((0.5, r.hum_p50), (0.95, r.hum_p95)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_distinct_sensors_per_hour(spark, sf001):
    feed = pd.read_parquet(f"{sf001}/sensor_feed.parquet")
    p3 = bf.parse_feed(feed, False)
    exact: dict = {}
    for r in p3.values():
        if "reason" not in r:
            exact.setdefault(r["arrived_at"].floor("h"), set()).add(r["name"])
    got = {pd.Timestamp(r.hour_start).tz_localize("UTC") if pd.Timestamp(r.hour_start).tzinfo is None else pd.Timestamp(r.hour_start): r.sensors
           for r in sensors.distinct_sensors_approx(spark, sf001).collect()}
    assert len(got) == len(exact)
    for hour, names in exact.items():
        assert abs(got[hour.tz_convert("UTC")] - len(names)) <= 0.05 * len(names)


def test_event_time_out_of_range_is_null(spark):
    df = spark.createDataFrame([(1, "s", 1, 1, 1000), (2, "s", 1, 1, 10**17)], "seq long, name string, tem int, hum int, time_ms long")
    got = {r.seq: r.event_ts for r in readings.with_event_time(df).collect()}
    assert got[1] is not None and got[2] is None


def test_report_text_keeps_hours_that_the_session_zone_lacks(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Oslo")
    try:
        # 2026-03-29 02:30:05.25 UTC; Oslo's clocks went from 02:00 to 03:00 that day.
        row = spark.range(1).select(format_utc(F.timestamp_millis(F.lit(1774751405250)), "yyyy-MM-dd'T'HH:mm:ss.SSS dd/MM")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2026-03-29T02:30:05.250 29/03"


def test_fail_fast_parsing(spark):
    good = _feed(spark, ["s1 1 2", "s2 3 4 5000"])
    assert rows_of(readings.fail_on_rejects(good)) == rows_of(readings.parse_readings(good))
    assert readings.fail_on_rejects(good.limit(0)).count() == 0
    for line in ("s1 x 2", "", None, "s1 1"):
        bad = good.union(_feed(spark, [line]).withColumn("seq", F.lit(9).cast("long")))
        with pytest.raises(Exception, match="malformed sensor line at seq 9"):
            readings.fail_on_rejects(bad).count()


def test_outages_longer_than_the_limit_only(spark):
    seconds = [("a", 0), ("a", 3600), ("a", 7201), ("b", 7100), ("c", 0), ("c", 3599), ("c", 3601)]
    rows = spark.createDataFrame(seconds, "name string, s long").select("name", F.timestamp_seconds("s").alias("arrived_at"))
    latest = F.timestamp_seconds(F.lit(10_702))
    got = readings.outages(rows, latest).select("name", F.unix_seconds("silent_from"), F.unix_seconds("back_at")).collect()
    assert sorted(map(tuple, got)) == [("a", 3600, 7201), ("b", 7100, None), ("c", 3601, None)]


def test_report_template_leaves_names_alone(spark):
    start = dt.datetime(2026, 3, 2, 16, tzinfo=UTC)
    rows = [("{sum} s1", start, start + dt.timedelta(seconds=10), 41)]
    sums = spark.createDataFrame(rows, "name string, window_start timestamp, window_end timestamp, tem_sum long")
    got = windows.window_report_in_zone(sums, "Asia/Shanghai", "{name}: {start} - {end} = {sum} {x}").first().report
    assert got == "{sum} s1: 2026-03-03,00:00:00 - 2026-03-03,00:00:10 = 41 {x}"


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_hourly_levels_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    feed = pd.read_parquet(f"{tables}/sensor_feed.parquet")
    arrived = {r.seq: r.arrived_at.value // 1000 for r in feed.itertuples()}
    until, hour, by_name = max(arrived.values()), 3_600_000_000, {}
    for seq, r in bf.parse_feed(feed, timed=False).items():
        if "reason" not in r:
            by_name.setdefault(r["name"], []).append((arrived[seq], seq, r["hum"]))
    want = {}
    for name, rows in by_name.items():
        rows.sort()
        for (at, _, hum), (end, *_) in zip(rows, [*rows[1:], (until,)]):
            own = at - at % hour
            for start in range(own, max(end, at + 1), hour):
                area, known, count = want.get((name, start), (0, 0, 0))
                held = min(end, start + hour) - max(at, start)
                want[name, start] = (area + hum * held, known + held, count + (start == own))
    got = {(r.name, r.at): (r.mean_level, r.readings) for r in sensors.sensor_hourly_level(spark, tables).withColumn("at", F.unix_micros("hour")).collect()}
    assert got == {k: (pytest.approx(area / known), count) for k, (area, known, count) in want.items() if known}
    assert any(count == 0 for _, count in got.values())
