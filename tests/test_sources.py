"""Source readers: text-file line streams and partitioned JDBC snapshots."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidewater.operators.cdc.replica import snapshot_events
from tidewater.operators.cdc.tables import METEO_WEATHER
from tidewater.sources.streams import jdbc_snapshot, line_stream
from tidewater.sources.tables import read_table


def test_line_stream_reads_text_files(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "a.txt").write_text("hello world\nhello flink\n", encoding="utf-8")
    (folder / "b.txt").write_text("flink\nhello\nworld\n", encoding="utf-8")
    stream = line_stream(spark, str(folder))
    query = stream.writeStream.format("memory").queryName("lines_probe").trigger(availableNow=True).start()
    query.awaitTermination(120)
    got = sorted(r.value for r in spark.sql("SELECT value FROM lines_probe").collect())
    assert got == ["flink", "hello", "hello flink", "hello world", "world"]


def test_jdbc_snapshot_reads_all_rows_in_ranges(spark, sf001):
    rows = read_table(spark, sf001, "weather_rows").select("id", "city", "hum")
    url = f"jdbc:derby:memory:snapshot_{os.getpid()};create=true"
    rows.write.mode("overwrite").jdbc(url, "weather_src", properties={})
    lo, hi = rows.agg(F.min("id"), F.max("id")).first()
    snap = jdbc_snapshot(spark, url, "weather_src", "id", lo, hi, 4)
    assert snap.rdd.getNumPartitions() == 4
    assert sorted(snap.select("id").toPandas().id) == sorted(rows.select("id").toPandas().id)
    events = snapshot_events(snap, METEO_WEATHER)
    assert events.where("op = 'r' AND seq = 0 AND database = 'meteo'").count() == rows.count()
