"""Streaming jobs equal their batch forms over several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import time
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidewater.operators import sequential, windows
from tidewater.operators.cdc.tables import CAPTURED
from tidewater.plans import cdc, jobs, sensors
from tidewater.streaming.common import RunOptions

RUN = RunOptions(bounded=True, max_files_per_trigger=1, timeout_seconds=600)


def _split_table(src: str, dest: str, parts: int, sort_by: str | None = None) -> list[str]:
    """Write ``src`` as ``parts`` Parquet files in row order, oldest first."""
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def _staged(tmp_path, src: str, parts: int, sort_by: str | None = None):
    """All part files in a hidden staging folder plus an empty input folder."""
    staging = str(tmp_path / "staging")
    files = _split_table(src, staging, parts, sort_by)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    return files, str(inbox)


def _deliver(files, inbox, upto):
    for path in files[:upto]:
        target = os.path.join(inbox, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)
            stamp = os.path.getmtime(path)
            os.utime(target, (stamp, stamp))


def _run_in_two_parts(tmp_path, src, parts, job, spark, tables_dir, sort_by=None):
    files, inbox = _staged(tmp_path, src, parts, sort_by)
    work = str(tmp_path / "work")
    _deliver(files, inbox, parts // 2)
    job(spark, tables_dir, work_dir=work, run=RUN, source=inbox)
    _deliver(files, inbox, parts)
    return job(spark, tables_dir, work_dir=work, run=RUN, source=inbox)


@pytest.mark.parametrize(
    "job, batch",
    [
        (jobs.jump_alerts_stream, sensors.jump_alerts),
        (jobs.count_window_stream, sensors.count_window_sums),
    ],
)
def test_stateful_sensor_streams_equal_batch(spark, sf001, tmp_path, job, batch):
    out = _run_in_two_parts(tmp_path, f"{sf001}/sensor_feed.parquet", 5, job, spark, sf001, "seq")
    assert rows_of(out) == rows_of(batch(spark, sf001))


def test_large_count_windows_of_a_split_sensor(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(sequential, "PIECE_ROWS", 50)
    job = partial(jobs.count_window_stream, size=17, slide=20)
    out = _run_in_two_parts(tmp_path, f"{sf001}/sensor_feed.parquet", 3, job, spark, sf001, "seq")
    assert rows_of(out) == rows_of(windows.count_window_sums(sensors.parse_readings(spark, sf001), 17, 20))


def test_arrival_window_stream_equals_batch(spark, sf001, tmp_path):
    out = _run_in_two_parts(
        tmp_path, f"{sf001}/sensor_feed.parquet", 4, jobs.processing_time_window_stream, spark, sf001, "seq"
    )
    assert rows_of(out) == rows_of(sensors.window_tem_sums(spark, sf001))


def test_window_job_reports_and_rejects(spark, sf001, tmp_path):
    out = _run_in_two_parts(tmp_path, f"{sf001}/sensor_feed.parquet", 3, jobs.sensor_window_sum_job, spark, sf001, "seq")
    batch = sensors.window_report_lines(spark, sf001)
    assert rows_of(out.select("name", "report")) == rows_of(batch.select("name", "report"))
    work = str(tmp_path / "work")
    assert spark.read.text(f"{work}/reports").count() > 0
    rejected = {r.seq for r in spark.read.parquet(f"{work}/rejects").collect()}
    parsed = {r.seq for r in sensors.parse_readings(spark, sf001).collect()}
    assert not rejected & parsed


def test_alert_job_outputs(spark, sf001, tmp_path):
    out = _run_in_two_parts(tmp_path, f"{sf001}/sensor_feed.parquet", 3, jobs.sensor_jump_alert_job, spark, sf001, "seq")
    batch = sensors.jump_alerts(spark, sf001)
    assert rows_of(out.select("seq", "name", "hum", "previous")) == rows_of(batch.select("seq", "name", "hum", "previous"))
    work = str(tmp_path / "work")
    assert spark.read.text(f"{work}/readings_json").count() == sensors.parse_timed_readings(spark, sf001).count()


def _feed_files(folder, batches):
    """One feed file for each batch of (seq, seconds of arrival, seconds of event time, tem); all made up."""
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    os.makedirs(folder)
    for i, batch in enumerate(batches):
        rows = {
            "seq": [r[0] for r in batch],
            "arrived_at": [start + dt.timedelta(seconds=r[1]) for r in batch],
            "line": [f"gauge {r[3]} 5 {int(start.timestamp() + r[2]) * 1000}" for r in batch],
        }
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(pa.table(rows, pa.schema([("seq", pa.int64()), ("arrived_at", pa.timestamp("us", "UTC")), ("line", pa.string())])), path)
        os.utime(path, (time.time() - 1000 + i,) * 2)
    return start


def test_event_time_stream_drops_only_rows_of_closed_windows(spark, sf001, tmp_path):
    far = 70 * 365 * 86400
    batches = [
        [(1, 1, 1, 1)],
        [(2, 9, 9, 10), (1, 9, 1, 1)],  # the second is a copy
        [(3, 10, 2, 100), (4, 10, far, 7)],  # late in an open window; a clock far in the future
        [(5, 12, 12, 1000)],
        [(6, 12, 3, 10000)],  # behind the watermark, its window still open
        [(7, 40, 40, 5)],
        [(8, 41, 41, 6)],
        [(9, 42, 4, 100000)],  # its window has closed
    ]
    start = _feed_files(str(tmp_path / "inbox"), batches)
    out = jobs.event_time_window_stream(spark, sf001, work_dir=str(tmp_path / "work"), run=RUN, source=str(tmp_path / "inbox"))
    at = F.unix_seconds("window_start") - int(start.timestamp())
    assert {r[0]: (r[1], r[2]) for r in out.select(at, "tem_sum", "readings").collect()} == {
        0: (10111, 4), 10: (1000, 1), 40: (11, 2), far: (7, 1)
    }


def test_unbounded_job_runs_until_its_time_is_over(spark, sf001, tmp_path):
    _feed_files(str(tmp_path / "inbox"), [[(1, 1, 1, 1)], [(2, 2, 2, 10)]])
    run = RunOptions(bounded=False, interval="1 second", max_files_per_trigger=1, timeout_seconds=15)
    out = jobs.sensor_feed_landing(spark, sf001, work_dir=str(tmp_path / "work"), run=run, source=str(tmp_path / "inbox"))
    assert sorted(r.seq for r in out.collect()) == [1, 2]
    assert not spark.streams.active


@pytest.mark.parametrize(
    "job, batch_rows",
    [
        (jobs.sensor_feed_landing, lambda spark, d: spark.read.parquet(f"{d}/sensor_feed.parquet").dropDuplicates(["seq"])),
        (jobs.change_feed_landing, None),
    ],
)
def test_landing_once_per_seq(spark, sf001, tmp_path, job, batch_rows):
    name = "sensor_feed" if job is jobs.sensor_feed_landing else "change_feed"
    out = _run_in_two_parts(tmp_path, f"{sf001}/{name}.parquet", 4, job, spark, sf001)
    raw = spark.read.parquet(f"{sf001}/{name}.parquet")
    assert out.count() == raw.select("seq").distinct().count()
    assert out.select("seq").distinct().count() == out.count()
    if batch_rows is not None:
        assert rows_of(out) == rows_of(batch_rows(spark, sf001))


def test_replication_equals_batch_upsert(spark, sf001, tmp_path):
    out = _run_in_two_parts(tmp_path, f"{sf001}/change_feed.parquet", 4, jobs.table_replication_job, spark, sf001)
    weather = {r.id: r.last_seq for r in out.where("database = 'meteo' AND table_name = 'weather'").collect()}
    upsert = {r.id: (r.last_seq or None) for r in cdc.apply_changes_upsert(spark, sf001).collect()}
    assert weather == upsert
    work = str(tmp_path / "work")
    assert spark.read.parquet(f"{work}/replicas/_dead_letters").count() == cdc.change_dead_letters(spark, sf001).count()


def test_onboarding_new_tables(spark, sf001, tmp_path):
    out = jobs.onboard_new_tables(spark, sf001, work_dir=str(tmp_path / "work"), run=RUN)
    split = cdc.split_key_changes(spark, sf001).where("table_name = 'station' OR database = 'archive'")
    expect = {}
    for r in split.orderBy("seq", "sub").collect():
        expect[(r.database, r.table_name, r.id)] = None if r.op == "d" else r.seq
    expect = {k: v for k, v in expect.items() if v is not None}
    assert {(r.database, r.table_name, r.id): r.last_seq for r in out.collect()} == expect


def test_jdbc_sink_equals_upsert(spark, sf001, tmp_path):
    out = _run_in_two_parts(tmp_path, f"{sf001}/change_feed.parquet", 3, jobs.jdbc_replica_sink, spark, sf001)
    upsert = cdc.apply_changes_upsert(spark, sf001).drop("last_seq")
    assert rows_of(out) == rows_of(upsert)


def test_sql_export_job(spark, sf001, tmp_path):
    work = str(tmp_path / "export")
    out = jobs.sql_export_job(spark, sf001, work_dir=work)
    assert rows_of(out) == rows_of(cdc.changes_to_sql(spark, sf001))
    assert spark.read.parquet(f"{work}/dead_letters").count() == cdc.change_dead_letters(spark, sf001).count()
    assert spark.read.text(f"{work}/sql").count() == out.count()


def test_landing_reads_only_folders_that_overlap(spark, tmp_path):
    """Three batches of made-up lines; the last repeats one old line, of the first batch."""
    inbox, work = tmp_path / "inbox", tmp_path / "work"
    start = dt.datetime(2026, 3, 1)
    for n, seqs in enumerate((range(100), range(100_000, 100_100), [7, *range(200_000, 200_100)])):
        rows = spark.createDataFrame([(s, start, f"s {s} 1") for s in seqs], "seq long, arrived_at timestamp, line string")
        rows.coalesce(1).write.mode("append").parquet(str(inbox))
        if n == 2:
            os.rename(work / "landed" / "batch_id=1", tmp_path / "away")  # would fail if it were read
        landed = jobs.sensor_feed_landing(spark, str(tmp_path), work_dir=str(work), run=RUN, source=str(inbox))
    assert sorted(r.seq for r in landed.collect()) == [*range(100), *range(200_000, 200_100)]
    assert jobs.seq_ranges(landed.limit(0)) == []
