"""Plain text files as numbered lines, in blocks and as a feed that other jobs follow."""

from __future__ import annotations

import os
import time

import pytest
from tidewater.plans import jobs, sensors
from tidewater.streaming.common import RunOptions

RUN = RunOptions(max_files_per_trigger=2, timeout_seconds=300)


def _land(folder, k, content):
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/part {k % 3}+{k}.txt"
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(content)
    os.utime(path, (time.time() - 1000 + k,) * 2)


@pytest.fixture
def feed(spark, tmp_path):
    """A feed of sensor lines in five files, of which two came after a restart; and the lines in order. All made up."""
    lines = [f"gauge{k % 4} {k} {k * 7 % 40} {1_772_000_000_000 + 1000 * k}" if k % 9 else "odd line" for k in range(400)]
    inbox, work = str(tmp_path / "inbox"), str(tmp_path / "feed")
    for k in range(5):
        _land(inbox, k, "".join(f"{line}\n" for line in lines[k * 80 : k * 80 + 80]))
        if k == 2:
            jobs.text_folder_feed(spark, inbox, work, RUN)
    numbered = jobs.text_folder_feed(spark, inbox, work, RUN)
    assert [tuple(r) for r in numbered.orderBy("n").collect()] == list(enumerate(lines, 1))
    return work, lines


def test_windows_of_the_clock_close_while_the_feed_is_silent(spark, tmp_path):
    inbox, work = str(tmp_path / "inbox"), str(tmp_path / "work")
    run = RunOptions(interval="1 second", timeout_seconds=120)
    _land(inbox, 1, "a 1 0\na 2 0\nb 5 0\nbad\n")
    first = jobs.live_sensor_windows(spark, inbox, work, run, size_seconds=2)
    assert {(r.name, r.tem_sum, r.readings) for r in first.collect()} == {("a", 3, 2), ("b", 5, 1)}
    _land(inbox, 2, "a 10 0\n")
    both = jobs.live_sensor_windows(spark, inbox, work, run, size_seconds=2).collect()
    assert sorted((r.name, r.tem_sum) for r in both) == [("a", 3), ("a", 10), ("b", 5)]
    assert all((r.window_end - r.window_start).total_seconds() == 2 for r in both)
    assert len({(r.name, r.window_start) for r in both}) == 3


def test_windows_of_the_clock_end_though_batches_follow_without_a_pause(spark, tmp_path):
    inbox, work = str(tmp_path / "inbox"), tmp_path / "work"
    _land(inbox, 1, "a 1 0\nb 5 0\n")  # made-up sensor lines
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        run = RunOptions(interval="0 seconds", timeout_seconds=60)
        rows = jobs.live_sensor_windows(spark, inbox, str(work), run, size_seconds=2).collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {(r.name, r.tem_sum) for r in rows} == {("a", 1), ("b", 5)}
    stores = [d for d in (work / "checkpoint" / "state" / "0").iterdir() if d.name.isdigit()]
    assert len(stores) == max(4, spark.sparkContext.defaultParallelism)
