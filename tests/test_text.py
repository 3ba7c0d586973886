"""Text operators: the tokenizing rule, word totals, running totals and word statistics."""

from __future__ import annotations

import pandas as pd
import pytest
from tidewater.operators import sketches, text


def _lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_id long, value string")


@pytest.mark.parametrize(
    "line, tokens",
    [("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]), ("", [""]), (" ", []), ("a\tb", ["a\tb"]),
     ("a b c\r", ["a b", "c\r"]), ("café café", ["café", "café"])],
)
def test_tokenize_edge_cases(spark, line, tokens):
    got = text.tokenize(_lines(spark, [line])).orderBy("pos").collect()
    assert [r.word for r in got] == tokens
    assert [r.pos for r in got] == list(range(len(tokens)))


def test_word_count_fixture(spark):
    lines = _lines(spark, ["hello world", "hello flink", "flink", "hello", "world"])
    tokens = text.tokenize(lines)
    totals = {r.word: r["count"] for r in text.word_totals(tokens).collect()}
    assert totals == {"hello": 3, "world": 2, "flink": 2}
    running = text.running_totals(tokens, piece_rows=3).orderBy("line_id", "pos").collect()
    assert [(r.word, r.running_count) for r in running] == [
        ("hello", 1), ("world", 1), ("hello", 2), ("flink", 1), ("flink", 2), ("hello", 3), ("world", 2)
    ]


def test_frequent_items_tight_summary_keeps_bounds(spark):
    # Many batches and few counters force repeated decrements.
    rows = [("hot",)] * 400 + [(f"w{i % 37}",) for i in range(600)] + [("warm",)] * 150
    df = spark.createDataFrame(rows, "word string").repartition(7)
    got = {r.word: r.est_count for r in sketches.frequent_items(df, "word", support=0.1, error=0.05).collect()}
    assert "hot" in got and "warm" in got
    assert 400 - 0.05 * len(rows) <= got["hot"] <= 400
