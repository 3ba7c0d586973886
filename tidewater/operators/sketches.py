"""Bounded-memory frequent-item estimation (mergeable Misra-Gries summaries).

Each task folds its Arrow batches of items into a summary of at most ``k``
counters: batch counts are added, then the (k+1)-th largest counter is taken
from every counter and non-positive ones are dropped. Summaries of all tasks
are added by a normal aggregation. Every estimate undercounts its item by at
most ``N / (k + 1)`` (Agarwal et al., "Mergeable Summaries", 2012), so with
``k >= 1/error`` an item is reported when its estimate reaches
``(support - error) * N`` and no item under ``support - error`` sneaks in.

The shuffle carries at most ``k`` rows per task whatever the data size, and a
hot item costs one counter per task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ship_package

_SUMMARY_SCHEMA = "item string, cnt long, seen long"


def _summarize(column: str, k: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            items = batch[column]
            seen += len(items)
            merged = counters.add(items.value_counts(dropna=True), fill_value=0)
            if len(merged) > k:
                cut = merged.nlargest(k + 1).iloc[-1]
                merged = merged[merged > cut] - cut
            counters = merged.astype("int64")
        out = pd.DataFrame(
            {"item": counters.index.astype(object), "cnt": counters.values.astype("int64"), "seen": 0}
        )
        total = pd.DataFrame({"item": [None], "cnt": [0], "seen": [seen]})
        yield pd.concat([out, total], ignore_index=True)

    return fold


def frequent_items(
    df: DataFrame, column: str, support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Items making up at least ``support`` of all rows, with estimated counts.

    Returns ``column, est_count``. Every item with an exact count of at least
    ``support * N`` is reported; none under ``(support - error) * N`` is; each
    estimate is within ``error * N`` below the exact count. Null items are
    not counted.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    k = math.ceil(1.0 / error)
    ship_package(df.sparkSession)
    summaries = (
        df.select(column)
        .mapInPandas(_summarize(column, k), _SUMMARY_SCHEMA)
        .groupBy("item")
        .agg(F.sum("cnt").alias("cnt"), F.sum("seen").alias("seen"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    total = summaries.where(F.col("item").isNull()).agg(F.sum("seen")).first()[0] or 0
    threshold = math.ceil((support - 1.0 / (k + 1)) * total)
    return summaries.where(F.col("item").isNotNull() & (F.col("cnt") >= F.lit(max(threshold, 1)))).select(
        F.col("item").alias(column), F.col("cnt").alias("est_count")
    )
