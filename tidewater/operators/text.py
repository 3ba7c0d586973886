"""Word counting over lines of text.

The tokens are those of ``functions.text.space_split``. Totals are plain
aggregations, so Spark combines them map-side before the shuffle; a word that
makes up a third of all tokens costs one partial count per task. Running
totals go through ``operators.sequential`` so that such a word is spread over
many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import space_split
from tidewater.operators import sequential


def tokenize(lines: DataFrame, keep: Sequence[str] = ("line_id",), value_col: str = "value") -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based INT) and ``word``."""
    return lines.select(*keep, F.posexplode(space_split(value_col)).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def word_totals(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each word (per ``by`` group): ``*by, word, count``."""
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def running_totals(
    tokens: DataFrame,
    order: Sequence[str] = ("line_id", "pos"),
    piece_rows: int | None = None,
) -> DataFrame:
    """For every token, how many tokens equal to it occur at or before it in ``order``.

    Columns: the order columns, ``word`` and ``running_count``. A word's
    largest running count equals its total.
    """
    order = list(order)
    base, layout = sequential.partition_for_scan(
        tokens.select(*order, "word"), ["word"], order[0], piece_rows=piece_rows
    )
    out = sequential.running_sums(base, layout, order, {"running_count": F.lit(1)})
    return out.select(*order, "word", "running_count")


def top_words(totals: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: ``rank, word, count``.

    Ties break by word in code point order (Spark compares strings by UTF-8
    bytes, which is code point order). ``orderBy().limit()`` plans as a
    per-partition top-k followed by a merge of k rows per partition.
    """
    top = totals.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def distinctive_words(totals: DataFrame, documents: Column, by: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each group apart: ``by, rank, word, occurrences, files, score``.

    ``totals`` has the ``count`` of each ``word`` per group, ``documents`` is the number
    of groups. The score is the count times the logarithm of how rare the word is among
    groups, to six decimals; ties are in code point order.
    """
    spread = totals.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    score = F.round(F.col("occurrences") * F.log(documents / F.col("files")), 6)
    scored = totals.withColumnRenamed("count", "occurrences").join(spread, "word").withColumn("score", score)
    # Spark keeps only the first k rows of a group in each task before it shuffles them.
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select(by, "rank", "word", "occurrences", "files", "score")


def distinct_words_estimate(tokens: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words: one row, ``distinct_words``.

    The sketch is built per task and merged, so no exact global distinct is run.
    """
    return tokens.agg(
        F.approx_count_distinct("word", rsd=relative_sd).cast("double").alias("distinct_words")
    )
