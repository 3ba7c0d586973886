"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.bitfilter import flag_marked, mark_keys
from tidewater.session import new_work_dir


def normalised(text: Column) -> Column:
    """The text with each run of white space (space, 0x09 to 0x0D) as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _flag_repeated(rows: DataFrame, key: Column, name: str) -> DataFrame:
    """``rows`` with a column ``name``: whether ``key`` may occur more than once."""
    repeated = rows.groupBy(key.alias("key")).count().where("count > 1")
    return flag_marked(rows, key, mark_keys(repeated, "key"), name)


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", prefix: int = 256,
                     digest_all: bool = False) -> DataFrame:
    """Groups of rows whose normalised texts are identical: one result row per row of ``docs``.

    Returns ``doc_id``, ``keep_id`` (the smallest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. Whole texts are hashed only where length and
    prefix occur more than once; elsewhere the digest is null unless
    ``digest_all`` asks for it. Of rows that repeat both id and text exactly
    one is kept; a null id stays only in a group without other ids.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("body"))
    rows = _flag_repeated(rows, F.octet_length("body"), "same_length")
    start = F.when(F.col("same_length"), F.xxhash64(F.octet_length("body"), F.substring("body", 1, prefix)))
    rows = _flag_repeated(rows, start, "same_start")
    digest = F.sha2("body", 256)
    hashed = new_work_dir(spark, "exact-dedup")
    rows.select(
        "doc_id", "same_start", F.monotonically_increasing_id().alias("row"),
        (digest if digest_all else F.when(F.col("same_start"), digest)).alias("text_sha256"),
    ).write.parquet(hashed)
    rows = spark.read.parquet(hashed)
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    # Grouped by two columns and joined on one: the join then deals both sides
    # out itself, and adaptive execution can split a text with many copies.
    groups = (
        rows.where("same_start").groupBy("text_sha256", "same_start")
        .agg(F.min(first).alias("first"), F.count("*").alias("copies")).where("copies > 1")
        .select("text_sha256", "first", "copies")
    )
    single = F.col("first").isNull()
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("first.row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )
