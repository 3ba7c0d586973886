"""Groups of words that are likely spellings of one another.

Two words are near if one inserted, deleted or replaced character makes them
equal. Near words are found with an index of grams of variable length:

1. The gram dictionary holds the frequent grams. A gram is extended by one
   character for as long as it is frequent, so common beginnings get long grams
   and rare ones short.
2. A word is decomposed into such grams; those inside another one are left out.
   Any single edit changes at most a known number of them (the word's bound), so
   near words share at least one of the bound + 1 rarest grams of each.
3. Words with a common gram lie in one list. As the edit is on one side of the
   gram, all on its other side agree too and is part of the key. Long lists are cut
   further by what is left of a word with one character deleted, so no list grows
   with the vocabulary.
4. The words of a list are compared exactly.

A gram is at most half as long as the shorter word, which makes every bound smaller
than the number of grams: no near word is missed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.bitfilter import flag_marked, mark_keys
from tidewater.session import new_work_dir

SHORTEST_GRAM = 2
# A gram is frequent if it makes up more than this share of all grams of its length and
# longer; there are fewer than FREQUENT_GRAMS such grams, however many words there are.
FREQUENT_GRAMS = 1 << 16
LIST_WORDS = 32
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def long_words(text: Column, shortest: int = 6) -> Column:
    """All runs of at least ``shortest`` Latin letters of a text, with A-Z in lower case; null for null."""
    runs = F.regexp_extract_all(text, F.lit(f"([A-Za-zÀ-ÿ]{{{shortest},}})"), 1)
    return F.transform(runs, lambda w: F.when(w.rlike("[A-Z]"), F.translate(w, UPPER, LOWER)).otherwise(w))


def grams(word: str) -> Iterator[str]:
    """All grams of a word, up to half its length."""
    for size in range(SHORTEST_GRAM, len(word) // 2 + 1):
        for at in range(len(word) - size + 1):
            yield word[at : at + size]


def decompose(word: str, longest: int, frequent: dict[str, int]) -> list[tuple[int, int]]:
    """Where the variable-length grams of a word begin and end."""
    out, covered = [], 0
    for at in range(len(word) - SHORTEST_GRAM + 1):
        end = at + SHORTEST_GRAM
        while end < min(len(word), at + longest) and word[at:end] in frequent:
            end += 1
        if end > covered:
            out.append((at, end))
            covered = end
    return out


def most_affected(spans: list[tuple[int, int]], length: int, longest: int) -> int:
    """The most grams that one edit can change: those within reach of the longest gram on both sides of it."""
    return max(sum(at > i - longest and end <= i + longest for at, end in spans) for i in range(length))


def index_keys(word: str, shortest: int, frequent: dict[str, int]) -> Iterator[tuple[str, str]]:
    """The lists that a word belongs to, and what it holds beyond the part that the list's words share.

    Words are compared with those of equal length and those one longer or shorter;
    the length of the shorter one names the dictionary that both use.
    """
    for length in {max(shortest, len(word) - 1), len(word)}:
        spans = decompose(word, length // 2, frequent)
        rarest = sorted(spans, key=lambda s: (frequent.get(word[s[0] : s[1]], 0), word[s[0] : s[1]], s))
        for at, end in rarest[: most_affected(spans, len(word), length // 2) + 1]:
            yield f"{length}<{word[:end]}", word[end:]
            yield f"{length}>{word[at:]}", word[:at]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = Counter(gram for word in batch.column(0).to_pylist() for gram in grams(word))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["gram", "n"])


def near_words(words: DataFrame, shortest: int = 6) -> DataFrame:
    """All pairs of near words of a table with distinct ``word`` and ``n``: ``a, b, a_n, b_n`` with a before b."""
    if shortest < 2 * SHORTEST_GRAM:
        raise ValueError(f"words of fewer than {2 * SHORTEST_GRAM} characters have no grams that are sure to stay")
    spark = words.sparkSession
    path = new_work_dir(spark, "near-words")
    counted = words.select("word").mapInArrow(_count_grams, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counted.write.parquet(f"{path}/grams")
    counted = spark.read.parquet(f"{path}/grams")
    least = (counted.agg(F.sum("n")).first()[0] or 0) / FREQUENT_GRAMS
    # Fewer than FREQUENT_GRAMS grams can each make up more than that share of the whole.
    frequent = spark.sparkContext.broadcast({r.gram: r.n for r in counted.where(F.col("n") > least).collect()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                found = [(i, *k) for i, w in enumerate(part.column(0).to_pylist()) for k in set(index_keys(w, shortest, frequent.value))]
                rows, keys, rests = zip(*found) if found else ((), (), ())
                rows = pa.array(rows, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(rows), part.column(1).take(rows), pa.array(keys, pa.string()), pa.array(rests, pa.string())],
                    names=["word", "n", "key", "rest"],
                )

    words.select("word", "n").mapInArrow(run, "word string, n long, key string, rest string").write.parquet(f"{path}/lists")
    lists = spark.read.parquet(f"{path}/lists")
    long = lists.groupBy("key").count().where(F.col("count") > LIST_WORDS)
    lists = flag_marked(lists, F.col("key"), mark_keys(long, "key"), "long")
    places = F.sequence(F.lit(1), F.greatest(F.length("rest"), F.lit(1)))
    shorter = F.transform(places, lambda i: F.concat(F.substring("rest", F.lit(1), i - 1), F.substr("rest", i + 1)))
    cuts = F.when(F.col("long"), F.array_distinct(F.array_append(shorter, F.col("rest")))).otherwise(F.array(F.lit("")))
    lists = lists.select("word", "n", "key", F.explode(cuts).alias("cut")).select("word", "n", F.xxhash64("key", "cut").alias("list"))
    met = lists.alias("x").join(lists.alias("y"), (F.col("x.list") == F.col("y.list")) & (F.col("x.word") < F.col("y.word"))
                                & (F.levenshtein("x.word", "y.word", 1) == 1))
    return met.select(F.col("x.word").alias("a"), F.col("y.word").alias("b"), F.col("x.n").alias("a_n"), F.col("y.n").alias("b_n")).distinct()


def _roots(steps: DataFrame) -> DataFrame:
    """The last form that each word leads to. Every form is more frequent than its word, so no path ends where it began."""
    spark = steps.sparkSession
    path, turn = new_work_dir(spark, "spelling-roots"), 0
    steps.select("word", F.col("form").alias("root")).write.parquet(f"{path}/0")
    while True:
        now = spark.read.parquet(f"{path}/{turn}")
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not now.join(further, "root", "left_semi").head(1):
            return now
        # Each turn doubles the number of steps taken.
        turn += 1
        now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(f"{path}/{turn}")


def spelling_variants(words: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of every word of a corpus, given one row per occurrence (``word``).

    Words are those with at least ``shortest`` characters and ``least`` occurrences.
    Returns ``word``, ``form`` (its most frequent near word, ties by code point, if that
    is at least ``ratio`` times as frequent; else null), ``root`` (the last of the forms
    that follow on each other, or the word itself), ``n``, ``n_near`` (number of near
    words) and ``form_n``. Null words are left out.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its word")
    spark = words.sparkSession
    path = new_work_dir(spark, "spelling")
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    counted.write.parquet(f"{path}/words")
    counted = spark.read.parquet(f"{path}/words")
    pairs = near_words(counted, shortest)
    sides = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                    F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    near = pairs.select(F.inline(sides)).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    found = counted.join(near, "word", "left")
    usual = -F.col("best.rank") >= ratio * F.col("n")
    found.select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n"),
    ).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    roots = _roots(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
