"""Source mixing, segmentation sampling and the corpus pipeline."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import queries
from tidewater.llm.mixing import mix_sources
from tidewater.llm.segmentation import Vocabulary, decode, sample_segmentations, sample_texts
from tidewater.llm.textarrays import mix


@pytest.fixture(scope="module")
def sources(spark):
    rows = [(i, "big" if i % 10 < 7 else "mid" if i % 10 < 9 else None, 10 + i % 7) for i in range(4000)]
    return spark.createDataFrame(rows, "doc_id long, source string, tokens int")


def rates(mixed) -> dict:
    rows = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("tokens")).alias("t"), F.sum("tokens").alias("n")).collect()
    return {r.source: r.t / r.n for r in rows}


def test_mix_keeps_every_row_and_limits_repeats(sources):
    mixed = mix_sources(sources, tokens=F.col("tokens"), max_repeats=2.0)
    assert mixed.count() == 4000 and mixed.agg(F.min("copies")).first()[0] == 1
    got = rates(mixed)
    assert got["big"] == 1 and got[None] == pytest.approx(2, abs=0.01) and 1 < got["mid"] < 2


def test_mix_meets_budget_and_entropy(sources):
    total = sources.agg(F.sum("tokens")).first()[0]
    mixed = mix_sources(sources, tokens=F.col("tokens"), entropy=1.0, budget=0.5 * total)
    got = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("tokens"))).collect()
    sizes = np.array([r[1] for r in got], float)
    assert sizes.sum() == pytest.approx(0.5 * total, rel=0.01)
    share = sizes / sizes.sum()
    assert -(share * np.log(share)).sum() == pytest.approx(1.0, abs=0.01)


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a", None), (1, "a", None), (None, None, "")], "doc_id long, source string, text string")
    assert [r.copies for r in mix_sources(docs, max_repeats=2.0).collect()] == [1, 1, 1]
    assert mix_sources(docs.limit(0), max_repeats=2.0).count() == 0
    named = docs.withColumn("copies", F.lit("x")).withColumn("of", F.lit(0))
    assert mix_sources(named, max_repeats=2.0).schema["copies"].dataType.simpleString() == "bigint"


def test_samples_follow_their_probabilities():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        words = Vocabulary(file.read())
    n = 8000
    first, chance, weighted = Counter(), {}, Counter()
    for own in sample_texts(["abc a"] * n, mix(np.arange(n, dtype=np.uint64)), 2, words):
        assert len({tuple(ids) for ids, _, _ in own}) == 2
        first[tuple(own[0][0])] += 1
        for ids, log_prob, inclusion in own:
            chance[tuple(ids)] = np.exp(log_prob)
            weighted[tuple(ids)] += np.exp(log_prob) / inclusion / n
    for ids, count in first.most_common(3):
        assert count / n == pytest.approx(chance[ids], abs=0.015)
        assert weighted[ids] == pytest.approx(chance[ids], abs=0.015)


def test_segmentations_round_trip(spark):
    texts = ["the cat sat", "", None, " x  y\n\tz ", "a▁b é１ 漢字 \U0001f600", "word " * 3000, "q" * 5000]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    found = sample_segmentations(docs, samples=3)
    back = found.withColumn("back", decode(spark, F.col("ids"))).collect()
    assert all(r.back == (texts[r.doc_id] or "") for r in back)
    counts = Counter(r.doc_id for r in back)
    assert counts == {0: 3, 1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 3}
    assert len({(r.doc_id, tuple(r.ids)) for r in back}) == len(back)
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert all(library.decode(r.ids) == texts[0] for r in back if r.doc_id == 0)
    again = {(r.doc_id, r.sample, tuple(r.ids)) for r in sample_segmentations(docs.repartition(5), samples=3).collect()}
    assert again == {(r.doc_id, r.sample, tuple(r.ids)) for r in back}


def test_segmentations_of_a_table_decode_to_its_texts(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("source_text"))
    both = queries.document_segmentations(spark, tables).join(docs, "doc_id")
    assert both.count() >= docs.count()
    assert both.where("text IS NULL OR text <> source_text").count() == 0


def test_similar_documents_leave_one_row_each(spark):
    a, b, c, d = ("".join(f"{name}{k} " for k in range(30)) for name in "abcd")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (5, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (2, b), (3, c), (None, d), (5, None), (5, "")])


def test_pipeline_samples_several_segmentations_of_a_text(spark):
    docs = spark.createDataFrame([(1, "several ways to write these words"), (2, None)], "doc_id long, text string")
    found = corpus_pipeline.sample_segmentations(spark, docs, "").collect()
    assert sorted((r.doc_id, r.sample) for r in found) == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1)]
    assert len({tuple(r.ids) for r in found}) == 5


def test_pipeline_stages(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    result = corpus_pipeline.run(spark, tables)
    assert set(result.columns) == {"doc_id", "sample", "ids", "log_prob", "inclusion"}
    kept = result.select("doc_id").distinct()
    assert 0 < kept.count() < docs.count()
    assert kept.join(docs, "doc_id", "left_anti").count() == 0
