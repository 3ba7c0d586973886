"""The text operators applied to whole tables of a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import exact_dedup, fuzzy_lines, jaccard_join, language, mixing, page_text, quality, secret_scan, segmentation, vector_graph
from tidewater.session import ship_package
from tidewater.sources.tables import table_path

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one fold of five, by a checksum of its id.

    A document without an id is held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out fold."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    model = quality.train_quality(docs, labels)
    scored = docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        quality.quality_score(quality.text_statistics("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts by kind and the spans, those of fixed patterns as a digest too."""
    docs = table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans(spark, F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        count("random").alias("n_random"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"), digest_all=True)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fold."""
    docs = table(spark, tables_dir, "documents")
    samples = language.language_samples(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        language.identify_language(F.col("text"), samples).alias("found"),
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document occurs in a mix as large as the corpus that repeats no source more than twice as often as another."""
    docs = table(spark, tables_dir, "documents").withColumn("tokens", mixing.word_count(F.col("text")))
    budget = docs.agg(F.sum("tokens")).first()[0]
    mixed = mixing.mix_sources(docs.select("doc_id", "source", "tokens"), tokens=F.col("tokens"), max_repeats=2.0, budget=budget)
    return mixed.select("doc_id", "source", "tokens", "copies")


def document_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return jaccard_join.similar_documents(table(spark, tables_dir, "documents"), width=4, percent=85)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with text of its own, without the lines that another document or an earlier line holds."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return fuzzy_lines.drop_repeated_lines(docs)


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct random segmentations of every document, each with the text that it decodes to."""
    return segmentation.sample_segmentations(table(spark, tables_dir, "documents"), decoded=True)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", page_text.main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate links and groups of all embeddings."""
    return vector_graph.near_vectors(table(spark, tables_dir, "embeddings"))
