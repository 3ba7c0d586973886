"""A corpus pipeline from raw documents to sampled token sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder with the tables, and returns a DataFrame. :func:`run` writes every
result as Parquet in the shared work folder and reads it back for the next
stage, so a failure repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import fuzzy_lines, jaccard_join, mixing, quality, segmentation
from tidewater.llm.components import aggregate_for_join
from tidewater.session import discarded_work, look_up_rows, new_work_dir, number_rows, ship_package
from tidewater.sources.tables import table_path

MIN_QUALITY = 0.3
# Distinct segmentations of each text, so that a model sees more than one way to write its words.
SAMPLES = 4


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def settled(stage: Stage) -> Stage:
    """A stage that writes its result before it returns, so that its many work tables can be deleted by then."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        path = new_work_dir(spark, stage.__name__)
        with discarded_work(spark):
            stage(spark, docs, tables_dir).write.parquet(path, compression="zstd")
        return spark.read.parquet(path)

    return run


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects."""
    ship_package(spark)
    model = quality.train_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    score = quality.quality_score(quality.text_statistics("text"), model)
    return docs.where(score >= MIN_QUALITY)


@settled
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of similar lines in the whole corpus."""
    ship_package(spark)
    return fuzzy_lines.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


@settled
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of similar documents: one with the smallest id, or with none if no row has an id."""
    ship_package(spark)
    rows = number_rows(docs, "similar-rows")
    texts = rows.select("row", F.col("doc.text").alias("text"))
    groups = jaccard_join.similar_documents(texts, width=5, percent=80, doc_id="row").select(F.col("doc_id").alias("row"), "component_id")
    shared = groups.where("row <> component_id").select("component_id").distinct()
    members = groups.join(shared, "component_id").join(rows.select("row", F.col("doc.doc_id").alias("doc_id")), "row")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    first = aggregate_for_join(members, "component_id", F.min(order).alias("first"))
    extra = members.join(first, "component_id").where(F.col("row") != F.col("first.row"))
    found = look_up_rows(rows, extra.select("row", F.lit(True).alias("extra")), "extra")
    return found.where("extra IS NULL").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources, at most twice as often as those of the largest; none is lost."""
    mixed = mixing.mix_sources(docs, max_repeats=2.0)
    rows = F.array_repeat(F.struct(*docs.columns), F.col("copies").cast("int"))
    return mixed.select(F.explode(rows).alias("row")).select("row.*")


def sample_segmentations(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text as up to ``SAMPLES`` distinct random segmentations."""
    ship_package(spark)
    return segmentation.sample_segmentations(docs, samples=SAMPLES)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("similar_documents", keep_one_of_similar),
    ("mixing", mix_sources),
    ("segmentation", sample_segmentations),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents and return the last result."""
    path = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        with discarded_work(spark):
            stage(spark, docs, tables_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
