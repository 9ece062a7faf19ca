"""Ready-to-run corpus jobs. Each takes (spark, source_dir), the folder with one <table>.parquet per table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.contamination import find_contamination
from cohortlens.llm.languages import predict_languages
from cohortlens.llm.mixing import mix_sources
from cohortlens.llm.near_duplicates import near_duplicates
from cohortlens.llm.quality import judge_quality
from cohortlens.llm.search import search
from cohortlens.llm.sharding import kd_shards
from cohortlens.llm.text_likelihood import score_texts
from cohortlens.llm.toxicity import score_toxicity
from cohortlens.llm.warc import read_warc, write_warc
from cohortlens.session import shared_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fold(doc_id: str, folds: int, which: int) -> Column:
    """Whether a document is in one of so many parts of the corpus, by a checksum of its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)) == which


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names or units."""
    return find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's predicted language; a quarter of the documents is held out of learning."""
    docs = _table(spark, source_dir, "documents").withColumn("held_out", fold("doc_id", 4, 2))
    return predict_languages(docs, ~F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score")


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's log-probability; a fifth of the documents is held out of learning."""
    return score_texts(_table(spark, source_dir, "documents"), fold("doc_id", 5, 1))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics and the verdict of rules learned from the labelled documents."""
    return judge_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of exact and near copies among the documents."""
    return near_duplicates(_table(spark, source_dir, "documents"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty shards of near equal bytes."""
    shards = kd_shards(_table(spark, source_dir, "documents"))
    return shards.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages in a new folder of the shared folder, and read the records back."""
    manifest = write_warc(_table(spark, source_dir, "pages"), f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}")
    return read_warc(spark, manifest).drop("payload")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often a mix by source weights takes each document."""
    return mix_sources(_table(spark, source_dir, "documents"))


def benchmark_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that match each benchmark item best, to look through for leaks that no copy gives away."""
    return search(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic; the labels of a third of the documents are held out of learning."""
    scored = score_toxicity(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"), ~fold("doc_id", 3, 1))
    return scored.select("doc_id", fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
