"""Prepare raw documents for language-model training, stage by stage.

Each stage takes (spark, docs, source_dir) and works on all that the one before
kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.joins import join_null_safe
from cohortlens.llm.contamination import find_contamination
from cohortlens.llm.languages import UNDETERMINED, predict_languages
from cohortlens.llm.mixing import mix_sources
from cohortlens.llm.near_duplicates import near_duplicates
from cohortlens.llm.sharding import kd_shards
from cohortlens.llm.storage import broadcast_if_small, settled
from cohortlens.session import new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without text in any language, and fill in missing languages."""
    known = predict_languages(docs.select(F.struct("*").alias("doc"), "text", "lang"), F.lit(True)).where(F.col("lang_pred") != UNDETERMINED)
    return known.select(*(F.coalesce("lang", "lang_pred").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """docs without the ids in rejected; whole texts stay where they are unless the ids are very many."""
    ids = settled(rejected.select("doc_id").distinct())
    return docs.join(broadcast_if_small(ids), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each class of copies, which are alike by 80% or more."""
    return _without(docs, near_duplicates(docs, percent=80).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return _without(docs, find_contamination(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents so that sources reach their target weights: a row for each time one is taken."""
    copies = mix_sources(docs).where("copies > 0").groupBy("doc_id", "source").agg(F.max("copies").alias("copies"))
    taken = join_null_safe(docs.select(F.struct("*").alias("doc"), "doc_id", "source"), copies, ["doc_id", "source"])
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with the shard and slot of each row, ready to be written shard by shard.

    Rows of one document are copies that the mix made, so a text is sent once to all its slots.
    """
    new = ["size", "text_crc32", "shard", "slot"]
    slots = kd_shards(docs).groupBy("doc_id").agg(F.collect_list(F.struct(*new)).alias("slots"))
    texts = docs.select("doc_id", F.struct(*(c for c in docs.columns if c not in new)).alias("doc")).dropDuplicates(["doc_id"])
    return join_null_safe(texts, slots, ["doc_id"]).select("doc", F.inline("slots")).select("doc.*", *new)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def _stored(docs: DataFrame, name: str) -> DataFrame:
    """docs, written as a table to a new folder under the shared one and read back."""
    folder = new_run_dir(docs.sparkSession, f"corpus-{name.replace(' ', '-')}")
    docs.write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table; each but the last leaves its rows as a table, which the next one reads."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, source_dir)
        if number < len(STAGES):
            docs = _stored(docs, name)
    return docs
