"""Prepares a text corpus for training: from raw documents to packed sequences.

The stages drop poor text, clean and check the rest line by line, keep one of
each group of near copies, mask credentials, and pack what remains. Each takes
and returns documents (doc_id, text, lang, source, n_chars); the last one returns
the place of each piece in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import jobs, line_rules, quality_model, secret_scan, simhash
from carelens.session import fresh_path
from carelens.sources.sinks import write_and_reload
from carelens.sources.tables import table_path


def _with_text(docs: DataFrame, text) -> DataFrame:
    """The documents with a new text and its length, their columns unchanged."""
    changed = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents that the quality classifier scores as good text."""
    jobs.short_batches(spark)
    model = jobs.learn_quality(spark, docs, data_dir)
    return docs.where(quality_model.quality_score(F.col("text"), model) >= jobs.GOOD_FROM)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes failed lines out and drops documents that the line rules reject."""
    jobs.short_batches(spark)
    judged = docs.withColumn("_kept_text", line_rules.kept_text(F.col("text"))).where("_kept_text is not null")
    return _with_text(judged, F.col("_kept_text")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the least id of each group of near copies; one row, if that is repeated."""
    jobs.short_batches(spark)
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    keyed = docs.withColumn("_key", key)
    groups = simhash.near_copies(keyed, id_column="_key", shingle=3, distance=3)
    first = groups.where("_key = component_id").select("_key")
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks credentials inside the texts; every document stays."""
    jobs.short_batches(spark)
    return _with_text(docs, secret_scan.masked_text(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2048."""
    jobs.short_batches(spark)
    return jobs.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_text),
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents, each to what the one before has written."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, data_dir), fresh_path(spark, name.replace(" ", "_")))
    return docs
