"""From raw documents to packed training sequences, one stored step after another.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
one before it kept. The filters return the columns of ``docs``; the last stage
returns the packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinflow.llm import decontaminate, line_dedup, packing, simhash, toxicity
from twinflow.llm.common import read_table
from twinflow.llm.queries import tokenizer_path
from twinflow.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score 0.7 or more for toxicity, by a model of the labelled ones."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    rejected = toxicity.toxicity(docs, model, threshold=0.7).where("predicted = 1")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of repeated runs of lines; documents with no other text go."""
    cut = line_dedup.remove_repeated_lines(docs, min_words=50)
    kept = cut.where(F.col("removed").isNull() | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("removed").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast("long"))
    return kept.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest ID of each group of near copies."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = decontaminate.as_questions(read_table(spark, folder, "benchmark"))
    return docs.join(decontaminate.leaks(docs, items).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their places in sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_path(), capacity=4096, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is stored in the shared checkpoint folder."""
    docs, root = read_table(spark, folder, "documents"), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
