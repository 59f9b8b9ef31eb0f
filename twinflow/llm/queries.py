"""The corpus operators over tables in a folder: one function ``(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinflow.llm.common import read_table
from twinflow.llm import (decontaminate, exact_dedup, line_dedup, packing, personal_data, piece_encoding, simhash, source_divergence,
                          suffix_dedup, suffix_tree_lm, toxicity, whitening)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_path(), capacity=4096, end_id=1)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group of documents at most 4 bits apart."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, with labels of a third of the documents held out from training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.toxicity(docs, model, threshold=0.7).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the item and where it begins."""
    items = decontaminate.as_questions(read_table(spark, folder, "benchmark"))
    return decontaminate.leaks(read_table(spark, folder, "documents"), items)


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without later copies of repeated runs of lines."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, min_words=50)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's e-mail and IP addresses, card and phone numbers, and identifiers found by context."""
    return personal_data.personal_data(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, by models that a fifth of the documents did not train."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = suffix_tree_lm.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    return suffix_dedup.remove_repeated_strings(read_table(spark, folder, "documents"), length=200).drop("kept")


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    encoded = piece_encoding.encode_texts(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete embedding along the 32 main components of all of them, each with unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), count=32)


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of a language lie apart by their terms, and the terms that mark each source."""
    return source_divergence.divergence(read_table(spark, folder, "documents"), min_docs=30, top=50)
