"""Exact duplicates, found with counting quotient filters that merge without loss."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinflow.llm.common import lowered, stored, texts_of

#: A fingerprint is a quotient of 24 bits, which places it, and a stored remainder of 32 bits.
QUOTIENT_BITS, REMAINDER_BITS = 24, 32


def pack_filter(prints: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """A counting quotient filter: occupied quotients, run lengths, remainders, counters.

    ``prints`` are sorted and distinct. Each occupied quotient has one run of
    sorted remainders, each with its counter.
    """
    quotients, runs = np.unique(prints >> REMAINDER_BITS, return_counts=True)
    return [quotients.astype("<u4").tobytes(), runs.astype("<u4").tobytes(),
            prints.astype("<u4").tobytes(), counts.astype("<u8").tobytes()]


def unpack_filter(quotients: bytes, runs: bytes, remainders: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a filter in order, and their counts."""
    high = np.repeat(np.frombuffer(quotients, "<u4").astype(np.int64), np.frombuffer(runs, "<u4"))
    return (high << REMAINDER_BITS) | np.frombuffer(remainders, "<u4"), np.frombuffer(counts, "<u8").astype(np.int64)


def merge_filters(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One filter with the summed counts of all; no fingerprint is lost or blurred."""
    prints, counts = (np.concatenate(x) for x in zip(*filters))
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], prints[1:] != prints[:-1])))
    return prints[first], np.add.reduceat(counts, first)


def filter_rows(prints: np.ndarray, counts: np.ndarray, slices: int) -> pa.RecordBatch:
    """One partition's filter as rows, one for each of ``slices`` ranges of quotients."""
    cuts = ((np.arange(slices + 1) << QUOTIENT_BITS) // slices) << REMAINDER_BITS
    ends = np.searchsorted(prints, cuts)
    rows = [(i, *pack_filter(prints[a:b], counts[a:b])) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))],
                                      ["slice", "quotients", "runs", "remainders", "counts"])


def merged_counts(filters: DataFrame, least: int = 1) -> DataFrame:
    """``(fingerprint, times)`` of all partitions' filters together, from ``least`` times on.

    A range's filters merge in one task. A fingerprint that a third of all rows
    share arrives there once per partition.
    """
    def merge(table: pa.Table) -> pa.Table:
        prints, counts = merge_filters([unpack_filter(*row) for row in zip(*(c.to_pylist() for c in table.columns[1:]))])
        return pa.table({"fingerprint": prints[counts >= least], "times": counts[counts >= least]})

    return filters.groupBy("slice").applyInArrow(merge, "fingerprint long, times long")


FILTER = "slice int, quotients binary, runs binary, remainders binary, counts binary"


def repeated_fingerprints(prints: DataFrame, slices: int) -> DataFrame:
    """``(fingerprint)``: those that ``prints`` holds more than once."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.unique(b.column(0).to_numpy(), return_counts=True) for b in batches if b.num_rows]
        if parts:
            yield filter_rows(*merge_filters(parts), slices)

    return merged_counts(prints.mapInArrow(build, FILTER), least=2).select("fingerprint")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``: one row per document.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. Of equal texts the row with the largest ``doc_id`` stays. Only
    texts whose fingerprint occurs more than once are compared, and those are
    grouped by their bytes, so a shared fingerprint alone never drops a row.
    A row without ``doc_id`` is kept only if its text has no row with one.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = 64 - QUOTIENT_BITS - REMAINDER_BITS
        for batch in batches:
            texts = lowered(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([xxhash.xxh3_64_intdigest(t) >> shift for t in texts], pa.int64()),
                 pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], ["doc_id", "fingerprint", "digest"])

    texts = texts_of(docs)
    prints = stored(texts.mapInArrow(hashed, "doc_id long, fingerprint long, digest binary"))
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    suspects = prints.join(repeated_fingerprints(prints.select("fingerprint"), slices), "fingerprint", "left_semi")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    groups = (texts.join(suspects.select("doc_id"), texts["doc_id"].eqNullSafe(suspects["doc_id"]), "left_semi")
              .groupBy(F.translate("text", upper, lower).alias("same"))
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select(F.unhex(F.sha2("same", 256)).alias("digest"), "keep_id", "group_size"))
    return (prints.join(groups, "digest", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
