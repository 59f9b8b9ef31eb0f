"""What the corpus operators share: reading texts, storing steps, linking rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinflow.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts_of(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(doc_id, text)`` of every row; a null text counts as empty.

    Operators start from these two columns, so other columns of the input,
    whatever their names, never meet the ones an operator adds.
    """
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"),
                       F.coalesce(docs[text], F.lit("")).alias("text"))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later steps read it several times, and a lost executor costs no
    recomputation. Spark's context cleaner deletes the files once no DataFrame
    refers to them, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def lowered(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text with A-Z in lower case and all else unchanged."""
    return pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()


def by_text_size(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one row.

    ``column`` has the texts, or their sizes.
    """
    for batch in batches:
        start = size = 0
        sizes = batch.column(column)
        for row, n in enumerate((sizes if pa.types.is_integer(sizes.type) else pc.binary_length(sizes)).to_pylist()):
            if size and size + (n or 0) > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += n or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, component)``: the smallest node that each node of ``edges`` reaches.

    ``edges`` has two long columns, ``a`` and ``b``. Alternating star
    contraction: each round links every node's larger neighbours, then its
    smaller ones, to the smallest neighbour. Every path shrinks by a constant
    factor, and only minima per node are shuffled, so a hub needs no task of
    its own.
    """
    def to_smallest(pairs: DataFrame, larger: bool) -> DataFrame:
        """``pairs``: (u, v), v a neighbour of u; links u's chosen neighbours to its smallest."""
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        met = pairs.join(least, "u")
        if larger:
            met = met.where("v > u")
        links = met.select(F.col("v").alias("a"), F.col("m").alias("b"))
        if not larger:
            links = links.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return links.where("a <> b").distinct()

    def state(links: DataFrame):
        return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = state(links)
    for _ in range(max_rounds):
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
        both = both.unionByName(both.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = to_smallest(both, larger=True)
        links = stored(to_smallest(links.select(F.col("a").alias("u"), F.col("b").alias("v")), larger=False))
        after = state(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = after
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
