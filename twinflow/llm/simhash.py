"""Near-duplicate documents by SimHash fingerprints that share blocks of bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinflow.llm.common import components, lowered, stored, texts_of

SEED = 42
#: Rows of one block that are compared at once; a larger block is dealt out in tiles.
TILE = 2048


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64 bits, each set if more than half of the shingles' hashes have it set."""
    words = text.split()
    if not words:
        return 0
    joined, k = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)``: the 64 bits as a signed long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in lowered(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return texts_of(docs).mapInArrow(hashed, "doc_id long, fingerprint long")


def _block_keys(max_bits: int, agree: int) -> list[tuple[int, int]]:
    """(number, mask) for each choice of ``agree`` blocks of ``max_bits + agree``.

    Prints at most ``max_bits`` apart differ in at most so many blocks, so they
    agree on all bits of at least one mask.
    """
    edges = np.linspace(0, 64, max_bits + agree + 1).round().astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [(i, sum(chosen)) for i, chosen in enumerate(combinations(blocks, agree))]


def near_links(prints: DataFrame, max_bits: int = 4, agree: int = 3) -> DataFrame:
    """``(a, b)``: links that connect all prints within ``max_bits`` of each other.

    ``prints`` has distinct longs in ``fingerprint`` and their node in ``node``.
    Prints meet where they agree on a choice of blocks. A block with more
    than ``TILE`` of them is cut into tiles and each pair of tiles compared on
    its own, so none is skipped and none grows. Each comparison passes on a
    forest of links, not all pairs.
    """
    masks = _block_keys(max_bits, agree)

    def signed(x: int) -> int:
        return x - (1 << 64) if x >> 63 else x

    keyed = prints.select("node", "fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(m)))) for i, m in masks])).alias("block"))
    crowds = keyed.groupBy("block").agg(F.count("*").alias("rows")).where("rows > 1")
    tiles = F.ceil(F.col("rows") / TILE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    dealt = (keyed.join(crowds, "block").withColumn("tiles", tiles).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("block", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "fingerprint", "node"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; the last group of a batch waits for the next."""
        rest = None
        for batch in batches:
            cols = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            rest = cols if rest is None else [np.concatenate(x) for x in zip(rest, cols)]
            block, x, y = rest[:3]
            last = np.flatnonzero((block != block[-1]) | (x != x[-1]) | (y != y[-1]))
            if len(last):
                cut = last[-1] + 1
                yield _compare([c[:cut] for c in rest], max_bits)
                rest = [c[cut:] for c in rest]
        if rest is not None:
            yield _compare(rest, max_bits)

    return (dealt.repartition("block", "x", "y").sortWithinPartitions("block", "x", "y")
            .mapInArrow(linked, "a long, b long").distinct())


def _compare(cols: list[np.ndarray], max_bits: int) -> pa.RecordBatch:
    """Links within the groups of sorted rows, without those that earlier ones imply."""
    block, x, y, prints, node = cols
    n = len(block)
    change = np.flatnonzero((block[1:] != block[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])) + 1
    ends = np.repeat(np.append(change, n), np.diff(np.concatenate(([0], change, [n]))))
    prints, label, found = prints.view(np.uint64), np.arange(n), []
    left, step = np.arange(n), 0
    while True:
        step += 1
        left = left[left + step < ends[left]]
        if not len(left):
            break
        close = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits]
        close = close[label[close] != label[close + step]]
        if len(close):
            found.append((close, close + step))
            one, two = label[close], label[close + step]
            parent = np.arange(n)
            parent[np.maximum(one, two)] = np.minimum(one, two)
            while (parent[parent] != parent).any():
                parent = parent[parent]
            label = parent[label]
    a = np.concatenate([f[0] for f in found]) if found else np.zeros(0, int)
    b = np.concatenate([f[1] for f in found]) if found else np.zeros(0, int)
    return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents link when their fingerprints differ in at most ``max_bits`` of 64
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links. Texts
    without words have the fingerprint 0 and link like any other. Equal
    fingerprints meet before any comparison, so a group of copies costs one
    row. Rows without ``doc_id`` are returned with their fingerprint; they take the
    component of an equal fingerprint, or null.
    """
    prints = stored(fingerprints(docs, shingle_words))
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    found = components(near_links(nodes.where("node is not null"), max_bits))
    labels = (nodes.join(found, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(labels, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
