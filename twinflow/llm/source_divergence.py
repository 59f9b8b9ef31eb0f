"""How the word use of each source departs from its language and from other sources.

Texts are factored into whitespace chunks, most of which repeat across documents:
a block of documents keeps its distinct chunks and, packed in one value, how
often each document holds each of them. Every globally distinct chunk is split
into terms once, the terms return to the blocks that hold the chunk, and a block
adds up distinct documents and occurrences per term. A frequent chunk therefore
costs one row a block, not one a document.

All arithmetic is on integers. A term's share of a source is
``1 + floor(10^9 * (count + 5) / (total + 5 * terms))``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinflow.llm.common import by_text_size, stored
from twinflow.session import remove_folder, stage, stage_folder

#: Letters and all characters beyond ASCII; white space never lies inside a term.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Up to this many sources are sent to every task; more are joined by a shuffle.
FEW_SOURCES = 100_000
#: A block ends at this many pairs of a document and a chunk it holds.
BLOCK_PAIRS = 4_000_000
#: Bytes of text whose chunks are told apart at once.
BATCH_BYTES = 4 << 20
SHARE_SCALE = 1_000_000_000
_ZSTD = "zstd"


class _Numbers(dict):
    """Numbers keys from 0 as they are first asked for."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


def _packed(raw: bytes) -> tuple[bytes, int]:
    return pa.compress(raw, codec="zstd", asbytes=True), len(raw)


def _unpacked(packed: bytes, size: int) -> bytes:
    return pa.decompress(packed, decompressed_size=size, codec="zstd", asbytes=True)


def _packed_numbers(numbers: np.ndarray) -> tuple[bytes, int]:
    """Small differences of 32-bit numbers, equal bytes side by side, which compress well."""
    steps = np.diff(numbers, prepend=0).astype("<i4")
    return _packed(steps.view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked_numbers(packed: bytes, size: int) -> np.ndarray:
    steps = np.frombuffer(_unpacked(packed, size), np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("<i4").ravel(), dtype=np.int32)


_BLOCK = ("block long, langs array<string>, numbers array<int>, n_docs int, n_pairs int, "
          "chunks binary, chunks_size long, counts binary, counts_size long")


def _held_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct chunks of some texts; ``text * 2^32 + chunk`` of each chunk a text holds, by number; and how often."""
    split = pc.ascii_split_whitespace(texts)
    text = np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())
    # White space at the ends of a text leaves empty chunks.
    filled = pc.greater(pc.binary_length(split.flatten()), 0)
    coded = split.flatten().filter(filled).dictionary_encode()
    text = text[filled.to_numpy(zero_copy_only=False)]
    return coded.dictionary, *np.unique((text << 32) + coded.indices.to_numpy(), return_counts=True)


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: their distinct chunks and, packed, how often each document holds them."""
    def row(groups, of_doc, found, keys, counts) -> pa.RecordBatch:
        coded = pa.concat_arrays(found).dictionary_encode()
        key, of_doc = np.concatenate(keys), np.concatenate(of_doc)
        # Of each document, chunks in the order of their places.
        key = (key >> 32 << 32) + coded.indices.to_numpy()[key & 0xFFFFFFFF]
        order = np.argsort(key)
        key, count = key[order], np.concatenate(counts)[order]
        numbers = np.concatenate([of_doc, np.bincount(key >> 32, minlength=len(of_doc)), key & 0xFFFFFFFF, count]).astype(np.int32)
        chunks = b"\n".join(coded.dictionary.cast(pa.binary()).to_pylist())
        values = [uuid.uuid4().int >> 65, [g[0] for g in groups], [g[1] for g in groups], len(of_doc), len(key),
                  *_packed(chunks), *_packed_numbers(numbers)]
        kinds = [pa.int64(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.int32(), pa.int32(),
                 pa.binary(), pa.int64(), pa.binary(), pa.int64()]
        names = [column.split()[0] for column in _BLOCK.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    def block():
        return _Numbers(), [], [], [], []

    state, docs, chunks, pairs = block(), 0, 0, 0
    for batch in by_text_size(batches, "text", BATCH_BYTES):
        waiting = [batch]
        while waiting:
            part = waiting.pop()
            distinct, key, count = _held_chunks(part.column("text"))
            ends = pairs + np.cumsum(np.bincount(key >> 32, minlength=part.num_rows))
            full = int(np.searchsorted(ends, BLOCK_PAIRS)) + 1
            if full < part.num_rows:  # the block ends within this part
                waiting += [part.slice(full), part.slice(0, full)]
                continue
            groups, of_doc, found, keys, counts = state
            of_doc.append(np.fromiter(map(groups.__getitem__, zip(part.column("lang").to_pylist(), part.column("number").to_pylist())), np.int32))
            found.append(distinct)
            keys.append(key + (docs << 32) + chunks)
            counts.append(count)
            docs, chunks, pairs = docs + part.num_rows, chunks + len(distinct), pairs + len(key)
            if pairs >= BLOCK_PAIRS:
                yield row(*state)
                state, docs, chunks, pairs = block(), 0, 0, 0
    if docs:
        yield row(*state)


def _list_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(block, place, chunk)`` of every distinct chunk of each block."""
    for batch in batches:
        for row in batch.to_pylist():
            chunks = _unpacked(row["chunks"], row["chunks_size"]).split(b"\n") if row["n_pairs"] else []
            for at in range(0, len(chunks), 50_000):
                part = pa.array(chunks[at:at + 50_000], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]] * len(part), pa.int64()),
                                                  pa.array(range(at, at + len(part)), pa.int32()), part], ["block", "place", "chunk"])


def _split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by chunk to rows with the chunk's terms, joined by spaces.

    Each run of equal chunks is split once. Chunks that are one term as they stand give no row.
    """
    last, last_terms = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        chunks = batch.column("chunk")
        new = np.ones(batch.num_rows, bool)
        new[1:] = pc.not_equal(chunks[1:], chunks[:-1]).to_numpy(zero_copy_only=False)
        distinct = chunks.filter(pa.array(new)).cast(pa.binary()).to_pylist()
        # Lower case of bytes is that of A-Z only.
        terms = [last_terms if c == last else b" ".join(TERM.findall(c)).lower() for c in distinct]
        last, last_terms = distinct[-1], terms[-1]
        split = pa.array([None if t == c else t for t, c in zip(terms, distinct)], pa.binary()).cast(pa.string())
        rows = pa.RecordBatch.from_arrays([batch.column("block"), batch.column("place"), split.take(pa.array(np.cumsum(new) - 1))],
                                          ["block", "place", "terms"])
        yield rows.filter(pc.is_valid(rows.column("terms")))


_COUNTS = "lang string, term string, n_docs long, entries array<long>"


def _count_terms(blocks: pa.Table, split: pa.Table) -> pa.Table:
    """One block's documents per language and term, and its occurrences per source, as ``number * 2^32 + occurrences``."""
    block = blocks.to_pylist()[0] if blocks.num_rows else {"n_pairs": 0}
    kinds = pa.schema([("lang", pa.string()), ("term", pa.string()), ("n_docs", pa.int64()), ("entries", pa.list_(pa.int64()))])
    if not block["n_pairs"]:
        return kinds.empty_table()
    docs, pairs = block["n_docs"], block["n_pairs"]
    numbers = _unpacked_numbers(block["counts"], block["counts_size"])
    of_doc, held, places, counts = np.split(numbers, [docs, 2 * docs, 2 * docs + pairs])
    chunks = pa.array(_unpacked(block["chunks"], block["chunks_size"]).split(b"\n"), pa.binary()).cast(pa.string())
    # A chunk is its own term unless it was split; all terms get numbers, chunks first.
    changed = split.column("terms").combine_chunks()
    parts = pc.split_pattern(changed, " ")
    coded = pa.concat_arrays([chunks, parts.flatten()]).dictionary_encode()
    terms, vocabulary = coded.indices.to_numpy(), coded.dictionary
    first, lengths = np.arange(len(chunks), dtype=np.int32), np.ones(len(chunks), np.int32)
    at = split.column("place").to_numpy()
    first[at] = len(chunks) + parts.offsets.to_numpy()[:-1] - (parts.offsets[0].as_py() if len(parts) else 0)
    lengths[at] = np.where(pc.equal(changed, "").to_numpy(zero_copy_only=False), 0, parts.value_lengths().to_numpy())
    del chunks, coded, parts, changed

    # One entry for each term of each chunk of each document.
    times = lengths[places]
    within = np.arange(times.sum(), dtype=np.int32) - np.repeat(np.cumsum(times, dtype=np.int32) - times, times)
    within += np.repeat(first[places], times)
    key = terms[within].astype(np.int64) * docs
    del within
    key += np.repeat(np.repeat(np.arange(docs, dtype=np.int32), held), times)

    def summed(key: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(key, kind="stable")
        key = key[order]
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        return [key[starts], *(np.add.reduceat(v[order], starts, dtype=np.int64) for v in values)]

    if not len(key):
        return kinds.empty_table()
    key, count = summed(key, np.repeat(counts, times))
    # Each entry is now one document that holds the term; next, one source of a language.
    langs = pa.array(block["langs"], pa.string()).dictionary_encode()
    of_group, groups = langs.indices.to_numpy().astype(np.int64), len(block["langs"])
    group = of_doc[key % docs]
    key, count, n_docs = summed((key // docs * len(langs.dictionary) + of_group[group]) * groups + group, count, np.ones(len(key), np.int32))
    entries = (np.array(block["numbers"], np.int64)[key % groups] << 32) + count
    key //= groups
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    return pa.table([langs.dictionary.take(pa.array(key[starts] % len(langs.dictionary))),
                     vocabulary.take(pa.array(key[starts] // len(langs.dictionary))), pa.array(np.add.reduceat(n_docs, starts)),
                     pa.ListArray.from_arrays(pa.array(np.r_[starts, len(key)], pa.int32()), pa.array(entries))], schema=kinds)


def term_counts(texts: DataFrame, min_docs: int = 30) -> DataFrame:
    """``(lang, number, term, n)``: how often each source has the terms that ``min_docs`` documents of its language hold.

    ``texts`` has ``lang``, ``number`` (of the source within its language) and ``text``.
    """
    spark = texts.sparkSession
    folder = stage_folder(spark, f"chunks-{uuid.uuid4().hex}")
    blocks = stage(texts.select("lang", "number", "text").mapInArrow(_count_chunks, _BLOCK), folder)
    chunks = (blocks.select("block", "n_pairs", "chunks", "chunks_size")
              .mapInArrow(_list_chunks, "block long, place int, chunk string"))
    split = (chunks.repartition("chunk").sortWithinPartitions("chunk")
             .mapInArrow(_split_chunks, "block long, place int, terms string"))
    counted = blocks.groupBy("block").cogroup(split.groupBy("block")).applyInArrow(_count_terms, _COUNTS)
    # One exchange serves both the sum per source and the documents per language.
    entries = counted.repartition("lang", "term").select("lang", "term", "n_docs", F.posexplode("entries").alias("i", "e"))
    kept = stored(entries.groupBy("lang", "term", F.shiftright("e", 32).cast("int").alias("number"))
                  .agg(F.sum(F.when(F.col("i") == 0, F.col("n_docs")).otherwise(0)).alias("n_docs"),
                       F.sum(F.col("e").bitwiseAND(2 ** 32 - 1)).alias("n"))
                  .withColumn("in_lang", F.sum("n_docs").over(Window.partitionBy("lang", "term")))
                  .where(F.col("in_lang") >= min_docs).select("lang", "number", "term", "n"))
    remove_folder(spark, folder)
    return kept


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, as a long; DECIMAL keeps the product exact."""
    whole = (F.lit(SHARE_SCALE).cast("decimal(10,0)") * (count + 5).cast("decimal(20,0)")).cast("decimal(38,0)")
    return F.call_function("div", whole, (total + 5 * terms).cast("decimal(20,0)")).cast("long") + 1


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of share differences between the sources of a language, over this task's terms.

    A row is one term: its shares by source number, and every source's share of an absent term.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            rows = batch.filter(pc.equal(batch.column("lang"), lang))
            absent = np.array(rows.column("absent")[0].as_py(), np.int64)
            shares = np.tile(absent, (rows.num_rows, 1))
            found = rows.column("found")
            at = np.repeat(np.arange(rows.num_rows), found.value_lengths().to_numpy())
            entries = found.flatten()
            shares[at, entries.field("number").to_numpy()] = entries.field("share").to_numpy()
            total = sums.setdefault(lang, np.zeros((len(absent), len(absent)), np.int64))
            for i in range(len(absent)):
                total[i] += np.abs(shares - shares[:, i:i + 1]).sum(0)
    for lang, total in sums.items():
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * total.size, pa.string()), pa.array(i.ravel()), pa.array(j.ravel()),
                                          pa.array(total.ravel())], ["lang", "i", "j", "value"])


def divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source apart.

    Part ``pair`` compares a source with each other source of its language: the
    sum over all kept terms of the difference of their shares. Part ``term``
    lists up to ``top`` terms that a source uses more than its language does.
    Sources without a kept term take part too; their terms all have count 0.
    An empty table gives no rows. The result has a row for each pair of sources of a
    language, so the lists of sources, one entry each, are small beside it.
    """
    texts = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    groups = stored(texts.select("lang", "source").distinct()
                    .withColumn("number", (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("int")))
    small = F.broadcast if groups.count() <= FEW_SOURCES else lambda df: df
    kept = term_counts(texts.join(small(groups), ["lang", "source"]), min_docs)
    totals = kept.groupBy("lang", "number").agg(F.sum("n").alias("total"))
    by_lang = kept.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = by_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sources = stored(groups.join(totals, ["lang", "number"], "left").join(langs, "lang", "left").select(
        "lang", "source", "number", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total")]))

    shares = kept.join(small(sources), ["lang", "number"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    absent = (sources.where("terms > 0").groupBy("lang")
              .agg(F.array_sort(F.collect_list(F.struct("number", _share(F.lit(0), F.col("total"), F.col("terms")).alias("share")))).alias("a"))
              .select("lang", F.col("a.share").alias("absent")))
    found = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "share")).alias("found"))
    sums = (found.join(small(absent), "lang").select("lang", "absent", "found")
            .mapInArrow(_pair_sums, "lang string, i long, j long, value long")
            .groupBy("lang", "i", "j").agg(F.sum("value").alias("value")))
    one, other = sources.select("lang", "source", F.col("number").alias("i")), sources.select("lang", F.col("source").alias("item"), F.col("number").alias("j"))
    pairs = (one.join(other, "lang").where("i <> j").join(sums, ["lang", "i", "j"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    lang_share = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = (shares.join(by_lang, ["lang", "term"]).withColumn("value", F.col("share") - lang_share).where("value > 0")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    best = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(best).select(
        "lang", "source", "part", "item", "value", "rank")
