"""Removes every byte that lies in a long string occurring more than once.

Strings of ``length`` bytes that begin at each place of each text are sorted, and
equal neighbours are repeated. Most places never reach the sort. Each string is
known by its window's anchor, the gram in it with the least hash; anchors that
occur once rule their strings out, and anchors that occur again in the same
surroundings rule them in. One copy of such surroundings, and all that occur
once, are judged again in short blocks. What is left is sorted in runs, sent with shared prefixes left out, and merged by
loser trees that remember how long a prefix two strings share and compare only
what follows.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinflow.llm.common import by_text_size, stored, texts_of

#: Bytes of a gram: a power of two.
GRAM = 64
#: Suffixes of one sorted run.
RUN = 100_000
#: Neighbouring strings that are judged together after their anchors.
BLOCK = 8
_MARKS = "key long, first long, strings long, common long, around long"


def packed(texts: DataFrame) -> DataFrame:
    """``texts`` with every ``text`` compressed, and its ``size``: joins then store a third less on disk."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=1)
        for batch in by_text_size(batches, "text"):
            ids, keys, data = batch.columns
            small = pa.array([codec.compress(text, asbytes=True) for text in data.to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([ids, keys, small, pc.binary_length(data)], ["doc_id", "key", "text", "size"])

    return texts.select("doc_id", "key", "text").mapInArrow(pack, "doc_id long, key long, text binary, size int")


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole texts of :func:`packed` again, a few megabytes at a time and without ``size``."""
    for batch in by_text_size(batches, "size"):
        data = [pa.decompress(text, size, "zstd", asbytes=True) for text, size in zip(batch["text"].to_pylist(), batch["size"].to_pylist())]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(data, pa.binary())).drop_columns(["size"])


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each place on, by doubling."""
    hashes, size = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while size < GRAM and len(hashes) > size:
        hashes = hashes[:-size] * np.uint64(0xC2B2AE3D27D4EB4F) + (hashes[size:] ^ (hashes[size:] >> np.uint64(29)))
        hashes ^= hashes >> np.uint64(32)
        size *= 2
    return hashes if size == GRAM else hashes[:0]


def digest(text: bytes) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def anchors(text: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """``(first, strings, gram, at)``: runs of strings with one anchor, ``gram``, at place ``at``."""
    width = length - GRAM + 1
    hashes = gram_hashes(np.frombuffer(text, np.uint8))
    if len(hashes) < width:
        return
    # The place in the low half makes the leftmost of equal hashes the least.
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[:size - width], least[width - size:])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    firsts = np.concatenate(([0], np.flatnonzero(at[1:] != at[:-1]) + 1))
    places = at[firsts]
    for first, end, gram, place in zip(firsts.tolist(), [*firsts[1:].tolist(), len(at)], hashes[places].view(np.int64).tolist(), places.tolist()):
        yield first, end - first, gram, place


def blocks(text: bytes, length: int, first: int, strings: int, at: int) -> Iterator[tuple[int, int, int, int]]:
    """``(first, strings, common, around)``: a run of strings in blocks, counted from its anchor.

    ``common`` is a hash of the bytes that all strings of a whole block share, so
    equal strings have it in common wherever their runs begin and end.
    """
    last = first + strings - 1
    for high in range(at - (at - last) // BLOCK * BLOCK, first - 1, -BLOCK):
        low = high - BLOCK + 1
        start, end = max(low, first), min(high, last)
        if start <= end:
            yield start, end - start + 1, digest(text[high:low + length]), digest(text[start:end + length])


def judge(marks: DataFrame) -> DataFrame:
    """``(key, sure, open)``: runs of strings that occur again, and runs to look at closer.

    Strings can only be equal where ``common`` is. Runs with the same bytes
    ``around`` them are repeated as a whole; one of them stays open if others share
    only ``common`` with it.
    """
    again = marks.groupBy("common").count().where("count > 1").select("common")
    met = stored(marks.join(again, "common"))
    alike = met.groupBy("common", "around").agg(F.count("*").alias("times"), F.min(F.struct("key", "first")).alias("witness"))
    mixed = alike.groupBy("common").agg((F.count("*") > 1).alias("mixed"))
    place, closer = F.struct("first", "strings"), (F.col("times") == 1) | (F.struct("key", "first") == F.col("witness"))
    return stored(met.join(alike.join(mixed, "common"), ["common", "around"]).groupBy("key").agg(
        F.collect_set(F.when(F.col("times") > 1, place)).alias("sure"), F.collect_set(F.when(F.col("mixed") & closer, place)).alias("open")))


def front_code(strings: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Sorted strings as the lengths of the prefixes shared with the one before, and the rest."""
    differ = np.ones((len(strings), strings.shape[1] + 1), bool)
    differ[1:, :-1] = strings[1:] != strings[:-1]
    shared = differ.argmax(axis=1)
    shared[:1] = 0
    return shared.astype("<u4"), strings[np.arange(strings.shape[1]) >= shared[:, None]].tobytes()


def merge_runs(runs: list[tuple[np.ndarray, bytes]], length: int) -> Iterator[tuple[int, int, int]]:
    """``(run, place, shared)`` of all runs' strings in order; ``shared`` with the one before.

    A contender holds the prefix it shares with the last winner. Of two, the one
    that shares more comes first; only if they share equally much are the
    bytes after that compared.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    shared = [r[0].tolist() for r in runs]
    place, read = [0] * len(runs), [0] * len(runs)
    text: list[bytes | None] = [r[1][:length] for r in runs] + [None] * (leaves - len(runs))
    read = [length] * len(runs)
    known = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows the prefix it shares with the winner."""
        one, two = text[a], text[b]
        if one is None or two is None:
            return (a, b) if two is None else (b, a)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        at = known[a]
        while at < length and one[at] == two[at]:
            at += 1
        first, second = (a, b) if at == length or one[at] < two[at] else (b, a)
        known[second] = at
        return first, second

    losers, winners = [0] * leaves, [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if leaves > 1 else 0
    while text[best] is not None:
        yield best, place[best], known[best]
        place[best] += 1
        if place[best] < len(shared[best]):
            same = shared[best][place[best]]
            text[best] = text[best][:same] + runs[best][1][read[best]:read[best] + length - same]
            read[best] += length - same
            known[best] = same
        else:
            text[best] = None
        node = (best + leaves) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def repeated_suffixes(docs: DataFrame, length: int, slices: int) -> DataFrame:
    """``(key, starts)``: places where a string begins that begins elsewhere too.

    ``docs`` has ``key``, the :func:`packed` ``text`` and ``size``, and ``open``, the
    runs of places to judge, as structs of ``first`` and ``strings``. Equal strings
    of one run travel once.
    """
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            ids, starts, parts, size = [], [], [], 0
            for key, text, places in zip(*(c.to_pylist() for c in batch.select(["key", "text", "open"]).columns)):
                data = np.frombuffer(text, np.uint8)
                views = np.lib.stride_tricks.sliding_window_view(data, length)
                for p in places:
                    ids.append(np.full(p["strings"], key, np.int64))
                    starts.append(np.arange(p["first"], p["first"] + p["strings"]))
                    parts.append(views[p["first"]:p["first"] + p["strings"]])
                    size += p["strings"]
                    if size >= RUN:
                        yield sorted_run(ids, starts, parts)
                        ids, starts, parts, size = [], [], [], 0
            if size:
                yield sorted_run(ids, starts, parts)

    def sorted_run(ids, starts, parts) -> pa.RecordBatch:
        ids, starts, strings, run, rows = np.concatenate(ids), np.concatenate(starts), np.concatenate(parts), uuid.uuid4().hex, []
        # Equal strings go to one slice, whatever follows their first bytes.
        slice_of = np.array([xxhash.xxh3_64_intdigest(s) % slices for s in np.ascontiguousarray(strings[:, :32])])
        for part in np.unique(slice_of):
            own = np.flatnonzero(slice_of == part)
            own = own[np.argsort(strings[own].view(f"S{length}").ravel(), kind="stable")]
            shared, _ = front_code(strings[own])
            new = shared < length
            distinct, rest = front_code(strings[own[new]])
            # Strings from neighbouring places overlap, so what is sent packs well.
            rows.append((run, int(part), distinct.tobytes(), pa.compress(rest, "zstd", asbytes=True), np.diff(np.append(np.flatnonzero(new), len(own))).astype("<u4").tobytes(),
                         *(pa.compress(x[own].astype("<i8").tobytes(), "zstd", asbytes=True) for x in (ids, starts))))
        kinds = [pa.string(), pa.int32(), *[pa.binary()] * 5]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["run", "slice", "shared", "rest", "times", "ids", "starts"])

    def merge(table: pa.Table) -> pa.Table:
        shared = [np.frombuffer(s, "<u4") for s in table["shared"].to_pylist()]
        found = [np.frombuffer(t, "<u4") > 1 for t in table["times"].to_pylist()]
        rests = [pa.decompress(r, int(length * len(s) - s.sum()), "zstd", asbytes=True) for r, s in zip(table["rest"].to_pylist(), shared)]
        before = None
        for run, place, same in merge_runs(list(zip(shared, rests)), length):
            if same == length:
                found[run][place] = found[before[0]][before[1]] = True
            before = run, place
        return pa.table({"run": table["run"], "slice": table["slice"], "found": [f.tobytes() for f in found]})

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for times, ids, starts, found in zip(*(c.to_pylist() for c in batch.columns)):
                hit = np.repeat(np.frombuffer(found, bool), np.frombuffer(times, "<u4"))
                ids, starts = (np.frombuffer(pa.decompress(x, 8 * len(hit), "zstd", asbytes=True), "<i8")[hit] for x in (ids, starts))
                order = np.argsort(ids, kind="stable")
                owners, at = np.unique(ids[order], return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array([s.tolist() for s in np.split(starts[order], at[1:])][:len(owners)], pa.list_(pa.int64()))],
                                                 ["key", "starts"])

    runs = stored(docs.mapInArrow(sort, "run string, slice int, shared binary, rest binary, times binary, ids binary, starts binary"))
    merged = runs.select("run", "slice", "shared", "rest", "times").groupBy("slice").applyInArrow(merge, "run string, slice int, found binary")
    return (runs.join(merged, ["run", "slice"]).select("times", "ids", "starts", "found").mapInArrow(places, "key long, starts array<long>")
            .groupBy("key").agg(F.flatten(F.collect_list("starts")).alias("starts")))


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)``: one row per document.

    Every byte covered by a string of ``length`` bytes that also begins anywhere
    else, in the same text or another, goes; no copy stays. ``kept`` has the other
    bytes, ``n_spans`` counts the runs removed. Null counts as an empty text. Rows
    may lack a ``doc_id`` or share one; each is a text of its own. ``length`` must be
    at least ``GRAM``.
    """
    # Rows with one key have one text, and so the same places.
    texts = texts_of(docs).select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.col("text").cast("binary").alias("text"))
    small = packed(texts)

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of strings with one anchor; where ``open`` is given, those runs in blocks."""
        for batch in by_text_size(batches, "text", 2 << 20):
            rows = []
            for key, data, *places in zip(*(c.to_pylist() for c in batch.columns)):
                if places:
                    chosen = {p["first"] for p in places[0]}
                    rows += [(key, *b) for first, strings, _, at in anchors(data, length) if first in chosen for b in blocks(data, length, first, strings, at)]
                else:
                    rows += [(key, first, strings, gram, digest(data[first:first + strings - 1 + length])) for first, strings, gram, _ in anchors(data, length)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)],
                                             ["key", "first", "strings", "common", "around"])

    def still_open(judged: DataFrame) -> DataFrame:
        return small.drop("doc_id").join(judged.where(F.size("open") > 0).select("key", "open"), "key")

    # Finding anchors again costs less than storing those that occur once.
    runs = judge(texts.select("key", "text").mapInArrow(marks, _MARKS))
    parts = judge(still_open(runs).mapInArrow(lambda batches: marks(unpacked(batches)), _MARKS))
    slices = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = repeated_suffixes(still_open(parts), length, slices)
    cuts = (runs.select("key", "sure").join(parts.select("key", F.col("sure").alias("more")), "key", "left").join(found, "key", "left")
            .select(F.col("key").alias("cut_key"), F.concat("sure", F.coalesce("more", F.array())).alias("sure"), "starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            rows = []
            for doc, text, sure, starts in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(text, np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                for p in sure or []:
                    edges[p["first"]] += 1
                    edges[p["first"] + p["strings"] - 1 + length] -= 1
                at = np.array(starts or [], np.int64)
                edges[at] += 1
                np.subtract.at(edges, at + length, 1)
                gone = np.cumsum(edges)[:-1] > 0
                kept = data[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((doc, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = [*[pa.int64()] * 4, pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return (small.join(cuts, small["key"] == cuts["cut_key"], "left").select("doc_id", "text", "size", "sure", "starts")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
