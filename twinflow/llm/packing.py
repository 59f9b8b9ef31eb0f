"""Packing of tokenized documents into training sequences of a fixed length.

The sequences are planned on the histogram of piece lengths alone, so the plan
is as small for a petabyte as for a megabyte. A linear program over
configurations (how many pieces of each size class share a sequence) is
solved by multiplicative weights and rounded down; what is left over fills the
gaps, longest first, each in the tightest gap that takes it.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinflow.llm.common import by_text_size, stored, texts_of

#: Words whose ids a task keeps at hand; beyond that it starts afresh.
CACHED_WORDS = 1_000_000


#: Latin letters with one composed and one lower-case form, single digits, and
#: signs but the apostrophe, which can begin an ending, and "<", which can begin a special token.
PARTS = re.compile(r"[A-Za-zÀ-ÖØ-öø-įı-ɏ]+|[0-9]|[!-&(-/:;=-@\[-`{-~]+")


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes each byte as a letter: printable ones as themselves, others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    For tokenizers that lower-case, drop white space and split letters from
    other characters, such as CLIP's: no token then spans a space, nor a
    letter and the full stop or comma after it.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def _ids(self, part: str) -> bytes:
        """A run of lower-case letters, a digit or a run of signs: the model needs no normalizer for it."""
        ids = self.parts.get(part)
        if ids is None:
            found = self.model.tokenize(part if part.isascii() else part.encode().decode("latin-1").translate(self.letters))
            ids = self.parts[part] = struct.pack(f"<{len(found)}I", *[t.id for t in found])
        return ids

    def _word(self, word: str) -> bytes:
        parts = PARTS.findall(word)
        if sum(map(len, parts)) == len(word):
            return b"".join([self._ids(p) for p in map(str.lower, parts)])
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
                self.parts.clear()
            for word in {w for w in words if w not in self.known}:
                self.known[word] = self._word(word)
            return b"".join(map(self.known.__getitem__, words))


@lru_cache(1)
def encoder(tokenizer_file: str) -> WordEncoder:
    """One per Python worker, which Spark uses for many tasks."""
    return WordEncoder(tokenizer_file)


_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Token pieces: whole documents with their end, only longer ones cut at ``capacity``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in by_text_size(batches, "text"):
            rows = [(doc, at // width, at // 4, len(part) // 4, zlib.crc32(part), *([part] if with_ids else []))
                    for doc, ids in zip(batch.column("doc_id").to_pylist(), map(encode, batch.column("text").to_pylist()))
                    for at in range(0, len(ids) + 4, width) for part in [(ids + end)[at:at + width]]]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(rows[0])])

    return texts_of(docs).mapInArrow(cut, _PIECE + ", ids binary" * with_ids)


def _price(values: np.ndarray, room: int) -> np.ndarray:
    """Knapsack: pieces per class that give the most value in ``room`` units; class k takes k + 1."""
    best, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        worth = values[:r] + best[r - 1::-1][:r]
        k = int(worth.argmax())
        if worth[k] > best[r - 1]:
            best[r], taken[r] = worth[k], k
        else:
            best[r] = best[r - 1]
    counts = np.zeros(len(values), np.int64)
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            counts[taken[room]] += 1
            room -= taken[room] + 1
    return counts


def solve_configurations(demand: np.ndarray, step: float = 0.1) -> list[tuple[np.ndarray, float]]:
    """Fractional use of configurations that covers ``demand`` pieces per class.

    Multiplicative weights for a covering program: the configuration worth most
    under the present weights is used until one of its classes has had a
    share ``step`` of its demand; the weights of served classes fall. Ends when
    each class has been served ``1 / step`` times that share, then scales back.
    """
    need = demand.astype(float)
    wanted, served = need > 0, np.zeros(len(need))
    weights, used = np.where(wanted, 1.0, 0.0), defaultdict(float)
    goal = np.log(max(2, wanted.sum())) / step
    while wanted.any() and served[wanted].min() < goal:
        prices = np.where(served < goal, weights / np.maximum(need, 1), 0)
        config = _price(prices / prices.max(), len(need))
        has = config > 0
        amount = (need[has] / config[has]).min()
        used[config.tobytes()] += amount
        served[has] += amount * config[has] / need[has]
        weights = np.where(wanted, np.exp(-step * (served - served[wanted].min())), 0)
    scale = served[wanted].min() if wanted.any() else 1
    return [(np.frombuffer(c, np.int64), x / scale) for c, x in used.items()]


class _Plan:
    """Runs of equal sequences: how often, what they hold and their free room."""

    def __init__(self, capacity: int):
        self.capacity, self.by_room, self.rooms = capacity, defaultdict(list), []

    def add(self, times: int, content: tuple, room: int) -> None:
        if times:
            if not self.by_room[room]:
                insort(self.rooms, room)
            self.by_room[room].append((times, content))

    def fit(self, length: int, count: int) -> None:
        """Place ``count`` pieces, each in the tightest gap; open sequences when none is left."""
        while count:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                each = min(count, self.capacity // length)
                self.add(count // each, ((length, each),), self.capacity - each * length)
                count %= each
                continue
            room = self.rooms[at]
            times, content = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms.pop(at)
            each = min(room // length, count)
            filled = min(times, count // each)
            self.add(times - filled, content, room)
            self.add(filled, (*content, (length, each)), room - each * length)
            count -= filled * each


def plan_sequences(histogram: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Where the r-th piece of each length goes, as runs of ranks.

    ``histogram``: pieces per length, 1 to ``capacity``. Rows of the result,
    ordered by (length, first): from rank ``first`` on, ``each`` pieces go to
    one sequence from position ``offset`` on, the next ones to the next
    sequence, beginning with ``sequence``. Its size depends on the number of
    different lengths only.
    """
    left = dict(histogram)
    plan = _Plan(capacity)
    if capacity in left:
        plan.add(left.pop(capacity), ((capacity, 1),), 0)
    unit = max(1, capacity // 256)
    classes = capacity // unit
    demand = np.zeros(classes, np.int64)
    for length, count in left.items():
        demand[min(-(-length // unit), classes) - 1] += count
    demand[:4] = 0  # the shortest pieces are worth more as filling
    ready = sorted(left)  # lengths that still have pieces

    def longest(most: int) -> int | None:
        """The longest piece left of at most ``most`` tokens."""
        at = bisect_right(ready, most)
        return ready[at - 1] if at else None

    for config, amount in sorted(solve_configurations(demand), key=lambda c: -c[1]) if demand.any() else []:
        slots = np.repeat(np.arange(1, classes + 1), config)[::-1] * unit
        times = int(amount)
        while times:  # one run for as long as the same exact lengths last
            content, room = defaultdict(int), capacity
            for at, slot in enumerate(slots, 1):
                # Room that rounding up left goes to the last piece.
                length = longest(room if at == len(slots) else min(slot, room))
                if length and left[length] > content[length]:
                    content[length] += 1
                    room -= length
            content = {length: each for length, each in content.items() if each}
            if not content or room > unit:  # its pieces have gone; the rest is left to the best fit
                break
            run = min(times, *(left[length] // each for length, each in content.items()))
            for length, each in content.items():
                left[length] -= run * each
                if not left[length]:
                    ready.remove(length)
            plan.add(run, tuple(content.items()), room)
            times -= run
    for length in sorted(left, reverse=True):
        plan.fit(length, left[length])
    rows, ranks, sequence = [], defaultdict(int), 0
    for runs in plan.by_room.values():
        for times, content in runs:
            offset = 0
            for length, each in content:
                rows.append((length, ranks[length], each, offset, sequence))
                ranks[length] += times * each
                offset += each * length
            sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "each", "offset", "sequence"), table.T))


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Pack every document's tokens into as few sequences of ``capacity`` as it can.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset`` and, if asked for, ``ids`` (little-endian 32-bit). An
    empty or null text is the end token alone. Pieces of one sequence lie side
    by side from offset 0. Equal rows are packed each on its own.
    """
    parts = stored(pieces(docs, tokenizer_file, capacity, end_id, with_ids))
    # Ranks within a length, in slices: many documents can have the same one.
    slices = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = parts.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    counts = stored(sliced.groupBy("length", "slice").agg(F.count("*").alias("rows")))
    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "slice", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    ranked = (sliced.withColumn("rank", F.row_number().over(within)).join(before, ["length", "slice"])
              .withColumn("rank", F.col("rank") - 1 + F.col("before")).drop("slice", "before"))
    # At most one row per length up to the capacity.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("rows").alias("n")).collect()}
    plan = plan_sequences(histogram, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ranks need fewer than 50 bits, lengths fit above them.
        starts = (plan["length"] << 50) | plan["first"]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            length = batch.column("length").to_numpy()
            run = np.searchsorted(starts, (length << 50) | rank, side="right") - 1
            nth = rank - plan["first"][run]
            each = plan["each"][run]
            names = [n for n in batch.schema.names if n not in ("rank", "ids")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(plan["sequence"][run] + nth // each),
                 pa.array(plan["offset"][run] + nth % each * length), *([batch.column("ids")] if with_ids else [])],
                [*names, "sequence_id", "offset", *["ids"] * with_ids])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids, "rank"]
    return ranked.select(columns).mapInArrow(place, f"{_PIECE}, sequence_id long, offset long" + ", ids binary" * with_ids)
