"""Language-model scores by a probabilistic suffix tree over words, beside word frequencies.

A state of the tree is a context: the last one to ``depth`` words. Every context
that occurs twice is a candidate, so the tree grows with the corpus. It is
retained if it predicts its next words better than its own end does, each
occurrence judged by all the others (a divergence test). A word's probability
comes from the longest retained context before it.

The tree is never in one place. Texts are read in runs of a few megabytes. A run
asks for the counts of its distinct word sequences, in ranges of their hashes, and
the sums over all runs come back to it. Longer sequences are asked for only where
the shorter context occurs often enough. With its count each context gets a place
in its range, which is shorter than its hash and names it in later questions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinflow.llm.common import by_text_size, stored

#: Times that a context must occur in the training texts.
LEAST = 2
#: Bits that a context must save over its own end, on all its occurrences.
MIN_GAIN = 10
#: Gains are summed as whole parts of a bit, so that sums don't depend on their order.
PARTS = 1024
#: Bytes of text in a run, and of the runs that a task holds at a time.
RUN_BYTES = 4 << 20
#: Joins the hashes of neighbouring words.
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Sequences of two words and more are told apart by the upper 48 bits of their hash.
UPPER = np.uint64(0xFFFFFFFFFFFF0000)


def to_planes(numbers: np.ndarray, kind: str = "<i8") -> bytes:
    """Compressed: all lowest bytes, then all next ones, and so on; most of the upper ones are zero."""
    numbers = np.ascontiguousarray(numbers, kind)
    return zstandard.ZstdCompressor(1).compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T))


def from_planes(data: bytes, kind: str = "<i8") -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).ravel()


def to_steps(ascending: np.ndarray, kind: str = "<u8") -> bytes:
    """Ascending numbers as their differences."""
    return to_planes(np.diff(ascending, prepend=ascending.dtype.type(0)), kind)


def from_steps(data: bytes, kind: str = "<u8") -> np.ndarray:
    return np.cumsum(from_planes(data, kind), dtype=kind)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, ascending; a place of each; and for each place the number of its key."""
    order = np.argsort(keys).astype(np.int32)
    ascending, number = keys[order], np.empty(len(keys), np.int32)
    new = np.concatenate(([True], ascending[1:] != ascending[:-1]))[:len(keys)]
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    return ascending[new], order[new], number


class Sequences(NamedTuple):
    """The word sequences of one length in a run; their keys are numbered in ascending order."""

    ends: np.ndarray  # where they end
    some: np.ndarray  # one of the ends for each key
    key_at: np.ndarray  # number of the key at each token, where one ends
    times: np.ndarray | None  # in all training texts, by key; None if not asked yet


class Run:
    """Some texts, and what the answers so far tell of their word sequences.

    ``answers`` has by number of the question what each range of keys answered: the sums, whether
    this run alone stands for all that have the sequence, and the places of contexts in the range.
    Of the sequences, those of up to ``counted`` words have their counts.
    Questions 1 to ``longest`` are about the counts of sequences of so many words, the
    next ones about the different words that follow each, then their gains.
    """

    def __init__(self, row: dict, answers: dict[int, list[dict]], counted: int, longest: int):
        self.answers, self.longest = answers, longest
        hashes = np.frombuffer(row["hashes"], "<u8")
        tokens = np.concatenate((np.zeros(1, "<u4"), from_planes(row["tokens"], "<u4")))  # an end stands before the first text
        lengths = from_planes(row["lengths"])
        self.starts = np.cumsum([1, *lengths[:-1]])
        self.learns = np.concatenate(([False], np.repeat(np.frombuffer(row["learns"], bool), lengths)))
        place = np.arange(len(tokens), dtype=np.int32) - np.concatenate(([0], np.repeat(self.starts, lengths))).astype(np.int32)
        words = value = hashes[tokens]
        asked, self.sequences = np.ones(len(tokens), bool), []
        for size in range(1, longest + 1):
            if size > 1:
                before = self.sequences[-1]
                frequent = asked & np.append(before.times >= LEAST, False)[before.key_at]
                asked = np.concatenate(([False], frequent[:-1])) & (place >= size - 2)
                value = np.concatenate((np.zeros(1, "<u8"), value[:-1]))
                value *= STEP
                value += words
            ends = np.flatnonzero(asked).astype(np.int32)
            if size > 1:
                self.keys, some, number = grouped(value[ends] & UPPER)
            else:  # each word of the run is known to be another one
                self.keys, some, number = grouped(hashes)
                number = number[tokens]
            key_at = np.zeros(len(tokens), np.int32)
            key_at[ends] = number
            self.sequences.append(Sequences(ends, ends[some], key_at, self.sums(size) if size <= counted else None))
            if size > counted:
                break

    def sums(self, question: int) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.int64), *(from_planes(a["sums"]) for a in self.answers.get(question, []))])

    def stands(self, question: int, count: int) -> np.ndarray:
        """Whether this run alone stands for all that have the sequence, by key."""
        found = [np.unpackbits(np.frombuffer(a["stands"], np.uint8), count=a["n"]) for a in self.answers.get(question, [])]
        return np.concatenate([np.zeros(0, np.uint8), *found]).astype(bool)

    def question(self, number: int, cuts: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
        """By range of keys: its number, the keys or the places of contexts, and this run's share of their sums."""
        if number <= self.longest:
            found = self.sequences[number - 1]
            shares = np.bincount(found.key_at[found.ends], self.learns[found.ends], len(found.some))
            ends = [0, *np.searchsorted(self.keys, cuts).tolist(), len(self.keys)]
            yield from ((i, to_steps(self.keys[a:b]), to_planes(shares[a:b])) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b)
            return
        size = (number - self.longest - 1) % (self.longest - 1) + 1
        context, longer = self.sequences[size - 1], self.sequences[size]
        if number < 2 * self.longest:
            shares = np.bincount(context.key_at[longer.some[self.stands(size + 1, len(longer.some))] - 1], minlength=len(context.some))
        else:
            shares = self.gains[size - 1]
        shares, end = shares[context.times >= LEAST], 0
        for answer in self.answers.get(size, []):
            start, end = end, end + answer["n_contexts"]
            if start < end:
                yield answer["part"], answer["places"], to_planes(shares[start:end])

    def of_contexts(self, first_question: int, size: int) -> np.ndarray:
        """Answers about contexts of ``size`` words, by key."""
        context = self.sequences[size - 1]
        result = np.zeros(len(context.some), np.int64)
        result[context.times >= LEAST] = self.sums(first_question + size)
        return result

    def chances(self, total: int, distinct: int, without_itself: bool) -> Iterator[tuple[Sequences, np.ndarray, np.ndarray, np.ndarray]]:
        """By length of context: the contexts, the places after them, and the chance there by the shorter and by this context.

        ``without_itself``: as if the place itself had not been learnt from.
        """
        own, words = int(without_itself), self.sequences[0]
        chance = (np.maximum(words.times[words.key_at] - own, 0) + 0.5) / (max(total - own, 0) + 0.5 * (distinct + 1))
        yield words, np.arange(len(chance)), chance, chance
        for size in range(1, self.longest):
            context, longer = self.sequences[size - 1], self.sequences[size]
            at = longer.ends[self.learns[longer.ends]] if without_itself else longer.ends
            times, key = longer.times[longer.key_at[at]], context.key_at[at - 1]
            variety = self.of_contexts(self.longest, size)[key] - (own & (times == 1))
            shorter = chance[at]
            chance[at] = (times - own + variety * shorter) / (context.times[key] - own + variety)
            yield context, at, shorter, chance[at]

    def learn_gains(self, total: int, distinct: int) -> None:
        """What each context saves over its own end, in parts of a bit."""
        self.gains, steps = [], self.chances(total, distinct, True)
        next(steps)
        for context, at, shorter, chance in steps:
            saved = np.rint(np.log2(chance / shorter) * PARTS)
            self.gains.append(np.bincount(context.key_at[at - 1], saved, len(context.some)))

    def scores(self, total: int, distinct: int) -> list[np.ndarray]:
        """By text: tokens, known tokens, and log10 by word frequency and by the tree."""
        steps = self.chances(total, distinct, False)
        words, _, chance, _ = next(steps)
        base, best = np.log10(chance), chance.copy()
        for size, (context, at, _, chance) in enumerate(steps, 1):
            retained = self.of_contexts(2 * self.longest - 1, size)[context.key_at[at - 1]] > 0
            best[at[retained]] = chance[retained]
        return [np.add.reduceat(x, self.starts) for x in (np.ones(len(base), np.int64), (words.times[words.key_at] > 0).astype(np.int64), base, np.log10(best))]


RUN = "run string, doc_ids array<long>, learns binary, lengths binary, tokens binary, hashes binary"


def numbered(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Tokens of each text, all tokens as numbers of their words, and the words; the end of a text is word 0."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    split = pc.ascii_split_whitespace(trimmed.filter(pc.not_equal(trimmed, "")))
    lengths = np.ones(len(texts), np.int64)
    lengths[pc.not_equal(trimmed, "").to_numpy(zero_copy_only=False)] += pc.list_value_length(split).to_numpy()
    words = split.flatten().dictionary_encode()
    tokens, is_word = np.zeros(lengths.sum(), "<u4"), np.ones(lengths.sum(), bool)
    is_word[np.cumsum(lengths) - 1] = False
    tokens[is_word] = words.indices.to_numpy() + 1
    return lengths, tokens, [b"", *words.dictionary.cast(pa.binary()).to_pylist()]


def read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of their words."""
    for batch in by_text_size(batches, "text", RUN_BYTES * 4 // 3):
        lengths, tokens, words = numbered(batch.column("text"))
        row = {"run": uuid.uuid4().hex, "doc_ids": batch.column("doc_id").to_pylist(),
               "learns": np.array(batch.column("learns").to_pylist(), bool).tobytes(), "lengths": to_planes(lengths),
               "tokens": to_planes(tokens, "<u4"), "hashes": np.array([xxhash.xxh3_64_intdigest(w) for w in words], "<u8").tobytes()}
        kinds = [pa.string(), pa.list_(pa.int64()), *[pa.binary()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row.values(), kinds)], list(row))


ANSWER = "run string, slice long, n int, sums binary, stands binary, n_contexts int, places binary, total long, distinct long"


def sum_sequences(table: pa.Table) -> pa.Table:
    """One range of hashes: sums over all runs, for each key one run that has it in a training text, and the contexts' places."""
    keys = [from_steps(k) for k in table["keys"].to_pylist()]
    shares = np.concatenate([from_planes(s) for s in table["shares"].to_pylist()])
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    distinct, _, at = grouped(np.concatenate(keys))
    sums = np.bincount(at, shares, len(distinct)).astype(np.int64)
    one, having = np.full(len(distinct), -1), np.flatnonzero(shares)
    one[at[having]] = having
    first = np.zeros(len(at), bool)
    first[one[one >= 0]] = True
    place, contexts = np.cumsum(sums >= LEAST) - 1, [x[sums[x] >= LEAST] for x in np.split(at, cuts)]
    once = [1] + [0] * (len(keys) - 1)  # the range's own sums are in one row
    return pa.table({"run": table["run"], "slice": table["slice"], "n": pa.array([len(k) for k in keys], pa.int32()),
                     "sums": [to_planes(x) for x in np.split(sums[at], cuts)], "stands": [np.packbits(x).tobytes() for x in np.split(first, cuts)],
                     "n_contexts": pa.array([len(x) for x in contexts], pa.int32()), "places": [to_steps(place[x], "<u4") for x in contexts],
                     "total": [int(sums.sum()) * f for f in once], "distinct": [int((sums > 0).sum()) * f for f in once]})


def sum_contexts(table: pa.Table, *, least: int | None = None) -> pa.Table:
    """Sums over all runs for the contexts of one range, or whether they reach ``least``."""
    places = [from_steps(k, "<u4") for k in table["keys"].to_pylist()]
    shares = np.concatenate([from_planes(s) for s in table["shares"].to_pylist()])
    sums = np.bincount(np.concatenate(places), shares).astype(np.int64)
    sums = sums if least is None else (sums >= least).astype(np.int64)
    none, zeros = pa.array([b""] * len(places)), np.zeros(len(places), np.int64)
    return pa.table({"run": table["run"], "slice": table["slice"], "n": pa.array([len(k) for k in places], pa.int32()),
                     "sums": [to_planes(sums[x]) for x in places], "stands": none, "n_contexts": zeros.astype(np.int32), "places": none,
                     "total": zeros, "distinct": zeros})


def stored_by_run(df: DataFrame) -> DataFrame:
    """Stored, and still known to be partitioned by run, which adaptive planning would forget.

    Python gets a run or two at a time, however many a partition has.
    """
    conf = df.sparkSession.conf
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.execution.arrow.maxBytesPerBatch": str(RUN_BYTES)}
    before = {name: conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        return stored(df.select("*"))
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def score_texts(docs: DataFrame, learns: Column, depth: int = 3) -> DataFrame:
    """Score every document by models of those for which ``learns`` is true.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are words in lower case (A-Z) and one end per text. ``base_score`` is the
    log10 probability by word frequency, ``score`` that of the suffix tree with
    contexts of up to ``depth`` words. Unknown words count as one word in both. Null and empty
    texts have the end alone. ``doc_id`` should be unique; rows without one are
    left out of the result.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"),
                        F.coalesce(learns, F.lit(False)).alias("learns")).where("doc_id is not null")
    parts, longest = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), depth + 1
    runs = stored_by_run(texts.mapInArrow(read_runs, RUN).repartition(parts, "run"))
    slices = max(parts, runs.count() // 2)  # each has the keys of about two runs
    cuts = np.array([(i << 64) // slices for i in range(1, slices)], np.uint64)
    total = distinct = 0

    def known(batches: Iterator[pa.RecordBatch], counted: int = longest) -> Iterator[tuple[dict, Run]]:
        for batch in batches:
            for i in range(batch.num_rows):
                row, answers = batch.slice(i, 1).to_pylist()[0], {}
                for got in row.pop("got", None) or []:
                    question, part = divmod(got["slice"], slices)
                    answers.setdefault(question, []).append(got | {"part": part})
                yield row, Run(row, answers, counted, longest)

    def ask(questions: range, total: int, distinct: int):
        def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, run in known(batches, min(questions[0] - 1, longest)):
                if questions[-1] >= 2 * longest:
                    run.learn_gains(total, distinct)
                for question in questions:
                    rows = [(question * slices + i, row["run"], keys, shares) for i, keys, shares in run.question(question, cuts)]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.string(), pa.binary(), pa.binary()))],
                                                         ["slice", "run", "keys", "shares"])
        return asked

    def sum_of(questions: range):
        if questions[0] <= longest:
            return sum_sequences
        return sum_contexts if questions[0] < 2 * longest else lambda table: sum_contexts(table, least=MIN_GAIN * PARTS)

    answers = []

    def with_answers() -> DataFrame:
        """Each run with all answers so far; they lie together already, so nothing is shuffled."""
        joined = runs
        for i, got in enumerate(answers):
            joined = joined.join(got.select("run", F.col("got").alias(f"got{i}")), "run", "left")
        given = [F.coalesce(f"got{i}", F.array()) for i in range(len(answers))]
        return joined.select(*runs.columns, F.concat(*given).alias("got")) if answers else runs

    for questions in (*(range(q, q + 1) for q in range(1, longest + 1)), range(longest + 1, 2 * longest), range(2 * longest, 3 * longest - 1)):
        asked = with_answers().mapInArrow(ask(questions, total, distinct), "slice long, run string, keys binary, shares binary")
        summed = asked.groupBy("slice").applyInArrow(sum_of(questions), ANSWER)
        answers.append(stored_by_run(summed.groupBy("run").agg(
            F.sort_array(F.collect_list(F.struct("slice", "n", "sums", "stands", "n_contexts", "places"))).alias("got"), F.sum("total").alias("total"), F.sum("distinct").alias("distinct"))))
        if len(answers) == 1:
            total, distinct = (x or 0 for x in answers[0].agg(F.sum("total"), F.sum("distinct")).first())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, run in known(batches):
            tokens, in_training, base, tree = run.scores(total, distinct)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(tokens), pa.array(in_training), pa.array(np.full(len(tokens), total, np.int64)),
                 pa.array(base), pa.array(tree)], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return stored_by_run(with_answers().mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
