"""Word statistics and the suffix tree against plain counts, and on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from helpers_llm import SCHEMA, odd_texts, table
from twinflow.llm import suffix_tree_lm as lm


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def plain_scores(texts: list[str | None], learnt: list[str | None], depth: int) -> list[float]:
    """A suffix tree in dictionaries: contexts are tuples of words, an end stands before each text."""
    after, gains = defaultdict(Counter), Counter()
    for text in learnt:
        read = [b"", *tokens(text)]
        for i in range(1, len(read)):
            for size in range(min(i, depth) + 1):
                after[tuple(read[i - size:i])][read[i]] += 1
    n, v = after[()].total(), len(after[()])

    def chances(before: tuple, word: bytes, own: int) -> list[float]:
        result = [(max(after[()][word] - own, 0) + 0.5) / (n - own + 0.5 * (v + 1))]
        for size in range(1, len(before) + 1):
            follow = after.get(before[len(before) - size:], Counter())
            if follow.total() < lm.LEAST:
                break
            variety = len(follow) - (own and follow[word] == 1)
            result.append((follow[word] - own + variety * result[-1]) / (follow.total() - own + variety))
        return result

    def walk(text: str | None, own: int):
        read = [b"", *tokens(text)]
        for i in range(1, len(read)):
            before = tuple(read[max(0, i - depth):i])
            yield before, chances(before, read[i], own)

    for text in learnt:
        for before, found in walk(text, 1):
            for size in range(1, len(found)):
                gains[before[len(before) - size:]] += math.log2(found[size] / found[size - 1])
    return [sum(math.log10(found[max(s for s in range(len(found)) if s == 0 or gains[before[len(before) - s:]] >= lm.MIN_GAIN)])
                for before, found in walk(text, 0)) for text in texts]


def test_scores(spark):
    rng = random.Random(4)
    follow = {f"w{i}": rng.choices([f"w{j}" for j in range(60)], k=3) for i in range(60)}  # made-up words with habits

    def chain(length: int) -> str:
        read = ["w0"]
        while len(read) < length:
            read.append(rng.choice(follow[read[-1]]))
        return " ".join(read)

    texts = odd_texts() + [chain(60) for _ in range(120)]
    docs = table(spark, texts)
    rows = docs.withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 5 == 1).collect()
    counts = Counter(t for r in rows if not r.held for t in tokens(r.text))
    n, v = sum(counts.values()), len(counts)
    expected = dict(zip((r.doc_id for r in rows), plain_scores([r.text for r in rows], [r.text for r in rows if not r.held], 3)))
    got = {r.doc_id: r for r in lm.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 != 1).collect()}
    assert len(got) == len(texts)
    better = []
    for row in rows:
        own, result = tokens(row.text), got[row.doc_id]
        assert (result.n_tokens, result.n_known, result.train_tokens) == (len(own), sum(t in counts for t in own), n)
        assert result.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own))
        assert result.score == pytest.approx(expected[row.doc_id])
        if row.held and row.rank >= len(odd_texts()):
            better.append(result.score > result.base_score)
    assert len(better) > 10 and all(better)


def test_texts_that_occur_twice_stand_out(spark):
    """Contexts that occur twice are enough, however large the rest is."""
    rng = random.Random(5)
    texts = [" ".join(f"w{int(3000 * rng.random() ** 2)}" for _ in range(80)) for _ in range(300)]
    got = lm.score_texts(table(spark, texts + texts[:5]), F.lit(True)).orderBy("doc_id").collect()
    twice = {i * 7919 % 100_003 for i in [*range(5), *range(300, 305)]}
    gain = {r.doc_id: r.score - r.base_score for r in got}
    assert min(gain[i] for i in twice) > max(g for i, g in gain.items() if i not in twice)


def test_few_runs_at_a_time(spark):
    """However many runs a partition has, a task holds a few megabytes of them."""
    def rows_at_once(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    before = spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    runs = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), F.lit(1 << 20)).alias("tokens"))
    got = [r.n for r in lm.stored_by_run(runs.mapInArrow(rows_at_once, "n long")).collect()]
    assert sum(got) == 40 and max(got) <= 2 * lm.RUN_BYTES >> 20
    assert before == (spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch"))


def test_tokens():
    texts = ["", " \n\t ", "A b  a", "\x0b\x0cq\x1cz\x85 É\u00a0e ", "x\x00y \x00", "a"]
    lengths, numbers, words = lm.numbered(pa.array(texts))
    assert len(set(words)) == len(words)
    assert [[words[i] for i in part] for part in np.split(numbers, np.cumsum(lengths)[:-1])] == [tokens(t) for t in texts]


def test_no_rows(spark):
    assert lm.score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    one = lm.score_texts(table(spark, ["a b"]), F.lit(False)).collect()
    assert (one[0].n_tokens, one[0].n_known, one[0].train_tokens) == (3, 0, 0)
