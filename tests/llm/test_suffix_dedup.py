"""Repeated strings against a plain count of all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers_llm import SCHEMA, odd_texts, table
from twinflow.llm import suffix_dedup
from twinflow.llm.common import texts_of


def plain(texts: dict[int, bytes], length: int) -> dict[int, tuple]:
    seen = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    result = {}
    for doc, text in texts.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result[doc] = (len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return result


@pytest.mark.parametrize("run", [100_000, 150])
def test_repeated_strings_go(spark, monkeypatch, run):
    monkeypatch.setattr(suffix_dedup, "RUN", run)
    rng = random.Random(run)
    shared = "".join(rng.choice("abcdé ") for _ in range(500))
    texts = odd_texts() + [f"{rng.random()}" + shared[a:a + rng.randint(90, 230)] + f"{rng.random()}" for a in range(0, 270, 9)]
    docs = table(spark, texts)
    expected = plain({r.doc_id: (r.text or "").encode() for r in docs.collect()}, 100)
    got = {r.doc_id: tuple(r)[1:5] for r in suffix_dedup.remove_repeated_strings(docs, 100).collect()}
    assert got == expected


def test_rows_that_share_or_lack_an_id(spark):
    passage = "".join(random.Random(3).choices("abcdef ", k=150))
    texts = [passage, "x" + passage, "short", "only here " + "".join(random.Random(4).choices("uvw", k=150))]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[2]), (None, texts[3])], "doc_id long, text string")
    got = sorted((r.n_bytes, r.n_removed) for r in suffix_dedup.remove_repeated_strings(docs, 100).collect())
    assert got == [(5, 0), (150, 150), (151, 150), (160, 0)]


def test_merge_keeps_order_and_prefixes():
    rng = random.Random(1)
    runs = [sorted({bytes(rng.choices(b"ab", k=8)) for _ in range(rng.randint(1, 40))}) for _ in range(5)]
    coded = [suffix_dedup.front_code(np.frombuffer(b"".join(r), np.uint8).reshape(-1, 8)) for r in runs]
    merged = list(suffix_dedup.merge_runs(coded, 8))
    strings = [runs[r][i] for r, i, _ in merged]
    assert strings == sorted(s for r in runs for s in r)
    for (*_, shared), a, b in zip(merged[1:], strings, strings[1:]):
        assert shared == next((i for i in range(8) if a[i] != b[i]), 8)


def test_joins_send_small_texts(spark):
    texts = texts_of(table(spark, odd_texts())).select("doc_id", F.col("doc_id").alias("key"), F.col("text").cast("binary").alias("text"))
    small = suffix_dedup.packed(texts).cache()
    sent, whole = small.agg(F.sum(F.length("text")), F.sum("size")).first()
    assert sent < whole / 2
    back = small.mapInArrow(suffix_dedup.unpacked, texts.schema)
    assert sorted(back.collect()) == sorted(texts.collect())


def test_no_rows(spark):
    assert suffix_dedup.remove_repeated_strings(spark.createDataFrame([], SCHEMA)).count() == 0
