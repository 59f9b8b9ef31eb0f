"""Leaked benchmark items against full scores of all items."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from helpers_llm import SCHEMA, odd_texts, table, words
from twinflow.llm import decontaminate as D


def test_search_finds_all_items_above_the_threshold():
    rng = random.Random(3)
    rows = [(i, words(rng, rng.randint(3, 40), 90), words(rng, 5, 90)) for i in range(150)]
    df = Counter(w for _, q, a in rows for w in set(f"{q} {a}".split()))
    index = D.ItemIndex(rows, df, len(rows), 25)
    for _ in range(200):
        terms = sorted({index.vocabulary[w] for w in words(rng, 30, 90).split() if w in index.vocabulary})
        full = Counter()
        for term in terms:
            for item, score in zip(index.docs[term], index.scores[term]):
                full[item] += score
        assert dict(index.search(terms, 0.5)) == pytest.approx({i: s for i, s in full.items() if s >= 0.5})


def test_leaks(spark):
    rng = random.Random(5)
    items = [(i, words(rng, 25, 5000), words(rng, 6, 5000)) for i in range(30)] + [(30, None, None), (31, "", "")]
    planted = {i: f"{words(rng, rng.randint(0, 300), 5000)} {q.upper()}, {a}. {words(rng, 50, 5000)}" for i, q, a in items[:12]}
    halves = [f"{q} {words(rng, 30, 5000)}" for _, q, _ in items[12:20]]  # the question without its answer
    docs = table(spark, odd_texts() + halves + list(planted.values()))
    known = spark.createDataFrame(items, "item_id long, question string, answer string")
    by_text = {r.text: r.doc_id for r in docs.collect()}
    expected = {(by_text[t], i) for i, t in planted.items()}
    assert {(r.doc_id, r.item_id) for r in D.leaks(docs, known).collect()} == expected
    assert {(r.doc_id, r.item_id) for r in D.leaks(docs, known, shard_words=200).collect()} == expected
    assert D.leaks(spark.createDataFrame([], SCHEMA), known).count() == D.leaks(docs, known.limit(0)).count() == 0
