"""Misspelled terms against plain edit distances, and scores of held-out texts. The terms are made up."""

from __future__ import annotations

import random

from helpers_llm import SCHEMA, table, words
from twinflow.llm import toxicity as T


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(2)
    entries = ["zorgle", "zorbl", "blat", "mippet"]
    automaton = T.LexiconAutomaton([*entries, "quix*"])
    for _ in range(4000):
        word = list(rng.choice([*entries, "xx"]))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(word) + 1)
            word[at:at + rng.randint(0, 1)] = rng.choice(["", "z", "b", "e"])
        near = {e: distance("".join(word), e) for e in entries}
        allowed = [d for e, d in near.items() if d <= (len(e) >= T.FUZZY_LETTERS)]
        found = automaton.match("".join(word))
        assert (found and found[1]) == (min(allowed) if allowed else None), word
    assert automaton.match("quixotic") == ("quix*", 0) and automaton.match("qui") is None


def test_held_out_texts(spark):
    rng = random.Random(6)
    bad = ["zorgle", "mippet", "blattor"]
    texts, toxic = [], []
    for i in range(400):
        toxic.append(int(i % 4 == 0))
        texts.append(f"{words(rng, 20)} {rng.choice(bad) if toxic[-1] else 'fine'} {words(rng, 20)}")
    docs = table(spark, [*texts, "you zorglle", "", None])
    ids = [r.doc_id for r in docs.orderBy("rank").collect()]
    labels = spark.createDataFrame(list(zip(ids[:300], toxic)), "doc_id long, toxic int")
    got = {r.doc_id: r for r in T.toxicity(docs, T.train(docs, labels)).collect()}
    assert len(got) == len(ids) and all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].predicted for i in ids[300:400]] == toxic[300:]
    assert got[ids[400]].score > got[ids[401]].score == got[ids[402]].score
    nothing = T.train(docs, labels.limit(0))
    assert all(r.predicted == 0 for r in T.toxicity(docs, nothing).collect())
    assert T.toxicity(spark.createDataFrame([], SCHEMA), nothing).count() == 0
