"""Repeated runs of lines against a brute force over all runs."""

from __future__ import annotations

import random

import pytest

from helpers_llm import SCHEMA, table
from twinflow.llm import line_dedup


def plain(texts: dict[int, str], min_words: int) -> dict[int, str]:
    """Every run of lines at every place; all but the first place lose it."""
    first, cut = {}, {i: set() for i in texts}
    for doc in sorted(texts):
        lines = texts[doc].split("\n")
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if sum(len(x.split()) for x in run) >= min_words and first.setdefault(run, (doc, start)) != (doc, start):
                    cut[doc].update(range(start, end))
    return {i: "\n".join(x for at, x in enumerate(t.split("\n")) if at not in cut[i]) for i, t in texts.items()}


@pytest.mark.parametrize("min_words", [1, 6])
def test_later_copies_of_runs_go(spark, min_words):
    rng = random.Random(min_words)
    pool = ["", "a", "b c", "d e f", "one two three four", "x y z w v u t", "é ü"]
    texts = ["\n".join(rng.choice(pool) if rng.random() < 0.7 else f"own{rng.random()} line" for _ in range(rng.randint(1, 14))) for _ in range(30)]
    texts += [texts[3], "p q r s\n" * 9, "", None]
    docs = table(spark, texts)
    expected = plain({r.doc_id: r.text or "" for r in docs.collect()}, min_words)
    got = line_dedup.remove_repeated_lines(docs, min_words)
    assert got.columns == [*docs.columns, "removed"]
    rows = got.collect()
    assert len(rows) == len(texts) and sum(r.text is None for r in rows) == 1
    assert {r.doc_id: r.text or "" for r in rows} == expected


def test_no_rows_and_no_ids(spark):
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(None, "a b\nc d", "", "", 1), (None, "a b\nc d", "", "", 1)], SCHEMA)
    assert [r.text for r in line_dedup.remove_repeated_lines(rows, 1).collect()] == ["a b\nc d"] * 2
