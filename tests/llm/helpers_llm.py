"""Small document tables for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, fingerprint string, `rank` int"


def words(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    """Made-up words from a small vocabulary, most of them from its start."""
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n))


def odd_texts(seed: int = 7) -> list[str | None]:
    """Empty, null, blank, very long and repeated texts, near copies and shared passages; made up for the tests."""
    rng = random.Random(seed)
    base, passage = [words(rng, rng.randint(1, 120)) for _ in range(40)], words(rng, 70)
    near = [b.replace("w1 ", "w2 ", 1) + " x" for b in base[:10]]
    shared = [f"{b} {passage} {words(rng, 20)}" for b in base[:8]]
    return [None, "", "", " \n\t ", "A", "a", "é É", words(rng, 9000), "a" * 900, *base, *base[:12], base[0].upper(),
            *near, *shared, passage, "line one\nline two\n" * 5]


def table(spark, texts: list[str | None]):
    """Documents with columns whose names the operators also use; doc_ids are not in order."""
    rows = [(i * 7919 % 100_003, t, None if i % 3 else "s", "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
