"""Exact and near duplicates against brute force over all pairs."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import xxhash

from helpers_llm import SCHEMA, odd_texts, table
from twinflow.llm import exact_dedup, simhash
from twinflow.llm.common import components


def ascii_lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_exact_duplicates(spark):
    docs = table(spark, odd_texts())
    groups = defaultdict(list)
    for row in docs.collect():
        groups[ascii_lower(row.text)].append(row.doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == expected


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(3)
    parts = [np.unique(rng.integers(0, 1 << 56, 500) // 10**14, return_counts=True) for _ in range(4)]
    packed = [exact_dedup.unpack_filter(*exact_dedup.pack_filter(*p)) for p in parts]
    values, counts = exact_dedup.merge_filters(packed)
    everything = np.concatenate([np.repeat(*p) for p in parts])
    assert np.array_equal(np.unique(everything, return_counts=True), (values, counts))


def plain_fingerprint(text: str | None, k: int = 4) -> int:
    words = ascii_lower(text).split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], bits: int) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_near_duplicates(spark, monkeypatch):
    docs = table(spark, odd_texts())
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    label = plain_components(prints, 4)
    assert len(set(label.values())) < len(label) - 10
    expected = {(i, f"{p:016x}", label[i]) for i, p in prints.items()}
    assert {tuple(r) for r in simhash.near_duplicates(docs).collect()} == expected
    monkeypatch.setattr(simhash, "TILE", 3)  # so that crowded blocks are dealt out
    assert {tuple(r) for r in simhash.near_duplicates(docs).collect()} == expected


def test_near_links_find_all_close_pairs(spark, monkeypatch):
    """Random fingerprints around a few centres; some are exactly at the allowed distance."""
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = np.random.default_rng(1)
    made = set()
    for centre in rng.integers(0, 1 << 62, 12):
        for _ in range(14):
            flips = rng.choice(63, rng.integers(0, 7), replace=False)
            made.add(int(centre) ^ sum(1 << int(b) for b in flips))
    prints = {p: n for n, p in enumerate(sorted(made))}
    nodes = spark.createDataFrame([(n, p) for p, n in prints.items()], "node long, fingerprint long")
    found = {r.node: r.component for r in components(simhash.near_links(nodes, 4)).collect()}
    expected = plain_components({n: p for p, n in prints.items()}, 4)
    assert {n: found.get(n, n) for n in expected} == expected


def test_no_rows_and_no_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(empty).count() == simhash.near_duplicates(empty).count() == 0
    rows = spark.createDataFrame([(None, "x y", "", "", 1), (None, "alone", "", "", 1), (5, "X y", "", "", 1)], SCHEMA)
    kept = {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.exact_duplicates(rows).collect()}
    assert kept == {(None, 5, False), (None, None, True), (5, 5, True)}
    assert {(r.doc_id, r.component_id) for r in simhash.near_duplicates(rows).collect()} == {(None, 5), (None, None), (5, 5)}
