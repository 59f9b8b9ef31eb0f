"""Source divergence against a plain count over made-up documents."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from twinflow.llm import source_divergence
from twinflow.llm.source_divergence import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, block int"


def plain(rows, min_docs, top):
    """The same rule, one document after another."""
    held, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = ["".join(c.lower() if c.isascii() else c for c in t) for t in found]
        groups[lang].add(source)
        held[lang].update(set(found))
        counts[lang, source].update(found)
    out = set()
    for lang, sources in groups.items():
        terms = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in terms)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // (total + 5 * len(terms)) for t in terms}

        of = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(of[s][t] - of[o][t]) for t in terms), o.encode()) for o in sources if o != s]
            marks = [(whole[t] - of[s][t], t.encode()) for t in terms if counts[lang, s][t] and of[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


def made_up(n=400):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("Ab", "cé", "x", "Ünder", "日本", "q r") for b in ("", "a", "B", "-c", ".", "1d", "É")]
    rows = [(i, rng.choice([" ", "\n", "\t \x0b"]).join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "de", None]),
             rng.choice(["s1", "s2", "S2", None, "é"])) for i in range(n)]
    return rows + [(n, None, "fr", "only"), (n + 1, "", "fr", "other"), (n + 2, "x" * 50_000, "en", "new"), *[(n + 3, "same same", "en", "s1")] * 40]


def test_equals_a_plain_count(spark):
    rows = made_up()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in divergence(docs, min_docs=30, top=7).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 30, 7)


def test_blocks_cut_within_a_task(spark, monkeypatch):
    """Each block has its own numbers; together they hold every document."""
    monkeypatch.setattr(source_divergence, "BLOCK_PAIRS", 3)
    batches = pa.table({"lang": ["a"] * 4, "number": [0] * 4, "text": ["x y", "y z", "z", ""]}).to_batches()
    blocks = [b.to_pylist()[0] for b in source_divergence._count_chunks(iter(batches))]
    assert [b["n_docs"] for b in blocks] == [2, 2] and [b["n_pairs"] for b in blocks] == [4, 1]
    chunks = [b.column("chunk").to_pylist() for b in source_divergence._list_chunks(iter([pa.RecordBatch.from_pylist(blocks)]))]
    assert chunks == [["x", "y", "z"], ["z"]]


def test_a_chunk_has_one_place_in_all_parts_of_a_block(monkeypatch):
    """Texts are read in parts of a few bytes here; empty ones and white space at the ends hold nothing."""
    monkeypatch.setattr(source_divergence, "BATCH_BYTES", 4)
    table = pa.table({"lang": ["a", "b"] * 3, "number": [0] * 6, "text": [" b a\n", "c b b", "", "\t ", "a c a", "\u00a0 b"]})
    block, = [b.to_pylist()[0] for b in source_divergence._count_chunks(iter(table.to_batches()))]
    assert source_divergence._unpacked(block["chunks"], block["chunks_size"]).decode().split("\n") == ["b", "a", "c", "\u00a0"]
    numbers = source_divergence._unpacked_numbers(block["counts"], block["counts_size"]).tolist()
    of_doc, held, places, counts = numbers[:6], numbers[6:12], numbers[12:20], numbers[20:]
    assert of_doc == [0, 1] * 3 and held == [2, 2, 0, 0, 2, 2]
    assert places == [0, 1, 0, 2, 1, 2, 0, 3] and counts == [1, 1, 2, 1, 2, 1, 1, 1]


def test_empty_table(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).count() == 0
