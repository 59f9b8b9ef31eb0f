"""Packing: an exact round trip of the tokens, and plans close to the lower bound."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from helpers_llm import SCHEMA, odd_texts, table
from twinflow.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_encoder_equals_the_tokenizer(tokenizer_file):
    texts = ["", " ", "\n.", "a..b it's DON'T x!. y?, 12.5, ΣΑΣ İx é. b\t\tc\x1fd <|endoftext|> ﬁ. ŉ, ß ẞ ªº ʰ", "日本語。 한국, x² ½",
             "Ünï, cödé. l'été ÀÉ## a_b--c", *(t for t in odd_texts() if t)]
    whole = Tokenizer.from_file(tokenizer_file)
    encode = packing.WordEncoder(tokenizer_file).encode
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_round_trip(spark, tokenizer_file):
    docs = table(spark, odd_texts())
    capacity, sequences, texts = 64, defaultdict(list), defaultdict(dict)
    for row in packing.pack(docs, tokenizer_file, capacity, with_ids=True).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == row.length and zlib.crc32(row.ids) == row.ids_crc32 and row.start == row.piece * capacity
        sequences[row.sequence_id].append((row.offset, row.length))
        texts[row.doc_id][row.piece] = ids.tolist()
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity
    whole = Tokenizer.from_file(tokenizer_file)
    for row in docs.collect():
        joined = sum((texts[row.doc_id][k] for k in range(len(texts[row.doc_id]))), [])
        assert joined == [*whole.encode(row.text or "", add_special_tokens=False).ids, 1]
    tokens = sum(n for places in sequences.values() for _, n in places)
    assert len(sequences) <= 1.03 * tokens / capacity + 1


def test_plan_places_each_piece_once():
    rng = random.Random(5)
    lengths = {n: rng.randint(1, 400) for n in rng.sample(range(1, 513), 300)} | {1: 5000, 512: 40}
    plan = packing.plan_sequences(lengths, 512)
    room = defaultdict(list)
    for length, total in lengths.items():
        runs = np.flatnonzero(plan["length"] == length)
        ends = [*plan["first"][runs][1:], total]
        for run, end in zip(runs, ends):
            for n in range(end - plan["first"][run]):
                each = plan["each"][run]
                room[plan["sequence"][run] + n // each].append((plan["offset"][run] + n % each * length, length))
    assert sum(map(len, room.values())) == sum(lengths.values())
    for places in room.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 512
    # Pieces of more than half the room share no sequence, nor do the longest with any of k or more.
    least = max(sum(c for n, c in lengths.items() if n > 512 - k) + max(
        sum(c for n, c in lengths.items() if 256 < n <= 512 - k), sum(n * c for n, c in lengths.items() if k <= n <= 512 - k) / 512) for k in range(257))
    assert len(room) <= 1.03 * least + 1


def test_no_rows(spark, tokenizer_file):
    assert packing.pack(spark.createDataFrame([], SCHEMA), tokenizer_file).count() == 0
