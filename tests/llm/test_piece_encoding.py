"""The vectorised encoder against the library, on made-up texts."""

import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers_llm import odd_texts, table
from twinflow.llm.piece_encoding import PieceEncoder, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(MODEL)


def same(encoder, texts):
    want = sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(texts)
    assert [ids.tolist() for ids in encoder.encode(texts)] == want


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=60), max_size=8))
def test_any_characters(encoder, texts):
    same(encoder, texts)


def test_overlapping_pairs_and_ties(encoder):
    rng = random.Random(5)
    texts = ["".join(rng.choice("aabeinst ▁.,") for _ in range(rng.randint(1, 50))) for _ in range(5000)]
    same(encoder, texts + ["a" * 3000, "ab" * 999, "ababa" * 50, " " * 70 + "x" + " " * 19, "\x00", "<s></s><0x41>", "\r\n\t"])


def test_words_without_spaces(encoder):
    rng = random.Random(6)
    same(encoder, ["".join(rng.choice("0123456789abcdef") for _ in range(6000)), "日本語テスト😀" * 300])


def test_cached_words_start_afresh(encoder):
    encoder.room = 5
    same(encoder, ["one two three", "three two one", "one two three four"])


def test_round_trip_of_every_row(spark):
    texts = odd_texts()
    rows = encode_texts(table(spark, texts), MODEL).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: r["decoded"] for r in rows} == {i * 7919 % 100_003: t or "" for i, t in enumerate(texts)}
    assert all((r["ids"] == []) == (r["decoded"] == "") for r in rows)


def test_empty_table(spark):
    assert encode_texts(table(spark, ["x"]).limit(0), MODEL).count() == 0
