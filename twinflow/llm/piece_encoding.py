"""SentencePiece encoding in vectorised merge rounds, and decoding.

A BPE model merges the best-ranked pair of neighbouring symbols again and again,
leftmost first among equals. Here all words of a batch are merged at once: their
symbols lie in one flat array, each round finds every word's best rank and merges
its pairs of that rank from the left, and the array is compacted until no pair is
left. Within a word, a merge waits for the next round where an earlier one of the
same round brought up a pair of better rank, so the ids are exactly those of the
library, whatever the order of the vocabulary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twinflow.llm.common import by_text_size, texts_of

SPACE = "▁"
#: Characters of words whose ids a worker keeps at hand; beyond that it starts afresh.
CACHED_CHARS = 6_000_000
_NONE = np.int64(1) << 40  # rank of a pair that no piece joins


class PieceEncoder:
    """Encodes texts with a SentencePiece BPE model that has byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.library = sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(sp.vocab_size())
        normal = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.byte_ids = np.array([i for i in ids if sp.is_byte(i)], np.int32)
        if len(self.byte_ids) != 256 or any(sp.is_unused(i) for i in ids):
            raise ValueError(f"{model_file}: need a model with byte fallback and no unused pieces")
        pieces = {sp.id_to_piece(i): i for i in normal}
        # Characters that only longer pieces contain get symbols of their own, after the ids.
        symbols = dict(pieces)
        for piece in pieces:
            for char in piece:
                symbols.setdefault(char, sp.vocab_size() + len(symbols))
        scores = np.array([sp.get_score(i) for i in ids])
        ranks = np.unique(-scores, return_inverse=True)[1]

        self.n_ids, self.width = sp.vocab_size(), sp.vocab_size() + len(symbols) + 1
        joined = sorted((symbols[piece[:cut]] * self.width + symbols[piece[cut:]], ranks[i], i)
                        for piece, i in pieces.items() for cut in range(1, len(piece))
                        if piece[:cut] in symbols and piece[cut:] in symbols)
        self.pairs, self.pair_ranks, self.merged = (np.array(c, np.int64) for c in zip(*joined))
        self.pairs, self.pair_ranks, self.merged = np.r_[self.pairs, -1], np.r_[self.pair_ranks, _NONE], np.r_[self.merged, -1]
        # Code point to symbol; 0 for characters that no piece contains.
        self.of_char = np.full(0x110000, -1, np.int32)
        for char, symbol in symbols.items():
            if len(char) == 1:
                self.of_char[ord(char)] = symbol
        # A word may end before each space mark unless a piece has one after another character.
        spans = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.words = re.compile("(?s).+" if spans else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, bytes] = {}
        self.room = CACHED_CHARS

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places of pairs in the table of merges; its last place for pairs that no piece joins."""
        keys = np.where((left < 0) | (right < 0), -2, left.astype(np.int64) * self.width + right)
        at = np.searchsorted(self.pairs[:-1], keys)
        return np.where(self.pairs[at] == keys, at, len(self.pairs) - 1)

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All merges of the words that ``word`` numbers: the symbols left, and each one's first place."""
        final = np.full(len(symbols), -2, np.int64)
        place = np.arange(len(symbols))
        symbols = symbols.astype(np.int64)
        while len(symbols) > 1:
            at = self._look_up(symbols[:-1], symbols[1:])
            at[word[:-1] != word[1:]] = len(self.pairs) - 1
            rank = np.r_[self.pair_ranks[at], _NONE]
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            final[place[best == _NONE]] = symbols[best == _NONE]

            chosen = np.flatnonzero((rank == best) & (best < _NONE))
            if not len(chosen):
                return final, place[:0]
            # Of overlapping pairs, every other one from the left.
            run = np.flatnonzero(np.r_[True, (np.diff(chosen) > 1) | (word[chosen[1:]] != word[chosen[:-1]])])
            nth = np.arange(len(chosen)) - np.repeat(run, np.diff(np.r_[run, len(chosen)]))
            chosen = chosen[nth % 2 == 0]

            # A merge may bring up a pair that comes before the rest of this round.
            new = self.merged[at[chosen]]
            before = np.where(chosen > 0, symbols[chosen - 1], -1)
            follows = np.r_[False, (chosen[1:] - chosen[:-1]) == 2]
            before = np.where(follows, np.r_[-1, new[:-1]], before)
            before[(chosen == 0) | (word[chosen - 1] != word[chosen])] = -1
            after = np.append(symbols, -1)[chosen + 2]
            after[np.append(word, -1)[chosen + 2] != word[chosen]] = -1
            now = rank[chosen]
            early = np.minimum(self.pair_ranks[self._look_up(before, new)], self.pair_ranks[self._look_up(new, after)]) <= now
            first = np.flatnonzero(np.r_[True, word[chosen[1:]] != word[chosen[:-1]]])
            seen = np.cumsum(early) - early
            seen -= np.repeat(seen[first], np.diff(np.r_[first, len(chosen)]))
            chosen, new = chosen[seen == 0], new[seen == 0]

            symbols[chosen] = new
            stay = best < _NONE
            stay[chosen + 1] = False
            symbols, word, place = symbols[stay], word[stay], place[stay]
        final[place] = symbols
        return final, place

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Each word's ids as little-endian 32-bit integers."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        final, _ = self._merge(self.of_char[points], np.repeat(np.arange(len(words)), lengths))
        kept = np.flatnonzero(final != -2)
        ids = final[kept]
        # Characters that are no piece become the bytes of their UTF-8 form.
        odd = np.flatnonzero((ids < 0) | (ids >= self.n_ids))
        sizes = np.ones(len(ids), np.int64)
        spelled = [chr(p).encode("utf-8", "surrogatepass") for p in points[kept[odd]]]
        sizes[odd] = [len(s) for s in spelled]
        out = np.repeat(ids, sizes).astype("<i4")
        if len(odd):
            begin = (np.cumsum(sizes) - sizes)[odd]
            n = sizes[odd]
            spots = np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())
            out[spots] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        per_word = np.zeros(len(words), np.int64)
        np.add.at(per_word, np.repeat(np.arange(len(words)), lengths)[kept], sizes)
        ends = np.cumsum(per_word) * 4
        raw = out.tobytes()
        return [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the library's ``encode`` gives them."""
        split = [self.words.findall(self.library.normalize(t)) if t else [] for t in texts]
        fresh = {w for words in split for w in words if w not in self.known}
        self.room -= sum(map(len, fresh))
        if self.room < 0:
            fresh = {w for words in split for w in words}
            self.known.clear()
            self.room = CACHED_CHARS - sum(map(len, fresh))
        if fresh:
            fresh = list(fresh)
            self.known.update(zip(fresh, self._encode_words(fresh)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(1)
def encoder(model_file: str) -> PieceEncoder:
    """One per Python worker, which Spark uses for many tasks."""
    return PieceEncoder(model_file)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: every text's piece ids, without marks for begin and end, and what they decode to.

    A null text counts as empty and has no ids. Repeated rows each give a row.
    ``model_file`` must lie at the same path on every machine. Texts are
    handled in batches of about 8 MB; a longer text is a batch of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model_file)
        for batch in by_text_size(batches, "text"):
            ids = pieces.encode(batch.column("text").to_pylist())
            offsets = np.cumsum([0, *map(len, ids)])
            flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32())),
                 pa.array(list(map(pieces.decode, ids)), pa.string())], ["doc_id", "ids", "decoded"])

    return texts_of(docs).mapInArrow(run, "doc_id long, ids array<int>, decoded string")
