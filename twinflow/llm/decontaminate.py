"""Finds benchmark items that leaked into training documents.

The test items form a BM25 inverted index with block maxima. Every passage of
every document queries it for all items above a threshold (block-max WAND),
and each item found must then overlap with the passage in question and answer.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinflow.llm.common import by_text_size, texts_of

WORD = re.compile(r"\w+")
#: BM25's saturation and length weights.
K1, B = 1.2, 0.75
#: Items per block of a posting list.
BLOCK = 4


class ItemIndex:
    """Postings of a bounded set of test items, each term's in item order.

    An item's scores are divided by what its own text scores, so one threshold
    suits short and long items: 1 means that a passage has all its words.
    """

    def __init__(self, items: list[tuple[int, str, str]], df: dict[str, int], n_items: int, mean_words: float):
        self.items = [(i, WORD.findall((q or "").lower()), WORD.findall((a or "").lower())) for i, q, a in items]
        self.items = [x for x in self.items if x[1] or x[2]]
        self.longest = max((len(q) + len(a) for _, q, a in self.items), default=1)
        postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for at, (_, question, answer) in enumerate(self.items):
            words = question + answer
            norm = K1 * (1 - B + B * len(words) / mean_words)
            scores = {w: math.log(1 + (n_items - df[w] + 0.5) / (df[w] + 0.5)) * tf * (K1 + 1) / (tf + norm)
                      for w, tf in ((w, words.count(w)) for w in set(words))}
            total = sum(scores.values())
            for word, score in scores.items():
                postings[word].append((at, score / total))
        self.vocabulary = {w: i + 1 for i, w in enumerate(postings)}
        self.docs = [[], *([at for at, _ in p] for p in postings.values())]
        self.scores = [[], *([s for _, s in p] for p in postings.values())]
        blocks = -(-len(self.items) // BLOCK)
        #: Highest score of each term (0: any other word) in each block.
        self.block_max = np.zeros((len(postings) + 1, max(1, blocks)), np.float32)
        for term in range(1, len(self.docs)):
            np.maximum.at(self.block_max[term], np.array(self.docs[term]) // BLOCK, self.scores[term])
        self.term_max = self.block_max.max(axis=1)

    def search(self, terms: list[int], threshold: float, first: int = 0, end: int | None = None) -> list[tuple[int, float]]:
        """All items that score ``threshold`` or more for the distinct ``terms`` (block-max WAND).

        Only items from ``first`` up to ``end`` are looked at.
        """
        end = len(self.items) if end is None else end
        starts = [(t, bisect_left(self.docs[t], first)) for t in terms]
        cursors = [[self.docs[t][at], at, t] for t, at in starts if at < len(self.docs[t]) and self.docs[t][at] < end]
        found = []
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for item, _, term in cursors:
                bound += self.term_max[term]
                if bound >= threshold:
                    pivot = item
                    break
            if pivot is None:
                break
            block = pivot // BLOCK
            upto = [c for c in cursors if c[0] <= pivot]
            # Cursors beyond the pivot but in its block can still add to later items of it.
            if sum(self.block_max[c[2], block] for c in cursors if c[0] < (block + 1) * BLOCK) < threshold:
                upto, goal = [c for c in cursors if c[0] < (block + 1) * BLOCK], (block + 1) * BLOCK
            elif cursors[0][0] == pivot:
                score = sum(self.scores[t][at] for _, at, t in upto)
                if score >= threshold:
                    found.append((pivot, score))
                goal = pivot + 1
            else:
                goal = pivot
            for cursor in upto:
                if cursor[0] < goal:
                    docs = self.docs[cursor[2]]
                    cursor[1] = bisect_left(docs, goal, cursor[1])
                    cursor[0] = docs[cursor[1]] if cursor[1] < len(docs) and docs[cursor[1]] < end else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return found


def question_overlap(item: list[str], passage: list[str], words: int = 5) -> float:
    """Share of the question's word shingles that the passage has; 1 without a question."""
    if not item:
        return 1.0
    k = min(words, len(item))
    there = {tuple(passage[i:i + k]) for i in range(len(passage) - k + 1)}
    own = [tuple(item[i:i + k]) for i in range(len(item) - k + 1)]
    return sum(s in there for s in own) / len(own)


def answer_overlap(answer: list[str], passage: list[str]) -> float:
    """Share of the answer's words that the passage has; 1 without an answer."""
    there = set(passage)
    return sum(w in there for w in answer) / len(answer) if answer else 1.0


def leaks_in(words: list[str], index: ItemIndex, threshold: float, overlap: float) -> list[tuple]:
    """``(item_id, word, score, question overlap, answer overlap)`` of the items a text contains.

    Passages are two steps long and begin every step, a step being as long as
    the longest item: an item copied as a whole lies in one passage.
    """
    step = index.longest
    terms = np.fromiter((index.vocabulary.get(w, 0) for w in words), np.int64, len(words))
    starts = np.arange(0, len(words), step)
    # Upper bounds of all passages and blocks at once; only few passages need a search.
    bounds = np.zeros((len(starts), index.block_max.shape[1]), np.float32)
    for first in (0, 1) if len(starts) > 1 else (0,):  # passages from even steps, then from odd ones
        passage = (np.arange(first * step, len(words)) // step - first) // 2
        each = np.unique(passage * len(index.block_max) + terms[first * step:])  # a word counts once
        owner, term = np.divmod(each, len(index.block_max))
        sums = np.add.reduceat(index.block_max[term], np.flatnonzero(np.diff(owner, prepend=-1)), axis=0)
        bounds[first::2] = sums
    best: dict[int, tuple] = {}
    for at, block in zip(*np.nonzero(bounds >= threshold * 0.999)):
        start = int(starts[at])
        passage = words[start:start + 2 * step]
        for item, score in index.search(sorted({*terms[start:start + 2 * step].tolist()} - {0}), threshold, int(block) * BLOCK, int(block + 1) * BLOCK):
            number, question, answer = index.items[item]
            shares = question_overlap(question, passage), answer_overlap(answer, passage)
            if min(shares) >= overlap and score > best.get(item, (0, 0, 0.0))[2]:
                best[item] = (number, start, float(score), *shares)
    return list(best.values())


def leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8, shard_words: int = 500_000) -> DataFrame:
    """``(doc_id, item_id, start_word, score, question_overlap, answer_overlap)``: leaked items.

    ``items`` has ``item_id``, ``question`` and ``answer``; null counts as empty, and
    items without words are never found. One row per document and item, for the
    passage that scores highest. The index is sent to every task in shards of
    about ``shard_words`` words, each searched by all passages, so a larger
    benchmark takes more passes and no more memory.
    """
    spark = docs.sparkSession
    known = items.select("item_id", F.coalesce("question", F.lit("")).alias("question"), F.coalesce("answer", F.lit("")).alias("answer"))
    words = F.regexp_extract_all(F.lower(F.concat_ws(" ", "question", "answer")), F.lit(r"(?U)(\w+)"), 1)
    counted = known.withColumn("words", words).where(F.size("words") > 0)
    n_items, n_words = counted.agg(F.count("*"), F.sum(F.size("words"))).first()
    found = "doc_id long, item_id long, start_word int, score double, question_overlap double, answer_overlap double"
    if not n_items:
        return spark.createDataFrame([], found)
    df = counted.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("df"))
    shards, texts, result = -(-n_words // shard_words), texts_of(docs), None
    for shard in range(shards):
        own = counted.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(shards)) == shard)
        frequencies = {r["word"]: r["df"] for r in own.select(F.explode("words").alias("word")).distinct().join(df, "word").collect()}
        rows = sorted((r["item_id"], r["question"], r["answer"]) for r in own.select("item_id", "question", "answer").collect())
        part = texts.mapInArrow(_search(rows, frequencies, n_items, n_words / n_items, threshold, overlap), found)
        result = part if result is None else result.unionByName(part)
    return result


def _search(rows, frequencies, n_items, mean_words, threshold, overlap):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words that Spark splits otherwise count as seen once.
        index = ItemIndex(rows, defaultdict(lambda: 1, frequencies), n_items, mean_words)
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.float64()]
        names = ["doc_id", "item_id", "start_word", "score", "question_overlap", "answer_overlap"]
        for batch in by_text_size(batches, "text"):
            hits = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                if words := WORD.findall(text.lower()):
                    hits += [(doc, *hit) for hit in leaks_in(words, index, threshold, overlap)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*hits) if hits else [[]] * 6, kinds)], names)

    return search


def as_questions(texts: DataFrame, answer_share: float = 0.25) -> DataFrame:
    """Items given as one text each: their last words count as the answer."""
    words = F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")
    cut = F.ceil(F.size(words) * (1 - answer_share)).cast("int")
    return texts.select("item_id", F.array_join(F.slice(words, F.lit(1), cut), " ").alias("question"),
                        F.array_join(F.slice(words, cut + 1, F.size(words)), " ").alias("answer"))
