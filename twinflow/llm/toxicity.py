"""Toxicity scores from a learned lexicon, matched with tolerance for misspellings.

The lexicon is a trie. An automaton that follows all trie paths within one edit
of the text at once (a Levenshtein automaton intersected with the trie) is
built state by state as texts need it, so a word costs one table look-up per
letter, and most words end in the dead state after a few. Each match is judged
by its context window: quoted and reported words count less than words
aimed at someone. All weights come from labelled documents.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinflow.llm.common import by_text_size, texts_of
from twinflow.session import remove_folder, stage, stage_folder

WORD = re.compile(r"[^\W_]+(?:['’*@$!0-9][^\W_]+)*")
#: Beginnings of words that the lexicon may hold in place of whole words.
STEM_LETTERS = range(4, 8)
#: A word shorter than this must match without an edit.
FUZZY_LETTERS = 5
#: Words on each side of a match that show how it is meant.
WINDOW = 4
QUOTES = "\"'“”„«»‘’`"
#: Words that report what others say, and words that address someone.
REPORTING = frozenset("said says say called calls word words quote quoted wrote term means".split())
ADDRESSING = frozenset("you your you're youre u ur he she they tu vous du ihr ustedes usted".split())


class LexiconAutomaton:
    """Finds the lexicon entry nearest to a word, with at most one edit.

    A state is the set of (trie node, edits so far) that the letters read can
    have reached. An entry that ends in ``*`` is a stem: it matches every word
    that begins with it, without edits.
    """

    def __init__(self, entries: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.word_at: dict[int, str] = {}
        self.stem_at: dict[int, str] = {}
        self.fuzzy = [False]
        for entry in entries:
            node, text = 0, entry.removesuffix("*")
            for letter in text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.fuzzy.append(False)
                node = self.children[node][letter]
                self.fuzzy[node] |= entry == text and len(text) >= FUZZY_LETTERS
            (self.stem_at if entry != text else self.word_at)[node] = entry
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.stems: list[str | None] = []
        self.start = self._state({(0, 0)})

    def _state(self, found: set[tuple[int, int]]) -> int:
        """The state's number; -1 if it leads nowhere."""
        reach = set(found)
        for node, edits in found:  # a letter of the entry that the word lacks
            if not edits:
                reach |= {(n, 1) for n in self.children[node].values() if self.fuzzy[n]}
        key = frozenset(reach)
        if not key:
            return -1
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            self.stems.append(next((self.stem_at[n] for n, e in sorted(key) if not e and n in self.stem_at), None))
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        reach = set()
        for node, edits in self.sets[state]:
            if letter in self.children[node] and (not edits or self.fuzzy[self.children[node][letter]]):
                reach.add((self.children[node][letter], edits))
            if not edits:
                if self.fuzzy[node] or not node:
                    reach.add((node, 1))  # a letter too many
                reach |= {(n, 1) for n in self.children[node].values() if self.fuzzy[n]}  # a wrong letter
        to = self.moves[state][letter] = self._state(reach)
        return to

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest entry and its number of edits."""
        state = self.start
        for letter in word:
            to = self.moves[state].get(letter)
            state = self._move(state, letter) if to is None else to
            if state < 0:
                return None
            if self.stems[state]:
                return self.stems[state], 0
        ends = [(edits, self.word_at[node]) for node, edits in self.sets[state] if node in self.word_at]
        edits, entry = min(ends, default=(0, None))
        return entry and (entry, edits)


#: What the score is made of: matches by kind of context and by edits, and their density.
FEATURES = ("any", "exact", "fuzzy", "stem", "quoted", "reported", "addressed", "distinct", "density")


@dataclass
class ToxicityModel:
    """Lexicon with each entry's weight of evidence, and the weights of the features."""

    lexicon: dict[str, float]
    weights: list[float] = field(default_factory=lambda: [0.0] * (len(FEATURES) + 1))

    def matcher(self) -> LexiconAutomaton:
        return LexiconAutomaton(sorted(self.lexicon))


def features(text: str, lexicon: dict[str, float], automaton: LexiconAutomaton, seen: dict) -> list[float]:
    """The text's matches, summed up. ``seen`` keeps the matches of words met before."""
    lower = text.lower()
    words = WORD.findall(lower)
    for word in set(words):
        if word not in seen:
            seen[word] = automaton.match(word)
    hits = [i for i, word in enumerate(words) if seen[word]]
    if not hits:
        return [0.0] * len(FEATURES)
    spans = [m.span() for m in WORD.finditer(lower)]
    sums, met = dict.fromkeys(FEATURES, 0.0), set()
    for i in hits:
        entry, edits = seen[words[i]]
        weight = lexicon[entry]
        start, end = spans[i]
        near = words[max(0, i - WINDOW):i] + words[i + 1:i + 1 + WINDOW]
        quoted = lower[start - 1:start] in QUOTES and lower[end:end + 1] in QUOTES and start > 0 and end < len(lower)
        kind = "stem" if entry.endswith("*") else "fuzzy" if edits else "exact"
        context = "quoted" if quoted else "reported" if REPORTING.intersection(near) else None
        sums[context or kind] += weight
        sums["addressed"] += weight * (not context and bool(ADDRESSING.intersection(near)))
        met.add(entry)
    sums["distinct"] = float(len(met))
    sums["density"] = 10 * len(hits) / len(words)
    return [1.0, *(np.log1p(sums[name]) for name in FEATURES[1:])]


def learn_lexicon(labelled: DataFrame, min_documents: int = 3, min_evidence: float = 1.5) -> dict[str, float]:
    """Words and stems that toxic documents have far more often than others.

    ``labelled`` has ``text`` and ``toxic``, each text once. Evidence is the logarithm
    of how many times likelier a toxic document is to have the entry, less two
    standard errors. A stem is kept only where it covers more than one word does.
    Every entry with enough evidence counts, so the lexicon grows with what the labels show.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), 1))
    stems = F.flatten(F.transform(words, lambda w: F.array(*[
        F.when(F.length(w) > n, F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEM_LETTERS])))
    entries = F.array_compact(F.array_distinct(F.concat(words, stems)))
    totals = labelled.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).first()
    if not totals["t"] or not totals["c"]:
        return {}
    counts = (labelled.select("toxic", F.explode(entries).alias("entry")).groupBy("entry")
              .agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).where(F.col("t") >= min_documents))
    clean = F.col("n") - F.col("t")
    evidence = (F.log((F.col("t") + 0.5) / (totals["t"] + 1)) - F.log((clean + 0.5) / (totals["c"] + 1))
                - 2 * F.sqrt(1 / (F.col("t") + 0.5) + 1 / (clean + 0.5)))
    best = counts.select("entry", "t", evidence.alias("evidence")).where(F.col("evidence") >= min_evidence).collect()
    found = {r["entry"]: (r["t"], r["evidence"]) for r in best}
    most: dict[str, int] = {}  # documents of the most frequent word that begins so
    for word, (t, _) in found.items():
        for n in STEM_LETTERS:
            if not word.endswith("*") and len(word) >= n:
                most[word[:n]] = max(t, most.get(word[:n], 0))

    def one_word(stem: str) -> bool:
        """A single word makes up nearly all that the stem covers."""
        return most.get(stem[:-1], 0) >= 0.9 * found[stem][0]

    stems = {e for e in found if e.endswith("*") and not one_word(e)}
    return {e: float(evidence) for e, (_, evidence) in found.items()
            if (e in stems or not e.endswith("*")) and not any(e[:n] + "*" in stems for n in range(1, len(e.rstrip("*"))))}


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, rounds: int = 40) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) / len(y) + ridge * w
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    return w


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 50_000) -> ToxicityModel:
    """Learn the lexicon from all labelled documents, the weights from at most ``sample_rows``.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1; others are left out). Copies of a text
    count once, as toxic if one of them is. Without both kinds of documents the
    model finds nothing toxic.
    """
    spark, texts = docs.sparkSession, texts_of(docs)
    marks = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").distinct()
    once = (texts.select("doc_id", F.xxhash64("text").alias("same")).join(marks, "doc_id")
            .groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")).drop("same"))
    folder = stage_folder(spark, f"labelled-{uuid.uuid4().hex}")
    labelled = stage(texts.join(once, "doc_id"), folder)
    model = ToxicityModel(learn_lexicon(labelled))
    if model.lexicon:
        # The sample is drawn by ID; its texts stay where they are.
        sample = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
        rows = (labelled.join(F.broadcast(sample), "doc_id", "left_semi")
                .mapInArrow(_features(model), "doc_id long, found array<double>, toxic int")).select("found", "toxic").collect()
        model.weights = fit(np.array([r["found"] for r in rows]), np.array([r["toxic"] for r in rows], float)).tolist()
    else:
        model.weights[-1] = -10.0
    remove_folder(spark, folder)
    return model


def _features(model: ToxicityModel):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, seen = model.matcher(), {}
        for batch in by_text_size(batches, "text"):
            if len(seen) > 1_000_000:
                seen.clear()
            rows = [features(t, model.lexicon, automaton, seen) for t in batch.column("text").to_pylist()]
            others = [n for n in batch.schema.names if n not in ("doc_id", "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64())),
                                              *(batch.column(n) for n in others)], ["doc_id", "found", *others])

    return found


def toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, score, predicted)`` for every document.

    ``score`` is 0 to 1, higher for likelier toxic; ``predicted`` is 1 from
    ``threshold`` on. An empty or null text has no match and gets the score of
    texts without one.
    """
    found = texts_of(docs).mapInArrow(_features(model), "doc_id long, found array<double>")
    total = F.lit(model.weights[-1])
    for i, weight in enumerate(model.weights[:-1]):
        total = total + F.col("found")[i] * weight
    scored = found.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
