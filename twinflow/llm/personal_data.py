"""Personal data in texts: fixed patterns, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers match by form. They are the
seeds of a bootstrap: the words before them become patterns, patterns and
the identifiers they precede form a graph, and confidence flows through it in
rounds. A pattern counts by how much of its use in all texts is before personal
data, so common words say nothing. Identifiers of other forms that trusted
patterns precede are personal data too. Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinflow.llm.common import stored, texts_of

#: Kinds in the order in which spans with one start are listed. ``\G`` and the
#: look-behinds keep a search from starting again within a long run that has
#: failed; they don't change what matches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Anything with a digit that is long enough to name someone.
IDENTIFIER = r"(?:\G|(?<![\p{L}0-9_@#./+-]))(?=[\p{L}_@#./+-]*+[0-9])[\p{L}0-9_@#./+-]{5,}+[\p{L}0-9]?"
#: Characters before an identifier that can hold its pattern.
CONTEXT = 40
#: Words of a pattern: runs of characters that identifiers have, and of others.
WORD = r"[\p{L}0-9_@#./+-]++|[^\s\p{L}0-9_@#./+-]++"
#: The filter for patterns has so many slots of 64 bits; a hash's upper six bits choose one of them.
SLOTS = 1 << 18
BIT = "cast(shiftrightunsigned(pattern, 58) as int)"
_SPAN = "struct<start:bigint,end:bigint,value:string,before:string>"


def _spans(text: Column, pattern: str) -> Column:
    """All matches with their places in code points and what stands before them.

    The parts between matches and the matches take turns, so lengths add up to
    places.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def add(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"), F.substring(part["gap"], -CONTEXT, CONTEXT).alias("before"))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), found["spans"]).otherwise(F.concat(found["spans"], F.array(span))).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    return F.aggregate(parts, start, add, lambda found: found["spans"])


def _valid(kind: str) -> Callable[[Column], Column]:
    """What a match of ``kind`` must fulfil beside its pattern."""
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

    def test(span: Column) -> Column:
        digits = F.regexp_replace(span["value"], "[^0-9]", "")
        return {"email": F.lit(True), "ip": span["value"].rlike(rf"^{part}(?:\.{part}){{3}}$"),
                "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
                "phone": F.length(digits).between(10, 15)}[kind]

    return test


def _placed(kind: int) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in [*PATTERNS, "id"]])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _words(text: Column) -> Column:
    """The text's words in lower case and without numbers."""
    return F.regexp_extract_all(F.regexp_replace(F.lower(text), r"[0-9]+", "0"), F.lit(WORD), F.lit(0))


def _patterns(words: Column, at: Column) -> Column:
    """Hashes of the word at ``at`` and of that word with the one before it."""
    word, before = F.get(words, at), F.get(words, at - 1)
    return F.array(F.xxhash64(word), F.when(before.isNotNull(), F.xxhash64(before, word)))


def pattern_filter(patterns: DataFrame) -> DataFrame:
    """``(slot, bits)``: a Bloom filter with one hash; it has at most ``SLOTS`` rows, however many patterns there are."""
    return (patterns.groupBy(F.pmod("pattern", F.lit(SLOTS)).alias("slot"))
            .agg(F.expr(f"bit_or(shiftleft(1L, {BIT}))").alias("bits")))


def pattern_uses(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(pattern, uses)``: how often each of ``patterns``, words and pairs of words, occurs in ``texts``.

    Most words and pairs are none of them and are left out before the shuffle. The few others
    that pass the filter are counted too.
    """
    words = texts.select(_words(F.col("text")).alias("words"))
    every = F.flatten(F.transform("words", lambda word, i: _patterns(F.col("words"), i)))
    return (words.select(F.explode(every).alias("pattern")).where("pattern is not null")
            .withColumn("slot", F.pmod("pattern", F.lit(SLOTS)))
            .join(F.broadcast(pattern_filter(patterns)), "slot").where(f"bit_get(bits, {BIT}) = 1")
            .groupBy("pattern").agg(F.count("*").alias("uses")))


def score_identifiers(edges: DataFrame, rounds: int = 3) -> DataFrame:
    """``(value, trust)``: how surely an identifier is personal data, 0 to 1.

    ``edges`` has distinct ``pattern`` and ``value``, how many ``times`` they meet, whether
    the value is a ``seed``, and the pattern's ``uses`` in all texts. A pattern is
    trusted by the mean trust of what follows it wherever it is used, less for
    few values; a value by its patterns together. Only sums per pattern and per
    value are shuffled.
    """
    trust = edges.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("trust"))
    for _ in range(rounds):
        patterns = (edges.join(trust, "value").groupBy("pattern")
                    .agg((F.sum(F.col("trust") * F.col("times")) / F.greatest(F.max("uses"), F.sum("times"))
                          * F.count("*") / (F.count("*") + 2)).alias("pattern_trust")))
        doubt = F.exp(F.sum(F.log1p(-F.col("pattern_trust"))))
        trust = stored(edges.join(patterns, "pattern").groupBy("value").agg(
            F.when(F.max("seed"), 1.0).otherwise(1 - doubt).alias("trust")))
    return trust


def personal_data(docs: DataFrame, min_trust: float = 0.8) -> DataFrame:
    """Personal data of every document, as counts and spans.

    ``n_email, n_ip, n_card, n_phone`` count the spans found by form, and
    ``base_sha256`` is a digest of their list. ``spans`` lists them and the identifiers
    (kind ``id``) found by context with at least ``min_trust``, as
    ``kind:start:end`` in code points. Null counts as an empty text. Documents
    that share a ``doc_id`` share the identifiers found by context.
    """
    kinds = list(PATTERNS)
    texts = texts_of(docs)
    found = texts.select("doc_id", *[F.filter(_spans(F.col("text"), PATTERNS[k]), _valid(k)).alias(k) for k in kinds],
                         _spans(F.col("text"), IDENTIFIER).alias("id"))
    found = stored(found)
    seeds = F.concat(*kinds)
    free = F.filter("id", lambda s: ~F.exists(seeds, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    met = (found.select("doc_id", F.explode(F.concat(
        F.transform(seeds, lambda s: F.struct(F.lit(True).alias("seed"), s.alias("span"))),
        F.transform(free, lambda s: F.struct(F.lit(False).alias("seed"), s.alias("span"))))).alias("met"))
        .select("doc_id", "met.seed", "met.span.*"))
    # The last one and two words before the identifier; the first may be cut off.
    words = _words("before")
    whole = F.when(F.length("before") < CONTEXT, words).otherwise(F.slice(words, 2, CONTEXT))
    edges = (met.withColumn("words", whole).where(F.size("words") > 0)
             .select("value", "seed", F.explode(_patterns(F.col("words"), F.size("words") - 1)).alias("pattern"))
             .where("pattern is not null")
             .groupBy("pattern", "value").agg(F.max("seed").alias("seed"), F.count("*").alias("times")))
    edges = stored(edges)
    edges = stored(edges.join(pattern_uses(texts, edges), "pattern"))
    trusted = score_identifiers(edges).where(F.col("trust") >= min_trust).select("value")
    extra = (met.where("not seed").join(trusted, "value", "left_semi").groupBy("doc_id")
             .agg(F.collect_set(F.struct("start", F.lit(len(kinds)).alias("kind"), "end")).alias("extra"))
             .withColumnRenamed("doc_id", "extra_id"))
    base = reduce(F.concat, [F.transform(k, _placed(i)) for i, k in enumerate(kinds)])
    counted = found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds], base.alias("base"))
    return (counted.join(extra, counted["doc_id"] == extra["extra_id"], "left")
            .select("doc_id", *[f"n_{k}" for k in kinds], F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                    _listed(F.when(F.col("extra").isNull(), F.col("base")).otherwise(F.concat("base", "extra"))).alias("spans")))
