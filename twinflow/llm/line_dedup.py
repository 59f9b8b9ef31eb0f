"""Removes repeated runs of lines, with a suffix array over line numbers.

Lines become numbers, and texts sequences of numbers. Prefix doubling ranks
the suffixes: after round k, suffixes with one rank agree in their first 2**k
lines, which makes them an interval of the suffix array with a common prefix of
that length. Only lines that occur again take part, so each round handles few
and narrow rows. Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinflow.llm.common import stored, texts_of


def _ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replace ``keys`` by ``rank``, in their order; keys that occur once are left out.

    Only distinct keys are sorted and numbered, so a key that a third of all
    rows share is one row there.
    """
    numbered = (rows.groupBy(*keys).agg(F.count("*").alias("times")).where("times > 1")
                .repartitionByRange(*keys).sortWithinPartitions(*keys)
                .select(*keys, F.monotonically_increasing_id().alias("rank")))
    return rows.join(stored(numbered), keys).drop(*keys)


def repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, at)``: lines in later copies of a run of at least ``min_words`` words.

    A run of that length is covered by its shortest parts that still have
    ``min_words`` words, counted forward from each of its lines and back from
    each. Equal parts have equal ranks at their start and at their end, as two
    powers of two cover them.
    """
    line = F.posexplode(F.split("text", "\n")).alias("at", "line")
    lines = texts_of(docs).where("doc_id is not null").select("doc_id", line).select(
        "doc_id", "at", F.xxhash64("line").alias("x"), F.hash("line").alias("y"),
        F.size(F.regexp_extract_all("line", F.lit(r"(\S+)"), 1)).alias("words"))
    again = stored(_ranked(lines, ["x", "y"]).dropDuplicates(["doc_id", "at"]))

    doc = Window.partitionBy("doc_id").orderBy("at")
    # Stretches of neighbouring repeated lines, and the words before and up to each line.
    placed = again.withColumn("stretch", F.col("at") - F.row_number().over(doc))
    stretch = Window.partitionBy("doc_id", "stretch")
    placed = (placed.withColumn("upto", F.sum("words").over(stretch.orderBy("at")))
              .withColumn("before", F.col("upto") - F.col("words"))
              .withColumn("total", F.sum("words").over(stretch))
              .withColumn("first", F.min("at").over(stretch)).withColumn("last", F.max("at").over(stretch)))
    beyond = F.min("at").over(stretch.orderBy("before").rangeBetween(min_words, Window.unboundedFollowing))
    within = F.max("at").over(stretch.orderBy("upto").rangeBetween(Window.unboundedPreceding, -min_words))
    placed = (placed.withColumn("to", F.coalesce(beyond - 1, F.when(F.col("total") - F.col("before") >= min_words, F.col("last"))))
              .withColumn("from", F.coalesce(within + 1, F.when(F.col("upto") >= min_words, F.col("first")))))
    parts = stored(placed.select("doc_id", F.explode(F.array(
        F.struct(F.col("at").alias("start"), (F.col("to") - F.col("at") + 1).alias("lines")),
        F.struct(F.col("from").alias("start"), (F.col("at") - F.col("from") + 1).alias("lines")))).alias("part"))
        .select("doc_id", "part.*").where("lines is not null").distinct())

    ranks, later, half = again.select("doc_id", "at", "rank"), None, 1
    longest = parts.agg(F.max("lines")).first()[0] or 0
    while half <= longest:
        ends = ranks.select("doc_id", F.col("at").alias("end"), F.col("rank").alias("end_rank"))
        starts = ranks.select("doc_id", F.col("at").alias("start"), F.col("rank").alias("start_rank"))
        sized = parts.where((F.col("lines") >= half) & (F.col("lines") < 2 * half)).withColumn("end", F.col("start") + F.col("lines") - half)
        found = stored(sized.join(starts, ["doc_id", "start"]).join(ends, ["doc_id", "end"]))
        same = ["lines", "start_rank", "end_rank"]
        groups = found.groupBy(*same).agg(F.min(F.struct("doc_id", "start")).alias("stays"), F.count("*").alias("times")).where("times > 1")
        copies = found.join(groups, same).where(F.struct("doc_id", "start") != F.col("stays")).select("doc_id", "start", "lines")
        later = copies if later is None else later.unionByName(copies)
        if 2 * half <= longest:
            ahead = F.max("rank").over(doc.rangeBetween(half, half)) if half == 1 else F.max("rank").over(
                Window.partitionBy("doc_id").orderBy("at").rangeBetween(half, half))
            ranks = stored(_ranked(ranks.withColumn("next", ahead).where("next is not null").withColumnRenamed("rank", "this"), ["this", "next"]))
        half *= 2
    if later is None:
        return again.select("doc_id", "at").limit(0)
    reach = later.groupBy("doc_id", F.col("start").alias("at")).agg(F.max(F.col("start") + F.col("lines")).alias("reach"))
    covered = F.max("reach").over(doc)
    return (again.select("doc_id", "at").join(reach, ["doc_id", "at"], "left")
            .withColumn("reach", covered).where("reach > at").select("doc_id", "at"))


def _kept(lines: Column, removed: Column) -> Column:
    """``lines`` without the ``removed`` runs, sorted pairs of first line and line after."""
    size = F.size(removed)
    return F.flatten(F.transform(F.sequence(F.lit(0), size), lambda i: F.slice(
        lines,
        F.when(i == 0, 1).otherwise(F.get(removed, i - 1)["next"] + 1),
        F.when(i == size, F.size(lines)).otherwise(F.get(removed, i)["first"]) - F.when(i == 0, 0).otherwise(F.get(removed, i - 1)["next"]))))


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated runs of lines deleted from ``text``.

    A run is a sequence of whole lines, of at least ``min_words`` words in all,
    that occurs elsewhere too, in the same document or another. Its first copy, by
    ``doc_id`` and line, stays. All columns and rows are returned; ``removed`` is
    added, the deleted runs as first line and line after, counted from 0, or
    null. Null and empty texts, and rows without ``doc_id``, stay as they are. Rows
    that share a ``doc_id`` should have the same text: they are cut alike.
    """
    doc = Window.partitionBy("doc_id").orderBy("at")
    runs = (repeated_lines(docs, min_words).withColumn("run", F.col("at") - F.row_number().over(doc))
            .groupBy("doc_id", "run").agg(F.min("at").alias("first"), (F.max("at") + 1).alias("next"))
            .groupBy(F.col("doc_id").alias("_cut_id")).agg(F.sort_array(F.collect_list(F.struct("first", "next"))).alias("_cut")))
    joined = docs.join(runs, docs["doc_id"] == runs["_cut_id"], "left")
    text = F.when(F.col("_cut").isNull(), docs["text"]).otherwise(F.array_join(_kept(F.split(docs["text"], "\n"), F.col("_cut")), "\n"))
    columns = [text.alias(c) if c == "text" else docs[c] for c in docs.columns if c != "removed"]
    return joined.select(*columns, F.col("_cut").alias("removed"))
