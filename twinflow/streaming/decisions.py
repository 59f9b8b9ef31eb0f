"""Decisions that depend on every earlier event of a link, on the log stream.

An update is forwarded when its link's flag is off, and every update flips the
flag; a comment equal to the link's last text is an echo. Each micro-batch joins
its events to one small state row per link and decides them with the same
ranged windows as a batch run, so a link with much of the log is spread over
tasks. State never expires, since a link can wake up at any time.

Offsets count once, however often they are delivered. An offset that first
arrives after higher ones is decided when it arrives, on the state of that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from twinflow.config import SyncConfig
from twinflow.functions.text import comment_text
from twinflow.operators import links as K
from twinflow.operators.offsets import HANDLED, HANDLED_KEYS, add_handled, drop_handled
from twinflow.operators.sequencing import previous_within, rank_within
from twinflow.operators.skew import salted_join
from twinflow.sources import log as L
from twinflow.sources import sinks
from twinflow.sources.state import StateStore
from twinflow.streaming.batches import run_stream

_TEXTS = T.StructType([T.StructField("link_oid", T.StringType()), T.StructField("last_text", T.StringType())])
_FLAGS = T.StructType([T.StructField("link_oid", T.StringType()), T.StructField("flag", T.BooleanType()), T.StructField("n", T.IntegerType())])
TOGGLES = T.StructType([T.StructField("seq", T.LongType()), T.StructField("link_oid", T.StringType()),
                        T.StructField("n", T.IntegerType()), T.StructField("forwarded", T.BooleanType())])
ECHOES = T.StructType([T.StructField("seq", T.LongType()), T.StructField("link_oid", T.StringType()),
                       T.StructField("forwarded", T.BooleanType())])


def _events(batch: DataFrame, kind: str, handled: DataFrame) -> DataFrame:
    """Typed events of one kind that no earlier micro-batch handled, once each."""
    fresh = drop_handled(batch.where(F.col("kind") == kind), handled)
    return L.valid_events(fresh).select("seq", "side", "record_id", "comment", "body")


def _decide(batch: DataFrame, batch_id: int, root: str, name: str, schema: T.StructType, decide) -> None:
    """One micro-batch: decisions as partition ``batch_id``, then the next state.

    ``decide(handled, state)`` writes the decisions and returns the changed state rows.
    """
    spark = batch.sparkSession
    store = StateStore(spark, f"{root}/state", {name: (schema, ["link_oid"]), "handled": (HANDLED, HANDLED_KEYS)})
    version = store.latest(batch_id)
    tables = store.read(version) if version is not None else {
        name: spark.createDataFrame([], schema), "handled": spark.createDataFrame([], HANDLED)}
    changes = {name: decide(tables["handled"], tables[name]), "handled": add_handled(batch, tables["handled"])}
    if version is None:
        store.write_base(batch_id + 1, changes)
    else:
        store.write_changes(batch_id + 1, changes)


def toggle_batch(batch: DataFrame, batch_id: int, links: DataFrame, root: str, cfg: SyncConfig = SyncConfig()) -> None:
    """Decide the updates of one micro-batch and carry each link's flag."""
    def decide(handled: DataFrame, flags: DataFrame) -> DataFrame:
        keys = (K.link_keys(links).join(flags, "link_oid", "left")
                .select("side", "record_id", "link_oid", F.coalesce("flag", "updated").alias("updated"), F.coalesce("n", F.lit(0)).alias("n")))
        linked = salted_join(_events(batch, "update", handled).select("seq", "side", "record_id"), keys, ["side", "record_id"], "inner",
                             salts=cfg.hot_key_salts, min_rows=cfg.hot_key_rows)
        ranked = rank_within(linked, ["link_oid"], ["seq"], cfg.seq_bucket_width, out="place")
        written = sinks.write_batch(ranked.select("seq", "link_oid", (F.col("n") + F.col("place")).alias("n"),
                                                  ((F.col("place") + F.col("updated").cast("int")) % 2 == 1).alias("forwarded")),
                                    f"{root}/decisions", batch_id)
        # An update is forwarded when the flag was off, and leaves it on.
        return written.groupBy("link_oid").agg(F.max_by("forwarded", "n").alias("flag"), F.max("n").alias("n"))

    _decide(batch, batch_id, root, "flags", _FLAGS, decide)


def echo_batch(batch: DataFrame, batch_id: int, links: DataFrame, last_comments: DataFrame, root: str,
               cfg: SyncConfig = SyncConfig()) -> None:
    """Decide the comments of one micro-batch and carry each link's last text."""
    def decide(handled: DataFrame, texts: DataFrame) -> DataFrame:
        last = last_comments.select(F.when(F.col("side") == "ticket", "issue").otherwise("ticket").alias("side"),
                                    F.col("record_id").alias("target_id"), "last_body")
        # What the first comment of each record in this batch is compared with.
        before = (K.link_keys(links).join(last, ["side", "target_id"], "left").join(texts, "link_oid", "left")
                  .select("side", "record_id", "link_oid", F.coalesce("last_text", "last_body").alias("before")))
        text = F.when(F.col("side") == "ticket", comment_text(F.col("comment"))).otherwise(F.col("body"))
        comments = _events(batch, "comment", handled).select("seq", "side", "record_id", text.alias("text")).where(F.col("text").isNotNull())
        linked = salted_join(comments, before, ["side", "record_id"], "inner", salts=cfg.hot_key_salts, min_rows=cfg.hot_key_rows)
        decided = previous_within(linked, ["link_oid"], "seq", "text", cfg.seq_bucket_width)
        previous = F.when(F.col("has_previous"), F.col("previous")).otherwise(F.col("before"))
        written = sinks.write_batch(decided.select("seq", "link_oid", (~F.col("text").eqNullSafe(previous)).alias("forwarded"), "text"),
                                    f"{root}/decisions", batch_id)
        return written.groupBy("link_oid").agg(F.max_by("text", "seq").alias("last_text"))

    _decide(batch, batch_id, root, "texts", _TEXTS, decide)


def decisions(spark, root: str, schema: T.StructType) -> DataFrame:
    """What a decision stream has decided so far: :data:`TOGGLES` or :data:`ECHOES`."""
    return sinks.read_batches(spark, f"{root}/decisions", schema).select(*schema.names)


def start_toggles(log_stream: DataFrame, links: DataFrame, root: str, checkpoint: str,
                  cfg: SyncConfig = SyncConfig(), available_now: bool = True) -> StreamingQuery:
    """Start deciding updates: ``seq, link_oid, n, forwarded``."""
    return run_stream(log_stream, lambda df, bid: toggle_batch(df, bid, links, root, cfg), checkpoint, available_now)


def start_echoes(log_stream: DataFrame, links: DataFrame, last_comments: DataFrame, root: str, checkpoint: str,
                 cfg: SyncConfig = SyncConfig(), available_now: bool = True) -> StreamingQuery:
    """Start deciding comments: ``seq, link_oid, forwarded``."""
    return run_stream(log_stream, lambda df, bid: echo_batch(df, bid, links, last_comments, root, cfg), checkpoint, available_now)
