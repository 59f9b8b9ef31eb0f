"""One sync batch: every event's outcome, from the log and the carried state.

The whole log is the special case of one batch that starts from the initial
state. Incremental runs and the stream call the same plan per batch with the
state the previous batch wrote, so that batch-by-batch outcomes equal the
whole-log ones.

The plan keeps heavy columns (payloads, descriptions) out of the shuffles
that decide outcomes: deciding runs on light per-event facts, and the record
writes join the heavy columns back only for forwarded events.

Tables that several branches read (typed events, attachment lookups, link
resolution, toggles, comment replay, outcomes) are stored once as Parquet
below ``spark.checkpoint.dir`` when ``materialize`` is on, so every flow
scans stored columns instead of re-deriving them and each plan stays small.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinflow.config import SyncConfig
from twinflow.functions.text import comment_text
from twinflow.operators import attachments as A
from twinflow.operators import links as K
from twinflow.operators.sequencing import previous_within, rank_within
from twinflow.operators.skew import salted_join
import uuid
from concurrent.futures import ThreadPoolExecutor

from twinflow.session import remove_folder, stage, stage_folder
from twinflow.sources import log as L
from twinflow.sources import snapshots as S
from twinflow.sources.tables import SyncInputs

# Earliest possible claim: a link that exists before any event.
_ALWAYS = -(2 ** 63)

CLAIMS_SCHEMA = T.StructType([T.StructField("side", T.StringType()),
                              T.StructField("record_id", T.StringType())])
LAST_TEXTS_SCHEMA = T.StructType([T.StructField("link_oid", T.StringType()),
                                  T.StructField("text", T.StringType())])
ADMITTED_SCHEMA = T.StructType([T.StructField("side", T.StringType()),
                                T.StructField("record_id", T.StringType()),
                                T.StructField("seq", T.LongType())])
LINKS_SCHEMA = T.StructType([T.StructField("link_oid", T.StringType()),
                             T.StructField("issue_id", T.StringType()),
                             T.StructField("ticket_id", T.StringType()),
                             T.StructField("updated", T.BooleanType())])
FILES_SCHEMA = T.StructType([T.StructField("side", T.StringType()),
                             T.StructField("record_id", T.StringType()),
                             T.StructField("pos", T.IntegerType()),
                             T.StructField("attachment_id", T.StringType()),
                             T.StructField("written_by", T.LongType()),
                             T.StructField("written_op", T.StringType()),
                             T.StructField("blob_key", T.StringType())])
# The carried tables, with the keys whose rows a batch replaces.
STATE_TABLES = {
    "links": (LINKS_SCHEMA, ["link_oid"]),
    "claims": (CLAIMS_SCHEMA, ["side", "record_id"]),
    "last_texts": (LAST_TEXTS_SCHEMA, ["link_oid"]),
    "admitted": (ADMITTED_SCHEMA, ["side", "record_id"]),
    "files": (FILES_SCHEMA, ["side", "record_id"]),
}


def other_side(side: Column) -> Column:
    return F.when(side == "ticket", "issue").otherwise("ticket")


def written_op(target_side: Column, kind: Column) -> Column:
    """The command that carries an event's files: an upload each on an issue,
    the record write itself on a ticket."""
    return F.when(target_side == "issue", "upload_attachment").otherwise(kind)


@dataclass(frozen=True)
class SyncState:
    """What one batch hands to the next.

    ``links``: the exported links with their current update flags (the only
    links updates and comments resolve against); ``claims``: records made
    known by creates acknowledged in earlier batches, which suppress later
    creates; ``last_texts``: the last comment text per link; ``admitted``:
    the first create admitted per source record; ``files``: the attachments
    each record holds, listed ones by ID and written ones by the event and
    command that wrote them, since only the remote knows their IDs.
    """

    links: DataFrame
    claims: DataFrame
    last_texts: DataFrame
    admitted: DataFrame
    files: DataFrame

    @classmethod
    def initial(cls, spark: SparkSession, id_links: DataFrame, attachment_listings: DataFrame) -> "SyncState":
        none = F.lit(None)
        return cls(links=K.scan_links(id_links),
                   claims=spark.createDataFrame([], CLAIMS_SCHEMA),
                   last_texts=spark.createDataFrame([], LAST_TEXTS_SCHEMA),
                   admitted=spark.createDataFrame([], ADMITTED_SCHEMA),
                   files=S.scan_target_attachments(attachment_listings).select(
                       "side", "record_id", "pos", "attachment_id", none.cast("long").alias("written_by"),
                       none.cast("string").alias("written_op"), none.cast("string").alias("blob_key")))

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STATE_TABLES}


class SyncPlan:
    """Lazily built DataFrames of one batch; nothing runs until an action."""

    def __init__(self, inputs: SyncInputs, cfg: SyncConfig | None = None,
                 state: SyncState | None = None, log: DataFrame | None = None,
                 materialize: bool = True):
        self.inputs = inputs
        self.materialize = materialize
        self.cfg = cfg or SyncConfig()
        self.spark = inputs.change_log.sparkSession
        self.state = state or SyncState.initial(self.spark, inputs.id_links, inputs.attachment_listings)
        self.log = inputs.change_log if log is None else log
        self.run_id = uuid.uuid4().hex

    def release(self) -> None:
        """Delete the tables this plan stored. Call it only once nothing will
        read the plan's DataFrames again, such as after a batch's outputs and
        next state are written to tables of their own."""
        if self.materialize:
            remove_folder(self.spark, stage_folder(self.spark, self.run_id))

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        if not self.materialize:
            return df
        return stage(df, f"{stage_folder(self.spark, self.run_id)}/{name}")

    # ------------------------------------------------------------- scans
    @cached_property
    def events(self) -> DataFrame:
        """Typed distinct events without the raw payload (see :attr:`rejects`),
        with the two derived facts that decide outcomes.

        ``content_ok``: a create or update has usable content (ticket: a
        description text; issue: complete fields). ``text``: a comment's
        text (ticket: extracted from HTML; issue: the body).
        """
        side, kind = F.col("side"), F.col("kind")
        # Every description has a text, if an empty one.
        content_ok = F.when(kind.isin(*L.RECORD_KINDS), F.when(
            side == "ticket", F.col("description").isNotNull())
            .otherwise(F.coalesce(F.col("complete"), F.lit(False))))
        text = F.when(kind == "comment", F.when(side == "ticket", comment_text(F.col("comment")))
                      .otherwise(F.col("body")))
        typed = L.typed_events(self.log).drop("payload")
        return self._stage(typed.select("*", content_ok.alias("content_ok"), text.alias("text")), "events")

    @cached_property
    def valid(self) -> DataFrame:
        return self.events.where(~F.col("corrupt"))

    @cached_property
    def ticket_records(self) -> DataFrame:
        return self.valid.where((F.col("side") == "ticket") & F.col("kind").isin(*L.RECORD_KINDS))

    @cached_property
    def issue_records(self) -> DataFrame:
        return self.valid.where((F.col("side") == "issue") & F.col("kind").isin(*L.RECORD_KINDS))

    # ------------------------------------------------------- attachments
    @cached_property
    def ticket_anchors(self) -> DataFrame:
        return A.extract_ticket_attachments(self.ticket_records)

    @cached_property
    def issue_elements(self) -> DataFrame:
        return A.explode_issue_attachments(self.issue_records)

    @cached_property
    def refs(self) -> DataFrame:
        return A.attachment_refs(self.ticket_anchors, self.issue_elements)

    @cached_property
    def loaded(self) -> DataFrame:
        return self._stage(A.load_attachment_content(self.refs, self.inputs.blobs), "loaded")

    @cached_property
    def bundles(self) -> DataFrame:
        """Files of each passing issue create or update for the ticket write."""
        passing = self.gate.where(F.col("ok") & (F.col("n_refs") > 0))
        return A.bundle_ticket_attachments(self.loaded.where(F.col("side") == "issue"), passing)

    @cached_property
    def loaded_with_sizes(self) -> DataFrame:
        """:attr:`loaded` plus the byte length of each found reference."""
        return A.with_sizes(self.loaded, self.inputs.blobs)

    @cached_property
    def gate(self) -> DataFrame:
        records = self.valid.where(F.col("kind").isin(*L.RECORD_KINDS))
        return self._stage(A.gate_on_attachments(records, self.loaded), "gate")

    # -------------------------------------------------------------- facts
    @cached_property
    def facts(self) -> DataFrame:
        """Light per-event columns that decide outcomes, for every distinct
        seq; a narrow read of the stored events."""
        return self.events.select("seq", "ts", "side", "kind", "record_id", "corrupt", "content_ok", "text")

    @cached_property
    def gate_ok(self) -> DataFrame:
        """``seq, gate_ok`` of every create and update."""
        return self.gate.select("seq", F.col("ok").alias("gate_ok"))

    @cached_property
    def valid_facts(self) -> DataFrame:
        return self.facts.where(~F.col("corrupt"))

    # -------------------------------------------------------------- links
    @cached_property
    def resolved(self) -> DataFrame:
        """Updates and comments with their chosen link.

        Deciding updates and comments needs no attachment work: the gate is
        joined only where an outcome reads it.
        """
        events = self.valid_facts.where(F.col("kind").isin("update", "comment"))
        return self._stage(K.resolve_links(events, self.state.links, self.cfg.hot_key_rows,
                                           self.cfg.hot_key_salts), "resolved")

    @cached_property
    def toggles(self) -> DataFrame:
        """Linked updates numbered per link; forwarded when n + flag is odd."""
        linked = self.resolved.where((F.col("kind") == "update") & F.col("link_oid").isNotNull())
        ranked = rank_within(linked, ["link_oid"], ["seq"], self.cfg.seq_bucket_width)
        return self._stage(ranked.withColumn(
            "forwarded", ((F.col("n") + F.col("updated").cast("int")) % 2) == 1), "toggles")

    # ----------------------------------------------------------- comments
    @cached_property
    def threads(self) -> DataFrame:
        return S.scan_threads(self.inputs.thread_snapshots)

    @cached_property
    def last_comments(self) -> DataFrame:
        return S.last_comments(self.threads)

    @cached_property
    def linked_comments(self) -> DataFrame:
        """Linked comments with a text, and the target's last stored comment."""
        last = self.last_comments.select(F.col("side").alias("target_side"),
                                         F.col("record_id").alias("target_id"), "last_body")
        comments = (self.resolved.where((F.col("kind") == "comment") & F.col("link_oid").isNotNull()
                                        & F.col("text").isNotNull())
                    .withColumn("target_side", other_side(F.col("side"))))
        # A hot link's comments all meet one target row: salt that join.
        return salted_join(comments, last, ["target_side", "target_id"], "left",
                           salts=self.cfg.hot_key_salts, min_rows=self.cfg.hot_key_rows)

    @cached_property
    def replay(self) -> DataFrame:
        """Each comment against the link's previous comment text, replayed in
        ``seq`` order; the first one on a link meets the carried text or the
        target's last stored comment."""
        carried = self.state.last_texts.select("link_oid", F.col("text").alias("carried"))
        seeded = (self.linked_comments.join(carried, "link_oid", "left")
                  .withColumn("seed", F.when(F.col("carried").isNotNull(), F.col("carried"))
                              .otherwise(F.col("last_body"))))
        prev = previous_within(seeded, ["link_oid"], "seq", "text", self.cfg.seq_bucket_width)
        return self._stage(
            prev.withColumn("previous", F.when(F.col("has_previous"), F.col("previous"))
                            .otherwise(F.col("seed")))
            .withColumn("forwarded", ~F.col("text").eqNullSafe(F.col("previous"))), "replay")

    # ------------------------------------------------------------ creates
    @cached_property
    def creates(self) -> DataFrame:
        return self._stage(self.valid_facts.where(F.col("kind") == "create").join(self.gate_ok, "seq", "left"), "creates")

    @cached_property
    def acked_creates(self) -> DataFrame:
        return K.acknowledged_creates(self.creates.select("seq", "side", "record_id"),
                                      self.inputs.create_acks)

    @cached_property
    def claims(self) -> DataFrame:
        """Earliest ``seq`` from which each (side, record_id) counts as linked."""
        links = self.state.links
        always = (links.select(F.lit("ticket").alias("side"), F.col("ticket_id").alias("record_id"))
                  .unionByName(links.select(F.lit("issue").alias("side"), F.col("issue_id").alias("record_id")))
                  .unionByName(self.state.claims.select("side", "record_id"))
                  .withColumn("since", F.lit(_ALWAYS).cast("long")))
        # An acknowledged create links its own record and the new one.
        acked = self.acked_creates.select(F.col("seq").alias("since"), F.stack(
            F.lit(2), "side", "record_id", other_side(F.col("side")), "target_id").alias("side", "record_id"))
        return (always.unionByName(acked)
                .groupBy("side", "record_id").agg(F.min("since").alias("since")))

    @cached_property
    def unlinked_creates(self) -> DataFrame:
        return self.create_decisions.where(F.col("is_unlinked"))

    @cached_property
    def first_creates(self) -> DataFrame:
        """The first valid unlinked create of each source record not admitted before."""
        return (self.create_decisions.where(F.col("seq") == F.col("first_seq"))
                .select("seq", "side", "record_id"))

    @cached_property
    def create_decisions(self) -> DataFrame:
        """Every valid create with ``is_unlinked`` and its record's ``first_seq``."""
        marked = (self.creates.join(self.claims, ["side", "record_id"], "left")
                  .withColumn("is_unlinked", F.col("since").isNull() | (F.col("since") >= F.col("seq")))
                  .drop("since"))
        admitted = self.state.admitted.select("side", "record_id", F.lit(True).alias("was_admitted"))
        marked = marked.join(admitted, ["side", "record_id"], "left")
        eligible = (F.col("is_unlinked") & F.col("was_admitted").isNull()
                    & F.col("content_ok") & F.col("gate_ok"))
        first = (marked.where(eligible).groupBy("side", "record_id")
                 .agg(F.min("seq").alias("first_seq")))
        return self._stage(marked.join(first, ["side", "record_id"], "left"), "create_decisions")

    def prepare(self) -> None:
        """Store the shared tables, each as soon as the tables it reads exist.

        The attachment branch (references, lookups, gate), the create
        decisions, the link resolution and, after it, the toggles and the
        comment replay do not depend on each other. Submitting each from its
        own thread lets Spark run them at once instead of leaving executors
        idle between small jobs.
        """
        if not self.materialize or "outcomes" in self.__dict__:
            return
        self.events
        with ThreadPoolExecutor(6) as pool:
            gate = pool.submit(lambda: self.gate)
            facts = pool.submit(lambda: self.facts)
            resolved = pool.submit(lambda: (facts.result(), self.resolved))
            steps = [
                pool.submit(lambda: (facts.result(), gate.result(), self.create_decisions)),
                pool.submit(lambda: (resolved.result(), self.toggles)),
                pool.submit(lambda: (resolved.result(), self.replay)),
            ]
            for step in steps:
                step.result()

    @cached_property
    def outcomes(self) -> DataFrame:
        """One row per distinct ``seq``: ``seq, side, kind, outcome, reason``."""
        self.prepare()
        def decide(df: DataFrame, *rules: tuple[Column, str, str | None]) -> DataFrame:
            outcome, reason = None, None
            for cond, out, why in rules:
                outcome = (F.when(cond, out) if outcome is None else outcome.when(cond, out))
                reason = (F.when(cond, F.lit(why)) if reason is None else reason.when(cond, F.lit(why)))
            return df.select("seq", "side", "kind", outcome.otherwise("forwarded").alias("outcome"),
                             reason.cast("string").alias("reason"))

        corrupt = decide(self.facts.where(F.col("corrupt")), (F.lit(True), "rejected", "corrupt"))
        creates = decide(
            self.create_decisions,
            (~F.col("is_unlinked") | F.col("was_admitted").isNotNull()
             | (F.col("seq") > F.col("first_seq")), "suppressed", None),
            (~F.col("content_ok"), "rejected", "incomplete"),
            (~F.col("gate_ok"), "rejected", "missing_attachment"))
        resolved = self.resolved
        unlinked = decide(resolved.where(F.col("link_oid").isNull()), (F.lit(True), "rejected", "unlinked"))
        updates = decide(
            self.toggles.join(self.gate_ok, "seq", "left"),
            (~F.col("forwarded"), "suppressed", None),
            (~F.col("content_ok"), "rejected", "incomplete"),
            (~F.col("gate_ok"), "rejected", "missing_attachment"))
        empty_comments = decide(
            resolved.where((F.col("kind") == "comment") & F.col("link_oid").isNotNull() & F.col("text").isNull()),
            (F.lit(True), "rejected", "incomplete"))
        comments = decide(self.replay, (~F.col("forwarded"), "suppressed", None))
        return self._stage(corrupt.unionByName(creates).unionByName(unlinked).unionByName(updates)
                           .unionByName(empty_comments).unionByName(comments), "outcomes")

    @cached_property
    def forwarded(self) -> DataFrame:
        return self.outcomes.where(F.col("outcome") == "forwarded").select("seq", "side", "kind")

    @cached_property
    def rejects(self) -> DataFrame:
        """Rejected events with their reason and the payload as delivered."""
        rejected = self.outcomes.where(F.col("outcome") == "rejected").select("seq", "side", "kind", "reason")
        # Copies of one seq are identical, so any copy's payload serves.
        payloads = (self.log.select("seq", "payload").join(rejected.select("seq"), "seq", "left_semi")
                    .groupBy("seq").agg(F.any_value("payload").alias("payload")))
        return (rejected.join(payloads, "seq", "left")
                .select("seq", "side", "kind", "reason", "payload"))

    # -------------------------------------------------------------- files
    @cached_property
    def writes(self) -> DataFrame:
        """Forwarded creates and updates with the record they write to. A
        create's record is known once it is acknowledged."""
        records = (self.resolved.select("seq", "record_id", "target_id")
                   .unionByName(self.acked_creates.select("seq", "record_id", "target_id")))
        return self._stage(self.forwarded.where(F.col("kind").isin(*L.RECORD_KINDS))
                           .join(records.where(F.col("target_id").isNotNull()), "seq")
                           .withColumn("target_side", other_side(F.col("side"))), "writes")

    @cached_property
    def file_changes(self) -> DataFrame:
        """What the records written in this batch hold afterwards: the files of
        the last write into each. A write without files leaves none (``gone``)."""
        last = (self.writes.groupBy("target_side", "target_id").agg(F.max(F.struct("seq", "kind")).alias("w"))
                .select(F.col("target_side").alias("side"), F.col("target_id").alias("record_id"),
                        F.col("w.seq").alias("written_by"), written_op(F.col("target_side"), F.col("w.kind")).alias("written_op")))
        refs = self.loaded.select(F.col("seq").alias("written_by"), "pos", "blob_key")
        return (last.join(refs, "written_by", "left")
                .select("side", "record_id", "pos", F.lit(None).cast("string").alias("attachment_id"),
                        "written_by", "written_op", "blob_key", F.col("pos").isNull().alias("gone")))

    # ---------------------------------------------------------- next state
    @cached_property
    def link_flags(self) -> DataFrame:
        return K.update_link_flags(self.state.links, self.toggles.select("link_oid"))

    @cached_property
    def inserted_links(self) -> DataFrame:
        return K.insert_links(self.creates.select("seq", "side", "record_id"),
                              self.inputs.create_acks, self.state.links)

    def create_changes(self) -> dict[str, DataFrame]:
        """State rows that creates change: records claimed by acknowledged
        creates, and the creates admitted."""
        acked = self.acked_creates
        claims = (acked.select("side", "record_id")
                  .unionByName(acked.select(other_side(F.col("side")).alias("side"), F.col("target_id").alias("record_id"))))
        return {"claims": claims.distinct(), "admitted": self.first_creates.select("side", "record_id", "seq")}

    def state_changes(self) -> dict[str, DataFrame]:
        """All state rows that this batch changes, by table of :data:`STATE_TABLES`."""
        flags = self.link_flags.where(F.col("n_updates") > 0).select("link_oid", "issue_id", "ticket_id", "updated")
        last_texts = self.linked_comments.groupBy("link_oid").agg(F.max_by("text", "seq").alias("text"))
        return {"links": flags, "last_texts": last_texts, "files": self.file_changes, **self.create_changes()}
