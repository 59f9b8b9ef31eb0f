"""The six flows and the commands they send, from one batch's decisions.

Each flow takes the forwarded events of one (side, kind) and builds what the
other side receives; heavy payload columns are joined back only here, for
forwarded events.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinflow.functions.codes import transition_code
from twinflow.operators import builders as B
from twinflow.operators import commands as C
from twinflow.operators.sequencing import previous_within
from twinflow.plans.batch import SyncPlan, other_side, written_op
from twinflow.sources.state import apply_changes


def _forwarded(plan: SyncPlan, side: str, kind: str) -> DataFrame:
    return plan.forwarded.where((F.col("side") == side) & (F.col("kind") == kind)).select("seq")


def _typed(plan: SyncPlan, side: str, kind: str) -> DataFrame:
    """The forwarded events of a flow; only for these is anything built."""
    return (plan.events.where((F.col("side") == side) & (F.col("kind") == kind) & ~F.col("corrupt"))
            .join(_forwarded(plan, side, kind), "seq", "left_semi"))


def _targets(plan: SyncPlan) -> DataFrame:
    return plan.resolved.select("seq", "target_id")


def plan_attachment_uploads(plan: SyncPlan) -> DataFrame:
    """One upload per reference of each forwarded ticket create or update.

    Updates upload to the linked issue; a create's uploads wait for its ack
    (``depends_on_seq``), which carries the new issue's ID.
    """
    fwd = plan.forwarded.where((F.col("side") == "ticket") & F.col("kind").isin("create", "update"))
    refs = plan.loaded.where(F.col("side") == "ticket")
    return (refs.join(fwd, "seq")
            .join(_targets(plan), "seq", "left")
            .select("seq", "pos",
                    F.when(F.col("kind") == "update", F.col("target_id")).alias("target_id"),
                    F.when(F.col("kind") == "create", F.col("seq")).alias("depends_on_seq"),
                    "file_name", "blob_key"))


def _ref_counts(plan: SyncPlan, side: str) -> DataFrame:
    return (plan.loaded.where(F.col("side") == side).groupBy("seq")
            .agg(F.count(F.lit(1)).cast("int").alias("n")))


def sync_ticket_creates(plan: SyncPlan) -> DataFrame:
    """New ticket to new issue; ``n_uploads`` uploads follow the create."""
    built = B.build_issue_creates(_typed(plan, "ticket", "create"), plan.cfg)
    return (built
            .join(_ref_counts(plan, "ticket"), "seq", "left")
            .withColumn("n_uploads", F.coalesce("n", F.lit(0))).drop("n"))


def sync_ticket_updates(plan: SyncPlan) -> DataFrame:
    """Ticket edit to issue: deletes, transition, update and uploads."""
    built = _typed(plan, "ticket", "update").select(
        *B.issue_update_fields(plan.cfg), transition_code(F.col("status")).alias("transition_id"))
    return (built
            .join(_targets(plan), "seq")
            .join(_ref_counts(plan, "ticket"), "seq", "left")
            .select("seq", "source_id", "target_id", "project_key", "summary", "description",
                    "issuetype_id", "transition_id", "priority_code", F.coalesce("n", F.lit(0)).alias("n_uploads")))


def sync_issue_creates(plan: SyncPlan) -> DataFrame:
    """New issue to new ticket, its files inside the one record write."""
    built = B.build_ticket_creates(_typed(plan, "issue", "create"), plan.cfg)
    return (built
            .join(_ref_counts(plan, "issue"), "seq", "left")
            .withColumn("n_files", F.coalesce("n", F.lit(0))).drop("n"))


def sync_issue_updates(plan: SyncPlan) -> DataFrame:
    """Issue edit to ticket: deletes, then one update carrying the files."""
    built = B.build_ticket_updates(_typed(plan, "issue", "update"), plan.cfg)
    return (built
            .join(_targets(plan), "seq")
            .join(_ref_counts(plan, "issue"), "seq", "left")
            .select("seq", "source_id", "target_id", "subject", "description", "priority",
                    "status", "source", F.coalesce("n", F.lit(0)).alias("n_files")))


def sync_ticket_comments(plan: SyncPlan) -> DataFrame:
    """Forwarded ticket comments as issue comments."""
    return (plan.replay.join(_forwarded(plan, "ticket", "comment"), "seq", "left_semi")
            .select("seq", F.col("record_id").alias("source_id"), "target_id", F.col("text").alias("body")))


def sync_issue_comments(plan: SyncPlan) -> DataFrame:
    """Forwarded issue comments as public ticket notes."""
    return (plan.replay.join(_forwarded(plan, "issue", "comment"), "seq", "left_semi")
            .select("seq", F.col("record_id").alias("source_id"), "target_id",
                    F.col("text").alias("body"), F.lit(False).alias("private")))


def plan_attachment_deletes(plan: SyncPlan) -> DataFrame:
    """Deletes of every attachment on the target of each forwarded update.

    Each update deletes what the last write before it left on the target: one
    earlier in this batch, or else what the carried state lists. IDs of files
    that the sync itself wrote are not known yet, so ``attachment_id`` is NULL
    and ``depends_on`` names the command that wrote them. Events that fail
    validation delete nothing.
    """
    writes = previous_within(plan.writes.withColumn("key", F.struct("seq", "kind")),
                             ["target_side", "target_id"], "seq", "key", plan.cfg.seq_bucket_width, out="prev")
    updates = writes.where(F.col("kind") == "update")
    held = plan.state.files.select(F.col("side").alias("target_side"), F.col("record_id").alias("target_id"),
                                   "pos", "attachment_id", "written_by", "written_op")
    refs = plan.loaded.select(F.col("seq").alias("written_by"), "pos", F.lit(None).cast("string").alias("attachment_id"))
    columns = ["seq", "side", "record_id", "target_side", "target_id", "pos", "attachment_id", "written_by", "written_op"]
    deletes = (updates.where(~F.col("has_previous")).join(held, ["target_side", "target_id"]).select(*columns)
               .unionByName(updates.where(F.col("has_previous"))
                            .withColumn("written_by", F.col("prev.seq"))
                            .withColumn("written_op", written_op(F.col("target_side"), F.col("prev.kind")))
                            .join(refs, "written_by").select(*columns)))
    place = F.when(F.col("written_op") == "upload_attachment", F.col("pos")).otherwise(0)
    wrote = F.when(F.col("written_by").isNotNull(), C.command_id(F.col("written_by"), F.col("written_op"), place))
    return deletes.select(*columns[:7], wrote.alias("depends_on"))


def next_target_attachments(plan: SyncPlan) -> DataFrame:
    """The files each record holds after the batch, listed or written."""
    return (apply_changes(plan.state.files, plan.file_changes, ["side", "record_id"])
            .select("side", "record_id", "pos", "attachment_id", "written_by", "blob_key"))


def _to_json(*cols) -> F.Column:
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def commands(plan: SyncPlan) -> DataFrame:
    """All commands of the batch, without order or address."""
    none = F.lit(None).cast("string")

    def cmd(df: DataFrame, step: int | Column, pos, source_side: str | Column, target_side: str | Column, target_id,
            op: str | Column, payload, attachment_id=None, depends_on=None) -> DataFrame:
        return df.select(
            "seq", F.lit(step).alias("step"), (pos if pos is not None else F.lit(0)).cast("int").alias("pos"),
            F.lit(source_side).alias("source_side"), F.col("source_id"),
            F.lit(target_side).alias("target_side"), target_id.alias("target_id"), F.lit(op).alias("op"),
            (attachment_id if attachment_id is not None else none).alias("attachment_id"),
            payload.alias("payload"), (depends_on if depends_on is not None else none).alias("depends_on"))

    tc = sync_ticket_creates(plan)
    issue_create = cmd(tc, C.STEP_WRITE, None, "ticket", "issue", none, "create", _to_json(
        F.struct(F.struct(F.col("project_key").alias("key")).alias("project"), "summary", "description",
                 F.struct(F.col("issuetype_id").alias("id")).alias("issuetype")).alias("fields"),
        F.struct(F.col("transition_id").alias("id")).alias("transition"),
        F.struct(F.col("priority_code").alias("id")).alias("priority")))

    transition = _to_json(F.struct(F.col("transition_id").alias("id")).alias("transition"))
    update = _to_json(
        F.struct(F.struct(F.col("project_key").alias("key")).alias("project"), "summary", "description",
                 F.struct(F.col("issuetype_id").alias("id")).alias("issuetype")).alias("fields"),
        F.struct(F.col("priority_code").alias("id")).alias("priority"))
    # Each update sends two commands; building both from one row reads the events once.
    tu = sync_ticket_updates(plan).select("seq", "source_id", "target_id", F.stack(
        F.lit(2), F.lit(C.STEP_TRANSITION), F.lit("transition"), transition,
        F.lit(C.STEP_WRITE), F.lit("update"), update).alias("step", "op", "payload"))
    issue_updates = cmd(tu, F.col("step"), None, "ticket", "issue", F.col("target_id"), F.col("op"), F.col("payload"))

    ups = plan_attachment_uploads(plan).join(
        plan.events.select("seq", F.col("record_id").alias("source_id")), "seq")
    uploads = cmd(ups, C.STEP_UPLOAD, F.col("pos"), "ticket", "issue", F.col("target_id"),
                  "upload_attachment", _to_json("file_name", "blob_key"),
                  depends_on=F.when(F.col("depends_on_seq").isNotNull(),
                                    C.command_id(F.col("depends_on_seq"), "create", F.lit(0))))

    files = plan.bundles
    ic = sync_issue_creates(plan).join(files, "seq", "left")
    ticket_create = cmd(ic, C.STEP_WRITE, None, "issue", "ticket", none, "create", _to_json(
        "description", "subject", "priority", "status", "workspace_id", "requester_id",
        F.coalesce("files", F.array()).alias("attachments")))
    iu = sync_issue_updates(plan).join(files, "seq", "left")
    ticket_update = cmd(iu, C.STEP_WRITE, None, "issue", "ticket", F.col("target_id"), "update", _to_json(
        "description", "subject", "priority", "status", "source",
        F.coalesce("files", F.array()).alias("attachments")))

    tcm = sync_ticket_comments(plan)
    issue_comment = cmd(tcm, C.STEP_WRITE, None, "ticket", "issue", F.col("target_id"), "comment",
                        _to_json("body"))
    icm = sync_issue_comments(plan)
    ticket_note = cmd(icm, C.STEP_WRITE, None, "issue", "ticket", F.col("target_id"), "comment",
                      _to_json("body", "private"))

    dels = plan_attachment_deletes(plan).withColumnRenamed("record_id", "source_id")
    deletes = cmd(dels, C.STEP_DELETE, F.col("pos"), other_side(F.col("target_side")), F.col("target_side"),
                  F.col("target_id"), "delete_attachment", none, F.col("attachment_id"), F.col("depends_on"))

    parts = [issue_create, issue_updates, uploads, ticket_create, ticket_update, issue_comment, ticket_note, deletes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outbox(plan: SyncPlan, side: str | None = None) -> DataFrame:
    """Ordered, addressed commands: the rows of the outbox.

    ``side`` keeps the commands that come from one side. All commands on a record
    come from the other side, so their order needs nothing else.
    """
    sent = commands(plan)
    sent = sent if side is None else sent.where(F.col("source_side") == side)
    # Numbering reads the commands twice.
    ordered = C.order_commands(plan._stage(sent, f"commands-{uuid.uuid4().hex}"), plan.cfg)
    return C.address_commands(ordered, plan.cfg).select(*C.OUTBOX_COLUMNS)
