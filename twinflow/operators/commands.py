"""Write commands: identity, order and address.

A command is one remote write. ``step`` orders the commands of one event:
1 attachment deletes, 2 the issue transition, 3 the record write or comment,
4 attachment uploads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinflow.config import SyncConfig
from twinflow.operators.sequencing import rank_within

STEP_DELETE, STEP_TRANSITION, STEP_WRITE, STEP_UPLOAD = 1, 2, 3, 4

COMMAND_COLUMNS = ["seq", "step", "pos", "source_side", "source_id", "target_side", "target_id",
                   "op", "attachment_id", "payload", "depends_on"]


def command_id(seq: Column, op: Column | str, pos: Column) -> Column:
    """Stable ID of a command: the same event, operation and position always
    give the same ID, so a retried batch rewrites identical rows."""
    op_col = F.lit(op) if isinstance(op, str) else op
    return F.sha2(F.concat_ws(":", seq.cast("string"), op_col, pos.cast("string")), 256)


def record_key(df: DataFrame) -> Column:
    """The record a command lands on; a record still to be created is keyed
    by the side and ID of its source."""
    return F.when(F.col("target_id").isNotNull(),
                  F.concat_ws(":", "target_side", "target_id")).otherwise(
        F.concat_ws(":", F.lit("new"), "source_side", "source_id"))


def order_commands(commands: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Number each record's commands by event, then step, then position.

    Adds ``command_id``, ``record_key`` and ``ordinal``. Ranking is split by
    ``seq`` ranges so one busy record does not land in one task.
    """
    keyed = (commands.withColumn("command_id", command_id(F.col("seq"), F.col("op"), F.col("pos")))
             .withColumn("record_key", record_key(commands)))
    return rank_within(keyed, ["record_key"], ["seq", "step", "pos"], cfg.seq_bucket_width, out="ordinal")


def address_commands(commands: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Add the HTTP ``method`` and ``url`` of each command.

    The URL is NULL while an ID it needs is unknown: uploads after a create
    (the new issue's ID comes with the create's ack) and deletes of files an
    earlier command in the same batch wrote; ``depends_on`` names that
    command.
    """
    op, tid, aid = F.col("op"), F.col("target_id"), F.col("attachment_id")
    t = F.lit(cfg.ticket_base_url)
    i = F.lit(cfg.issue_base_url)
    on_ticket = F.col("target_side") == "ticket"

    def path(base: Column, *parts: Column | str) -> Column:
        return F.concat(base, *[F.lit(p) if isinstance(p, str) else p for p in parts])

    method = (F.when(op == "create", "POST").when(op == "update", "PUT")
              .when(op == "delete_attachment", "DELETE").otherwise("POST"))
    url = (F.when(on_ticket & (op == "create"), path(t, "/tickets"))
           .when(on_ticket & (op == "update"), path(t, "/tickets/", tid))
           .when(on_ticket & (op == "comment"), path(t, "/tickets/", tid, "/notes"))
           .when(on_ticket & (op == "delete_attachment"), path(t, "/tickets/", tid, "/attachments/", aid))
           .when(op == "create", path(i, "/issue"))
           .when(op == "update", path(i, "/issue/", tid))
           .when(op == "transition", path(i, "/issue/", tid, "/transitions"))
           .when(op == "comment", path(i, "/issue/", tid, "/comment"))
           .when(op == "delete_attachment", path(i, "/attachment/", aid))
           .when(op == "upload_attachment", path(i, "/issue/", tid, "/attachments")))
    return commands.withColumn("method", method).withColumn("url", url)


def backfill_commands(comments: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """A comment command for each row of ``side, record_id, pos, target_id, body``, numbered in thread order.

    They answer no log event; their IDs come from the comment's place in its thread.
    """
    on_issue = F.col("side") == "ticket"
    payload = F.when(on_issue, F.to_json(F.struct("body"))).otherwise(F.to_json(F.struct("body", F.lit(False).alias("private"))))
    commands = comments.select(
        F.sha2(F.concat_ws(":", F.lit("backfill"), "side", "record_id", F.col("pos").cast("string")), 256).alias("command_id"),
        F.row_number().over(Window.partitionBy("side", "record_id").orderBy("pos")).alias("ordinal"), "pos",
        F.col("side").alias("source_side"), F.col("record_id").alias("source_id"),
        F.when(on_issue, "issue").otherwise("ticket").alias("target_side"), "target_id", F.lit("comment").alias("op"),
        F.lit(None).cast("string").alias("attachment_id"), payload.alias("payload"))
    return address_commands(commands, cfg)


OUTBOX_COLUMNS = ["command_id", "seq", "step", "pos", "ordinal", "source_side", "source_id",
                  "target_side", "target_id", "op", "method", "url", "attachment_id", "payload",
                  "depends_on"]

