"""Linked records side by side: where their fields or comments differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinflow.functions import codes
from twinflow.functions import json as J
from twinflow.functions.text import description_text
from twinflow.operators import links as K
from twinflow.sources import snapshots as S


def latest_states(records: DataFrame) -> DataFrame:
    """The event with the latest ``ts``, then ``seq``, of each record. Only
    these two columns are compared; texts follow for the chosen events alone."""
    last = records.groupBy("record_id").agg(F.max(F.struct("ts", "seq")).alias("last")).select(F.col("last.seq").alias("seq"))
    return records.join(last, "seq", "left_semi")


def reconcile_records(pairs: DataFrame, tickets: DataFrame, issues: DataFrame) -> DataFrame:
    """Linked pairs whose latest states differ, with the side that is newer.

    ``pairs`` has ``ticket_id, issue_id``; ``tickets`` and ``issues`` are typed record
    events, the latter complete ones. Codes are compared in the direction
    in which several values share one.
    """
    t = latest_states(tickets).select(
        F.col("record_id").alias("ticket_id"), F.struct("ts", "seq").alias("t_at"), "subject", "description",
        description_text(F.col("description")).alias("text"), codes.transition_code(F.col("status")).alias("transition"),
        codes.ticket_priority_code(codes.issue_priority_code(F.col("priority")).cast("string")).alias("t_priority"))
    i = latest_states(issues).select(
        F.col("record_id").alias("issue_id"), F.struct("ts", "seq").alias("i_at"), "summary", F.col("description").alias("i_description"),
        codes.ticket_status_code(F.col("status_name")).alias("i_status"), codes.ticket_priority_code(F.col("priority_id")).alias("i_priority"))
    issue_text = F.col("i_description")
    same_status = (((F.col("transition") == "11") & (F.col("i_status") == 2)) | ((F.col("transition") == "21") & (F.col("i_status") == 3))
                   | ((F.col("transition") == "31") & F.col("i_status").isin(4, 5)))
    compared = (pairs.select("ticket_id", "issue_id").distinct().join(t, "ticket_id").join(i, "issue_id")
                .select("ticket_id", "issue_id", F.col("t_at.seq").alias("ticket_seq"), F.col("i_at.seq").alias("issue_seq"),
                        F.when(F.col("t_at") > F.col("i_at"), "ticket").otherwise("issue").alias("newer_side"),
                        (~F.col("subject").eqNullSafe(F.col("summary"))).alias("subject_differs"),
                        (~(issue_text.eqNullSafe(F.col("text")) | issue_text.eqNullSafe(F.col("description")))).alias("description_differs"),
                        (~same_status).alias("status_differs"),
                        (~F.col("i_priority").eqNullSafe(F.col("t_priority"))).alias("priority_differs")))
    return compared.where("subject_differs or description_differs or status_differs or priority_differs")


def backfill_comments(links: DataFrame, thread_snapshots: DataFrame) -> DataFrame:
    """Comments that the linked record lacks: ``side, record_id, pos, target_id, body``.

    Both threads are multisets of texts: the k-th comment with a text is lacking
    when the partner has fewer than k of them. Records whose thread, or whose partner's, wasn't
    read give no rows. Private ticket comments count on neither side.
    """
    v, is_ticket = F.col("_v"), F.col("side") == "ticket"
    items = F.when(is_ticket, F.try_variant_get(v, "$.conversations", "array<variant>")).otherwise(
        F.try_variant_get(v, "$.comments", "array<variant>"))
    threads = (J.with_computed(S.latest_snapshots(thread_snapshots), J.parse(F.col("payload")), "_v")
               .select("side", "record_id", items.alias("items")).where(F.col("items").isNotNull()))
    comments = (threads.select("side", "record_id", F.posexplode("items").alias("pos", "c"))
                .select("side", "record_id", F.col("pos").cast("int").alias("pos"),
                        F.when(is_ticket, J.text(F.col("c"), "$.body_text")).otherwise(J.text(F.col("c"), "$.body")).alias("body"),
                        (is_ticket & F.coalesce(F.try_variant_get("c", "$.private", "boolean"), F.lit(False))).alias("private"))
                .where(F.col("body").isNotNull() & ~F.col("private")))
    target_side = F.when(is_ticket, "issue").otherwise("ticket")
    partners = (K.link_keys(links).select("side", "record_id", "target_id", target_side.alias("target_side"))
                .join(threads.select(F.col("side").alias("target_side"), F.col("record_id").alias("target_id")), ["target_side", "target_id"], "left_semi"))
    held = (comments.groupBy("side", "record_id", "body").agg(F.count("*").alias("held"))
            .withColumnsRenamed({"side": "target_side", "record_id": "target_id"}))
    nth = F.row_number().over(Window.partitionBy("side", "record_id", "body").orderBy("pos"))
    return (comments.withColumn("nth", nth).join(partners, ["side", "record_id"])
            .join(held, ["target_side", "target_id", "body"], "left")
            .where(F.col("nth") > F.coalesce("held", F.lit(0))).select("side", "record_id", "pos", "target_id", "body"))
