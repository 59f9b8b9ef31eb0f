"""Remote state read before the log starts: comment threads and attachment lists.

Each (side, record_id) may have been read more than once; only the latest
read counts (largest ``taken_at``, then largest ``snapshot_id``), and an
unreadable latest read means "nothing", never an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinflow.functions import json as J


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """The latest read of each (side, record_id): ``side, record_id, payload``.

    ``max_by`` aggregates map-side, so only one candidate per record and
    partition crosses the shuffle.
    """
    return (snapshots.groupBy("side", "record_id")
            .agg(F.max_by("payload", F.struct("taken_at", "snapshot_id")).alias("payload")))


def _explode_list(latest: DataFrame, ticket_path: str, issue_path: str,
                  ticket_field: str, issue_field: str, out: str) -> DataFrame:
    v = F.col("_v")
    is_ticket = F.col("side") == "ticket"
    items = F.when(is_ticket, F.try_variant_get(v, ticket_path, "array<variant>")).otherwise(
        F.try_variant_get(v, issue_path, "array<variant>"))
    return (J.with_computed(latest, J.parse(F.col("payload")), "_v").select("side", "record_id", F.posexplode(items).alias("pos", "item"))
            .select("side", "record_id", F.col("pos").cast("int").alias("pos"),
                    F.when(is_ticket, J.text(F.col("item"), f"$.{ticket_field}"))
                    .otherwise(J.text(F.col("item"), f"$.{issue_field}")).alias(out)))


def scan_threads(thread_snapshots: DataFrame) -> DataFrame:
    """One row per comment of each record's latest thread, with its position.

    Ticket threads list ``conversations[].body_text``, issue threads
    ``comments[].body``; the private flag is ignored.
    """
    return _explode_list(latest_snapshots(thread_snapshots), "$.conversations", "$.comments",
                         "body_text", "body", "body")


def scan_target_attachments(attachment_listings: DataFrame) -> DataFrame:
    """One row per attachment each record held at its latest listing.

    Ticket listings hold ``ticket.attachments[].id``, issue listings
    ``fields.attachment[].id``; integer IDs become their digits.
    """
    return _explode_list(latest_snapshots(attachment_listings), "$.ticket.attachments",
                         "$.fields.attachment", "id", "id", "attachment_id")


def last_comments(threads: DataFrame) -> DataFrame:
    """The body at the largest position of each non-empty thread."""
    return (threads.groupBy("side", "record_id")
            .agg(F.max_by(F.struct("body"), "pos").alias("last"))
            .select("side", "record_id", F.col("last.body").alias("last_body")))
