"""The change log: redelivery removal, payload typing and quarantine.

Every job downstream starts from :func:`typed_events`: one row per distinct
``seq`` with the envelope, the record ID and the fields each flow reads, all
taken from a single parse of the payload. Corrupt deliveries keep a NULL
record ID and are set apart by :func:`quarantine_corrupt_events`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinflow.functions import json as J

RECORD_KINDS = ("create", "update")

# Issue attachment elements: the URL of the content and the file name.
_ATTACHMENT_ELEMENT = "array<variant>"


def dedupe_change_log(log: DataFrame) -> DataFrame:
    """One row per distinct ``seq``.

    Rows that share a ``seq`` are copies of one delivery, so de-duplicating on
    the whole row keeps exactly one per offset. Grouping on every column (not
    just ``seq``) lets filters on ``side`` and ``kind`` reach the Parquet scan
    through the aggregate, and the map-side partial aggregate removes nearby
    redeliveries before the shuffle.
    """
    return log.select("seq", "ts", "side", "kind", "payload").distinct()


def route_events(log: DataFrame) -> DataFrame:
    """Each distinct offset with its flow, ``side_kind``; payloads are not read."""
    return (log.select("seq", "side", "kind").distinct()
            .select("seq", F.concat_ws("_", "side", "kind").alias("flow")))


def _issue_attachments(v: Column) -> Column:
    elems = F.try_variant_get(v, "$.fields.attachment", _ATTACHMENT_ELEMENT)
    return F.transform(elems, lambda e: F.struct(
        F.try_variant_get(e, "$.content", "string").alias("content"),
        F.try_variant_get(e, "$.filename", "string").alias("filename")))


def typed_events(log: DataFrame) -> DataFrame:
    """Distinct deliveries with their payload typed as columns; see
    :func:`type_payloads`."""
    return type_payloads(dedupe_change_log(log))


def type_payloads(rows: DataFrame) -> DataFrame:
    """Type the payload of each delivery row; other columns pass through.

    Columns: ``seq, ts, side, kind, payload, record_id, corrupt`` and
    - ticket rows: ``subject, description, status, priority, comment``;
    - issue create/update rows: ``has_fields, summary, description,
      priority_id, status_name, attachments, complete``;
    - issue comment rows: ``body``.
    A row is corrupt when its payload is NULL, not JSON, not an object, or has
    no record ID (a non-empty string or an integer at the side's ID path).
    """
    rows = J.with_computed(rows, J.parse(F.col("payload")), "_v")
    v = F.col("_v")
    side, kind = F.col("side"), F.col("kind")
    is_ticket = side == "ticket"
    is_issue_record = (side == "issue") & kind.isin(*RECORD_KINDS)
    is_issue_comment = (side == "issue") & (kind == "comment")

    def ticket(field: str) -> Column:
        return F.when(is_ticket, J.text(v, f"$.freshdesk_webhook.{field}", F.col("payload")))

    def issue(path: str) -> Column:
        return F.when(is_issue_record, J.text(v, path, F.col("payload")))

    record_id = (F.when(is_ticket, J.record_id(v, "$.freshdesk_webhook.id_numeric", F.col("payload")))
                 .when(is_issue_record, J.record_id(v, "$.id", F.col("payload")))
                 .when(is_issue_comment, J.record_id(v, "$.issue.id", F.col("payload"))))
    has_fields = J.is_object(v, "$.fields")
    complete = (has_fields & J.is_array(v, "$.fields.attachment")
                & J.is_object(v, "$.fields.priority") & J.is_object(v, "$.fields.status"))
    return J.with_computed(rows, record_id, "record_id").select(
        "*",
        F.col("record_id").isNull().alias("corrupt"),
        ticket("ticket_subject").alias("subject"),
        F.when(is_ticket, J.text(v, "$.freshdesk_webhook.ticket_description", F.col("payload")))
        .when(is_issue_record, J.text(v, "$.fields.description", F.col("payload"))).alias("description"),
        ticket("ticket_status").alias("status"),
        ticket("ticket_priority").alias("priority"),
        ticket("ticket_latest_public_comment").alias("comment"),
        F.when(is_issue_record, has_fields).alias("has_fields"),
        issue("$.fields.summary").alias("summary"),
        issue("$.fields.priority.id").alias("priority_id"),
        issue("$.fields.status.name").alias("status_name"),
        F.when(is_issue_record, _issue_attachments(v)).alias("attachments"),
        F.when(is_issue_record, complete).alias("complete"),
        F.when(is_issue_comment, J.text(v, "$.comment.body", F.col("payload"))).alias("body"),
    ).drop("_v")


def valid_events(log: DataFrame) -> DataFrame:
    """Typed events minus the corrupt ones."""
    return typed_events(log).where(~F.col("corrupt"))


def quarantine_corrupt_events(log: DataFrame) -> DataFrame:
    """Deliveries whose payload cannot be used at all, kept raw for replay."""
    return (typed_events(log).where(F.col("corrupt"))
            .select("seq", "side", "kind", F.lit("corrupt").alias("reason"), "payload"))


def scan_ticket_events(log: DataFrame) -> DataFrame:
    """Ticket create, update and comment payloads as columns."""
    return (valid_events(log).where(F.col("side") == "ticket")
            .select("seq", "ts", "kind", "record_id", "subject", "description",
                    "status", "priority", "comment"))


def scan_issue_events(log: DataFrame) -> DataFrame:
    """Issue create and update payloads as columns, with the attachment array."""
    return (valid_events(log)
            .where((F.col("side") == "issue") & F.col("kind").isin(*RECORD_KINDS))
            .select("seq", "ts", "kind", "record_id", "has_fields", "summary", "description",
                    "priority_id", "status_name", "attachments"))


def scan_issue_comments(log: DataFrame) -> DataFrame:
    """Issue comment payloads as columns."""
    return (valid_events(log)
            .where((F.col("side") == "issue") & (F.col("kind") == "comment"))
            .select("seq", "ts", "record_id", "body"))
