"""Record writes for the other side, built from typed events.

Issue writes follow the tracker's shape, where ``priority`` sits beside
``fields`` rather than inside it; ticket writes are form fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinflow.config import SyncConfig
from twinflow.functions import codes
from twinflow.functions.text import comment_text, description_text


def build_issue_creates(ticket_creates: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Issue record for each ticket create."""
    return ticket_creates.select(
        "seq", F.col("record_id").alias("source_id"), F.lit(cfg.project_key).alias("project_key"),
        F.col("subject").alias("summary"), description_text(F.col("description")).alias("description"),
        F.lit(cfg.issuetype_id).alias("issuetype_id"),
        codes.transition_code(F.col("status")).alias("transition_id"),
        codes.issue_priority_code(F.col("priority")).alias("priority_code"))


def issue_update_fields(cfg: SyncConfig) -> list[Column]:
    return [
        F.col("seq"), F.col("record_id").alias("source_id"), F.lit(cfg.project_key).alias("project_key"),
        F.col("subject").alias("summary"), description_text(F.col("description")).alias("description"),
        F.lit(cfg.issuetype_id).alias("issuetype_id"),
        codes.issue_priority_code(F.col("priority")).alias("priority_code")]


def build_issue_updates(ticket_updates: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Issue update fields for each ticket update; the transition is separate."""
    return ticket_updates.select(*issue_update_fields(cfg))


def build_ticket_creates(issue_creates: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Ticket record for each complete issue create; text copied unchanged."""
    return issue_creates.select(
        "seq", F.col("record_id").alias("source_id"), F.col("summary").alias("subject"), "description",
        codes.ticket_priority_code(F.col("priority_id")).alias("priority"),
        codes.ticket_status_code(F.col("status_name")).alias("status"),
        F.lit(cfg.workspace_id).cast("int").alias("workspace_id"),
        F.lit(cfg.requester_id).cast("long").alias("requester_id"))


def build_ticket_updates(issue_updates: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Ticket update fields for each complete issue update."""
    return issue_updates.select(
        "seq", F.col("record_id").alias("source_id"), F.col("summary").alias("subject"), "description",
        codes.ticket_priority_code(F.col("priority_id")).alias("priority"),
        codes.ticket_status_code(F.col("status_name")).alias("status"),
        F.lit(cfg.ticket_source).cast("int").alias("source"))


def build_ticket_notes(issue_comments: DataFrame) -> DataFrame:
    """A public note per issue comment with a body; body unchanged."""
    return (issue_comments.where(F.col("body").isNotNull())
            .select("seq", "body", F.lit(False).alias("private")))


def build_issue_comments(ticket_comments: DataFrame) -> DataFrame:
    """An issue comment per ticket comment whose extracted text is not NULL."""
    return (ticket_comments.select("seq", comment_text(F.col("comment")).alias("body"))
            .where(F.col("body").isNotNull()))
