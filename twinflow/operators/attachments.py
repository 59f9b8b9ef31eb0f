"""Attachment references, their content, and the gate they put on events.

References never travel with their bytes: joins carry ``blob_key`` and the
byte length, so shuffles stay small however large the files are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinflow.functions import html as H
from twinflow.functions.json import with_computed
from twinflow.functions.text import remove_ws


def extract_ticket_attachments(ticket_records: DataFrame) -> DataFrame:
    """One row per anchor of each ticket description: ``seq, pos, href,
    attachment_id, name``. Ordinary hyperlinks get a NULL ID."""
    anchors = (ticket_records.where(F.col("description").isNotNull())
               .select("seq", F.posexplode(H.anchors(F.col("description"))).alias("pos", "a")))
    # The address decides which anchors count, so filters on it must not compute it anew.
    return (with_computed(anchors, H.href(F.col("a")), "href")
            .select("seq", F.col("pos").cast("int").alias("pos"), "href", H.attachment_id(F.col("href")).alias("attachment_id"),
                    H.anchor_name(F.col("a")).alias("name")))


def explode_issue_attachments(issue_records: DataFrame) -> DataFrame:
    """One row per attachment element of an issue event: ``seq, pos, url, name``."""
    return (issue_records.where(F.col("attachments").isNotNull())
            .select("seq", F.posexplode("attachments").alias("pos", "a"))
            .select("seq", F.col("pos").cast("int").alias("pos"),
                    F.col("a.content").alias("url"), F.col("a.filename").alias("name")))


def normalize_file_names(ticket_anchors: DataFrame, issue_elements: DataFrame) -> DataFrame:
    """Both sides' references with white space removed from the names."""
    return (ticket_anchors.select("seq", "pos", F.lit("ticket").alias("side"), "name")
            .unionByName(issue_elements.select("seq", "pos", F.lit("issue").alias("side"), "name"))
            .select("seq", "pos", "side", remove_ws(F.col("name")).alias("file_name")))


def attachment_refs(ticket_anchors: DataFrame, issue_elements: DataFrame) -> DataFrame:
    """References to fetched content: ``seq, pos, side, blob_key, file_name``.

    Ticket anchors count only with an attachment ID (looked up by that ID);
    every issue element counts (looked up by its URL, NULL never matching).
    """
    ticket = (ticket_anchors.where(F.col("attachment_id").isNotNull())
              .select("seq", "pos", F.lit("ticket").alias("side"),
                      F.col("attachment_id").alias("blob_key"), remove_ws(F.col("name")).alias("file_name")))
    issue = issue_elements.select("seq", "pos", F.lit("issue").alias("side"),
                                  F.col("url").alias("blob_key"), remove_ws(F.col("name")).alias("file_name"))
    return ticket.unionByName(issue)


def blob_keys(blobs: DataFrame) -> DataFrame:
    """Every stored (side, blob_key) once. Only the two key columns are
    read: deciding whether an event can proceed never reads attachment
    bytes."""
    return blobs.select("side", "blob_key").distinct()


def blob_sizes(blobs: DataFrame) -> DataFrame:
    """Byte length of each stored (side, blob_key); repeated rows of a key
    are identical. Only the length crosses the shuffle."""
    return (blobs.select("side", "blob_key", F.length("content").cast("long").alias("size"))
            .groupBy("side", "blob_key").agg(F.any_value("size").alias("size")))


def load_attachment_content(refs: DataFrame, blobs: DataFrame) -> DataFrame:
    """Each reference with ``found``: whether its content is stored."""
    index = blob_keys(blobs).withColumn("found", F.lit(True))
    return (refs.join(index, ["side", "blob_key"], "left")
            .select("seq", "pos", "side", "blob_key", "file_name",
                    F.coalesce("found", F.lit(False)).alias("found")))


def with_sizes(loaded: DataFrame, blobs: DataFrame) -> DataFrame:
    """Add ``size``, the content's byte length (NULL when not found). Reads
    the content column, so only reports that show sizes call it."""
    return loaded.join(blob_sizes(blobs), ["side", "blob_key"], "left")


def load_sizes(refs: DataFrame, blobs: DataFrame) -> DataFrame:
    """Each reference with ``found`` and ``size``, by one lookup: stored content always has a length."""
    return with_sizes(refs, blobs).select("seq", "pos", "side", "blob_key", F.col("size").isNotNull().alias("found"), "size")


def gate_on_attachments(records: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per create or update event: ``n_refs``, ``n_found`` and ``ok`` (all found)."""
    per_event = loaded.groupBy("seq").agg(
        F.count(F.lit(1)).cast("int").alias("n_refs"),
        F.count_if("found").cast("int").alias("n_found"))
    return (records.select("seq").join(per_event, "seq", "left")
            .select("seq", F.coalesce("n_refs", F.lit(0)).alias("n_refs"),
                    F.coalesce("n_found", F.lit(0)).alias("n_found"))
            .withColumn("ok", F.col("n_refs") == F.col("n_found")))


def bundle_ticket_attachments(issue_loaded: DataFrame, passing_seqs: DataFrame) -> DataFrame:
    """Files of each passing issue event, sorted by position, for the single
    ticket write: ``seq, files`` and, when ``issue_loaded`` has ``size``,
    ``total_bytes``. One event's references are few, so its list is small."""
    aggs = [F.array_sort(F.collect_list(F.struct(
        F.col("pos"), F.col("file_name").alias("name"), F.col("blob_key")))).alias("files")]
    if "size" in issue_loaded.columns:
        aggs.append(F.sum("size").cast("long").alias("total_bytes"))
    return issue_loaded.join(passing_seqs.select("seq"), "seq", "left_semi").groupBy("seq").agg(*aggs)


def missing_blobs_report(loaded: DataFrame) -> DataFrame:
    """References whose content was never fetched."""
    return loaded.where(~F.col("found")).select("seq", "pos", "side", "blob_key")


def plain_hyperlinks_report(ticket_anchors: DataFrame) -> DataFrame:
    """Anchors that are ordinary hyperlinks, skipped rather than fetched."""
    return ticket_anchors.where(F.col("attachment_id").isNull()).select("seq", "pos", "href", "name")
