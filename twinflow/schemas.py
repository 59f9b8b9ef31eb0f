"""Explicit schemas of the input tables, shared by batch and streaming reads."""

from pyspark.sql import types as T

CHANGE_LOG = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("side", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("payload", T.StringType(), True),
])

ID_LINKS = T.StructType([
    T.StructField("link_oid", T.StringType(), False),
    T.StructField("issue_id", T.StringType(), True),
    T.StructField("ticket_id", T.StringType(), True),
    T.StructField("updated", T.BooleanType(), True),
])

CREATE_ACKS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ok", T.BooleanType(), False),
    T.StructField("target_id", T.StringType(), True),
    T.StructField("acked_at", T.TimestampType(), False),
    T.StructField("http_status", T.IntegerType(), False),
])

SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType(), False),
    T.StructField("side", T.StringType(), False),
    T.StructField("record_id", T.StringType(), False),
    T.StructField("taken_at", T.TimestampType(), False),
    T.StructField("payload", T.StringType(), True),
])

BLOBS = T.StructType([
    T.StructField("side", T.StringType(), False),
    T.StructField("blob_key", T.StringType(), False),
    T.StructField("content_type", T.StringType(), True),
    T.StructField("content", T.BinaryType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
])

ISSUE_ATTACHMENTS = T.ArrayType(T.StructType([
    T.StructField("content", T.StringType(), True),
    T.StructField("filename", T.StringType(), True),
]))

TABLES = {
    "change_log": CHANGE_LOG,
    "id_links": ID_LINKS,
    "create_acks": CREATE_ACKS,
    "thread_snapshots": SNAPSHOTS,
    "attachment_listings": SNAPSHOTS,
    "blobs": BLOBS,
}
