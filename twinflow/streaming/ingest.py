"""Continuous ingestion of the change log into a typed event table.

Each micro-batch drops offsets it or an earlier batch already stored, types
the payloads, appends the typed events as partition ``batch_id=N`` and the
corrupt deliveries, payload kept, to the rejects table. No watermark is
used: an event whose time stamp is hours behind is kept like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinflow.sources import log as L
from twinflow.sources import sinks
from twinflow.streaming.batches import drop_seen, run_stream

EVENT_COLUMNS = ["seq", "ts", "side", "kind", "record_id", "corrupt"]


def ingest_batch(batch: DataFrame, batch_id: int, out_root: str) -> None:
    """Type one micro-batch of log rows and store it under ``out_root``."""
    fresh = drop_seen(L.dedupe_change_log(batch), f"{out_root}/events", batch_id)
    typed = L.type_payloads(fresh).select(*EVENT_COLUMNS, "payload").cache()
    try:
        sinks.write_batch(typed.select(*EVENT_COLUMNS), f"{out_root}/events", batch_id)
        rejects = typed.where(F.col("corrupt")).select(
            "seq", "side", "kind", F.lit("corrupt").alias("reason"), "payload")
        sinks.write_batch(rejects, f"{out_root}/rejects", batch_id)
    finally:
        typed.unpersist()


def start_ingest(log_stream: DataFrame, out_root: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingestion stream; the checkpoint makes a restart resume
    after the last committed micro-batch."""
    return run_stream(log_stream, lambda df, bid: ingest_batch(df, bid, out_root), checkpoint, available_now)


def ingested_events(spark, out_root: str) -> DataFrame:
    """The typed event table the stream has written so far."""
    return spark.read.parquet(f"{out_root}/events").select(*EVENT_COLUMNS)
