"""Readers of the sync's input tables, always with an explicit schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from twinflow import schemas


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one input table stored as Parquet at ``path``.

    Payloads may repeat a JSON key, which is valid; the session is told to
    parse them.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


@dataclass(frozen=True)
class SyncInputs:
    """The six raw inputs of a sync run.

    ``change_log``: webhook deliveries in arrival order; ``id_links``: record
    links exported before the log starts; ``create_acks``: remote responses to
    create commands; ``thread_snapshots`` and ``attachment_listings``: comment
    threads and attachment lists read from each side; ``blobs``: fetched
    attachment content.
    """

    change_log: DataFrame
    id_links: DataFrame
    create_acks: DataFrame
    thread_snapshots: DataFrame
    attachment_listings: DataFrame
    blobs: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, base: str) -> "SyncInputs":
        """Read ``{base}/{table}.parquet`` for every input table."""
        base = base.rstrip("/")
        return cls(**{name: read_table(spark, f"{base}/{name}.parquet", name)
                      for name in schemas.TABLES})
