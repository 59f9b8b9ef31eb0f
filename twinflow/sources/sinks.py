"""Output tables of a sync run, written so that a retried batch is harmless.

Every table is partitioned by batch (or versioned by batch number) and a
write replaces only its own partition; nothing is merged in place.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinflow.session import checkpoint_root


def default_output_root(spark: SparkSession, base: str) -> str:
    """A new run folder below the shared checkpoint folder, named after the
    input folder. Runs don't share tables, so results returned earlier stay."""
    digest = hashlib.sha1(base.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/twinflow/{digest}/{uuid.uuid4().hex}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Replace partition ``batch_id=N`` of the table at ``path`` and return
    that partition as written. Without rows the partition becomes empty."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return read_batch(df.sparkSession, path, batch_id, df.schema)


def read_batch(spark: SparkSession, path: str, batch_id: int, schema) -> DataFrame:
    """Partition ``batch_id=N`` of a table written by :func:`write_batch`."""
    return read_batches(spark, path, schema).where(F.col("batch_id") == batch_id).select(*schema.names)


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All partitions of a table written by :func:`write_batch`, with
    ``batch_id``; an empty table (no batch wrote rows yet) reads as empty."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())])
    return spark.read.schema(full).parquet(path)


def write_version(df: DataFrame, path: str, version: int) -> DataFrame:
    """Write ``df`` as version ``N`` of a versioned table (``path/version=N``),
    replacing that version only, and return it read back."""
    target = f"{path}/version={version}"
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
