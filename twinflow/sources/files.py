"""Fetched attachment content kept as plain files instead of a table.

A file's folder names the side it was fetched from and its name is the blob's key,
percent-encoded where it holds characters that a file name can't:
``<folder>/ticket/10023`` or ``<folder>/issue/https%3A%2F%2Ftracker...%2F55``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_blob_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ``blobs`` table that the files below ``folder`` stand for.

    ``fetched_at`` is a file's last change; the media type isn't known. Spark passes
    over files without bytes, so an empty attachment kept this way counts as never
    fetched; add such rows with ``unionByName``.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    parts = F.split(F.col("path"), "/")
    return files.select(F.element_at(parts, -2).alias("side"), F.url_decode(F.element_at(parts, -1)).alias("blob_key"),
                        F.lit(None).cast("string").alias("content_type"), "content", F.col("modificationTime").alias("fetched_at"))
