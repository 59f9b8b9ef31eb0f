"""Description and comment text of ticket events, as the tracker receives it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinflow.functions.text import comment_text, description_text


def extract_descriptions(tickets: DataFrame) -> DataFrame:
    """``seq, text`` for ticket creates and updates (rows of the ticket scan)."""
    return (tickets.where(F.col("kind").isin("create", "update"))
            .select("seq", description_text(F.col("description")).alias("text")))


def extract_comment_text(tickets: DataFrame) -> DataFrame:
    """``seq, text`` for ticket comments (rows of the ticket scan)."""
    return (tickets.where(F.col("kind") == "comment")
            .select("seq", comment_text(F.col("comment")).alias("text")))
