"""Per-key ordering that stays parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task; one link can carry a third of the log. These helpers split each
key's rows into ranges of ``seq`` (``bucket = seq div width``), do the
ordered work inside each (key, range) in parallel, and carry across ranges
through a small per-(key, range) summary: one row per range, so the
cross-range step handles at most ``span / width`` rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_seq_bucket"


def _bucket(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def rank_within(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                width: int, out: str = "n") -> DataFrame:
    """Add ``out`` = 1, 2, ... per ``keys`` in ``order_cols`` order.

    The first order column must be numeric and non-decreasing along the
    order (it defines the ranges). Equivalent to ``row_number()`` over
    ``partitionBy(keys).orderBy(order_cols)``.
    """
    keys = list(keys)
    d = df.withColumn(_B, _bucket(order_cols[0], width))
    counts = d.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _B, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy(*keys, _B).orderBy(*order_cols)
    return (d.join(offsets, [*keys, _B])
            .withColumn(out, (F.col("_off") + F.row_number().over(local)).cast("int"))
            .drop(_B, "_off"))


def previous_within(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
                    width: int, out: str = "previous", has_out: str = "has_previous") -> DataFrame:
    """Add ``out`` = ``value_col`` of the preceding row of the same key.

    ``has_out`` tells whether a preceding row exists, so that a NULL value
    can be told apart from "first row of the key". Equivalent to ``lag``
    over ``partitionBy(keys).orderBy(order_col)``.
    """
    keys = list(keys)
    d = df.withColumn(_B, _bucket(order_col, width))
    tails = d.groupBy(*keys, _B).agg(
        F.max_by(F.struct(F.col(value_col).alias("v")), F.col(order_col)).alias("_tail"))
    prior = Window.partitionBy(*keys).orderBy(_B)
    carry = tails.select(*keys, _B, F.lag("_tail").over(prior).alias("_carry"))
    local = Window.partitionBy(*keys, _B).orderBy(order_col)
    first_in_range = F.lag(F.col(order_col)).over(local).isNull()
    return (d.join(carry, [*keys, _B])
            .withColumn(out, F.when(first_in_range, F.col("_carry.v"))
                        .otherwise(F.lag(value_col).over(local)))
            .withColumn(has_out, ~first_in_range | F.col("_carry").isNotNull())
            .drop(_B, "_carry"))


def running_max_before(df: DataFrame, order_col: str, value_col: str, width: int,
                       out: str = "high") -> DataFrame:
    """Add ``out`` = max of ``value_col`` over all rows earlier in ``order_col``.

    The cross-range step runs over one row per range, so its single window
    partition is bounded by ``span / width`` rows, not by the data.
    """
    d = df.withColumn(_B, _bucket(order_col, width))
    tops = d.groupBy(_B).agg(F.max(value_col).alias("_top"))
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select(_B, F.max("_top").over(before).alias("_carry"))
    local = Window.partitionBy(_B).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    in_range = F.max(value_col).over(local)
    return (d.join(carry, _B)
            .withColumn(out, F.greatest(in_range, F.col("_carry")))
            .drop(_B, "_carry"))
