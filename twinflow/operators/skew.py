"""Joins that stay balanced when one key carries a large share of the rows.

One record can hold a third of the log. A plain shuffle join on the record
key sends all of its rows to one task. :func:`salted_join` finds such hot
keys first and spreads their rows over ``salts`` buckets, replicating only
the hot keys' rows of the other side, which holds one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HOT, _SALT = "_hot", "_salt"


def hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Keys with at least ``min_rows`` rows, as ``keys`` plus ``_hot``.

    The count combines map-side. At most ``rows / min_rows`` keys qualify,
    so the result is small; adaptive execution broadcasts it if its size allows.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= min_rows).select(*keys, F.lit(True).alias(_HOT)))


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left",
                salts: int = 64, min_rows: int = 1 << 20, spread_by: str = "seq") -> DataFrame:
    """``big.join(small, keys, how)`` for a ``small`` with one row per key.

    Rows of hot keys in ``big`` get a salt from ``spread_by`` and the
    matching ``small`` row is repeated once per salt; other keys keep salt
    0 and join as usual. Equal to the plain join for ``how`` in ``inner``,
    ``left``, ``left_semi`` and ``left_anti``.
    """
    keys = list(keys)
    hot = hot_keys(big, keys, min_rows)
    salted_big = (big.join(hot, keys, "left")
                  .withColumn(_SALT, F.when(F.col(_HOT), F.pmod(F.xxhash64(spread_by), F.lit(salts)))
                              .otherwise(F.lit(0).cast("long")))
                  .drop(_HOT))
    salted_small = (small.join(hot, keys, "left")
                    .withColumn(_SALT, F.explode(
                        F.when(F.col(_HOT), F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))
                        .otherwise(F.array(F.lit(0).cast("long")))))
                    .drop(_HOT))
    return salted_big.join(salted_small, [*keys, _SALT], how).drop(_SALT)
