"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def spark_rows(df) -> list[tuple]:
    return rows(tuple(r) for r in df.collect())


def assert_same(spark_df, duck_rel) -> None:
    assert spark_df.columns == duck_rel.columns
    got, want = spark_rows(spark_df), rows(duck_rel.fetchall())
    assert len(got) == len(want)
    assert got == want
