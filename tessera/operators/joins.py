"""Join helpers: id joins and broadcasting behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is an extra job over the small side only; larger inputs are
    left to the planner (shuffle join, or AQE's runtime conversion).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def keep_ids(df: DataFrame, ids: DataFrame, *key: str) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``ids`` (semi join)."""
    return df.join(ids.select(*key), list(key), "left_semi")


def remove_ids(df: DataFrame, ids: DataFrame, *key: str) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``ids`` (anti join)."""
    return df.join(ids.select(*key), list(key), "left_anti")


def gather_ids(ids: DataFrame, df: DataFrame, *key: str) -> DataFrame:
    """Rows of ``df`` fetched by key; a repeated id repeats the row."""
    return ids.join(df, list(key), "inner")
