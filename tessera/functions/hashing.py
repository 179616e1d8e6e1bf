"""Seeded, order-free randomness.

A row's draw is a hash of the seed and its key, so a split, a sample or a
shuffle does not depend on partitioning, row order or the executor that
computes it, and is the same in every engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 52


def hash_u(*parts) -> Column:
    """Integer value of the first 13 hex digits of MD5('p1:p2:...').

    Parts are Columns or Python values; each is written as text and joined
    with ':'. The result is a BIGINT uniform on [0, 2^52).
    """
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    text = F.concat_ws(":", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def hash_unit(*parts) -> Column:
    """``hash_u`` scaled to a double in [0, 1)."""
    return hash_u(*parts) / F.lit(float(2 ** HASH_BITS))
