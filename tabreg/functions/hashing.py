"""Keyed hashes that give reproducible per-row random draws.

A draw depends only on a salt and the row's key, never on partitioning or
row order, so samples, splits and folds are stable under repartitioning and
reruns. The hash is the first 32 bits of ``md5('<salt>:<key>')``, which any
SQL engine with md5 can reproduce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def key_hash(salt: str, key: str | Column) -> Column:
    """Unsigned 32-bit hash of ``<salt>:<key>`` as a bigint."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_draw(salt: str, key: str | Column) -> Column:
    """A uniform draw in [0, 1) for the row's key."""
    return key_hash(salt, key) / F.lit(TWO_32)


def bucket_draw(salt: str, key: str | Column, n: int) -> Column:
    """A uniform integer in 0..n-1 for the row's key."""
    return (key_hash(salt, key) % F.lit(n)).cast("int")
