"""Sampling, train/test splitting and fold assignment.

With a key column, every draw is a keyed hash of (salt, key), so a row's
fate depends only on its key and the seed: stable across partitionings and
reruns. Rows that share a key share their draws; ``with_row_keys`` gives each
of them a key of its own. Without a key, Spark's own samplers are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.hashing import bucket_draw, unit_draw
from tabreg.session import work_path
from tabreg.sources.tables import write_table

MIB = 1048576

ROW_KEY = "draw_key"
"""A key that no two rows share."""


BROADCAST_KEYS = 5_000_000
"""Up to this many repeated keys are sent to every executor."""


def by_repetition(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose key no other row has, and the rest, found without moving any of them.

    If too many keys repeat to be sent to every executor, all rows are in the rest. Rows without a key always are.
    The repeated keys are stored, so that reading either part does not count all keys again.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("loads_"))
    repeated = write_table(counts.where("loads_ > 1").select(key), work_path(df.sparkSession, "repeated_keys"))
    if repeated.count() > BROADCAST_KEYS:
        return df.where(F.lit(False)), df
    known = df.where(F.col(key).isNotNull())
    rest = known.join(F.broadcast(repeated), key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    return known.join(F.broadcast(repeated), key, "left_anti"), rest


def with_row_keys(df: DataFrame, key: str) -> DataFrame:
    """Add ``draw_key``: the key, and for rows that repeat it their number among them as well.

    Rows are numbered by ``loaded_at`` and then by all columns, so what a row's
    draw is does not depend on partitioning; equal rows are interchangeable.
    Only rows whose key repeats are moved and sorted for that, as long as such keys are few enough.
    """
    once, several = by_repetition(df, key)
    return once.withColumn(ROW_KEY, F.col(key).cast("string")).unionByName(numbered(several, key)).select(*df.columns, ROW_KEY)


def numbered(df: DataFrame, key: str) -> DataFrame:
    order = Window.partitionBy(key).orderBy("loaded_at", *[c for c in df.columns if c not in (key, "loaded_at")])
    number = F.row_number().over(order)
    repeat = F.when(number == 1, "").otherwise(F.concat(F.lit(":"), number.cast("string")))
    return df.withColumn(ROW_KEY, F.concat(F.col(key).cast("string"), repeat))


def sample_fraction(size_bytes: int, target_mb: float = 40.0) -> float:
    """Keep-fraction that cuts ``size_bytes`` to about ``target_mb`` MiB (1 for an empty input)."""
    if size_bytes <= 0:
        return 1.0
    return min(target_mb * MIB / size_bytes, 1.0)


def sample_fraction_expr(size_bytes: Column, target_mb: float = 40.0) -> Column:
    return F.when(size_bytes <= 0, F.lit(1.0)).otherwise(
        F.least(F.lit(target_mb * MIB) / size_bytes.cast("double"), F.lit(1.0))
    )


def sample_rows(df: DataFrame, fraction: float | Column, seed: int = 7, key: str | None = None) -> DataFrame:
    """Bernoulli sample without replacement."""
    if key is None:
        if isinstance(fraction, Column):
            raise ValueError("a per-row fraction needs a key column")
        return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)
    f = fraction if isinstance(fraction, Column) else F.lit(float(fraction))
    return df.where(unit_draw(f"sample:{seed}", key) < f)


def sample_to_size(df: DataFrame, size_bytes: int, target_mb: float | None = 40.0, seed: int = 7,
                   key: str | None = None) -> DataFrame:
    """Sample to about ``target_mb`` MiB given the input's stored size; ``None`` keeps all rows."""
    if target_mb is None:
        return df
    f = sample_fraction(size_bytes, target_mb)
    return df if f >= 1.0 else sample_rows(df, f, seed, key)


def split_column(key: str, train_share: float = 0.8, seed: int = 7) -> Column:
    return F.when(unit_draw(f"split:{seed}", key) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 7,
                     key: str | None = None) -> DataFrame:
    """Add ``split`` ('train' or 'test'), disjoint and exhaustive."""
    share = weights[0] / (weights[0] + weights[1])
    if key is not None:
        return df.withColumn("split", split_column(key, share, seed))
    draw = F.rand(seed)
    return df.withColumn("split", F.when(draw < share, "train").otherwise("test"))


def assign_folds(df: DataFrame, folds: int = 5, seed: int = 7, key: str | None = None) -> DataFrame:
    """Add ``fold`` in 0..folds-1, each with equal probability."""
    if key is not None:
        return df.withColumn("fold", bucket_draw(f"fold:{seed}", key, folds))
    return df.withColumn("fold", F.floor(F.rand(seed + 1) * folds).cast("int"))
