"""Missing-value predicates that treat NaN like null for floating columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def missing(df: DataFrame, col: str) -> Column:
    """True when the value is null, or NaN for a floating column."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def all_present(df: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~missing(df, c)
    return cond
