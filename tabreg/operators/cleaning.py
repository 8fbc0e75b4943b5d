"""Complete-case selection and quarantine of rows that cannot be fitted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.predicates import all_present, missing


def complete_cases(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``cols`` are all non-null and not NaN, projected to ``keep + cols``."""
    return df.where(all_present(df, cols)).select(*keep, *cols)


def missing_columns(df: DataFrame, cols: Sequence[str]) -> F.Column:
    """Array of the names in ``cols`` that are null or NaN in the row, in order."""
    flags = F.array(*[F.when(missing(df, c), F.lit(c)) for c in cols])
    return F.filter(flags, lambda x: x.isNotNull())


def invalid_rows(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows that are not complete, with ``bad_columns`` naming what is missing."""
    return df.where(~all_present(df, cols)).select(*keep, missing_columns(df, cols).alias("bad_columns"))
