"""Derived feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_of(cols: Sequence[str]) -> Column:
    """Row-wise mean; null when any input is null, NaN when any is NaN."""
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total / F.lit(float(len(cols)))


def ratio_of_mean(numerators: Sequence[str], denominator: str) -> Column:
    """Mean of ``numerators`` over ``denominator``; null for a zero or null denominator."""
    return F.try_divide(mean_of(numerators), F.col(denominator).cast("double"))


def mean_feature(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    return df.withColumn(out, mean_of(cols))


def ratio_feature(df: DataFrame, numerators: Sequence[str], denominator: str, out: str) -> DataFrame:
    return df.withColumn(out, ratio_of_mean(numerators, denominator))


def add_study_features(df: DataFrame) -> DataFrame:
    """The study's two engineered scores.

    Stem_Ratio is the mean of the maths and science scores over the reading
    score, TestScore_AVG the mean of all three.
    """
    return df.withColumns({
        "Stem_Ratio": ratio_of_mean(["TestScore_Math", "TestScore_Science"], "TestScore_Reading"),
        "TestScore_AVG": mean_of(["TestScore_Math", "TestScore_Reading", "TestScore_Science"]),
    })
