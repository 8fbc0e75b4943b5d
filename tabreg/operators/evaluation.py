"""Regression metrics as one grouped aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def metric_columns(label: str = "GPA", prediction: str = "prediction", suffix: str = "") -> list[Column]:
    """n, rmse, mae and r2; r2 is null when the label has no variance."""
    e = F.col(label) - F.col(prediction)
    mse = F.avg(e * e)
    var = F.var_pop(label)
    return [
        F.count(F.lit(1)).alias(f"n{suffix}"),
        F.sqrt(mse).alias(f"rmse{suffix}"),
        F.avg(F.abs(e)).alias(f"mae{suffix}"),
        F.when(var > 0, F.lit(1.0) - mse / var).alias(f"r2{suffix}"),
    ]


def regression_metrics(df: DataFrame, label: str = "GPA", prediction: str = "prediction",
                       by: Sequence[str] = ()) -> DataFrame:
    """RMSE, MAE and R² per group (or overall) in one pass."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(*metric_columns(label, prediction))


def split_metrics(df: DataFrame, label: str = "GPA", prediction: str = "prediction",
                  split: str = "split") -> dict[str, dict[str, float]]:
    """Train and test metrics from one aggregate grouped by the split column."""
    rows = regression_metrics(df, label, prediction, by=[split]).collect()
    return {r[split]: {k: r[k] for k in ("n", "rmse", "mae", "r2")} for r in rows}
