"""Permutation importance: how much a model's error grows when one column is shuffled among the rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.operators.trees import TreeModel

GROUP_ROWS = 50_000
"""About how many rows exchange values with each other."""


def shuffled_columns(rows: DataFrame, columns: Sequence[str], seed: int = 7) -> DataFrame:
    """Add ``shuffled_<column>`` for each column: its values, randomly permuted among the rows.

    Rows are dealt into random groups of bounded size, and each group permutes
    every column by itself. So no task needs all rows, and any two rows can
    still exchange values. Equal rows share a group and are interchangeable.
    """
    content = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in rows.columns], F.lit(seed))
    groups = -(-rows.count() // GROUP_ROWS) or 1
    dealt = rows.withColumn("order_", content).withColumn("group_", F.pmod(F.xxhash64("order_"), F.lit(groups)))
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema]
    fields += [f"shuffled_{c} {rows.schema[c].dataType.simpleString()}" for c in columns]

    def exchanged(group: pd.DataFrame) -> pd.DataFrame:
        draws = np.random.default_rng([seed, int(group["group_"].iloc[0])])
        group = group.sort_values("order_", kind="stable").drop(columns=["order_", "group_"]).reset_index(drop=True)
        return group.assign(**{f"shuffled_{c}": group[c].take(draws.permutation(len(group))).to_numpy() for c in columns})

    return dealt.groupBy("group_").applyInPandas(exchanged, ", ".join(fields))


def tree_errors(mixed: DataFrame, model: TreeModel, columns: Sequence[str], label: str) -> DataFrame:
    """``column`` and ``rmse_shuffled`` from rows with their shuffled values."""

    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            others = {c: batch[f"shuffled_{c}"] for c in columns}
            found = [(c, len(batch), float(((batch[label] - p) ** 2).sum())) for c, p in model.replaced(batch, others)]
            yield pd.DataFrame(found, columns=["column", "n", "squares"])

    sums = mixed.mapInPandas(squares, "column string, n long, squares double").groupBy("column")
    return sums.agg(F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse_shuffled"))


def shuffled_errors(rows: DataFrame, model: Transformer, columns: Sequence[str], label: str, seed: int = 7) -> DataFrame:
    """``column`` and ``rmse_shuffled``: the error on the rows when only this column is shuffled.

    ``model`` turns rows into predictions. Every row is predicted once for each
    column, in one job. Trees over the columns themselves do so without a copy of the row for each column.
    """
    mixed = shuffled_columns(rows.select(*dict.fromkeys([*columns, label])), columns, seed)
    if isinstance(model, TreeModel) and not model.inputs.vector:
        return tree_errors(mixed, model, columns, label)
    each = mixed.withColumn("column_", F.explode(F.array(*map(F.lit, columns))))
    tried = each.select("column_", label, *[
        F.when(F.col("column_") == c, F.col(f"shuffled_{c}")).otherwise(F.col(c)).alias(c) for c in columns
    ])
    error = F.col(label) - F.col("prediction")
    return model.transform(tried).groupBy(F.col("column_").alias("column")).agg(F.sqrt(F.avg(error * error)).alias("rmse_shuffled"))
