"""Ridge regression from mergeable moments.

The sums of products of all features and the label say everything a ridge fit
needs. They are additive, so one pass over the rows gives the moments of every
group, and any union of groups can be fitted without reading a row again. A
level or column that does not vary in the fitted rows gets no weight, so the
levels of the whole table can be used for each fit without leaking into it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """The columns of a fit: ``dense`` numbers, shifted by ``centre`` so that sums stay exact, and category levels."""

    dense: tuple[str, ...]
    centre: tuple[float, ...]
    levels: Mapping[str, Mapping[str, int]]
    """For each categorical column, the slot of every level after the dense ones."""
    label: str

    @property
    def width(self) -> int:
        return len(self.dense) + sum(map(len, self.levels.values()))


def layout(rows: DataFrame, dense: Sequence[str], categorical: Sequence[str], label: str) -> Layout:
    """Read the levels and means of complete rows in one pass. What reaches the driver is a value per level."""
    found = rows.agg(*[F.avg(c).alias(f"mean_{c}") for c in dense], *[F.collect_set(c).alias(f"levels_{c}") for c in categorical]).first()
    levels, slot = {}, len(dense)
    for c in categorical:
        names = sorted(found[f"levels_{c}"])
        levels[c] = {name: slot + place for place, name in enumerate(names)}
        slot += len(names)
    return Layout(tuple(dense), tuple(found[f"mean_{c}"] or 0.0 for c in dense), levels, label)


def places(column: pa.Array, slots: Mapping[str, int]) -> tuple[int, int, np.ndarray]:
    """The column's first place in the matrix, its number of levels, and each row's level from 0; their number stands for none."""
    known = column.dictionary_encode()
    first = min(slots.values(), default=0)
    codes = np.array([slots.get(level, first + len(slots)) - first for level in known.dictionary.to_pylist()] + [len(slots)])
    return first + 1, len(slots), codes[known.indices.fill_null(len(codes) - 1).to_numpy(zero_copy_only=False)]


def add_products(total: np.ndarray, values: np.ndarray, numbers: Sequence[int], levels: Sequence[tuple[int, int, np.ndarray]]) -> None:
    """Add the rows' products to the upper triangle. A level is 1 in its rows, so its products are sums and counts over them."""
    total[np.ix_(numbers, numbers)] += values @ values.T
    for i, (first, count, level) in enumerate(levels):
        for number, value in zip(numbers, values):
            some = np.bincount(level, value, count + 1)[:count]
            if number < first:
                total[number, first : first + count] += some
            else:
                total[first : first + count, number] += some
        total[range(first, first + count), range(first, first + count)] += np.bincount(level, minlength=count + 1)[:count]
        for start, others, other in levels[i + 1 :]:
            both = np.bincount(level * (others + 1) + other, minlength=(count + 1) * (others + 1)).reshape(count + 1, others + 1)
            total[first : first + count, start : start + others] += both[:count, :others]


def moments(rows: DataFrame, shape: Layout, by: str) -> dict[str, np.ndarray]:
    """For each value of the column ``by``, the sums of products of (1, features, label).

    Each task adds up its own rows; Spark sums the entries over tasks. ``by``
    must have few values: the driver gets one matrix for each.
    """
    size = shape.width + 2
    numbers = [0, *range(1, len(shape.dense) + 1), size - 1]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            values = np.ones((len(numbers), len(batch)))
            for place, column in enumerate((*shape.dense, shape.label), 1):
                values[place] = batch[column].cast(pa.float64()).to_numpy(zero_copy_only=False)
            values[1:-1] -= np.array(shape.centre)[:, None]
            levels = [places(batch[column], slots) for column, slots in shape.levels.items()]
            names = batch["group_"].dictionary_encode()
            group = names.indices.fill_null(-1).to_numpy(zero_copy_only=False)
            for number, name in enumerate(names.dictionary.to_pylist()):
                there = slice(None) if len(names.dictionary) == 1 and not names.null_count else np.flatnonzero(group == number)
                sums.setdefault(name, np.zeros((size, size)))
                add_products(sums[name], values[:, there], numbers, [(first, count, slot[there]) for first, count, slot in levels])
        for name, matrix in sums.items():
            first, second = np.nonzero(np.triu(matrix))
            yield pa.RecordBatch.from_pydict({"group_": pa.array([name] * len(first), pa.string()), "first": first.astype(np.int32),
                                              "second": second.astype(np.int32), "value": matrix[first, second]})

    columns = dict.fromkeys([*shape.dense, *shape.levels, shape.label])
    entries = rows.select(*columns, F.col(by).cast("string").alias("group_")).mapInArrow(added, "group_ string, first int, second int, value double")
    found: dict[str, np.ndarray] = {}
    for group, some in entries.groupBy("group_", "first", "second").agg(F.sum("value").alias("value")).toPandas().groupby("group_"):
        matrix = np.zeros((size, size))
        matrix[some["first"], some["second"]] = matrix[some["second"], some["first"]] = some["value"]
        found[group] = matrix
    return found


@dataclass(frozen=True)
class Ridge:
    """An intercept for features that are not shifted, and a weight for each slot."""

    intercept: float
    weights: np.ndarray


def fit_ridge(matrix: np.ndarray, shape: Layout, penalty: float = 0.1) -> Ridge | None:
    """The ridge fit of the rows behind the moments; None without rows.

    Weights are penalised in units of each slot's deviation and the label's.
    With a constant label, or for a constant slot, they are 0.
    """
    count = matrix[0, 0]
    if not count:
        return None
    mean = matrix[0] / count
    covariance = matrix[1:, 1:] / count - np.outer(mean[1:], mean[1:])
    spread = np.diag(covariance)
    varies = spread > 1e-12 * np.maximum(np.diag(matrix)[1:] / count, 1e-300)
    weights = np.zeros(shape.width)
    if varies[-1]:
        used = np.flatnonzero(varies[:-1])
        inner = covariance[np.ix_(used, used)] + np.diag(spread[used] * penalty / np.sqrt(spread[-1]))
        deviation = np.sqrt(spread[used])
        scaled = inner / np.outer(deviation, deviation)
        weights[used] = np.linalg.solve(scaled, covariance[used, -1] / deviation) / deviation
    centre = np.append(shape.centre, np.zeros(shape.width - len(shape.centre)))
    return Ridge(float(mean[-1] - (mean[1:-1] + centre) @ weights), weights)


def predictions(rows: DataFrame, models: Mapping[str, Ridge], shape: Layout, by: Column) -> DataFrame:
    """Add ``prediction``, by the model that ``by`` names for the row; null if there is none.

    A null level, or one without a weight, adds nothing.
    """
    table = [(name, m.intercept, m.weights[: len(shape.dense)].tolist(),
              [{level: float(m.weights[slot]) for level, slot in slots.items()} for slots in shape.levels.values()])
             for name, m in models.items()]
    schema = "model_ string, intercept_ double, dense_ array<double>, levels_ array<map<string,double>>"
    known = rows.sparkSession.createDataFrame(table, schema)
    value = F.col("intercept_")
    for place, column in enumerate(shape.dense):
        value = value + F.col("dense_")[place] * F.col(column)
    for place, column in enumerate(shape.levels):
        value = value + F.coalesce(F.try_element_at(F.col("levels_")[place], F.col(column)), F.lit(0.0))
    joined = rows.withColumn("wanted_", by).join(F.broadcast(known), F.col("wanted_") == F.col("model_"), "left")
    return joined.withColumn("prediction", value).drop("wanted_", *known.columns)
