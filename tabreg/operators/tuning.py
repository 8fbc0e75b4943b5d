"""K-fold cross-validation of the linear model over a parameter grid, from one pass over the rows.

Means and covariances are all that a linear fit sees of its rows. The pass adds
up sums of products for each fold; a fold's training moments are the sum over
the other folds. From them come a few stand-in rows, about two for each slot of
the feature vector, that have the same means and covariances as the training
rows, so MLlib fits every candidate on them in the time of a tiny table and gets
the model that all rows would give. The held-out error follows from the fold's own moments.

No statistic of held-out rows reaches their own fit: levels and columns that do
not vary in the training folds get no weight there, and scaling and principal
components come from the training moments.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import models
from tabreg.operators.moments import Layout, moments

Candidate = tuple[float, float, int]


def study_grid() -> list[Candidate]:
    """regParam x elasticNetParam x maxIter, regParam slowest and maxIter fastest."""
    return [(r, a, m) for r in (0.0, 0.01, 0.1) for a in (0.0, 0.5, 1.0) for m in (50, 100)]


SPREAD_PARTS = 12
"""Parts for each split of a spread table: rows take up to ten times their stored size when they move."""


def spread(scan: DataFrame, key: str | None = None) -> DataFrame:
    """Spread a table scan over the cluster's cores when its files give fewer splits.

    Model fits make many passes over their rows, so a one-file input is
    hash-partitioned once; inputs with enough splits are left alone. The parts
    grow in number with the splits, so no task reads more of a larger table. Call it
    on a plain scan: counting the splits of a scan plans file splits only,
    while on a plan with a shuffle it would run that shuffle.
    """
    cores, splits = scan.sparkSession.sparkContext.defaultParallelism, scan.rdd.getNumPartitions()
    if splits >= cores:
        return scan
    parts = max(cores, SPREAD_PARTS * splits)
    return scan.repartition(parts, key) if key else scan.repartition(parts)


def solver_key(c: Candidate) -> tuple:
    """Settings that determine a fit: without penalty the mix is irrelevant,
    and a pure L2 penalty is solved in closed form, so its iteration cap is too."""
    reg, alpha, iters = c
    if reg == 0.0:
        return (0.0, 0.0, iters)
    if alpha == 0.0:
        return (reg, 0.0, None)
    return (reg, alpha, iters)


def deviations(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, covariances and deviations of the features and the label; a column that does not vary has deviation 0."""
    mean = matrix[0, 1:] / matrix[0, 0]
    covariance = matrix[1:, 1:] / matrix[0, 0] - np.outer(mean, mean)
    variance = np.diag(covariance)
    varies = variance > 1e-12 * np.maximum(np.diag(matrix)[1:] / matrix[0, 0], 1e-300)
    return mean, covariance, np.sqrt(np.where(varies, variance, 0.0))


def components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances of the principal components of the scaled features, largest first, and their directions as columns.

    Directions are over the features that vary.
    """
    _, covariance, deviation = deviations(matrix)
    used = np.flatnonzero(deviation[:-1])
    variance, vectors = np.linalg.eigh(covariance[np.ix_(used, used)] / np.outer(deviation[used], deviation[used]))
    return np.maximum(variance[::-1], 0.0), vectors[:, ::-1]


def stand_in_rows(mean: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """Rows with exactly these means and covariances: two for each direction in which the columns vary."""
    variance, vectors = np.linalg.eigh(covariance)
    there = variance > 1e-13 * max(variance[-1], 1.0)
    steps = (vectors[:, there] * np.sqrt(variance[there] * there.sum())).T
    return np.vstack([mean + steps, mean - steps])


def fit_residuals(spark: SparkSession, matrix: np.ndarray, grid: Sequence[Candidate], pca_k: int | None = None) -> list[np.ndarray]:
    """One linear fit per candidate on the rows behind the moments, sharing fits between equivalent ones.

    Each is given as (-intercept, -weights, 1), whose product with a row (1, features, label) is the row's residual.
    """
    mean, covariance, deviation = deviations(matrix)
    used = np.flatnonzero(deviation[:-1])
    flat = np.concatenate([[-mean[-1]], np.zeros(len(mean) - 1), [1.0]])
    if not deviation[-1] or not len(used):
        return [flat] * len(grid)
    both = np.append(used, len(mean) - 1)
    rows = stand_in_rows(mean[both] / deviation[both], covariance[np.ix_(both, both)] / np.outer(deviation[both], deviation[both]))
    turn = np.eye(len(used)) if pca_k is None else components(matrix)[1][:, :pca_k]
    table = [(Vectors.dense(x), float(y)) for x, y in zip(rows[:, :-1] @ turn, rows[:, -1] * deviation[-1])]
    data = spark.createDataFrame(table, ["features", "label"]).coalesce(1).persist()
    fitted: dict[tuple, np.ndarray] = {}
    try:
        for c in grid:
            if solver_key(c) not in fitted:
                reg, alpha, iters = c
                model = models.fit_linear(data, features="features", label="label", regParam=reg, elasticNetParam=alpha, maxIter=iters)
                residual = flat.copy()
                residual[used + 1] = -(turn @ model.coefficients.toArray()) / deviation[used]
                residual[0] = -model.intercept
                fitted[solver_key(c)] = residual
    finally:
        data.unpersist()
    return [fitted[solver_key(c)] for c in grid]


def fold_moments(rows: DataFrame, shape: Layout, folds: int = 5, fold_col: str = "fold") -> list[np.ndarray]:
    """The moments of each fold's rows, all zero for a fold without rows."""
    found = moments(rows.withColumn(fold_col, F.col(fold_col).cast("string")), shape, fold_col)
    nothing = np.zeros((shape.width + 2, shape.width + 2))
    return [found.get(str(f), nothing) for f in range(folds)]


def fold_scores(spark: SparkSession, by_fold: Sequence[np.ndarray], grid: Sequence[Candidate], pca_k: int | None = None,
                parallelism: int = 5, least_rows: int = 1) -> list[dict]:
    """Per candidate and fold: rows fitted on, rows held out, held-out RMSE.

    A fold without held-out rows, or with fewer than ``least_rows`` to fit on, has no RMSE.
    """
    whole = sum(by_fold)

    def one(f: int) -> list[dict]:
        held = by_fold[f]
        n_valid, n_fit = round(held[0, 0]), round(whole[0, 0] - held[0, 0])
        rmse: list[float | None] = [None] * len(grid)
        if n_valid and n_fit >= least_rows:
            fit_on = sum(m for g, m in enumerate(by_fold) if g != f)
            rmse = [float(np.sqrt(max(r @ held @ r, 0.0) / n_valid)) for r in fit_residuals(spark, fit_on, grid, pca_k)]
        return [{"grid_index": i, "fold": f, "n_fit": n_fit, "n_valid": n_valid, "rmse": rmse[i]} for i in range(len(grid))]

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(by_fold)))) as pool:
        parts = list(pool.map(one, range(len(by_fold))))
    return sorted((r for p in parts for r in p), key=lambda r: (r["grid_index"], r["fold"]))


def mean_scores(per_fold: Sequence[dict], grid: Sequence[Candidate]) -> list[dict]:
    """Unweighted mean of each candidate's fold RMSEs; null if no fold has one."""
    out = []
    for i, (reg, alpha, iters) in enumerate(grid):
        vals = [r["rmse"] for r in per_fold if r["grid_index"] == i and r["rmse"] is not None]
        out.append({"grid_index": i, "reg_param": reg, "elastic_net_param": alpha, "max_iter": iters,
                    "mean_rmse": sum(vals) / len(vals) if vals else None})
    return out


def best_candidate(means: Sequence[dict]) -> dict:
    """Lowest mean RMSE; the lowest grid index wins ties, and wins if there are no scores."""
    return min(means, key=lambda r: (r["mean_rmse"] is None, r["mean_rmse"] or 0.0, r["grid_index"]))
