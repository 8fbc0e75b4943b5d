"""Shared fitting steps: feature chains and the study's default ridge model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import PCA, PCAModel, StandardScalerModel, StringIndexerModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import features as feat
from tabreg.operators import models
from tabreg.operators.moments import Layout, layout, moments
from tabreg.operators.tuning import components, deviations, stand_in_rows
from tabreg.plans.data import complete_records
from tabreg.spec import STUDY

PCA_TARGET = 0.95


@dataclass
class Fitted:
    """Rows, the fitted feature chain and, optionally, a fitted regressor."""

    rows: DataFrame
    features: PipelineModel
    model: object = None
    mode: int = 1

    @property
    def names(self) -> list[str]:
        return feat.feature_names(self.features, STUDY)

    @property
    def vector(self) -> str:
        return feat.features_col(self.mode)

    def transform(self, df: DataFrame) -> DataFrame:
        out = self.features.transform(df)
        return self.model.transform(out) if self.model is not None else out

    def scaler(self) -> StandardScalerModel:
        return feat.stage_of(self.features, StandardScalerModel)

    def pca(self) -> PCAModel:
        return feat.stage_of(self.features, PCAModel)


def explained_variance(scaled: DataFrame, width: int) -> list[float]:
    """Variance share of every principal component of a vector column (all ``width`` of them)."""
    model = PCA(k=width, inputCol=feat.SCALED, outputCol="__pc").fit(scaled)
    return [max(float(v), 0.0) for v in model.explainedVariance.toArray()]


def choose_k(shares: list[float], target: float = PCA_TARGET) -> tuple[int, float]:
    """Smallest 1-based k whose cumulative share reaches ``target``, and that share."""
    total = 0.0
    s = sum(shares) or 1.0
    for i, v in enumerate(shares):
        total += v / s
        if total >= target - 1e-12:
            return i + 1, total
    return len(shares), total


@dataclass(frozen=True)
class Summary:
    """What feature chains and linear models need to know of the rows they are fitted on."""

    labels: list[list[str]]
    """The levels of each categorical column in the order of their codes."""
    whole: np.ndarray
    """Sums of products of (1, features, label); features stand in the order of the vector."""
    centre: np.ndarray
    """What each feature was shifted by."""


def in_code_order(counts: Mapping[str, float]) -> list[str]:
    """Levels by falling frequency, ties by value, as StringIndexer codes them."""
    return sorted(counts, key=lambda level: (-counts[level], level.encode("utf-16-be")))


def known_levels(rows: DataFrame) -> list[list[str]]:
    """The levels of each categorical column in the order of their codes, all that the raw feature vector needs to know."""
    counts: dict[str, dict[str, float]] = {c: {} for c in STUDY.categorical}
    for r in feat.level_counts(rows, STUDY.categorical).where(F.col("value").isNotNull()).collect():
        counts[r["column"]][r["value"]] = r["n"]
    return [in_code_order(found) for found in counts.values()]


def summarise(rows: DataFrame, labels: Sequence[Sequence[str]] | None = None) -> Summary:
    """Read complete rows twice: for their levels and means, and for the sums of products.

    Codes go by falling frequency, ties by value, as StringIndexer gives them, unless ``labels`` are given.
    """
    shape = layout(rows, STUDY.dense_columns, STUDY.categorical, STUDY.label)
    size = shape.width + 2
    return summary_of(moments(rows.withColumn("part", F.lit("all")), shape, "part").get("all", np.zeros((size, size))), shape, labels)


def summary_of(whole: np.ndarray, shape: Layout, labels: Sequence[Sequence[str]] | None = None) -> Summary:
    """The summary of rows whose sums of products are known; the slots are put in the order of the vector."""
    if labels is None:
        labels = [in_code_order({level: whole[0, slot + 1] for level, slot in slots.items()}) for slots in shape.levels.values()]
    order = [shape.levels[c][level] for c, known in zip(STUDY.categorical, labels) for level in known]
    order = np.array([*order, *range(len(shape.dense))])
    places = np.array([0, *(order + 1), shape.width + 1])
    centre = np.append(shape.centre, np.zeros(shape.width - len(shape.centre)))
    return Summary([list(known) for known in labels], whole[np.ix_(places, places)], centre[order])


def vector_moments(rows: DataFrame, chain: PipelineModel | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sums of products of (1, features, label), and what each slot was shifted by.

    Slots stand in the order of the chain's vector, if one is given.
    """
    known = summarise(rows, feat.stage_of(chain, StringIndexerModel).labelsArray if chain else None)
    return known.whole, known.centre


def stand_in_features(spark: SparkSession, known: Summary, chain: PipelineModel) -> DataFrame:
    """A few rows with the chain's vectors and the label, on which linear models come out as on all rows.

    A linear fit sees only means and covariances, and these are the same.
    """
    mean, covariance, deviation = deviations(known.whole)
    used = np.flatnonzero(deviation)
    steps = stand_in_rows(np.zeros(len(used)), covariance[np.ix_(used, used)] / np.outer(deviation[used], deviation[used])) if len(used) else np.zeros((1, 0))
    rows = np.tile(mean + np.append(known.centre, 0.0), (len(steps), 1))
    rows[:, used] += steps * deviation[used]
    table = spark.createDataFrame([(Vectors.dense(r[:-1]), float(r[-1])) for r in rows], [feat.RAW, STUDY.label]).coalesce(1)
    return PipelineModel(chain.stages[chain_length(1):]).transform(table)


def variance_shares(whole: np.ndarray) -> list[float]:
    """Variance of every principal component of the scaled features behind the moments; slots that do not vary add zeros."""
    found = components(whole)[0].tolist()
    return found + [0.0] * (len(whole) - 2 - len(found))


def fit_components(spark: SparkSession, whole: np.ndarray, k: int) -> PCAModel:
    """The first ``k`` principal components of the scaled features, fitted on a few rows with the same covariances."""
    _, covariance, deviation = deviations(whole)
    scale = np.where(deviation > 0, deviation, np.inf)[:-1]
    rows = stand_in_rows(np.zeros(len(scale)), covariance[:-1, :-1] / np.outer(scale, scale))
    rows = rows if len(rows) else np.zeros((2, len(scale)))
    table = spark.createDataFrame([(Vectors.dense(r),) for r in rows], [feat.SCALED]).coalesce(1)
    return PCA(k=k, inputCol=feat.SCALED, outputCol=feat.PROJECTED).fit(table)


def fit_scaler(spark: SparkSession, known: Summary) -> StandardScalerModel:
    """The scaler of the summarised rows, fitted on two rows with the same means and deviations."""
    count = known.whole[0, 0]
    mean, _, deviation = deviations(known.whole)
    step = deviation[:-1] * np.sqrt(count / max(count - 1, 1) / 2)
    table = [(Vectors.dense(mean[:-1] + known.centre + side * step),) for side in (1, -1)]
    return feat.standardize(spark.createDataFrame(table, [feat.RAW]).coalesce(1))


def chain_length(mode: int) -> int:
    """Stages up to a mode's vector: codes, one-hot blocks and their assembly, then scaling, then components."""
    return mode + 2


def fit_chain(train: DataFrame, mode: int, pca_k: int | None = None, known: Summary | None = None) -> PipelineModel:
    """Feature chain of a mode fitted on ``train``, or on its summary if that is there already.

    Mode 1 scales nothing, so without a summary its rows are read for their levels only.
    In mode 3 the number of components is ``pca_k`` when given, else the
    smallest k keeping 95% of the variance of these rows.
    """
    if known is None and mode > 1:
        known = summarise(train)
    indexer = feat.known_indexer(train.sparkSession, STUDY.categorical, known.labels if known else known_levels(train))
    stages = [indexer, feat.one_hot(indexer.transform(train), STUDY.categorical), feat.assembler(STUDY)]
    if mode >= 2:
        stages.append(fit_scaler(train.sparkSession, known))
    if mode == 3:
        k = pca_k if pca_k is not None else choose_k(variance_shares(known.whole))[0]
        stages.append(fit_components(train.sparkSession, known.whole, min(k, len(known.whole) - 2)))
    return PipelineModel(stages)


def pca_k_of(chain: PipelineModel) -> int | None:
    model = feat.stage_of(chain, PCAModel)
    return None if model is None else model.getK()


def fit_features_on(rows: DataFrame, mode: int = 1) -> Fitted:
    return Fitted(rows, fit_chain(rows, mode), mode=mode)


def complete_features(spark: SparkSession, folder: str, mode: int = 1) -> Fitted:
    """Feature chain fitted on all complete records."""
    rows = complete_records(spark, folder)
    return fit_features_on(rows, mode)


def ridge(spark: SparkSession, folder: str, mode: int = 1) -> Fitted:
    """The study's ridge (penalty 0.1) fitted on all complete records."""
    rows = complete_records(spark, folder)
    known = summarise(rows)
    fitted = Fitted(rows, fit_chain(rows, mode, known=known), mode=mode)
    fitted.model = models.fit_linear(stand_in_features(spark, known, fitted.features), features=fitted.vector, label=STUDY.label)
    return fitted


def coefficient_rows(spark: SparkSession, intercept: float, coefficients, names) -> DataFrame:
    """(term, position, feature, coefficient): the intercept at position -1, then one row per slot."""
    rows = [("intercept", -1, None, float(intercept))]
    rows += [("coefficient", i, names[i], float(c)) for i, c in enumerate(coefficients)]
    return spark.createDataFrame(rows, "term string, position int, feature string, coefficient double")


def in_sample(fitted: Fitted) -> DataFrame:
    return fitted.transform(fitted.rows)

