"""Regressors of the study with its defaults: MLlib's linear models, and trees grown from histograms.

Every stochastic estimator receives the seed, so fits repeat for the same
input, seed and partitioning.
"""

from __future__ import annotations

from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame

from tabreg.operators.trees import Growth, Inputs, TreeRegressor, boosted, grow

MODEL_NAMES = ("LinearRegression", "DecisionTree", "RandomForest", "Gradient-Boosted", "GeneralizedLR")
LINEAR_NAMES = ("LinearRegression", "GeneralizedLR")


def linear(features: str = "features", label: str = "GPA", regParam: float = 0.1,
           elasticNetParam: float = 0.0, maxIter: int = 50, **kw) -> LinearRegression:
    """Ridge by default; elastic net and lasso with ``elasticNetParam`` > 0."""
    return LinearRegression(featuresCol=features, labelCol=label, regParam=regParam,
                            elasticNetParam=elasticNetParam, maxIter=maxIter, **kw)


def tree(inputs: Inputs, label: str = "GPA", maxDepth: int = 10, minInstancesPerNode: int = 5, seed: int = 7) -> TreeRegressor:
    growth = Growth(maxDepth, minInstancesPerNode)
    return TreeRegressor(inputs, label, seed, lambda data, known: (grow(data, known, growth), [1.0]))


def forest(inputs: Inputs, label: str = "GPA", numTrees: int = 20, maxDepth: int = 5, subsamplingRate: float = 0.8,
           seed: int = 7) -> TreeRegressor:
    """Each tree sees a bootstrap sample, and each split a random third of the slots."""
    growth = Growth(maxDepth, slot_share=1 / 3)
    return TreeRegressor(inputs, label, seed, lambda data, known: (
        grow(data, known, growth, numTrees, seed, subsamplingRate), [1 / numTrees] * numTrees))


def gbt(inputs: Inputs, label: str = "GPA", maxIter: int = 50, maxDepth: int = 5, stepSize: float = 0.1, seed: int = 7) -> TreeRegressor:
    return TreeRegressor(inputs, label, seed, lambda data, known: boosted(data, known, Growth(maxDepth), maxIter, stepSize))


def glm(features: str = "features", label: str = "GPA", regParam: float = 0.1,
        maxIter: int = 100, **kw) -> GeneralizedLinearRegression:
    return GeneralizedLinearRegression(featuresCol=features, labelCol=label, family="gaussian",
                                       link="identity", regParam=regParam, maxIter=maxIter, **kw)


def estimator(name: str, features: str, inputs: Inputs, label: str = "GPA", seed: int = 7):
    """The study's estimator for a model name, with its settings.

    Linear models read the vector column ``features``, trees the ``inputs`` behind it.
    """
    if name == "LinearRegression":
        return linear(features, label)
    if name == "DecisionTree":
        return tree(inputs, label, seed=seed)
    if name == "RandomForest":
        return forest(inputs, label, seed=seed)
    if name == "Gradient-Boosted":
        return gbt(inputs, label, seed=seed)
    if name == "GeneralizedLR":
        return glm(features, label)
    raise ValueError(f"unknown model {name!r}")


def fit_linear(train: DataFrame, features: str = "features", label: str = "GPA", **params):
    return linear(features, label, **params).fit(train)


def fit_tree(train: DataFrame, inputs: Inputs, label: str = "GPA", **params):
    return tree(inputs, label, **params).fit(train)


def fit_forest(train: DataFrame, inputs: Inputs, label: str = "GPA", **params):
    return forest(inputs, label, **params).fit(train)


def fit_gbt(train: DataFrame, inputs: Inputs, label: str = "GPA", **params):
    return gbt(inputs, label, **params).fit(train)


def fit_glm(train: DataFrame, features: str = "features", label: str = "GPA", **params):
    return glm(features, label, **params).fit(train)


def predict(model, df: DataFrame) -> DataFrame:
    """Apply a fitted model (or pipeline); adds ``prediction``, never clipped."""
    return model.transform(df)
