"""Feature transforms: category codes, one-hot blocks, vectors, scaling, PCA.

All transforms are stock MLlib stages fitted on training rows only. Mode 1
indexes, encodes and assembles; mode 2 also divides every slot by its sample
standard deviation (no centring); mode 3 then projects onto the top ``k``
principal components (again without centring).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    PCA,
    OneHotEncoder,
    OneHotEncoderModel,
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.spec import FeatureSpec

RAW = "raw_features"
SCALED = "scaled_features"
PROJECTED = "pca_features"
FEATURES = "features"


def index_col(c: str) -> str:
    return f"{c}_index"


def onehot_col(c: str) -> str:
    return f"{c}_vec"


def category_indexer(cols: Sequence[str]) -> StringIndexer:
    """One multi-column indexer: codes by falling frequency, ties by value; null and unseen get k."""
    return StringIndexer(
        inputCols=list(cols), outputCols=[index_col(c) for c in cols],
        handleInvalid="keep", stringOrderType="frequencyDesc",
    )


def index_categories(train: DataFrame, cols: Sequence[str]) -> StringIndexerModel:
    return category_indexer(cols).fit(train)


def known_indexer(spark: SparkSession, cols: Sequence[str], labels: Sequence[Sequence[str]]) -> StringIndexerModel:
    """The indexer of columns whose levels are known in the order of their codes, fitted on rows that repeat the first ones most."""
    table = [(c, level, len(known) - place) for c, known in zip(cols, labels) for place, level in enumerate(known)]
    levels = spark.createDataFrame(table, "column string, level string, times int").coalesce(1)
    each = levels.select("column", "level", F.explode(F.sequence(F.lit(1), "times")))
    return index_categories(each.select(*[F.when(F.col("column") == c, F.col("level")).alias(c) for c in cols]), cols)


def one_hot_encoder(cols: Sequence[str]) -> OneHotEncoder:
    """k slots per column: the null-and-unseen code k is the dropped last bucket."""
    return OneHotEncoder(
        inputCols=[index_col(c) for c in cols], outputCols=[onehot_col(c) for c in cols], dropLast=True,
    )


def one_hot(train_indexed: DataFrame, cols: Sequence[str]) -> OneHotEncoderModel:
    return one_hot_encoder(cols).fit(train_indexed)


def assembler(spec: FeatureSpec, out: str = RAW) -> VectorAssembler:
    return VectorAssembler(
        inputCols=[onehot_col(c) for c in spec.categorical] + list(spec.dense_columns),
        outputCol=out, handleInvalid="error",
    )


def assemble_features(df_encoded: DataFrame, spec: FeatureSpec, out: str = RAW) -> DataFrame:
    return assembler(spec, out).transform(df_encoded)


def scaler(inp: str = RAW, out: str = SCALED) -> StandardScaler:
    return StandardScaler(inputCol=inp, outputCol=out, withMean=False, withStd=True)


def standardize(train: DataFrame, col: str = RAW, out: str = SCALED) -> StandardScalerModel:
    return scaler(col, out).fit(train)


def feature_stages(spec: FeatureSpec, mode: int = 2, pca_k: int | None = None) -> list:
    """Stages of the feature chain for a mode; the vector ends in ``features_col(mode)``."""
    stages = [category_indexer(spec.categorical), one_hot_encoder(spec.categorical), assembler(spec, RAW)]
    if mode >= 2:
        stages.append(scaler(RAW, SCALED))
    if mode == 3:
        if pca_k is None:
            raise ValueError("mode 3 needs the number of principal components")
        stages.append(PCA(k=pca_k, inputCol=SCALED, outputCol=PROJECTED))
    return stages


def features_col(mode: int) -> str:
    return {1: RAW, 2: SCALED, 3: PROJECTED}[mode]


def feature_pipeline(spec: FeatureSpec, mode: int = 2, pca_k: int | None = None) -> Pipeline:
    return Pipeline(stages=feature_stages(spec, mode, pca_k))


def least_rows(mode: int) -> int:
    """Fewest rows the chain of a mode can be fitted on: principal components need a variance."""
    return 2 if mode == 3 else 1


def check_levels(indexer: StringIndexerModel, cols: Sequence[str], max_levels: int) -> None:
    wide = {c: len(labels) for c, labels in zip(cols, indexer.labelsArray) if len(labels) > max_levels}
    if wide:
        raise ValueError(f"categorical columns with more than {max_levels} levels: {wide}")


def fit_features(train: DataFrame, spec: FeatureSpec, mode: int = 2, pca_k: int | None = None,
                 max_levels: int | None = None) -> PipelineModel:
    """Fit the chain of a mode on ``train``.

    The vector has a slot for every level. A caller that fears identifiers or
    free text among the categoricals can have wide ones refused.
    """
    stages = feature_stages(spec, mode, pca_k)
    indexer = stages[0].fit(train)
    if max_levels is not None:
        check_levels(indexer, spec.categorical, max_levels)
    rest = Pipeline(stages=stages[1:]).fit(indexer.transform(train))
    return PipelineModel([indexer] + rest.stages)


def stage_of(model: PipelineModel, kind: type):
    for s in model.stages:
        if isinstance(s, kind):
            return s
    return None


def feature_names(model: PipelineModel, spec: FeatureSpec) -> list[str]:
    """Name of every slot of the assembled vector: ``<column>_<level>``, then flags and numerics."""
    indexer = stage_of(model, StringIndexerModel)
    encoder = stage_of(model, OneHotEncoderModel)
    if indexer is None or encoder is None:
        raise ValueError("the model has no fitted indexer and one-hot encoder")
    names: list[str] = []
    for col, labels in zip(spec.categorical, indexer.labelsArray):
        names.extend(f"{col}_{label}" for label in labels)
    return names + list(spec.dense_columns)


def vector_width(model: PipelineModel, spec: FeatureSpec) -> int:
    return len(feature_names(model, spec))


def names_frame(spark, names: Sequence[str]) -> DataFrame:
    """(position, feature) rows for a model-sized list of slot names."""
    return spark.createDataFrame(list(enumerate(names)), "position int, feature string")


def as_array(col: str) -> F.Column:
    return vector_to_array(F.col(col), "float64")


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Code table of the categorical columns fitted on ``df``.

    One row per column and distinct value with its count and code (falling
    count, ties by value), plus a null row per column with code k. A single
    grouped pass counts every column; the ranking window then runs over the
    level table, one row per level, never over the data rows.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select("kv.*")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    # Every column gets its null row, with n = 0 when it has no nulls.
    zeros = df.sparkSession.createDataFrame([(c, None, 0) for c in cols], "column string, value string, n long")
    levels = counts.unionByName(zeros).groupBy("column", "value").agg(F.sum("n").alias("n"))
    by_column = Window.partitionBy("column")
    ranked = Window.partitionBy("column").orderBy(F.col("value").isNull(), F.col("n").desc(), F.col("value").asc())
    code = F.when(F.col("value").isNull(), F.count("value").over(by_column)) \
        .otherwise(F.row_number().over(ranked) - 1)
    return levels.select("column", "value", F.col("n").cast("bigint"), code.cast("int").alias("code"))
