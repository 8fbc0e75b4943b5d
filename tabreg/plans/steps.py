"""Study steps over prepared train/test rows: leaderboard, tuning and refit.

These take DataFrames of complete rows, so the same steps serve the queries
over the records table and the per-run studies over ingested CSV files.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.operators import features as feat
from tabreg.operators import models
from tabreg.operators.evaluation import metric_columns
from tabreg.operators.moments import layout
from tabreg.operators.trees import Coded, Inputs, coded_rows
from tabreg.plans.data import with_folds
from tabreg.operators.tuning import best_candidate, components, fold_moments, fold_scores, mean_scores, study_grid
from tabreg.plans.fitting import Summary, choose_k, fit_chain, stand_in_features, summarise, summary_of
from tabreg.spec import STUDY

LEADERBOARD_SCHEMA = ("rank int, model string, rmse_train double, rmse_test double, mae_train double, "
                      "mae_test double, r2_train double, r2_test double, fit_seconds double")


@dataclass
class Prepared:
    """Complete train and test rows with the feature chain fitted on train."""

    train: DataFrame
    test: DataFrame
    chain: PipelineModel
    mode: int
    known: Summary | None = None

    @property
    def vector(self) -> str:
        return feat.features_col(self.mode)

    def summary(self) -> Summary:
        """What linear models need to know of the training rows, read once."""
        if self.known is None:
            self.known = summarise(self.train, feat.stage_of(self.chain, StringIndexerModel).labelsArray)
        return self.known

    def inputs(self) -> Inputs:
        """What trees split on: the columns behind the vector, or its slots where they mix columns."""
        if self.mode == 3:
            return Inputs(vector=self.vector)
        labels = feat.stage_of(self.chain, StringIndexerModel).labelsArray
        return Inputs(tuple((c, tuple(known)) for c, known in zip(STUDY.categorical, labels)), STUDY.dense_columns)

    def coded(self, seed: int = 7) -> Coded:
        """The training rows as trees read them."""
        train = self.chain.transform(self.train) if self.mode == 3 else self.train
        return coded_rows(train, self.inputs(), STUDY.label, seed)

    def fit(self, name: str, seed: int = 7, coded: Coded | None = None) -> Transformer:
        """The named regressor, fitted on the training rows; trees can share their coded form."""
        regressor = models.estimator(name, self.vector, self.inputs(), STUDY.label, seed)
        if name in models.LINEAR_NAMES:
            return regressor.fit(stand_in_features(self.train.sparkSession, self.summary(), self.chain))
        rows = coded or self.coded(seed)
        try:
            return regressor.fit(rows)
        finally:
            if coded is None:
                rows.release()


def prepare(train: DataFrame, test: DataFrame, mode: int, known: Summary | None = None) -> Prepared:
    """Fit the feature chain of a mode; several modes can share the summary of their training rows."""
    if known is None and mode > 1:
        known = summarise(train)
    return Prepared(train, test, fit_chain(train, mode, known=known), mode, known)


def fit_models(prep: Prepared, names: Sequence[str] = models.MODEL_NAMES, seed: int = 7, parallelism: int = 5,
               shared: Coded | None = None) -> tuple[dict[str, Transformer], dict[str, float]]:
    """Fit the named regressors on the training rows; returns the models and each fit's wall-clock seconds.

    Trees read the ``shared`` coded rows if there are any, which the caller releases.
    """

    coded = shared or (prep.coded(seed) if set(names) - set(models.LINEAR_NAMES) else None)
    if set(names) & set(models.LINEAR_NAMES):
        prep.summary()

    def fit(name: str):
        t0 = time.perf_counter()
        m = prep.fit(name, seed, coded)
        return name, m, time.perf_counter() - t0

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            done = list(pool.map(fit, names))
    finally:
        if coded and not shared:
            coded.release()
    return {n: m for n, m, _ in done}, {n: s for n, _, s in done}


def leaderboard(prep: Prepared, names: Sequence[str] = models.MODEL_NAMES, seed: int = 7,
                parallelism: int = 5, shared: Coded | None = None) -> DataFrame:
    """Train and test metrics of each model, ranked by test RMSE rounded to 4 places, then name."""
    return ranked_models(prep, names, seed, parallelism, shared)[0]


def ranked_models(prep: Prepared, names: Sequence[str] = models.MODEL_NAMES, seed: int = 7,
                  parallelism: int = 5, shared: Coded | None = None) -> tuple[DataFrame, dict[str, object]]:
    """The leaderboard and the fitted models behind it, by name."""
    spark = prep.train.sparkSession
    fitted, seconds = fit_models(prep, names, seed, parallelism, shared)
    scored = prep.chain.transform(prep.train.unionByName(prep.test))
    for i, name in enumerate(names):
        scored = fitted[name].transform(scored).withColumnRenamed("prediction", f"prediction_{i}")
    each = [m for i in range(len(names)) for m in metric_columns(STUDY.label, f"prediction_{i}", f"_{i}")]
    rows = scored.groupBy("split").agg(*each).collect()
    by = {(name, r["split"]): {m: r[f"{m}_{i}"] for m in ("rmse", "mae", "r2")} for r in rows for i, name in enumerate(names)}
    out = []
    for name in names:
        tr, te = by.get((name, "train")), by.get((name, "test"))
        out.append((0, name, tr and tr["rmse"], te and te["rmse"], tr and tr["mae"], te and te["mae"],
                    tr and tr["r2"], te and te["r2"], float(seconds[name])))
    board = spark.createDataFrame(out, LEADERBOARD_SCHEMA)
    order = Window.orderBy(F.round("rmse_test", 4).asc_nulls_last(), F.col("model").asc())
    return board.withColumn("rank", F.row_number().over(order).cast("int")).select(
        *[c.split()[0] for c in LEADERBOARD_SCHEMA.split(", ")]
    ), fitted


def test_predictions(prep: Prepared, name: str, seed: int = 7) -> DataFrame:
    """Fit one model on train and predict the complete test rows: (key, label, prediction)."""
    return prep.fit(name, seed).transform(prep.chain.transform(prep.test)).select(STUDY.key, STUDY.label, "prediction")


@dataclass
class Tuned:
    per_fold: list[dict]
    means: list[dict]
    best: dict
    chain: PipelineModel | None = None
    model: object = None
    mode: int = 2
    pca_k: int | None = None
    known: Summary | None = None
    """What the cross-validation learnt of all training rows together."""

    @property
    def vector(self) -> str:
        return feat.features_col(self.mode)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(self.chain.transform(df))


def tune(train: DataFrame, mode: int = 2, seed: int = 7, folds: int = 5, parallelism: int = 5,
         pca_k: int | None = None) -> Tuned:
    """Cross-validate the linear model over the study's 18-candidate grid.

    In mode 3 the number of components is chosen once on all training rows
    (or given) and kept for every fold; each fold still gets its own components.
    """
    grid = study_grid()
    shape = layout(train, STUDY.dense_columns, STUDY.categorical, STUDY.label)
    by_fold = fold_moments(with_folds(train, seed, folds), shape, folds)
    if mode == 3 and pca_k is None:
        pca_k = choose_k(list(components(sum(by_fold))[0]))[0]
    per_fold = fold_scores(train.sparkSession, by_fold, grid, pca_k if mode == 3 else None, parallelism, feat.least_rows(mode))
    means = mean_scores(per_fold, grid)
    return Tuned(per_fold, means, best_candidate(means), mode=mode, pca_k=pca_k, known=summary_of(sum(by_fold), shape))


def refit(tuned: Tuned, train: DataFrame, chain: PipelineModel | None = None) -> Tuned:
    """Refit the winning candidate on all training rows, with their feature chain if it is fitted already.

    The sums of the cross-validation hold all that the fit needs, so the rows are not read again for it.
    """
    if chain:
        known = summarise(train, feat.stage_of(chain, StringIndexerModel).labelsArray)
    else:
        known = tuned.known or summarise(train)
        chain = fit_chain(train, tuned.mode, tuned.pca_k, known)
    b = tuned.best
    tuned.chain = chain
    tuned.model = models.fit_linear(stand_in_features(train.sparkSession, known, chain), features=tuned.vector, label=STUDY.label, regParam=b["reg_param"],
                                    elasticNetParam=b["elastic_net_param"], maxIter=b["max_iter"])
    return tuned


def split_metric_row(tuned: Tuned, train: DataFrame, test: DataFrame) -> dict:
    """Train and test metrics of the refitted model in one grouped pass."""
    rows = train.unionByName(test)
    res = tuned.transform(rows).groupBy("split").agg(*metric_columns(STUDY.label)).collect()
    by = {r["split"]: r for r in res}
    out = {}
    for s in ("train", "test"):
        r = by.get(s)
        for m in ("rmse", "mae", "r2"):
            out[f"{m}_{s}"] = None if r is None else r[m]
    return out


def grid_frame(spark: SparkSession, means: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(m["grid_index"], m["reg_param"], m["elastic_net_param"], m["max_iter"], m["mean_rmse"]) for m in means],
        "grid_index int, reg_param double, elastic_net_param double, max_iter int, mean_rmse double",
    )
