"""Cross-validation against MLlib's CrossValidator, and laws of the tree models."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from tabreg.operators import features as feat
from tabreg.operators.sampling import assign_folds
from tabreg.operators.tuning import fold_scores, solver_key, stand_in_rows, study_grid
from tabreg.plans.fitting import fit_chain
from tabreg.plans.steps import tune
from tabreg.spec import STUDY
from tests.test_planted import planted


def test_solver_key_groups():
    keys = {solver_key(c) for c in study_grid()}
    assert len(study_grid()) == 18 and len(keys) == 12


def test_stand_in_rows_have_the_given_moments():
    x = np.random.default_rng(3).normal(size=(50, 4)) @ np.diag([1, 5, 0.1, 2]) + 3
    x = np.column_stack([x, x[:, 0] + x[:, 1]])  # one column is the sum of two others
    rows = stand_in_rows(x.mean(0), np.cov(x.T, bias=True))
    assert len(rows) == 8
    assert np.allclose(rows.mean(0), x.mean(0)) and np.allclose(np.cov(rows.T, bias=True), np.cov(x.T, bias=True))


def test_folds_without_enough_or_varied_rows(spark):
    def of(*rows):
        return np.array(rows, dtype=float).reshape(-1, 3).T @ np.array(rows, dtype=float).reshape(-1, 3)

    grid = study_grid()[:2]
    alone = fold_scores(spark, [of((1, 2, 3)), np.zeros((3, 3))], grid)
    assert all(r["rmse"] is None for r in alone)
    constant = fold_scores(spark, [of((1, 2, 3), (1, 4, 3)), of((1, 5, 3), (1, 6, 4))], grid)
    # The second fold is predicted from a constant label, 3.
    assert [r["rmse"] for r in constant if r["fold"] == 1] == pytest.approx([0.5**0.5] * 2)


def test_fold_on_principal_components_equals_a_fit_on_its_rows(spark, sf0001):
    train = planted(spark, sf0001).where("split = 'train'")
    rows = assign_folds(train, folds=5, seed=7, key=STUDY.key)
    fit_on, held = rows.where("fold <> 2"), rows.where("fold = 2")
    chain = fit_chain(fit_on, 3, pca_k=20)
    data = chain.transform(fit_on).persist()
    ours = {r["grid_index"]: r["rmse"] for r in tune(train, mode=3, seed=7, pca_k=20).per_fold if r["fold"] == 2}
    for i in (0, 8, 16):
        reg, mix, iters = study_grid()[i]
        model = LinearRegression(featuresCol=feat.PROJECTED, labelCol=STUDY.label, regParam=reg, elasticNetParam=mix, maxIter=iters).fit(data)
        assert ours[i] == pytest.approx(model.evaluate(chain.transform(held)).rootMeanSquaredError, rel=1e-9)
    data.unpersist()


def test_fold_loop_equals_cross_validator(spark, sf0001):
    train = planted(spark, sf0001).where("split = 'train'")
    tuned = tune(train, mode=2, seed=7)
    rows = assign_folds(train, folds=5, seed=7, key=STUDY.key)
    lr = LinearRegression(featuresCol=feat.SCALED, labelCol=STUDY.label)
    grid = (ParamGridBuilder().addGrid(lr.regParam, [0.0, 0.01, 0.1]).addGrid(lr.elasticNetParam, [0.0, 0.5, 1.0])
            .addGrid(lr.maxIter, [50, 100]).build())
    cv = CrossValidator(estimator=Pipeline(stages=feat.feature_stages(STUDY, 2) + [lr]), estimatorParamMaps=grid,
                        evaluator=RegressionEvaluator(labelCol=STUDY.label, metricName="rmse"),
                        foldCol="fold", numFolds=5, parallelism=4)
    ref = cv.fit(rows).avgMetrics
    ours = [m["mean_rmse"] for m in tuned.means]
    for a, b in zip(ours, ref):
        assert a == pytest.approx(b, rel=1e-5)
    per_fold = tuned.per_fold
    n = rows.count()
    assert len(per_fold) == 90
    assert all(r["n_fit"] + r["n_valid"] == n for r in per_fold)


def _check_held_out(df, train_range):
    lo, hi = train_range
    stats = df.agg(F.min("prediction").alias("lo"), F.max("prediction").alias("hi"),
                   F.sqrt(F.avg((F.col("GPA") - F.col("prediction")) ** 2)).alias("rmse"),
                   F.stddev_pop("GPA").alias("sd")).first()
    assert lo - 1e-9 <= stats["lo"] and stats["hi"] <= hi + 1e-9
    assert stats["rmse"] < 0.8 * stats["sd"]
    return stats
