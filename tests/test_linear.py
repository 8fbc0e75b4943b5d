"""Ridge, GLM and metrics against closed forms."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.operators import features as feat
from tabreg.operators.evaluation import regression_metrics
from tabreg.operators import models
from tabreg.plans import linear
from tabreg.plans.data import complete_records
from tabreg.plans.fitting import fit_chain, ridge, stand_in_features, summarise
from tabreg.spec import STUDY
from tests.oracle import assert_same_rows, sql_frame


def closed_form_ridge(X, y, lam):
    """Minimiser of (1/2n)|y - b - X beta|^2 + (lam / 2 sd_y) sum sd_j^2 beta_j^2 (population moments)."""
    mx, my = X.mean(0), y.mean()
    Xc, yc = X - mx, y - my
    C = Xc.T @ Xc / len(y)
    c = Xc.T @ yc / len(y)
    sd_y = y.std()
    live = np.diag(C) > 1e-14
    beta = np.zeros(X.shape[1])
    Cl = C[np.ix_(live, live)]
    beta[live] = np.linalg.solve(Cl + lam / sd_y * np.diag(np.diag(Cl)), c[live])
    return my - mx @ beta, beta


def test_ridge_matches_closed_form(spark, sf0001):
    fitted = ridge(spark, sf0001)
    rows = fitted.features.transform(fitted.rows).select(feat.as_array(feat.RAW).alias("x"), "GPA").collect()
    X = np.array([r["x"] for r in rows])
    y = np.array([r["GPA"] for r in rows])
    b, beta = closed_form_ridge(X, y, 0.1)
    pred_ref = b + X @ beta
    pred = b_got = fitted.model.intercept + X @ fitted.model.coefficients.toArray()
    assert np.max(np.abs(pred - pred_ref)) < 1e-6
    assert abs(b_got.mean() - pred_ref.mean()) < 1e-6


def test_a_few_rows_stand_in_for_all(spark, sf0001):
    rows = complete_records(spark, sf0001)
    known = summarise(rows)
    for mode in (1, 2, 3):
        chain = fit_chain(rows, mode, known=known)
        few, vector = stand_in_features(spark, known, chain), feat.features_col(mode)
        assert few.count() <= 2 * len(feat.feature_names(chain, STUDY)) + 2
        a, b = (models.fit_linear(data, features=vector) for data in (few, chain.transform(rows)))
        assert np.allclose(a.coefficients, b.coefficients, atol=1e-7) and abs(a.intercept - b.intercept) < 1e-6


def test_glm_equals_ridge(spark, sf0001):
    r = {(x["term"], x["position"]): x["coefficient"] for x in linear.ridge_fit(spark, sf0001).collect()}
    g = {(x["term"], x["position"]): x["coefficient"] for x in linear.glm_fit(spark, sf0001).collect()}
    assert r.keys() == g.keys()
    for k in r:
        assert abs(r[k] - g[k]) < 1e-6 * max(1.0, abs(r[k]))


def test_avg_score_ridge_matches_sql(spark, sf001):
    assert_same_rows(linear.avg_score_ridge(spark, sf001), sql_frame(sf001, linear.AVG_SCORE_RIDGE_SQL), rel=1e-7)


def test_metrics_small_case(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.0), (4.0, 4.5)], "GPA double, prediction double")
    r = regression_metrics(df).first()
    assert abs(r["rmse"] - 0.612372) < 1e-6 and abs(r["mae"] - 0.5) < 1e-12 and abs(r["r2"] - 0.7) < 1e-12
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "GPA double, prediction double")
    assert regression_metrics(const).first()["r2"] is None


def test_top_coefficients_rank_by_size(spark, sf0001):
    top = linear.top_coefficients(spark, sf0001).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    sizes = [abs(r["coefficient"]) for r in top]
    assert all(a >= b - 1e-9 for a, b in zip(sizes, sizes[1:]))


def test_predict_unlabelled_rows(spark, sf0001):
    out = linear.predict_unlabelled(spark, sf0001)
    assert out.where(F.col("prediction").isNull()).count() == 0
    assert out.columns == ["record_id", "student_id", "prediction"]
