"""The study's ridge and Gaussian GLM fits, their predictions, errors and coefficients."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.derive import add_study_features
from tabreg.functions.predicates import all_present, missing
from tabreg.operators import features as feat
from tabreg.operators import models
from tabreg.operators.evaluation import metric_columns, regression_metrics
from tabreg.operators.explain import top_coefficients as rank_coefficients
from tabreg.operators.tuning import fit_residuals
from tabreg.plans.data import complete_records, records
from tabreg.plans.fitting import (
    Fitted, coefficient_rows, complete_features, fit_chain, in_sample, ridge, stand_in_features, summarise, vector_moments,
)
from tabreg.session import work_path
from tabreg.sources.tables import write_table
from tabreg.spec import STUDY

GRID = [(r, a, m) for r in (0.0, 0.01, 0.1) for a in (0.0, 0.5, 1.0) for m in (50, 100)]


def ridge_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and per-slot coefficients of the ridge (0.1) fitted on complete records."""
    fitted = ridge(spark, folder)
    return coefficient_rows(spark, fitted.model.intercept, fitted.model.coefficients.toArray(), fitted.names)


def glm_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian identity-link GLM with L2 penalty 0.1 on the same rows and vectors."""
    rows = complete_records(spark, folder)
    known = summarise(rows)
    fitted = Fitted(rows, fit_chain(rows, 1, known=known))
    model = models.fit_glm(stand_in_features(spark, known, fitted.features), features=feat.RAW, label=STUDY.label)
    return coefficient_rows(spark, model.intercept, model.coefficients.toArray(), fitted.names)


def avg_score_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """One-feature ridge of GPA on the mean test score, with its in-sample error."""
    df = add_study_features(records(spark, folder))
    rows = df.where(all_present(df, ["TestScore_AVG", STUDY.label]))
    vec = VectorAssembler(inputCols=["TestScore_AVG"], outputCol="x").transform(rows)
    model = models.fit_linear(vec, features="x", label=STUDY.label)
    scored = model.transform(vec)
    metrics = scored.agg(*metric_columns(STUDY.label))
    return metrics.select(
        "n", F.lit(float(model.coefficients[0])).alias("slope"), F.lit(float(model.intercept)).alias("intercept"),
        "rmse", "mae", "r2",
    )


AVG_SCORE_RIDGE_SQL = """
WITH d AS (
  SELECT (TestScore_Math + TestScore_Reading + TestScore_Science) / 3 AS x, GPA AS y FROM student_records
), r AS (
  SELECT * FROM d WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)
), s AS (
  SELECT count(*)::BIGINT AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, stddev_pop(y) AS sy,
         covar_pop(x, y) AS c FROM r
), f AS (
  SELECT n, c / (vx * (1 + 0.1 / sy)) AS slope, my - c / (vx * (1 + 0.1 / sy)) * mx AS intercept FROM s
), e AS (
  SELECT r.y, r.y - (f.intercept + f.slope * r.x) AS e FROM r, f
)
SELECT f.n, f.slope, f.intercept, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - avg(e * e) / var_pop(y) END AS r2
FROM e, f GROUP BY f.n, f.slope, f.intercept
"""


def predict_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge predictions for records without a GPA but with every feature; written as a table."""
    fitted = ridge(spark, folder)
    df = add_study_features(records(spark, folder))
    rows = df.where(missing(df, STUDY.label) & F.col(STUDY.label).isNull() & all_present(df, STUDY.feature_columns))
    out = fitted.transform(rows).select("record_id", "student_id", "prediction")
    return write_table(out, work_path(spark, "unlabelled_predictions"))


def regression_metrics_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample RMSE, MAE and R² of the ridge per grade."""
    return regression_metrics(in_sample(ridge(spark, folder)), STUDY.label, by=["Grade"])


def metrics_by_school(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample error of the ridge per school."""
    return regression_metrics(in_sample(ridge(spark, folder)), STUDY.label, by=["school_code"])


def top_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Ten largest ridge coefficients in per-standard-deviation units, named."""
    fitted = ridge(spark, folder, 2)
    return rank_coefficients(spark, fitted.model.coefficients.toArray(), fitted.names, k=10)


def grid_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of every tuning-grid candidate fitted on all complete records (mode 2)."""
    fitted = complete_features(spark, folder, 2)
    deviation = fitted.scaler().std.toArray()
    penalised = [c for c in GRID if c[0]]
    whole, centre = vector_moments(fitted.rows, fitted.features)
    found = {c: (float(-r[0] + r[1:-1] @ centre), -r[1:-1] * deviation) for c, r in zip(penalised, fit_residuals(spark, whole, penalised))}
    # Without a penalty, levels that add up to one leave the weights open; MLlib settles them from the rows.
    data = fitted.features.transform(fitted.rows)
    for iters in sorted({c[2] for c in GRID if not c[0]}):
        model = models.fit_linear(data, features=feat.SCALED, label=STUDY.label, regParam=0.0, maxIter=iters)
        found |= {c: (model.intercept, model.coefficients.toArray()) for c in GRID if not c[0] and c[2] == iters}
    out = []
    for i, c in enumerate(GRID):
        intercept, weights = found[c]
        out.append((i, *c, "intercept", -1, None, float(intercept)))
        out += [(i, *c, "coefficient", j, fitted.names[j], float(w)) for j, w in enumerate(weights)]
    return spark.createDataFrame(out, "grid_index int, reg_param double, elastic_net_param double, max_iter int, "
                                      "term string, position int, feature string, coefficient double")
