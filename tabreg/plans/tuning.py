"""Cross-validated tuning of the linear model and the diagnostics of the tuned model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import distributions as dist
from tabreg.operators import features as feat
from tabreg.operators.explain import top_coefficients
from tabreg.plans.data import complete_split
from tabreg.plans.steps import Tuned, grid_frame, refit, split_metric_row, tune
from tabreg.session import work_path
from tabreg.sources.tables import write_table
from tabreg.spec import STUDY


def _tuned(spark: SparkSession, folder: str, with_refit: bool = True) -> tuple[Tuned, DataFrame, DataFrame]:
    train, test = complete_split(spark, folder)
    tuned = tune(train, mode=2, seed=7)
    if with_refit:
        refit(tuned, train)
    return tuned, train, test


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Mean held-out RMSE of the 18 grid candidates over five folds; written as the tuning table."""
    tuned, _, _ = _tuned(spark, folder, with_refit=False)
    return write_table(grid_frame(spark, tuned.means), work_path(spark, "tuning"))


def cv_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each candidate's RMSE on each held-out fold, with fold sizes."""
    tuned, _, _ = _tuned(spark, folder, with_refit=False)
    return spark.createDataFrame(
        [(r["grid_index"], r["fold"], r["n_fit"], r["n_valid"], r["rmse"]) for r in tuned.per_fold],
        "grid_index int, fold int, n_fit bigint, n_valid bigint, rmse double",
    )


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Winning candidate refitted on all training rows, with train and test metrics."""
    return tuned_metrics(*_tuned(spark, folder))


def tuned_metrics(tuned: Tuned, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: the winning parameters and the refitted model's metrics on both splits."""
    m = split_metric_row(tuned, train, test)
    b = tuned.best
    return train.sparkSession.createDataFrame(
        [(b["reg_param"], b["elastic_net_param"], b["max_iter"], m["rmse_train"], m["rmse_test"],
          m["mae_train"], m["mae_test"], m["r2_train"], m["r2_test"])],
        "reg_param double, elastic_net_param double, max_iter int, rmse_train double, rmse_test double, "
        "mae_train double, mae_test double, r2_train double, r2_test double",
    )


def residual_rows(tuned: Tuned, test: DataFrame) -> DataFrame:
    pred = tuned.transform(test)
    return pred.select(STUDY.key, STUDY.label, "prediction",
                       (F.col(STUDY.label) - F.col("prediction")).alias("residual"))


def test_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of the tuned model with label minus prediction; written as a table."""
    tuned, _, test = _tuned(spark, folder)
    return write_table(residual_rows(tuned, test), work_path(spark, "test_residuals"))


def tuned_top_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Ten largest coefficients of the tuned model (scaled units), named."""
    tuned, _, _ = _tuned(spark, folder)
    names = feat.feature_names(tuned.chain, STUDY)
    return top_coefficients(spark, tuned.model.coefficients.toArray(), names, k=10)


def _residuals_table(spark: SparkSession, folder: str) -> DataFrame:
    tuned, _, test = _tuned(spark, folder)
    return write_table(residual_rows(tuned, test), work_path(spark, "test_residuals"))


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """30-bin histogram of the tuned model's held-out residuals."""
    return dist.histogram(_residuals_table(spark, folder), ["residual"], bins=30)


def residual_density(spark: SparkSession, folder: str) -> DataFrame:
    """Density curve of the tuned model's held-out residuals."""
    return dist.kde_1d(_residuals_table(spark, folder), ["residual"], grid=200, bins=30)


def actual_vs_predicted_density(spark: SparkSession, folder: str) -> DataFrame:
    """Joint density of held-out prediction and GPA, with the ideal line's ends."""
    return density_with_ideal_line(_residuals_table(spark, folder))


def density_with_ideal_line(res: DataFrame) -> DataFrame:
    """Joint density of prediction and label; the ideal line runs from the smallest label to the largest."""
    dens = dist.kde_2d(res, "prediction", STUDY.label)
    ends = res.agg(F.min(STUDY.label).alias("lo"), F.max(STUDY.label).alias("hi")).first()
    return dens.select("*", F.lit(ends["lo"]).cast("double").alias("ideal_lo"),
                       F.lit(ends["hi"]).cast("double").alias("ideal_hi"))
