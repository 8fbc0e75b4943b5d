"""Does the ridge model hold up on later terms and unseen schools, and what does it say about next term?

All of these fit the study's ridge from moments, so a model per term costs no
further pass over the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.functions.derive import add_study_features
from tabreg.functions.hashing import unit_draw
from tabreg.functions.predicates import missing
from tabreg.operators.evaluation import metric_columns, regression_metrics
from tabreg.operators.moments import fit_ridge, layout, moments, predictions
from tabreg.plans.data import complete, records
from tabreg.plans.quality import latest_loads
from tabreg.session import work_path
from tabreg.sources.tables import write_table
from tabreg.spec import STUDY

HELD_OUT_SCHOOLS = 0.2


def term_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """For every term but the first, the error of the ridge fitted on all earlier terms.

    The moments of each term are added up in term order, so every model costs
    one small solve. ``n_train`` and ``n_test`` count fitted and predicted rows.
    """
    rows = complete(add_study_features(records(spark, folder)))
    shape = layout(rows, STUDY.dense_columns, STUDY.categorical, STUDY.label)
    by_term = moments(rows, shape, "term")
    terms = sorted(by_term)
    earlier, models, sizes = 0, {}, []
    for before, term in zip(terms, terms[1:]):
        earlier = earlier + by_term[before]
        models[term] = fit_ridge(earlier, shape)
        sizes.append((term, int(earlier[0, 0])))
    tested = predictions(rows, models, shape, F.col("term")).where(F.col("prediction").isNotNull())
    counts = F.broadcast(spark.createDataFrame(sizes, "term string, n_train bigint"))
    return regression_metrics(tested, by=["term"]).join(counts, "term").select(
        "term", "n_train", F.col("n").alias("n_test"), "rmse", "mae", "r2"
    )


def school_holdout_metrics(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """The ridge's error per school when about a fifth of the schools are held out as a whole.

    A school is drawn by its code alone, so all its rows share a side. The
    error over all held-out schools stands on every row.
    """
    drawn = F.when(unit_draw(f"school:{seed}", "school_code") < HELD_OUT_SCHOOLS, "test").otherwise("train")
    rows = complete(add_study_features(records(spark, folder))).withColumn("split", drawn)
    shape = layout(rows, STUDY.dense_columns, STUDY.categorical, STUDY.label)
    by_split = moments(rows, shape, "split")
    models = {"train": fit_ridge(by_split["train"], shape)} if "train" in by_split else {}
    tested = predictions(rows, models, shape, F.lit("train"))
    pooled = tested.where("split = 'test'").agg(*metric_columns()).first()
    return regression_metrics(tested, by=["school_code", "split"]).select(
        "school_code", "split", "n", "rmse", "mae", "r2",
        *[F.lit(pooled[name]).cast("double").alias(f"holdout_{name}") for name in ("rmse", "mae", "r2")],
    )


def next_term_gpa(latest: DataFrame) -> DataFrame:
    """``student_id``, ``term`` and ``next_gpa``: the student's mean GPA in the earliest later term that has one."""
    known = F.when(~missing(latest, STUDY.label), F.col(STUDY.label))
    terms = latest.groupBy("student_id", "term").agg(F.avg(known).alias("gpa"))
    later = Window.partitionBy("student_id").orderBy("term").rowsBetween(1, Window.unboundedFollowing)
    return terms.select("student_id", "term", F.first("gpa", ignorenulls=True).over(later).alias("next_gpa"))


def next_term_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete record's forecast of the student's GPA next term, beside the outcome where there is one.

    Uses each record's latest load. The ridge is fitted on records with an
    outcome, with this term's GPA as one more feature. Written as a table.
    """
    latest = latest_loads(records(spark, folder))
    rows = complete(add_study_features(latest)).join(next_term_gpa(latest), ["student_id", "term"], "left")
    rows = write_table(rows, work_path(spark, "next_term_rows"))
    fitted = rows.where(F.col("next_gpa").isNotNull())
    shape = layout(fitted, STUDY.dense_columns + (STUDY.label,), STUDY.categorical, "next_gpa")
    found = moments(fitted.withColumn("part", F.lit("known")), shape, "part")
    models = {name: fit_ridge(matrix, shape) for name, matrix in found.items()}
    forecast = predictions(rows, models, shape, F.lit("known"))
    return write_table(
        forecast.select("record_id", "student_id", "term", STUDY.label, "next_gpa", "prediction"), work_path(spark, "next_term_forecast")
    )


def latest_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """The complete rows of each record's latest load, with the error of the ridge fitted on exactly these rows.

    The table is written, and beside it the same metrics over all loads, which
    show what repeated loads and corrections do to the fit.
    """
    every = records(spark, folder)
    def measured(rows: DataFrame) -> tuple[DataFrame, dict[str, float | None]]:
        rows = complete(add_study_features(rows))
        shape = layout(rows, STUDY.dense_columns, STUDY.categorical, STUDY.label)
        found = moments(rows.withColumn("part", F.lit("all")), shape, "part")
        models = {name: fit_ridge(matrix, shape) for name, matrix in found.items()}
        return rows, predictions(rows, models, shape, F.lit("all")).agg(*metric_columns()).first().asDict()

    latest, fit = measured(write_table(latest_loads(every), work_path(spark, "latest_loads")))
    _, raw = measured(every)
    metrics = [(name, m["n"], m["rmse"], m["mae"], m["r2"]) for name, m in (("all loads", raw), ("latest loads", fit))]
    schema = "rows string, n bigint, rmse double, mae double, r2 double"
    write_table(spark.createDataFrame(metrics, schema), work_path(spark, "latest_training_metrics"))
    table = latest.select("record_id", *STUDY.categorical, *STUDY.numeric, *STUDY.binary, STUDY.label, *[F.lit(fit[name]).cast("double").alias(name) for name in ("rmse", "mae", "r2")])
    return write_table(table, work_path(spark, "latest_training_table"))
