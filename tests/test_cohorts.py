"""Fits from moments against MLlib, forecasts against a plain version, and shuffled columns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.functions.derive import add_study_features
from tabreg.operators import models
from tabreg.operators.evaluation import regression_metrics
from tabreg.operators.features import RAW
from tabreg.operators.moments import fit_ridge, layout, moments, predictions
from tabreg.operators.permutation import shuffled_columns, shuffled_errors
from tabreg.plans import cohorts
from tabreg.plans.data import complete, records
from tabreg.plans.fitting import fit_chain
from tabreg.plans.quality import latest_loads
from tabreg.session import work_path
from tabreg.spec import STUDY


@pytest.fixture(scope="module")
def table(spark, sf0001):
    return records(spark, sf0001).toPandas()


def folder_with(spark, rows, schema) -> str:
    """A folder whose records table holds these rows."""
    folder = work_path(spark, "records")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/student_records.parquet")
    return folder


def close(a, b) -> bool:
    return a is None and b is None or abs(a - b) < 1e-6 * max(1, abs(b))


def test_backtest_of_a_term_equals_mllib_on_earlier_terms(spark, sf0001):
    rows = {r["term"]: r for r in cohorts.term_backtest(spark, sf0001).collect()}
    terms = sorted(rows)
    for before, term in zip(terms, terms[1:]):
        assert rows[term]["n_train"] == rows[before]["n_train"] + rows[before]["n_test"]
    known = complete(add_study_features(records(spark, sf0001)))
    for term in (terms[2], terms[-1]):
        earlier = known.where(F.col("term") < term)
        chain = fit_chain(earlier, 1)
        model = models.fit_linear(chain.transform(earlier), features=RAW, label=STUDY.label)
        want = regression_metrics(model.transform(chain.transform(known.where(F.col("term") == term)))).first()
        assert rows[term]["n_test"] == want["n"]
        assert all(close(rows[term][name], want[name]) for name in ("rmse", "mae", "r2"))


def test_changing_a_term_leaves_earlier_terms_alone(spark, sf0001):
    every = records(spark, sf0001)
    folder = work_path(spark, "changed")
    changed = F.when(F.col("term") >= "2022-S1", 4 - F.col("GPA")).otherwise(F.col("GPA"))
    every.withColumn("GPA", changed).withColumn("Race", F.when(F.col("term") >= "2022-S1", "new").otherwise(F.col("Race"))).write.parquet(
        f"{folder}/student_records.parquet")
    before, after = ({r["term"]: r for r in cohorts.term_backtest(spark, f).collect()} for f in (sf0001, folder))
    for term in before:
        if term < "2022-S1":
            assert close(before[term]["rmse"], after[term]["rmse"]) and before[term]["n_test"] == after[term]["n_test"]
    assert not close(before["2023-S1"]["rmse"], after["2023-S1"]["rmse"])


def test_held_out_schools_teach_nothing(spark, sf0001):
    rows = cohorts.school_holdout_metrics(spark, sf0001).toPandas()
    assert rows["school_code"].is_unique and set(rows["split"]) == {"train", "test"}
    held = set(rows.loc[rows["split"] == "test", "school_code"])
    assert abs(len(held) / len(rows) - 0.2) < 4 * (0.16 / len(rows)) ** 0.5
    known = complete(add_study_features(records(spark, sf0001)))
    inside = F.col("school_code").isin(list(held))
    chain = fit_chain(known.where(~inside), 1)
    model = models.fit_linear(chain.transform(known.where(~inside)), features=RAW, label=STUDY.label)
    want = regression_metrics(model.transform(chain.transform(known.where(inside)))).first()
    assert all(close(rows[f"holdout_{name}"].iloc[0], want[name]) for name in ("rmse", "mae", "r2"))


def test_next_gpa_and_copies(spark, sf0001, table):
    schema = records(spark, sf0001).schema
    got = cohorts.next_term_forecast(spark, sf0001).toPandas().set_index("record_id")
    latest = latest_loads(records(spark, sf0001)).toPandas()
    gpas = latest.dropna(subset=["GPA"]).groupby(["student_id", "term"])["GPA"].mean()
    for row in got.itertuples():
        later = [gpa for term, gpa in gpas.get(row.student_id, {}).items() if term > row.term]
        assert np.isclose(row.next_gpa, later[0]) if later else np.isnan(row.next_gpa)
    assert got["prediction"].notna().all() and got["next_gpa"].notna().any()
    every = records(spark, sf0001)
    folder = work_path(spark, "copied")
    every.unionByName(every.where("record_id % 3 = 0")).write.parquet(f"{folder}/student_records.parquet")
    again = cohorts.next_term_forecast(spark, folder).toPandas().set_index("record_id").loc[got.index]
    assert np.allclose(again["prediction"], got["prediction"])
    empty = folder_with(spark, [], schema)
    assert cohorts.next_term_forecast(spark, empty).count() == 0 and cohorts.term_backtest(spark, empty).count() == 0
    assert cohorts.school_holdout_metrics(spark, empty).count() == 0


def test_latest_table_holds_each_record_once(spark, sf0001):
    rows = cohorts.latest_training_table(spark, sf0001)
    assert rows.count() == rows.select("record_id").distinct().count() == complete(
        add_study_features(latest_loads(records(spark, sf0001)))).count()
    assert rows.select("rmse", "mae", "r2").distinct().count() == 1


def test_constant_labels_and_columns_get_no_weight(spark):
    rows = spark.createDataFrame([(1.0, 7.0, "a", 2.0, "x"), (2.0, 7.0, None, 2.0, "x"), (3.0, 7.0, "b", 2.0, "x")],
                                 "u double, v double, c string, y double, part string")
    shape = layout(rows, ["u", "v"], ["c"], "y")
    model = fit_ridge(moments(rows, shape, "part")["x"], shape)
    assert model.intercept == 2 and not model.weights.any()
    found = moments(rows.withColumn("y", F.col("u") * 2), shape, "part")["x"]
    assert fit_ridge(found, shape).weights[1] == 0 and fit_ridge(found * 0, shape) is None
    assert predictions(rows, {}, shape, F.lit("x")).where("prediction IS NOT NULL").count() == 0


@pytest.mark.parametrize("group_rows", [50_000, 40])
def test_shuffled_columns_keep_their_values(spark, monkeypatch, group_rows):
    monkeypatch.setattr("tabreg.operators.permutation.GROUP_ROWS", group_rows)
    rows = spark.range(500).select(F.col("id").cast("int").alias("a"), F.when(F.col("id") % 7 > 0, F.concat(F.lit("v"), "id")).alias("b"),
                                   F.lit(1.5).alias("same"), F.col("id").cast("double").alias("y"))
    mixed = shuffled_columns(rows, ["a", "b", "same"]).toPandas()
    assert sorted(mixed["shuffled_a"]) == list(range(500)) == sorted(mixed["a"])
    assert set(mixed["shuffled_b"].dropna()) == set(mixed["b"].dropna()) and (mixed["shuffled_same"] == 1.5).all()
    assert (mixed["a"] != mixed["shuffled_a"]).mean() > 0.9

    class Double:
        def transform(self, df):
            return df.withColumn("prediction", F.col("a") * F.col("same") / 1.5)

    errors = {r["column"]: r["rmse_shuffled"] for r in shuffled_errors(rows, Double(), ["a", "b", "same"], "y").collect()}
    assert errors["b"] == errors["same"] == 0 and errors["a"] > 100
