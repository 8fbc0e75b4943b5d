"""Engineered scores: zero and missing denominators, NaN propagation."""

import math

from tabreg.functions.derive import add_study_features
from tabreg.operators.cleaning import invalid_rows
from tabreg.spec import STUDY


def test_ratio_and_mean(spark):
    rows = [(1, 60.0, 50.0, 70.0), (2, 60.0, 0.0, 70.0), (3, 60.0, None, 70.0), (4, float("nan"), 50.0, 70.0)]
    df = spark.createDataFrame(rows, "id int, TestScore_Math double, TestScore_Reading double, TestScore_Science double")
    got = {r["id"]: (r["Stem_Ratio"], r["TestScore_AVG"]) for r in add_study_features(df).collect()}
    assert got[1] == (65.0 / 50.0, 60.0)
    assert got[2][0] is None and got[2][1] == 130.0 / 3
    assert got[3] == (None, None)
    assert math.isnan(got[4][0]) and math.isnan(got[4][1])


def test_zero_reading_lists_ratio_as_missing(spark):
    cols = ", ".join(f"{c} double" for c in STUDY.training_columns if c not in ("Stem_Ratio", "TestScore_AVG"))
    base = {c: 1.0 for c in STUDY.training_columns}
    base.update(TestScore_Math=60.0, TestScore_Reading=0.0, TestScore_Science=70.0)
    names = [c for c in STUDY.training_columns if c not in ("Stem_Ratio", "TestScore_AVG")]
    df = spark.createDataFrame([tuple(base[c] for c in names)], cols)
    bad = invalid_rows(add_study_features(df), STUDY.training_columns).first()["bad_columns"]
    assert bad == ["Stem_Ratio"]
