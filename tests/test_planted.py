"""The full chain on a table with a planted linear label, against known answers.

The table is derived from ``orders`` (one row per order) by keyed md5 draws;
its values are synthetic. Known answers at sf0.01 come from independent
closed-form calculations on the same rows.
"""

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabreg.functions.derive import add_study_features
from tabreg.operators import features as feat
from tabreg.operators import models
from tabreg.operators.evaluation import regression_metrics
from tabreg.plans.fitting import choose_k, explained_variance, fit_chain
from tabreg.sources.tables import read_table
from tabreg.spec import STUDY


def H(salt):
    s = F.concat(F.lit(f"{salt}:"), F.col("o_orderkey").cast("string"))
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("bigint")


def planted(spark, folder):
    o = read_table(spark, folder, "orders")
    score = lambda name: 40 + H("ability") % 41 + (H(name) % 2001) / F.lit(100.0)
    df = o.select(
        F.col("o_orderkey").alias("record_id"),
        F.concat(F.lit("G"), (H("gender") % 2).cast("string")).alias("Gender"),
        F.concat(F.lit("R"), (F.col("o_custkey") % 6).cast("string")).alias("Race"),
        F.col("o_orderpriority").alias("ParentalEducation"),
        F.concat(F.lit("S"), (H("school") % 2).cast("string")).alias("SchoolType"),
        F.col("o_orderstatus").alias("Locale"),
        (14 + H("grade") % 4 + H("age") % 2).cast("int").alias("Age"),
        (9 + H("grade") % 4).cast("int").alias("Grade"),
        (1 + H("ses") % 4).cast("int").alias("SES_Quartile"),
        score("math").alias("TestScore_Math"), score("reading").alias("TestScore_Reading"),
        score("science").alias("TestScore_Science"),
        ((700 + H("attend") % 301) / F.lit(1000.0)).alias("AttendanceRate"),
        ((H("study") % 401) / F.lit(100.0)).alias("StudyHours"),
        (1 + H("free") % 5).cast("int").alias("FreeTime"), (1 + H("goout") % 5).cast("int").alias("GoOut"),
        (H("net") % 2).cast("int").alias("InternetAccess"), (H("extra") % 2).cast("int").alias("Extracurricular"),
        (H("job") % 2).cast("int").alias("PartTimeJob"), (H("support") % 2).cast("int").alias("ParentSupport"),
        (H("romantic") % 2).cast("int").alias("Romantic"),
        ((H("noise") % 4001 - 2000) / F.lit(10000.0)).alias("noise"),
        F.when(H("split:7") / F.lit(4294967296.0) < 0.8, "train").otherwise("test").alias("split"),
    )
    gpa = (F.lit(-1.8) + 0.02 * F.col("TestScore_Math") + 0.01 * F.col("TestScore_Reading")
           + 0.01 * F.col("TestScore_Science") + F.col("AttendanceRate") + 0.1 * F.col("StudyHours")
           - 0.05 * F.col("GoOut") + 0.1 * F.col("ParentSupport")
           + F.when(F.col("SchoolType") == "S1", 0.15).otherwise(0.0) + F.col("noise"))
    return add_study_features(df.withColumn("GPA", gpa).drop("noise"))


@pytest.fixture(scope="module")
def table(spark, sf001):
    df = planted(spark, sf001).persist()
    yield df
    df.unpersist()


def test_split_sizes(table):
    counts = {r["split"]: r["count"] for r in table.groupBy("split").count().collect()}
    assert counts == {"train": 12039, "test": 2961}


def test_mean_score_ridge(table):
    vec = VectorAssembler(inputCols=["TestScore_AVG"], outputCol="x").transform(table)
    m = models.fit_linear(vec.where("split = 'train'"), features="x")
    assert m.coefficients[0] == pytest.approx(0.033653, abs=1e-6)
    assert m.intercept == pytest.approx(-0.329865, abs=1e-6)
    r = regression_metrics(m.transform(vec.where("split = 'test'"))).first()
    assert (r["rmse"], r["mae"], r["r2"]) == (pytest.approx(0.237186, abs=1e-6), pytest.approx(0.191219, abs=1e-6),
                                              pytest.approx(0.810203, abs=1e-6))


def test_full_ridge_and_pca(table):
    train, test = table.where("split = 'train'"), table.where("split = 'test'")
    chain = fit_chain(train, 2)
    names = feat.feature_names(chain, STUDY)
    assert len(names) == 35
    m = models.fit_linear(chain.transform(train), features=feat.SCALED)
    r = regression_metrics(m.transform(chain.transform(test))).first()
    assert r["rmse"] == pytest.approx(0.122682, abs=1e-6)
    assert r["mae"] == pytest.approx(0.104488, abs=1e-6)
    assert r["r2"] == pytest.approx(0.949222, abs=1e-6)
    weights = dict(zip(names, m.coefficients.toArray()))
    assert weights["TestScore_Math"] == pytest.approx(0.1590, abs=1e-4)
    assert weights["TestScore_AVG"] == pytest.approx(0.1297, abs=1e-4)
    assert weights["TestScore_Reading"] == pytest.approx(0.1120, abs=1e-4)
    shares = explained_variance(chain.transform(train), len(names))
    k, _ = choose_k(shares)
    total = sum(shares)
    assert k == 25
    assert sum(shares[:24]) / total == pytest.approx(0.936973, abs=1e-6)
    assert sum(shares[:25]) / total == pytest.approx(0.964632, abs=1e-6)
