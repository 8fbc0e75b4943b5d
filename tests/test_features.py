"""Feature stages: code order, one-hot blocks, scaling and PCA on small cases."""

import numpy as np
import pytest
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import functions as F

from tabreg.operators import features as feat
from tabreg.plans import fitting
from tabreg.plans.data import complete_records
from tabreg.plans.fitting import choose_k
from tabreg.spec import STUDY


def test_code_order_and_unseen(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), ("c",), (None,)], "c string")
    model = feat.index_categories(df, ["c"])
    assert model.labelsArray[0] == ["a", "b", "c"]
    probe = spark.createDataFrame([("a",), ("z",), (None,)], "c string")
    idx = [r[0] for r in model.transform(probe).select(feat.index_col("c")).collect()]
    assert idx == [0.0, 3.0, 3.0]
    enc = feat.one_hot(model.transform(df), ["c"])
    vecs = [feat.vector_to_array(r[0]) if False else list(r[0].toArray())
            for r in enc.transform(model.transform(probe)).select(feat.onehot_col("c")).collect()]
    assert vecs == [[1.0, 0.0, 0.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]
    levels = {(r["value"], r["code"], r["n"]) for r in feat.level_counts(df, ["c"]).collect()}
    assert levels == {("a", 0, 2), ("b", 1, 2), ("c", 2, 1), (None, 3, 1)}


def test_level_table_matches_indexer(spark, sf001):
    rows = complete_records(spark, sf001)
    model = feat.index_categories(rows, STUDY.categorical)
    table = feat.level_counts(rows, STUDY.categorical).where(F.col("value").isNotNull())
    for col, labels in zip(STUDY.categorical, model.labelsArray):
        codes = {r["value"]: r["code"] for r in table.where(F.col("column") == col).collect()}
        assert [v for v, _ in sorted(codes.items(), key=lambda kv: kv[1])] == list(labels)


def test_raw_vectors_need_only_the_levels(spark, sf0001, monkeypatch):
    rows = complete_records(spark, sf0001)
    monkeypatch.setattr(fitting, "summarise", lambda *args: pytest.fail("sums of products were added up"))
    found = feat.stage_of(fitting.fit_chain(rows, 1), feat.StringIndexerModel).labelsArray
    assert [*map(list, found)] == [*map(list, feat.index_categories(rows, STUDY.categorical).labelsArray)]


def test_scaling_is_not_centred(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, k double")
    vec = VectorAssembler(inputCols=["x", "k"], outputCol=feat.RAW).transform(df)
    scaled = feat.standardize(vec).transform(vec).select(feat.as_array(feat.SCALED).alias("v")).collect()
    assert [r["v"] for r in scaled] == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]
    pcs = PCA(k=1, inputCol=feat.RAW, outputCol="p").fit(vec.select(feat.RAW)).transform(vec)
    vals = sorted(abs(r["p"][0]) for r in pcs.collect())
    assert np.allclose(vals, [1, 2, 3])


def test_choose_k():
    assert choose_k([0.5, 0.3, 0.15, 0.05]) == (3, pytest.approx(0.95))
    assert choose_k([1.0, 0.0]) == (1, 1.0)
