"""Trees grown from histograms against MLlib's, and the passes that fits make over their rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import PCA
from pyspark.ml.regression import DecisionTreeRegressor

from tabreg.operators import features as feat
from tabreg.operators import models
from tabreg.plans.data import complete_split
from tabreg.plans.fitting import fit_chain, fit_components, vector_moments
from tabreg.plans.steps import Prepared, prepare


@pytest.fixture(scope="module")
def rows(spark):
    draws = np.random.default_rng(5)
    n = 3000
    kind = draws.choice(["a", "b", "c", None], n)
    x, y = draws.normal(size=n), draws.integers(0, 4, n).astype(float)
    label = 2 * x + np.where(kind == "b", 3.0, 0.0) * y + draws.normal(size=n)
    return spark.createDataFrame(pd.DataFrame({"kind": kind, "x": x, "y": y, "label": label})).repartition(3).persist()


def test_tree_equals_mllib(spark, sf0001):
    train, test = complete_split(spark, sf0001)
    prep = prepare(train, test, 1)
    stock = DecisionTreeRegressor(featuresCol=feat.RAW, labelCol="GPA", maxDepth=6, minInstancesPerNode=5)
    wanted = stock.fit(prep.chain.transform(train)).transform(prep.chain.transform(test)).select("record_id", "GPA", "prediction")
    found = models.tree(prep.inputs(), maxDepth=6).fit(train).transform(test).select("record_id", "GPA", "prediction")
    assert np.allclose(np.array(sorted(found.collect())), np.array(sorted(wanted.collect())), atol=1e-9)


def test_split_is_stored_once(spark, sf0001):
    train, test = complete_split(spark, sf0001)
    assert train.inputFiles() and all("keyed_records" in f for f in train.inputFiles() + test.inputFiles())


def test_components_from_moments_equal_those_of_all_rows(spark, sf0001):
    train, _ = complete_split(spark, sf0001)
    chain = fit_chain(train, 2)
    wanted = PCA(k=5, inputCol=feat.SCALED, outputCol="p").fit(chain.transform(train)).pc.toArray()
    found = fit_components(spark, vector_moments(train, chain)[0], 5).pc.toArray()
    assert np.allclose(abs(found), abs(wanted), atol=1e-6)


def test_trees_read_the_slots_of_mixed_columns(spark, sf0001):
    train, test = complete_split(spark, sf0001)
    prep = Prepared(train, test, fit_chain(train, 3, pca_k=4), 3)
    tree = prep.fit("DecisionTree")
    assert len(tree.inputs.thresholds) == 4
    assert tree.transform(prep.chain.transform(test)).where("prediction IS NULL").isEmpty()
