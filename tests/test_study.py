"""The whole study per run request, and resuming a study stopped part-way."""

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.functions.derive import add_study_features
from tabreg.operators import features
from tabreg.operators.sampling import train_test_split
from tabreg.plans import profile
from tabreg.plans.data import complete, complete_records
from tabreg.plans.fitting import fit_chain
from tabreg.spec import STUDY


def few_complete_records(spark, folder, n_train, n_test):
    """Stored records of which so many fall to each side of the seeded split."""
    rows = complete(train_test_split(add_study_features(
        spark.read.parquet(f"{folder}/student_records.parquet").dropDuplicates([STUDY.key])), seed=7, key=STUDY.key))
    train = rows.where("split = 'train'").orderBy(STUDY.key).limit(n_train)
    test = rows.where("split = 'test'").orderBy(STUDY.key).limit(n_test)
    kept = [r[0] for r in train.unionByName(test).select(STUDY.key).collect()]
    table = spark.read.parquet(f"{folder}/student_records.parquet").dropDuplicates([STUDY.key])
    return table.where(F.col(STUDY.key).isin(kept))


def test_many_levels_fit_unless_a_limit_is_asked_for(spark, sf001):
    rows = complete_records(spark, sf001).withColumn("Locale", F.pmod(F.xxhash64(STUDY.key), F.lit(1500)).cast("string"))
    names = features.feature_names(features.fit_features(rows, STUDY), STUDY)
    assert sum(n.startswith("Locale_") for n in names) > 1000
    with pytest.raises(ValueError):
        features.fit_features(rows, STUDY, max_levels=1000)
