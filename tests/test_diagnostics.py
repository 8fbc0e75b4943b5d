"""Laws of the tuned model's diagnostics and of the stream's prediction histogram."""

import pytest
from pyspark.sql import functions as F
from tabreg.operators import models
from tabreg.plans import streams, tuning
from tabreg.plans.data import complete_split
from tabreg.plans.steps import refit, tune
from tabreg.spec import STUDY


def test_refit_reads_no_row_again(spark, sf0001):
    train, _ = complete_split(spark, sf0001)
    unreadable = train.withColumn(STUDY.label, F.raise_error(F.lit("read again")).cast("double"))
    tuned = refit(tune(train, mode=2, seed=7), unreadable)
    b = tuned.best
    direct = models.fit_linear(tuned.chain.transform(train), features=tuned.vector, label=STUDY.label, regParam=b["reg_param"],
                               elasticNetParam=b["elastic_net_param"], maxIter=b["max_iter"])
    ours = tuned.transform(train).withColumnRenamed("prediction", "ours")
    gap = direct.transform(ours).agg(F.max(F.abs(F.col("ours") - F.col("prediction")))).first()[0]
    assert gap == pytest.approx(0, abs=1e-6)


def test_tuned_coefficients_ranked(spark, sf0001):
    top = tuning.tuned_top_coefficients(spark, sf0001).orderBy("rank").collect()
    sizes = [abs(r["coefficient"]) for r in top]
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert all(a >= b - 1e-9 for a, b in zip(sizes, sizes[1:]))


def test_stream_prediction_histogram_counts(spark, sf0001):
    preds = streams.scored_requests(spark, sf0001)
    n = preds.where(F.col("prediction").isNotNull()).count()
    assert preds.count() == spark.read.parquet(f"{sf0001}/score_requests.parquet").select("request_id").distinct().count()
    hist = streams.stream_prediction_histogram(spark, sf0001).collect()
    assert sum(r["n"] for r in hist) == n
