"""Streams give batch-independent results and survive restarts without duplicates."""

import os
import tempfile

from pyspark.sql import functions as F
from tabreg.sources.tables import read_table
from tabreg.streaming import requests
from tabreg.streaming.runner import folder_stream


def _land(df, folder, parts):
    """Write ``parts`` disjoint slices of ``df`` as separate files in a landing folder."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, part in enumerate(parts):
        p = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.mode("overwrite").parquet(p)
        paths.append(p)
    return paths


def test_dedup_independent_of_batches_and_restarts(spark, sf001):
    src = read_table(spark, sf001, "score_requests")
    work = tempfile.mkdtemp(prefix="dedup-")
    landing = os.path.join(work, "landing")
    schema = src.schema
    # Deliveries arrive in three slices of received_at; a restart happens after the first.
    cut = src.select(F.percentile_approx(F.col("received_at").cast("long"), [0.3, 0.7])).first()[0]
    t = F.col("received_at").cast("long")
    slices = [src.where(t <= cut[0]), src.where((t > cut[0]) & (t <= cut[1])), src.where(t > cut[1])]
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _land(slices[0], os.path.join(landing, "a"), [slices[0]])
    stream = folder_stream(spark, os.path.join(landing, "*", "*"), schema, max_files_per_trigger=1)
    requests.run_dedup(spark, stream, out, ckpt)
    _land(slices[1], os.path.join(landing, "b"), [slices[1]])
    _land(slices[2], os.path.join(landing, "c"), [slices[2]])
    stream = folder_stream(spark, os.path.join(landing, "*", "*"), schema, max_files_per_trigger=1)
    got = requests.run_dedup(spark, stream, out, ckpt).toPandas().set_index("request_id").sort_index()
    want = src.groupBy("request_id").agg(
        F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("n_deliveries"),
        F.min_by("student_id", "received_at").alias("student_id"),
    ).toPandas().set_index("request_id").sort_index()
    assert len(got) == len(want)
    assert (got["n_deliveries"] == want["n_deliveries"]).all()
    assert (got["first_received_at"] == want["first_received_at"]).all()
    assert (got["student_id"] == want["student_id"]).all()


def test_scoring_once_per_request(spark, sf001):
    from pyspark.ml import PipelineModel

    from tabreg.plans.fitting import ridge
    from tabreg.spec import STUDY
    from tabreg.streaming.runner import table_stream

    fitted = ridge(spark, sf001)
    chain = PipelineModel(fitted.features.stages + [fitted.model])
    work = tempfile.mkdtemp(prefix="score-")
    out = requests.run_scoring(spark, table_stream(spark, sf001, "score_requests"), chain, STUDY.feature_columns,
                               os.path.join(work, "out"), os.path.join(work, "ckpt"))
    src = read_table(spark, sf001, "score_requests")
    assert out.count() == src.select("request_id").distinct().count()
    assert out.groupBy("request_id").count().where(F.col("count") > 1).count() == 0
