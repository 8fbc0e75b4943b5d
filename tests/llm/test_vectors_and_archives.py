"""Vector search against brute force, and archives read back."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tabreg.llm import archives, neighbours
from tabreg.session import work_path


def test_nearest_vectors_match_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(400, 8)).round(2)
    points[50:90] = points[10]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, F.col("vec_id") % 10 == 0).toPandas()
    for query, found in got.groupby("query_id"):
        score = np.sqrt(((points - points[query]) ** 2).sum(1))
        others = np.delete(np.arange(400), query)
        best = others[np.lexsort([others, score[others]])][:10]
        assert found.sort_values("rank")["vec_id"].tolist() == best.tolist()
    assert neighbours.nearest(vectors.where("false"), F.lit(True)).count() == 0


def test_archives_round_trip(spark):
    big = "<p>é</p>" * 300
    rows = [(1, "http://a/ü\r\nx", big), (2, None, big), (3, "http://b", None), (4, "http://b", "short"), (5, "http://c", "short"),
            *[(i, f"http://d/{i}", f"<html><body>{i * 'page '}</body></html>") for i in range(10, 200)]]
    folder = work_path(spark, "archives")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    listed = archives.write_archives(archives.with_originals(pages), folder)
    back = {r["page_id"]: r for r in archives.read_archives(listed, folder).collect()}
    assert len(back) == len(rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (back[page]["payload_bytes"], back[page]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert page == 1 or bytes(back[page]["payload"]) == payload
    assert (back[1]["record_type"], back[1]["refers_to"], back[2]["record_type"]) == ("revisit", 2, "response")
