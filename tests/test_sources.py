"""CSV reads, stored sizes and folder listings."""

import os
import tempfile

import pytest

from tabreg.sources import listing
from tabreg.sources.tables import read_csv, read_table


def test_csv_round_trip(spark, sf001):
    src = read_table(spark, sf001, "customer")
    path = tempfile.mkdtemp(prefix="csv-")
    src.write.mode("overwrite").option("header", True).csv(path)
    typed = read_csv(spark, path, schema=src.schema)
    assert typed.exceptAll(src).count() == 0 and src.exceptAll(typed).count() == 0
    inferred = read_csv(spark, path)
    assert inferred.count() == src.count()
    assert dict(inferred.dtypes)["c_custkey"] in ("int", "bigint")
    assert dict(inferred.dtypes)["c_acctbal"] == "double"


def test_input_size_counts_bytes(spark):
    folder = tempfile.mkdtemp(prefix="sizes-")
    os.makedirs(os.path.join(folder, "sub"))
    for name, n in (("a.csv", 10), ("b.csv", 0), (os.path.join("sub", "c.csv"), 1234)):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(b"x" * n)
    assert listing.input_size(spark, folder) == 1244


def test_folder_sizes_direct_children(spark):
    # Made-up listing rows for the test.
    rows = [("hdfs:///u/a/x.csv", 5), ("hdfs:///u/a/y.csv", 0), ("hdfs:///u/a/b/z.csv", 7), ("hdfs:///u/A/x.csv", 1)]
    df = spark.createDataFrame(rows, "path string, size_bytes long")
    got = {r["folder"]: (r["n_files"], r["size_bytes"]) for r in listing.folder_sizes(df).collect()}
    assert got == {"hdfs:///u/a": (2, 5), "hdfs:///u/a/b": (1, 7), "hdfs:///u/A": (1, 1)}
