"""Stored sizes of input files and folders.

The study sizes its sample from the bytes its dataset occupies. A listing
table (path, size_bytes) stands in for the file system; ``input_size`` reads
a real folder through Spark's binaryFile source without loading contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def parent_folder(path: Column) -> Column:
    """Text of a path before its last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def folder_sizes(listing: DataFrame, path_col: str = "path", size_col: str = "size_bytes") -> DataFrame:
    """Files and bytes per folder, counting direct children only."""
    return (
        listing.select(parent_folder(F.col(path_col)).alias("folder"), F.col(size_col).alias("size"))
        .groupBy("folder")
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("size").cast("bigint").alias("size_bytes"))
    )


def under_path(path: Column, prefix: Column) -> Column:
    """True when ``path`` equals ``prefix`` or lies below it (exact, case-sensitive)."""
    return (path == prefix) | F.startswith(path, F.concat(prefix, F.lit("/")))


def input_size(spark: SparkSession, path: str) -> int:
    """Total stored bytes of the files at ``path`` (a file, folder or glob)."""
    sizes = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        .select(F.coalesce(F.sum("length"), F.lit(0)).alias("n"))
    )
    return int(sizes.first()["n"])
