"""From raw documents to training sequences: quality, near-duplicates, secrets, source weights, packing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabreg.llm.common import documents, stored
from tabreg.llm.mixing import mixed
from tabreg.llm.near_duplicates import deduplicated
from tabreg.llm.packing import packed_pieces
from tabreg.llm.quality import passed
from tabreg.llm.secrets import redacted

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return passed(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return deduplicated(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mask; no document goes."""
    return redacted(docs)


def weighted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixed(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packed_pieces(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", good_quality),
    ("near-duplicates", without_copies),
    ("secret scans", without_secrets),
    ("source weights", weighted),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table of documents, each to the written result of the one before."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
