"""What several operators share: the definition of a word, null texts, and written intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.session import work_path

SPACE = r"\x20\x09-\x0D"
"""The white space that separates words, as part of a character class: space and tab to carriage return."""

WORD = rf"[^{SPACE}]+"

BROADCAST_ROWS = 2_000_000
"""Most rows of a narrow table (a few numbers a row) that may be sent to every executor."""


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    It cuts the lineage: what follows reads the written rows, also after an
    executor is lost, and Spark knows the table's true size.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """A stored narrow table, marked for broadcast only if it was counted to be small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """The name itself, or with underscores appended until no column of the table has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
