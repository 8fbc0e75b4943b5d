"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.common import stored


def linked(links: DataFrame) -> DataFrame:
    """For rows ``a``, ``b`` of linked numbers: ``node`` and ``root``, the smallest number it is connected with.

    Roots themselves have no row. Links are turned in two alternating steps
    until every node points at its root: each node hands its larger
    neighbours, then its smaller ones, over to the smallest neighbour. The
    number of links never grows, and a node with many neighbours only costs
    a minimum that is pre-aggregated and a join whose large side may be split.
    """
    now = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    mark = signature(now)
    while mark[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        large = (
            both.join(least, F.col("a") == F.col("of"))
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        least = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        turned = large.join(least, F.col("a") == F.col("of")).select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link")
        )
        now = stored(turned.select("link.*").where("a != b").distinct(), "links")
        before, mark = mark, signature(now)
        if mark == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def signature(links: DataFrame) -> tuple:
    """The number of links and a sum over their hashes, which tell whether a step changed anything."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
