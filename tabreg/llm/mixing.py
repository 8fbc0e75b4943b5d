"""Mixing sources to target weights by balanced sampling with the cube method.

Each source gets a target number of words. Its documents are all taken as
often as the target covers the source in full, and the rest of the target is
a sample in which every document has the same chance. The cube method draws
that sample so that both the words and the number of documents come out as
expected: the chances of three documents at a time move along the one
direction that changes neither total, until one of them is 0 or 1.

Documents are drawn in blocks of bounded size, each of which leaves at most
two undecided; these form new blocks until one block per source is left,
where the last few documents land together on the best total. A source may
therefore hold any share of all rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm.common import WORD, documents, small, stored, text_of

WEIGHTS = (5, 2, 1)
"""Weights of the sources in order of name, repeating."""

SHARE = 1.5
"""Words of the mix as a multiple of the words of all documents."""

MOST_REPEATS = 2
"""How often a document may be taken at most."""

LANDING = 10
"""Documents per source that are held back to make its total come out right."""

BLOCK = 20_000
"""Documents drawn together in one task."""


def recipe(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
           most: int = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources are numbered by code point, null last. Weights share out the
    mix; a source stops at ``most`` times its own size, and the others share
    the excess by weight. In order of size over weight, the sources that stop
    come first; the first that need not stop sets the level of the rest. The windows run
    over one row per source: a table the length of the mix's recipe.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place)).withColumn(
        "cap", most * F.col("source_size").cast("double")
    )
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    level = (
        share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = weighed.withColumn("place", F.row_number().over(rising)).withColumn("level", level)
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("place", "level"))
    shared = levels.withColumn("level", F.min(open_level).over(everyone)["level"])
    target = F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return shared.select("source", "source_size", target.alias("target"))


def flight(chance: np.ndarray, size: np.ndarray, random: np.random.Generator, last: bool) -> np.ndarray:
    """Move chances to 0 or 1 while their sum and the expected size stay as they are.

    At most two stay in between. With ``last``, LANDING documents spread over
    all sizes are held back, and together with those two they land last.
    """
    p = chance.tolist()
    s = size.astype(float).tolist()
    draws = random.random(len(p) + 1).tolist()
    waiting = [i for i in np.argsort(size, kind="stable").tolist() if 0 < p[i] < 1]
    held = {waiting[k * len(waiting) // LANDING] for k in range(LANDING)} if last and waiting else set()
    waiting = [i for i in waiting if i not in held]
    active: list[int] = []
    while True:
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
        if len(active) == 3:
            a, b, c = (s[i] for i in active)
            move = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
        elif len(active) == 2 and s[active[0]] == s[active[1]]:
            move = (1.0, -1.0)
        else:
            break
        up = min((1 - p[i]) / m if m > 0 else -p[i] / m for i, m in zip(active, move) if m)
        down = min(p[i] / m if m > 0 else (p[i] - 1) / m for i, m in zip(active, move) if m)
        step = up if draws.pop() * (up + down) < down else -down
        for i, m in zip(active, move):
            moved = p[i] + step * m
            p[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        active = [i for i in active if 0 < p[i] < 1]
    flown = np.array(p)
    if last and (active or held):
        left = np.array(sorted(held | set(active)))
        flown[left] = landing(flown[left], size[left].astype(float))
    return flown


def landing(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Of all ways to take or leave a few documents, the one whose total size, then number, is nearest to expected."""
    ways = (np.arange(1 << len(size))[:, None] >> np.arange(len(size))) & 1
    words = np.abs(ways @ size - chance @ size)
    number = np.abs(ways.sum(axis=1) - chance.sum())
    return ways[np.lexsort([number, np.round(words, 6)])[0]].astype(float)


def drawn(units: DataFrame, last: bool, seed: int) -> DataFrame:
    """One flight per ``source`` and ``block``."""

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], kind="stable", na_position="last").reset_index(drop=True)
        random = np.random.default_rng([seed, int(rows["block"].iloc[0]), len(rows), int(rows["size"].sum())])
        rows["chance"] = flight(rows["chance"].to_numpy(), rows["size"].to_numpy(), random, last)
        return rows

    return units.groupBy("source", "block").applyInPandas(draw, units.schema)


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS,
        seed: int = 7) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    Sizes are words; a null or blank text has none. Rows that repeat a
    doc_id within a source, or lack one, are one document and share a fate.
    The same documents and seed give the same mix.
    """
    units = stored(
        docs.select("doc_id", "source", F.regexp_count(text_of(), F.lit(WORD)).cast("long").alias("size"))
        .groupBy("doc_id", "source")
        .agg(F.sum("size").alias("size")),
        "mix-sizes",
    )
    targets = small(stored(recipe(units, weights, share, most), "mix-recipe").withColumnRenamed("source", "of"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    open_units = (
        units.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("whole", F.floor(ratio).cast("int"))
        .withColumn("chance", ratio - F.floor(ratio))
        .withColumn("block", F.lit(0))
    )
    done: list[DataFrame] = []
    level = 0
    while True:
        per_source = open_units.where("chance > 0 and chance < 1").groupBy(F.col("source").alias("of")).count()
        blocks = small(stored(per_source, "mix-blocks").withColumn("n", F.ceil(F.col("count") / BLOCK).cast("int")))
        most_blocks = blocks.agg(F.max("n")).first()[0] or 1
        placed = (
            open_units.drop("block")
            .join(blocks, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed + level)), F.coalesce("n", F.lit(1))).cast("int"))
            .select(open_units.columns)
        )
        flown = stored(drawn(placed, most_blocks == 1, seed + level), "mix-draws")
        if most_blocks == 1:
            done.append(flown)
            break
        done.append(flown.where("chance = 0 or chance = 1"))
        open_units = flown.where("chance > 0 and chance < 1")
        level += 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("int")).alias("copies")
    )


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The rows of the mix: each document as often as it is taken, with the columns of ``docs``."""
    taken = mix(docs, **settings).where("copies > 0").select(
        F.col("doc_id").alias("of_id"), F.col("source").alias("of_source"), "copies"
    )
    rows = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("of_id")) & F.col("doc.source").eqNullSafe(F.col("of_source"))
    return (
        rows.join(small(stored(taken, "mix-taken")), same)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("doc.*")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    return mix(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
