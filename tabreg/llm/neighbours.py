"""Nearest neighbours with an inverted multi-index.

Each half of a vector is quantised on its own: two small codebooks make a grid
of cells as fine as one huge codebook. A query walks the cells in order of
the summed distance of its halves to their centroids, with a heap, until the
cells hold enough vectors; those are then compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm.common import stored

CENTROIDS = 64
"""Centroids of each half."""

SAMPLE = 10_000
"""About how many vectors the centroids are fitted on; all vectors are indexed."""

SHARE = 0.45
"""Share of all vectors in the cells that a query visits."""

LEAST_VISITED = 2_000
"""Vectors that these cells hold at least."""

GROUP_ROWS = 20_000
"""Vectors searched in one task."""


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def centroids(points: np.ndarray, count: int, seed: int = 7, rounds: int = 12) -> np.ndarray:
    """K-means over a bounded sample."""
    distinct = np.unique(points, axis=0)
    centres = np.random.default_rng(seed).permutation(distinct)[:count]
    for _ in range(rounds):
        nearest = squared(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        number = np.bincount(nearest, minlength=len(centres))
        centres = np.where(number[:, None] > 0, sums / np.maximum(number, 1)[:, None], centres)
    return centres


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by the sum of their distances: the heap holds the nearest pair still open of each row."""
    columns = np.argsort(second, kind="stable").tolist()
    rest = second[columns].tolist()
    first = first.tolist()
    heap = [(distance + rest[0], row, 0) for row, distance in enumerate(first)]
    heapq.heapify(heap)
    while heap:
        _, row, place = heap[0]
        yield row, columns[place]
        if place + 1 < len(rest):
            heapq.heapreplace(heap, (first[row] + rest[place + 1], row, place + 1))
        else:
            heapq.heappop(heap)


def closest(some: np.ndarray, others: np.ndarray, allowed: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """For each of ``some``, the places of its k nearest allowed ``others``, and of all that rounding could swap with them.

    The matrix product is fast but rounds more than a sum of squared differences.
    """
    distances = np.where(allowed, squared(some, others), np.inf)
    slack = 1e-9 * ((some**2).sum(1) + (others**2).sum(1).max())
    last = np.partition(distances, min(k, len(others)) - 1, axis=1)[:, min(k, len(others)) - 1]
    for row, limit in zip(distances, last + slack):
        yield np.flatnonzero((row <= limit) & (row < np.inf))


def nearest(vectors: DataFrame, queries: Column, k: int = 10, share: float = SHARE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the k nearest other vectors found for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``. Unusable vectors, and those
    whose length is not the commonest, take no part. The score is the
    Euclidean distance in double precision; ties go to the smaller vec_id.
    Rows that repeat a vec_id are candidates of their own, but one query.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector")
    )
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, vec_id long, score double"
    if lengths is None or lengths["n"] < 2:
        return rows.where("false").select(
            F.col("vec_id").cast("long").alias("query_id"), F.lit(1).alias("rank"), F.col("vec_id").cast("long"),
            F.lit(0.0).alias("score"),
        )
    size, total = lengths["n"], lengths["count"]
    rows = rows.where(F.size("vector") == size)
    drawn = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) < min(1.0, SAMPLE / total) * (1 << 30)
    sample = np.array([r["vector"] for r in (rows.where(drawn).limit(2 * SAMPLE).collect() or rows.limit(1).collect())])
    half = size // 2
    books = centroids(sample[:, :half], CENTROIDS), centroids(sample[:, half:], CENTROIDS)

    @F.pandas_udf("row int, column int")
    def cell(batch: pd.Series) -> pd.DataFrame:
        points = np.stack(batch.to_numpy())
        return pd.DataFrame({"row": squared(points[:, :half], books[0]).argmin(1),
                             "column": squared(points[:, half:], books[1]).argmin(1)})

    index = stored(rows.select("vec_id", "vector", cell("vector").alias("cell")).select("vec_id", "vector", "cell.*"), "index")
    held = np.zeros((len(books[0]), len(books[1])), dtype=np.int64)
    for r in index.groupBy("row", "column").count().collect():
        held[r["row"], r["column"]] = r["count"]
    parts = np.maximum(1, -(-held.sum(1) // GROUP_ROWS))
    wanted = max(LEAST_VISITED, share * total)
    counts = held.tolist()

    @F.pandas_udf("array<struct<row int, part int, columns array<int>>>")
    def visits(batch: pd.Series) -> pd.Series:
        found = []
        for vector in batch:
            distances = [squared(x[None], book)[0] for x, book in zip((vector[:half], vector[half:]), books)]
            chosen: dict[int, list[int]] = {}
            reached = 0
            for row, column in cells_by_distance(*distances):
                if counts[row][column]:
                    chosen.setdefault(row, []).append(column)
                    reached += counts[row][column]
                if reached >= wanted:
                    break
            found.append([{"row": r, "part": p, "columns": c} for r, c in chosen.items() for p in range(parts[r])])
        return pd.Series(found)

    asked = (
        index.where(queries).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("query"))
        .select("query_id", "query", F.explode(visits("query")).alias("visit")).select("query_id", "query", "visit.*")
    )
    split = F.get(F.array(*[F.lit(int(p)) for p in parts]), F.col("row"))
    placed = index.withColumn("part", F.pmod(F.xxhash64("vec_id"), split).cast("int"))

    def search(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(others):
            points, ids, columns = np.stack(others["vector"]), others["vec_id"].to_numpy(), others["column"].to_numpy()
            for start in range(0, len(some), 64):
                block = some.iloc[start : start + 64]
                asked_ids, asked_points = block["query_id"].to_numpy(), np.stack(block["query"])
                visited = np.zeros((len(block), len(books[1])), dtype=bool)
                for line, chosen in enumerate(block["columns"]):
                    visited[line, chosen] = True
                open_ = visited[:, columns] & (asked_ids[:, None] != ids)
                for line, near in enumerate(closest(asked_points, points, open_, k)):
                    score = np.sqrt(((points[near] - asked_points[line]) ** 2).sum(1))
                    best = np.lexsort([ids[near], score])[:k]
                    found.append(pd.DataFrame({"query_id": asked_ids[line], "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    hits = asked.groupBy("row", "part").cogroup(placed.groupBy("row", "part")).applyInPandas(search, result)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
