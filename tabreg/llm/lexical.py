"""Ranked lexical search: best-first intervals of documents, bounded by range-maximum queries.

Documents are searched in parts. A part holds a posting list for each term:
the documents with the term, in order, and what the term adds to their score.
A sparse table over the lists answers where the largest addition within any
range lies. For a query, the answers of its terms add up to a bound on the
score of every document in an interval. The interval with the largest bound is
opened first: the document where one term adds most is scored and splits it in
two. The search ends when no interval can hold a better document than those
found, so the result is exact.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm.common import documents, stored

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
"""Letters and digits, and everything outside ASCII."""

BEST = 50
"""Documents returned for a query."""

QUERY_TERMS = 500_000
"""About how many terms of queries are searched at once; more queries take several passes."""

PART_POSTINGS = 1_000_000
"""Postings after which a part of the documents is searched."""

SMALL = 8_192
"""Postings below which all documents of an interval are scored instead of splitting it."""


def terms(text: str | None) -> list[str]:
    """The terms of a text, with only A to Z in lower case. Null has none."""
    return TERM.findall(text.encode().lower().decode()) if text else []


class Postings:
    """The posting lists of a part of the documents, one after the other, and their range-maximum table.

    ``term`` and ``doc`` are sorted by term and then by document; ``impact`` is
    what the term adds to the document's score.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, docs: int) -> None:
        self.doc, self.impact, self.docs = doc, impact, docs
        self.key = term * docs + doc
        self.starts = np.flatnonzero(np.append(True, term[1:] != term[:-1])) if len(term) else np.zeros(0, np.int64)
        self.terms = term[self.starts]
        self.ends = np.append(self.starts[1:], len(term))
        self.best = [np.arange(len(term), dtype=np.int32)]
        width = 1
        while 2 * width <= (self.ends - self.starts).max(initial=0):
            left, right = self.best[-1][:-width], self.best[-1][width:]
            self.best.append(np.where(impact[left] >= impact[right], left, right))
            width *= 2
        self.table = np.zeros((len(self.best), len(term)), np.int32)
        for level, places in enumerate(self.best):
            self.table[level, : len(places)] = places

    def largest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The place of the largest impact in each non-empty range."""
        level = np.frexp(high - low)[1] - 1
        left, right = self.table[level, low], self.table[level, high - (1 << level)]
        return np.where(self.impact[left] >= self.impact[right], left, right)

    def search(self, wanted: np.ndarray, k: int = BEST) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents for distinct terms and their scores, best first and ties in document order."""
        held = np.searchsorted(self.terms, wanted)
        held = held[self.terms[np.minimum(held, len(self.terms) - 1)] == wanted] if len(self.terms) else held[:0]
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        intervals: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        number = 0

        def opened(term: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
            nonlocal number
            full = low < high
            if full.any():
                term, low, high = term[full], low[full], high[full]
                places = self.largest(low, high)
                number += 1
                heapq.heappush(intervals, (-int(self.impact[places].sum()), number, term, low, high, places))

        opened(self.terms[held], self.starts[held], self.ends[held])
        while intervals:
            bound, _, term, low, high, places = heapq.heappop(intervals)
            if len(best) == k and -bound < scores[-1]:
                break
            if (high - low).sum() <= SMALL:
                found = np.concatenate([np.arange(a, b) for a, b in zip(low, high)])
            else:
                doc = self.doc[places[np.argmax(self.impact[places])]]
                middle = np.searchsorted(self.key, term * self.docs + doc)
                middle = np.clip(middle, low, high)
                hit = (middle < high) & (self.doc[np.minimum(middle, len(self.doc) - 1)] == doc)
                found = middle[hit]
                opened(term, low, middle)
                opened(term, middle + hit, high)
            first = self.doc[found].min() if len(found) else 0
            sums = np.bincount(self.doc[found] - first, self.impact[found]).astype(np.int64)  # exact: far below 2**53
            good = np.flatnonzero(sums > 0 if len(best) < k else sums >= scores[-1])
            if len(good):
                best, scores = np.append(best, good + first), np.append(scores, sums[good])
                order = np.lexsort([best, -scores])[:k]
                best, scores = best[order], scores[order]
        return best, scores


def ranked(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: the k best documents for each query, among those scoring above 0.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``. Scores follow BM25 in whole numbers: a rare term weighs more, and
    repeats count less in long documents. Equal scores rank by ``doc_id``.
    Rows without an id take no part, and rows that share a ``doc_id`` rank
    each for itself. Queries that share an ``item_id`` are one query.
    """
    queries = queries.where("item_id IS NOT NULL").select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = queries.agg(F.sum(F.char_length("text"))).first()[0] or 0
    passes = math.ceil(size / 4 / QUERY_TERMS) or 1
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    block = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    parts = [best_of_parts(docs, queries.where(block == number), k) for number in range(passes)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score"
    )


def best_of_parts(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best documents of every part of the documents for each query of a bounded set."""
    items: dict[int, set[str]] = {}
    for row in queries.collect():
        items.setdefault(row["item_id"], set()).update(terms(row["text"]))
    number = {term: place for place, term in enumerate(sorted(set().union(*items.values())))}
    wanted = {item: np.array(sorted(number[term] for term in held), dtype=np.int64) for item, held in items.items()}
    spark = docs.sparkSession
    numbers = spark.sparkContext.broadcast(number)

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, held, often = [], [], []
            for text in batch["text"]:
                found = terms(text)
                counts = Counter(map(numbers.value.get, found))
                counts.pop(None, None)
                sizes.append(len(found))
                held.append(np.fromiter(counts.keys(), np.int32, len(counts)))
                often.append(np.fromiter(counts.values(), np.int64, len(counts)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "size": sizes, "terms": held, "often": often})

    lists = stored(docs.mapInPandas(listed, "doc_id long, size long, terms array<int>, often array<long>"), "postings")
    total = lists.agg(F.count_if(F.col("size") > 0).alias("docs"), F.sum("size").alias("size")).first()
    n_docs, all_terms = total["docs"], total["size"] or 1
    weights = np.zeros(len(number), np.int64)
    for term, count in lists.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * count + 1)))
    shared = spark.sparkContext.broadcast((wanted, weights))

    def searched(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        wanted, weights = shared.value
        rows = rows.sort_values("doc_id", kind="stable")
        ids, lengths = rows["doc_id"].to_numpy(), rows["terms"].str.len().to_numpy()
        doc, term = np.repeat(np.arange(len(rows)), lengths), np.concatenate(rows["terms"].to_list()).astype(np.int64)
        often = np.concatenate(rows["often"].to_list())
        length = 50 + (50 * rows["size"].to_numpy() * n_docs) // all_terms
        impact = weights[term] * ((1_000_000_000 * often) // (1000 * often + 20 * length[doc]))
        order = np.lexsort([doc, term])
        postings = Postings(term[order], doc[order], impact[order], len(rows))
        for item, terms_of_item in wanted.items():
            best, scores = postings.search(terms_of_item, k)
            if len(best):
                yield pd.DataFrame({"item_id": item, "doc_id": ids[best], "score": scores})

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch[batch["terms"].str.len() > 0])
            size += int(waiting[-1]["terms"].str.len().sum())
            if size >= PART_POSTINGS:
                yield from searched(pd.concat(waiting))
                waiting, size = [], 0
        if size:
            yield from searched(pd.concat(waiting))

    return lists.mapInPandas(parts, "item_id long, doc_id long, score long")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for the text of each benchmark item."""
    return ranked(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
