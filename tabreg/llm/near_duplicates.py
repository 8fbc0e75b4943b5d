"""Near-duplicate documents: fast similarity sketches, banding, exact verification and connected components.

A sketch has one value for each of SKETCH places. Each round throws every
shingle of a text into a random place and keeps the smallest hash per place
that was still empty; after SKETCH rounds, one place is filled in every round,
so even one shingle fills all places. Unlike min-hashing with a function per
place, a text of a few hundred shingles is done in two or three rounds. Two
texts agree in a place with a chance equal to their Jaccard similarity.

1. Documents with equal shingle sets collapse to one: copies cost one row.
2. Sketches are cut into bands; texts that agree in a whole band share a
   bucket. At similarity 0.75 a pair shares none of the 32 buckets with a
   chance of 5 in a million, and at 0.8 of 5 in a hundred million.
3. Each text is first compared with a few others of its largest bucket, then
   paired with the most similar text of another component. What is confirmed
   to be alike joins into components, which leaves few of them.
4. Then every pair that shares a bucket and still lies in different
   components is compared by its sketches, inside the tasks. Only texts with a
   pair that could be alike are fetched in full, and those pairs verified.
   Pairs within a component need no test: they cannot change it. So no bucket
   is capped and no pair list is written out.

A large bucket is cut into blocks, and each pair of blocks is compared by
itself, so what a task holds does not grow with the bucket.

Links count only if the full shingle sets confirm them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.common import documents, small, stored
from tabreg.llm.components import linked
from tabreg.llm.shingles import mixed, shingle_set, word_blocks

SKETCH = 128
BAND = 4
"""Places in a band."""

SIMILARITY = 75
"""Least similarity of linked documents, in percent."""

LEAST_AGREEMENT = 0.59
"""Least share of agreeing places at which a pair is verified: four standard deviations below the similarity."""

PIVOTS = 16
"""Texts of a bucket that the others are first compared with."""

BUCKET_ROWS = 20_000
"""Texts of a bucket compared at a time."""

BUCKET_SHINGLES = 16_000_000
"""Shingles of the texts of a bucket compared at a time."""

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of SKETCH values for each non-empty set."""
    table = np.full((len(sets), SKETCH), EMPTY)
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * SKETCH):
        hashes = mixed(items, turn + 2)
        place = (hashes >> np.uint64(57)).astype(np.int64) if turn < SKETCH else np.int64(turn - SKETCH)
        values = hashes << np.uint64(7) | np.uint64(turn & 1)
        found = np.full(table.size, EMPTY)
        np.minimum.at(found, owner * SKETCH + place, values)
        table = np.where(table == EMPTY, found.reshape(table.shape), table)
        open_rows = (table == EMPTY).any(axis=1)
        if not open_rows.any():
            break
        keep = open_rows[owner]
        items, owner = items[keep], owner[keep]
    return table


def features(docs: DataFrame) -> DataFrame:
    """``doc_id``, size and two fingerprints of the shingle set, its band keys, and its sketch in one byte a place."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in word_blocks(batch.column(1)):
                sets = [shingle_set(words) for words in texts]
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                prints, bands, bytes_ = np.zeros((2, len(sets)), np.int64), [None] * len(sets), [None] * len(sets)
                if len(full):
                    table = sketches([sets[i] for i in full])
                    keys = np.zeros((len(full), SKETCH // BAND), np.uint64)
                    for k in range(BAND):
                        keys = mixed(keys ^ table[:, k::BAND], k)
                    keys = mixed(keys + np.arange(keys.shape[1], dtype=np.uint64)).view(np.int64)
                    low = mixed(table).astype(np.uint8)
                    for row, i in enumerate(full):
                        prints[:, i] = [mixed(sets[i], salt).sum(dtype=np.uint64).view(np.int64) for salt in (7, 8)]
                        bands[i], bytes_[i] = keys[row], low[row].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(sets)), pa.array(sizes, pa.int64()), pa.array(prints[0]),
                     pa.array(prints[1]), pa.array(bands, pa.list_(pa.int64())), pa.array(bytes_, pa.binary())],
                    names=["doc_id", "n_shingles", "print_a", "print_b", "bands", "sketch"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>, sketch binary"
    )


def shingled(docs: DataFrame) -> DataFrame:
    """``node`` and its shingle set as sorted 64-bit numbers."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in word_blocks(batch.column(1)):
                sets = [shingle_set(words).tobytes() for words in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(sets)), pa.array(sets, pa.binary())], names=["node", "shingles"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "node long, shingles binary")


def by_bucket(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one bucket part at a time, from rows sorted by ``key`` and ``part``."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        change = (batch["key"].to_numpy()[1:] != batch["key"].to_numpy()[:-1]) | (
            batch["part"].to_numpy()[1:] != batch["part"].to_numpy()[:-1]
        )
        edges = [0, *(np.flatnonzero(change) + 1).tolist(), len(batch)]
        for a, b in zip(edges, edges[1:]):
            rows = batch.iloc[a:b]
            if held and (held[0]["key"].iloc[0], held[0]["part"].iloc[0]) != (rows["key"].iloc[0], rows["part"].iloc[0]):
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(rows)
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def agreement(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The number of places in which each of ``some`` agrees with each of ``others``, given with a row per place."""
    places = np.zeros((len(some), others.shape[1]), np.uint8)
    for place, values in enumerate(others):
        places += (some[:, place, None] == values).view(np.uint8)
    return places


TURNS = ("few", "few", "best", "best", "every")
"""With what each text of a bucket is paired, turn by turn."""

LEAST_PLACES = math.ceil(LEAST_AGREEMENT * SKETCH)


def sketch_table(rows: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), SKETCH)


def with_pivots(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text of a bucket with the most similar of a few, if that lies in another component and could be alike."""
    groups, table = rows["root"].to_numpy(), sketch_table(rows)
    pivots = np.unique(np.linspace(0, len(rows) - 1, PIVOTS).astype(int))
    alike = agreement(table[pivots], np.ascontiguousarray(table.T))
    alike[groups[pivots][:, None] == groups[None, :]] = 0
    best = alike.argmax(axis=0)
    fits = np.flatnonzero(alike[best, np.arange(len(rows))] >= LEAST_PLACES)
    yield fits, pivots[best[fits]]


def compared(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Some ``first`` rows at a time, all ``second`` rows, and in how many places they agree: 0 within a component."""
    groups, table = rows["root"].to_numpy(), sketch_table(rows)
    first, second = np.flatnonzero(rows["first"]), np.flatnonzero(rows["second"])
    others = np.ascontiguousarray(table[second].T)
    for start in range(0, len(first) if len(second) else 0, 64):
        some = first[start : start + 64]
        alike = agreement(table[some], others)
        alike[groups[some][:, None] == groups[second][None, :]] = 0
        yield some, second, alike


def best_matches(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each first row with the most similar second one, if they could be alike."""
    for some, second, alike in compared(rows):
        best = alike.argmax(axis=1)
        fits = np.flatnonzero(alike[np.arange(len(some)), best] >= LEAST_PLACES)
        yield some[fits], second[best[fits]]


def could_be_alike(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs with similar sketches that share no earlier bucket."""
    bands = np.stack(rows["bands"])
    here = int((bands == rows["key"].iloc[0]).any(axis=0).argmax())
    for some, second, alike in compared(rows):
        a, b = np.nonzero(alike >= LEAST_PLACES)
        a, b = some[a], second[b]
        earlier = np.zeros(len(a), bool)
        for band in range(here):
            earlier |= bands[a, band] == bands[b, band]
        yield a[~earlier], b[~earlier]


def links_of(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs that could be alike and are so by their full sets."""
    sets = rows["shingles"].to_numpy()
    for a, b in could_be_alike(rows):
        links = np.fromiter((similar_sets(sets[i], sets[j]) for i, j in zip(a, b)), bool, len(a))
        yield a[links], b[links]


def similar_sets(left: bytes, right: bytes) -> bool:
    a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
    if 100 * min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return False
    merged = np.sort(np.concatenate([a, b]), kind="stable")
    common = int((merged[1:] == merged[:-1]).sum())
    return 100 * common >= SIMILARITY * (len(merged) - common)


def proposed(members: DataFrame, turn: str) -> DataFrame:
    """Distinct pairs ``a`` > ``b`` from ``key``, ``part``, ``node``, ``root`` and what the turn compares."""

    compare = {"few": with_pivots, "best": best_matches, "every": links_of}[turn]

    def propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        for rows in by_bucket(batches):
            if len(rows) > 1:
                nodes = rows["node"].to_numpy()
                for a, b in compare(rows):
                    found.append((nodes[a], nodes[b]))
                    size += len(a)
            if size > 100_000 or len(found) > 10_000:
                yield pairs(found)
                found, size = [], 0
        if found:
            yield pairs(found)

    def pairs(found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        left, right = (np.concatenate(side) for side in zip(*found))
        both = np.stack([np.maximum(left, right), np.minimum(left, right)], axis=1)
        return pd.DataFrame(np.unique(both, axis=0), columns=["a", "b"])

    return (
        members.repartition("key", "part").sortWithinPartitions("key", "part", "node")
        .mapInPandas(propose, "a long, b long").distinct()
    )


def load(texts: Column, shingles: Column) -> Column:
    """How many times so many texts fill what is compared at a time."""
    return F.greatest(texts / BUCKET_ROWS, shingles / BUCKET_SHINGLES)


def in_blocks(rows: DataFrame) -> DataFrame:
    """The rows of buckets, with a ``part`` for each pair of blocks in which a row is compared.

    A bucket that fits stays whole. Of others, the texts of the largest
    component and all the rest are cut into blocks of half of what fits.
    Every two blocks make a part, and so does each block of the rest by
    itself; only the largest component is not compared with itself.
    ``first`` and ``second`` tell which rows of a part are to be compared.
    """
    groups = rows.groupBy("key", "root").agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("shingles"))
    sizes = groups.groupBy("key").agg(
        F.max(F.struct("texts", "root", "shingles")).alias("main"), F.sum("texts").alias("texts"), F.sum("shingles").alias("shingles")
    )
    rest = load(F.col("texts") - F.col("main.texts"), F.col("shingles") - F.col("main.shingles"))
    counts = sizes.select(
        "key", F.col("main.root").alias("main"), (load(F.col("texts"), F.col("shingles")) <= 1).alias("whole"),
        F.ceil(2 * rest).alias("n_rest"), F.ceil(2 * load(F.col("main.texts"), F.col("main.shingles"))).alias("n_main"),
    )
    in_main, whole, total = F.col("root") == F.col("main"), F.col("whole"), F.col("n_rest") + F.col("n_main")
    place = F.xxhash64("node")
    block = F.when(in_main, F.col("n_rest") + F.pmod(place, "n_main")).otherwise(F.pmod(place, "n_rest"))
    partners = F.sequence(F.lit(0).cast("long"), F.when(in_main, F.col("n_rest")).otherwise(total) - 1)
    low, high = F.least("block", "partner"), F.greatest("block", "partner")
    return (
        rows.join(counts, "key")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.when(whole, F.array(F.col("block"))).otherwise(partners)))
        .select(
            "key", F.when(whole, 0).otherwise(low * total + high).alias("part"), "node", "root",
            F.when(whole, ~in_main).otherwise(F.col("block") == low).alias("first"),
            (whole | (F.col("block") == high)).alias("second"),
        )
    )


def worth_fetching(members: DataFrame) -> DataFrame:
    """The rows of ``in_blocks`` that have a pair whose sketches are similar."""
    columns = ["key", "part", "node", "root", "first", "second"]

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for rows in by_bucket(batches):
            if len(rows) > 1:
                wanted = np.zeros(len(rows), bool)
                for a, b in could_be_alike(rows):
                    wanted[a] = wanted[b] = True
                if wanted.any():
                    held.append(rows.loc[wanted, columns].drop_duplicates())
            if len(held) > 1000:
                yield pd.concat(held)
                held = []
        if held:
            yield pd.concat(held)

    return (
        members.repartition("key", "part").sortWithinPartitions("key", "part", "node")
        .mapInPandas(pick, "key long, part long, node long, root long, first boolean, second boolean")
    )


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([similar_sets(x, y) for x, y in zip(left, right)], dtype=bool)

    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(first, "a").join(second, "b").where(similar("left", "right")).select("a", "b")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    A component's id is its smallest doc_id, and that document is kept.
    Null and blank texts are linked with nothing. Rows that share a doc_id
    are one document with several texts and link whatever is like any of
    them. Rows without a doc_id have no component of their own: they join
    that of documents with equal shingles, and are kept if there is none.
    """
    described = stored(features(docs), "sketches")
    same_set = ["n_shingles", "print_a", "print_b"]
    heads = stored(
        described.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("node")), "distinct-texts"
    )
    nodes = stored(
        described.join(small(heads.select(F.col("node").alias("doc_id")).distinct()), "doc_id", "left_semi")
        .where("n_shingles > 0")
        .select(F.col("doc_id").alias("node"), "n_shingles", "bands", "sketch"),
        "nodes",
    )
    rows = nodes.select("node", "n_shingles", F.explode("bands").alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stored(rows.join(shared, "key"), "buckets")
    looked_up = small(stored(buckets.select(F.col("node").alias("doc_id")).distinct(), "candidates"))
    sets = stored(shingled(docs.join(looked_up, "doc_id", "left_semi")), "shingle-sets")
    drawings = nodes.select("node", "sketch")
    banded = nodes.select("node", "sketch", "bands")

    roots = stored(buckets.select("node", F.col("node").alias("root")).distinct(), "roots")
    for number, turn in enumerate(TURNS):
        grouped = buckets.join(roots, "node")
        split = grouped.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        open_rows = grouped.join(split.select("key"), "key")
        if turn == "few":
            chosen = F.max_by(F.struct("key", "size"), F.struct("size", F.xxhash64("key", F.lit(number))))
            open_rows = open_rows.groupBy("node", "root").agg(chosen.alias("bucket")).select("node", "root", "bucket.*")
            part = F.pmod(F.xxhash64("node", F.lit(number)), F.ceil(F.col("size") / BUCKET_ROWS))
            open_rows = open_rows.select("key", part.alias("part"), "node", "root")
        else:
            open_rows = in_blocks(open_rows)
        if turn == "every":
            fetched = stored(worth_fetching(open_rows.join(banded, "node")), "similar-sketches")
            links = proposed(fetched.join(banded, "node").join(sets, "node"), turn)
        else:
            links = confirmed(stored(proposed(open_rows.join(drawings, "node"), turn), "pairs"), sets)
        root_of = roots.select(F.col("node").alias("of"), "root")
        joined = linked(
            links.join(root_of, F.col("a") == F.col("of")).select("b", F.col("root").alias("a"))
            .join(root_of, F.col("b") == F.col("of")).select("a", F.col("root").alias("b"))
        ).select(F.col("node").alias("old"), F.col("root").alias("new"))
        roots = stored(
            roots.join(joined, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root")),
            "roots",
        )

    final = heads.join(roots, "node", "left").select(*same_set, F.coalesce("root", "node").alias("found"))
    result = described.drop("bands", "sketch").join(small(stored(final, "found")), same_set, "left")
    component = F.coalesce("found", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicates that every document belongs to."""
    return duplicate_groups(documents(spark, folder))


def deduplicated(docs: DataFrame) -> DataFrame:
    """The documents without those that repeat another: one of each component stays, and one row of each doc_id.

    Rows without a doc_id stay.
    """
    repeats = duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    others = docs.join(small(stored(repeats, "repeats")), "doc_id", "left_anti").select(docs.columns)
    again = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if again.isEmpty():  # then the texts need not be read twice
        return others
    again = small(again)
    return others.join(again, "doc_id", "left_anti").select(docs.columns).unionByName(
        others.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    )
