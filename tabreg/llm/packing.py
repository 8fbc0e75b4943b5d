"""Packing token sequences of documents into training sequences of fixed length with little padding.

Only documents longer than a sequence are cut. Which pieces share a sequence
is a bin packing problem, solved by bin completion: take the largest piece
left, enumerate the ways to fill the rest of its sequence that no other way
dominates, and search these by branch and bound. A best-fit packing is the
first incumbent, and a lower bound on the number of sequences ends the search
as soon as nothing better can exist.

Each task packs the documents it reads, a bounded number of tokens at a time,
so nothing is shuffled. A batch of millions of tokens fills thousands of
sequences, of which at most the last few are not full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tabreg.llm.common import documents
from tabreg.llm.tokens import encode, vocabulary

CAPACITY = 1024
END_OF_TEXT = 2
"""The id that ends each document."""

BATCH_TOKENS = 1 << 23
"""Tokens packed together: 32 MB of ids."""

SEARCH_STEPS = 20_000
"""Sequences tried by the search before the best packing found so far is taken."""

BRANCHES = 4
"""Most fillings followed from one sequence."""


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins: pieces over half do not pair up, nor does a large piece with one above its gap."""
    sizes = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    half = capacity // 2
    gaps = np.arange(half + 1)
    alone = number[-1] - number[capacity - gaps]
    over_half = number[capacity - gaps] - number[half]
    room = over_half * capacity - (total[capacity - gaps] - total[half])
    below = np.where(gaps > 0, total[np.maximum(gaps - 1, 0)], 0)
    rest = total[half] - below
    return int(np.max(alone + over_half + np.maximum(0, -((room - rest) // capacity))))


def best_fit(counts: np.ndarray, capacity: int) -> list[list[int]]:
    """Each piece, largest first, into the fullest bin that has room."""
    with_room: dict[int, list[list[int]]] = defaultdict(list)
    rooms = 0
    bins = []
    for size in np.flatnonzero(counts)[::-1].tolist():
        for _ in range(int(counts[size])):
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                chosen = with_room[room].pop()
                if not with_room[room]:
                    rooms ^= 1 << room
            else:
                room, chosen = capacity, []
                bins.append(chosen)
            chosen.append(size)
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins


def holds(filling: tuple[int, ...], other: tuple[int, ...]) -> bool:
    """Whether the pieces of ``other`` fit into places of the size of ``filling``'s pieces."""
    if not other:
        return True
    first, rest = other[0], other[1:]
    return any(
        first <= place and holds((*filling[:i], place - first, *filling[i + 1:]), rest)
        for i, place in enumerate(filling)
    )


class Stock:
    """The number of pieces left of every size, and an integer with a bit set for each size that has any."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left = counts.tolist()
        self.sizes = sum(1 << size for size in np.flatnonzero(counts).tolist())

    def take(self, *pieces: int) -> None:
        for size in pieces:
            self.left[size] -= 1
            if not self.left[size]:
                self.sizes ^= 1 << size

    def put_back(self, *pieces: int) -> None:
        for size in pieces:
            self.left[size] += 1
            self.sizes |= 1 << size

    def largest(self, limit: int) -> int:
        """The largest size up to the limit that has a piece left, or 0."""
        return max(0, (self.sizes & ((2 << limit) - 1)).bit_length() - 1)


def fillings(stock: Stock, room: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill a gap with up to three of the pieces left, least waste first.

    A way is dominated if its pieces fit into the places of another's: the
    other leaves smaller pieces, which are easier to place.
    """
    a = stock.largest(room)
    if a == room:
        return [(room,) if room else ()]
    if not a:
        return [()]
    found = {(a,)}
    for _ in range(64):
        stock.take(a)
        b = stock.largest(min(a, room - a))
        if b:
            stock.take(b)
            c = stock.largest(min(b, room - a - b))
            found.add((a, b, c) if c else (a, b))
            stock.put_back(b)
        stock.put_back(a)
        a = stock.largest(a - 1)
        if not a:
            break
    ways = sorted(found, key=lambda way: (room - sum(way), len(way), [-size for size in way]))[: 4 * BRANCHES]
    best: list[tuple[int, ...]] = []
    for way in ways:
        if not any(holds(other, way) for other in best):
            best.append(way)
            if len(best) == BRANCHES:
                break
    return best


def complete_bins(counts: np.ndarray, capacity: int = CAPACITY) -> list[list[int]]:
    """Pack ``counts[size]`` pieces of every size into as few bins as the search finds."""
    incumbent = best_fit(counts, capacity)
    bound = least_bins(counts, capacity)
    total = int((counts * np.arange(capacity + 1)).sum())
    stock = Stock(counts)
    path: list[tuple[tuple[int, ...], Iterator[tuple[int, ...]], int]] = []
    waste, steps = 0, 0

    def branches() -> tuple[int, Iterator[tuple[int, ...]]]:
        size = stock.largest(capacity)
        stock.take(size)
        ways = fillings(stock, capacity - size)
        stock.put_back(size)
        return size, iter(ways)

    pending = branches() if len(incumbent) > bound else None
    while pending and steps < SEARCH_STEPS:
        size, ways = pending
        way = next(ways, None)
        allowed = (len(incumbent) - 1) * capacity - total
        if way is not None and waste + capacity - size - sum(way) <= allowed:
            steps += 1
            chosen = (size, *way)
            stock.take(*chosen)
            waste += capacity - sum(chosen)
            path.append((chosen, ways, size))
            if stock.sizes:
                pending = branches()
                continue
            incumbent = [list(chosen) for chosen, _, _ in path]
            if len(incumbent) <= bound:
                break
        elif way is not None:
            continue
        if not path:
            break
        chosen, ways, size = path.pop()
        stock.put_back(*chosen)
        waste -= capacity - sum(chosen)
        pending = size, ways
    return incumbent


def cut(ids: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Start and ids of a document's pieces: full ones, after a first one that takes the remainder."""
    first = len(ids) % capacity or min(capacity, len(ids))
    edges = [0, *range(first, len(ids) + 1, capacity)]
    return [(a, ids[a:b]) for a, b in zip(edges, edges[1:])]


def placed(pieces: list[tuple], capacity: int, first_sequence: int) -> Iterator[list[tuple]]:
    """The pieces by sequence, each with the sequence's number and its place there."""
    by_size: dict[int, list[tuple]] = defaultdict(list)
    for piece in reversed(pieces):
        by_size[len(piece[-1])].append(piece)
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for size, same in by_size.items():
        counts[size] = len(same)
    whole, counts[capacity] = int(counts[capacity]), 0
    sequences = [[capacity]] * whole + complete_bins(counts, capacity)
    for number, sizes in enumerate(sequences, first_sequence):
        place, rows = 0, []
        for size in sizes:
            rows.append((*by_size[size].pop(), number, place))
            place += size
        yield rows


def packed(docs: DataFrame, capacity: int = CAPACITY, end: int = END_OF_TEXT, tokenizer: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``token_ids``, ``sequence_id`` and ``offset``.

    ``token_ids`` holds little-endian unsigned 32-bit ids. A null or empty
    text is a document of the end id alone. Every row is a document of its
    own, repeated rows included; other columns are left out.
    """
    ranks = vocabulary(tokenizer)
    names = ["doc_id", "piece", "start", "length", "token_ids", "sequence_id", "offset"]
    kinds = [docs.schema["doc_id"].dataType, IntegerType(), LongType(), LongType(), BinaryType(), LongType(), LongType()]

    schema = StructType([StructField(name, kind) for name, kind in zip(names, kinds)])
    arrow = to_arrow_schema(schema)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), arrow)]
        return pa.RecordBatch.from_arrays(columns, schema=arrow)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []
        tokens = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal number, tokens
            rows: list[tuple] = []
            for sequence in placed(pieces, capacity, number):
                number += 1
                rows += [(d, k, a, len(ids), ids.tobytes(), s, o) for d, k, a, ids, s, o in sequence]
                if len(rows) > 4_000:
                    yield table(rows)
                    rows = []
            if rows:
                yield table(rows)
            pieces.clear()
            tokens = 0

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or "", ranks), np.uint32(end)).astype("<u4")
                pieces += [(doc_id, k, a, part) for k, (a, part) in enumerate(cut(ids, capacity))]
                tokens += len(ids)
                if tokens >= BATCH_TOKENS:
                    yield from flush()
        yield from flush()

    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return packed(docs).select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packed_pieces(documents(spark, folder))
