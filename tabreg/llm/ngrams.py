"""Language-model scores of texts from n-gram tries whose pointers are Elias-Fano coded.

The model knows words and pairs of neighbouring words. With c the counts in
the texts learned from and p the smoothed frequency of a single word,

    p(word | previous) = (c(previous, word) + s * p(word)) / (c(previous) + s)

where s says how much a single word's frequency counts. The logarithm splits
into a part that needs the word and its pairs, and one that needs only the
previous word's own count. So texts can be scored where the words are counted:
all occurrences of a word meet in one task, which builds the trie of its words,
looks every occurrence up and returns sums by document, packed for a block of
documents at a time. Nothing of the corpus
is collected in one place, however large the model grows.

In a trie the words are the first level and the words before them the second.
A pointer per word says where its own range of the second level begins; a
lookup searches only this range, for a hash relative to the word. Each pair
holds its smoothed probability in 16 bits. Levels are mapped from files.

A very frequent word is spread over the tasks by the word before it; its own
count is then known to all of them.

Documents differ in how much word pairs tell about them: those that repeat
other texts are nearly determined by them. So a text's probability is the mean
of those under several strengths s and under single words alone.
"""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.common import documents, stored
from tabreg.llm.shingles import mixed, word_blocks

STRENGTHS = (1.0, 100.0)

TASK_TOKENS = 4_000_000
"""About how many tokens are counted and scored in one task."""

HOT_TOKENS = TASK_TOKENS // 4
"""Occurrences from which a word is spread over the tasks. There are at most four such words for each task."""

BLOCK_TOKENS = 1 << 21
"""Tokens sorted and sent together."""

STEPS = 4096
"""Steps in which a power of ten of a probability is stored."""

SUMS = ("n_tokens", "n_known", "single", *(f"model{k}" for k in range(len(STRENGTHS))))
"""What is added up for each document: tokens, known ones, and log10 probabilities under single words and each strength."""

START, END = np.uint64(1), np.uint64(2)


def mapped(values: np.ndarray) -> np.ndarray:
    """The same array, mapped from a file that goes with it."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class Monotone:
    """Elias-Fano code of a non-decreasing sequence: low bits as they are, high bits as gaps in unary."""

    def __init__(self, values: np.ndarray) -> None:
        count = len(values)
        self.shift = max(0, int(values[-1]) // count).bit_length()
        low = values & ((1 << self.shift) - 1)
        self.low = mapped(low.astype(np.min_scalar_type((1 << self.shift) - 1)))
        ones = (values >> self.shift) + np.arange(count)
        bits = np.zeros(-(-(int(ones[-1]) + 1) // 64) * 64, dtype=bool)
        bits[ones] = True
        self.high = mapped(np.packbits(bits, bitorder="little").view(np.uint64))
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.high), dtype=np.int64)[:-1])

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, places, side="right") - 1
        left, bits, found = places - self.before[word], self.high[word], word * 64
        for width in (32, 16, 8, 4, 2, 1):
            half = bits & np.uint64((1 << width) - 1)
            held = np.bitwise_count(half)
            above = left >= held
            left = left - above * held
            found = found + above * width
            bits = np.where(above, bits >> np.uint64(width), half)
        return (found - places << self.shift) + self.low[places].astype(np.int64)


class Trie:
    """Words, the words before them, and the smoothed probabilities of the pairs."""

    def __init__(self, words: np.ndarray, pairs: np.ndarray, often: np.ndarray, known: dict[int, int], weight: float) -> None:
        """``pairs`` holds a word's place and the 32-bit hash of the word before it, sorted, and ``often`` their counts.

        ``known`` has the full counts of words that are spread over tasks, and
        ``weight`` is what smoothed counts of single words are divided by.
        """
        word = (pairs >> np.uint64(32)).astype(np.int64)
        counts = np.bincount(word, often, minlength=len(words)).astype(np.int64)
        for place in np.flatnonzero(np.isin(words, np.array(list(known), np.uint64))):
            counts[place] = known[int(words[place])]
        self.words, self.before = mapped(words), mapped(pairs.astype(np.uint32))
        self.pointers = Monotone(np.append(0, np.cumsum(np.bincount(word, minlength=len(words)))))
        self.totals = Monotone(np.append(0, np.cumsum(counts)))
        single = (counts[word] + 0.5) / weight
        self.codes = [mapped(np.rint(np.log10(often + s * single) * STEPS).astype(np.uint16)) for s in STRENGTHS]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word, or -1, and its count."""
        if not len(self.words):
            return np.full(len(words), -1), np.zeros(len(words), np.int64)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[place] == words
        return np.where(known, place, -1), np.where(known, self.totals[place + 1] - self.totals[place], 0)

    def pair(self, place: np.ndarray, sizes: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The place of each pair, or -1: the first entry of a word's range that is no smaller, if it is the same."""
        first = np.where(place >= 0, self.pointers[np.maximum(place, 0)], 0) if len(self.words) else place * 0
        last = np.where(place >= 0, self.pointers[place + 1], 0) if len(self.words) else first
        low, high = np.repeat(first, sizes), np.repeat(last, sizes)
        end, open_ = high.copy(), np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            less = self.before[middle] < before[open_]
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        hit = low < end
        hit[hit] = self.before[low[hit]] == before[hit]
        return np.where(hit, low, -1)


def token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Blocks of documents with all their tokens, an end after each text, and the row of each token."""
    for batch in batches:
        waiting: list[np.ndarray] = []
        start = size = 0
        for _, texts in word_blocks(batch.column("text")):
            for words in texts:
                waiting.append(np.append(words, END))
                size += len(words) + 1
                if size >= BLOCK_TOKENS:
                    yield batch.slice(start, len(waiting)), np.concatenate(waiting), np.repeat(np.arange(len(waiting)), [len(w) for w in waiting])
                    start, size, waiting = start + len(waiting), 0, []
        if waiting:
            yield batch.slice(start), np.concatenate(waiting), np.repeat(np.arange(len(waiting)), [len(w) for w in waiting])


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word``, how often it was learned from and how often it was seen, for each block."""
    for rows, words, row in token_blocks(batches):
        learn = rows.column("learn").to_numpy(zero_copy_only=False)
        found, place, seen = np.unique(words, return_inverse=True, return_counts=True)
        learned = np.bincount(place, learn[row], minlength=len(found)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found.view(np.int64), learned, seen)], ["word", "learned", "seen"])


def dealer(tasks: int, hot: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that deals tokens out to tasks by word, and hot words by the word before as well."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (rows, words, row) in enumerate(token_blocks(batches)):
            block = (TaskContext.get().partitionId() << 32) + number
            before = np.append(START, words[:-1])
            before[np.append(True, row[1:] != row[:-1])] = START
            before = mixed(before, 4)
            key = np.where(np.isin(words, hot), words ^ before, words)
            task = (mixed(key, 5) % np.uint64(tasks)).astype(np.uint32)
            order = np.lexsort([words, task])
            words, before, row, task = words[order], (before[order] >> np.uint64(32)).astype(np.uint32), row[order], task[order]
            edges = np.append(np.flatnonzero(np.append(True, task[1:] != task[:-1])), len(task))
            columns: list[list] = [[] for _ in range(8)]
            for low, high in zip(edges[:-1], edges[1:]):
                some = words[low:high]
                starts = np.flatnonzero(np.append(True, some[1:] != some[:-1]))
                used, place = np.unique(row[low:high], return_inverse=True)
                small = np.uint16 if len(used) < 1 << 16 else np.uint32
                for column, value in zip(columns, (
                    int(task[low]), rows.column("key").take(pa.array(used)), rows.column("learn").take(pa.array(used)),
                    some[starts].tobytes(), np.diff(np.append(starts, len(some))).astype(np.uint32).tobytes(),
                    before[low:high].tobytes(), place.astype(small).tobytes(), used.astype(np.uint32).tobytes(),
                )):
                    column.append(value)
            keys, learn = (pa.ListArray.from_arrays(np.append(0, np.cumsum([len(x) for x in column])).astype(np.int32), pa.concat_arrays(column))
                           for column in columns[1:3])
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(keys)), pa.array(columns[0], pa.int32()), keys, learn, *(pa.array(column, pa.binary()) for column in columns[3:])],
                ["block", "task", "keys", "learn", "words", "sizes", "before", "places", "rows"])

    return dealt


def scorer(weight: float, known: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that builds a task's trie from its tokens, and then scores them. The tokens wait in a file."""

    def parts(batch: pa.RecordBatch) -> Iterator[tuple]:
        for k in range(batch.num_rows):
            words, sizes, before, places = (np.frombuffer(batch.column(name)[k].as_py(), kind) for name, kind in (
                ("words", np.uint64), ("sizes", np.uint32), ("before", np.uint32), ("places", np.uint8)))
            places = places.view(np.uint16 if len(places) == 2 * len(before) else np.uint32)
            sizes = sizes.astype(np.int64)
            learn = batch.column("learn")[k].values.to_numpy(zero_copy_only=False)
            yield batch.slice(k, 1), learn, words, sizes, before, places

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        with tempfile.TemporaryFile() as file:
            vocabulary = np.empty(0, np.uint64)
            with pa.ipc.new_stream(file, first.schema) as out:
                while first is not None:
                    out.write_batch(first)
                    learned = [words[np.add.reduceat(learn[places], np.append(0, np.cumsum(sizes[:-1]))) > 0]
                               for _, learn, words, sizes, _, places in parts(first)]
                    vocabulary = np.unique(np.concatenate([vocabulary, *learned]))
                    first = next(batches, None)

            def again() -> Iterator[tuple]:
                file.seek(0)
                for batch in pa.ipc.open_stream(file):
                    yield from parts(batch)

            pairs, often = np.empty(0, np.uint64), np.empty(0, np.int64)
            waiting: list[np.ndarray] = []
            for _, learn, words, sizes, before, places in again():
                place = np.searchsorted(vocabulary, words).astype(np.uint64) << np.uint64(32)
                waiting.append((np.repeat(place, sizes) | before)[learn[places]])
                if sum(map(len, waiting)) > TASK_TOKENS:
                    pairs, often = added(pairs, often, waiting)
                    waiting = []
            trie = Trie(vocabulary, *added(pairs, often, waiting), known, weight)
            for row, learn, words, sizes, before, places in again():
                place, count = trie.find(words)
                pair = trie.pair(place, sizes, before)
                single = np.log10((count + 0.5) / weight)
                values = [np.ones(len(places)), np.repeat(count > 0, sizes), np.repeat(single, sizes)]
                for s, codes in zip(STRENGTHS, trie.codes):
                    above = np.repeat(single + math.log10(s), sizes)
                    above[pair >= 0] = codes[pair[pair >= 0]] / STEPS
                    values.append(above - np.repeat(np.log10(count + s), sizes))
                sums = np.stack([np.bincount(places, value, minlength=len(learn)) for value in values], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [row.column("block"), row.column("keys"), row.column("rows"), pa.array([sums.tobytes()], pa.binary())],
                    ["block", "keys", "rows", "sums"])

    return scored


def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sums that the tasks made for the rows of each block: a row for every document."""
    blocks: dict[int, list[tuple]] = {}
    for batch in batches:
        for k, block in enumerate(batch.column("block").to_pylist()):
            rows = np.frombuffer(batch.column("rows")[k].as_py(), np.uint32)
            sums = np.frombuffer(batch.column("sums")[k].as_py()).reshape(len(rows), -1)
            blocks.setdefault(block, []).append((batch.column("keys")[k].values, rows, sums))
    for parts in blocks.values():
        keys, rows, sums = zip(*parts)
        _, first, place = np.unique(np.concatenate(rows), return_index=True, return_inverse=True)
        values = [np.bincount(place, value) for value in np.concatenate(sums).T]
        yield pa.RecordBatch.from_arrays([pa.concat_arrays(keys).take(pa.array(first)), *map(pa.array, values)], ["key", *SUMS])


def added(pairs: np.ndarray, often: np.ndarray, more: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct pairs and their counts, with further occurrences counted in."""
    new, count = np.unique(np.concatenate([np.empty(0, np.uint64), *more]), return_counts=True)
    found, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
    return found, np.bincount(place, np.append(often, count), minlength=len(found)).astype(np.int64)


def scored(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every key ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows for which ``learn`` holds. Words are parted
    by white space, only A to Z are lower-cased, and an end follows each text; a
    null text is empty. ``base_score`` is the log10 probability under single
    words with half a count added to each, ``score`` that under the whole
    model. Words are told apart by 64-bit hashes. The texts of rows that share
    a key are scored each and added up.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    counts = rows.mapInArrow(word_counts, "word long, learned long, seen long").groupBy("word")
    counts = stored(counts.agg(F.sum("learned").alias("learned"), F.sum("seen").alias("seen")), "word-counts")
    learned = F.col("learned")
    total = counts.agg(F.sum("learned").alias("tokens"), F.count_if(learned > 0).alias("words"), F.sum("seen").alias("seen")).first()
    tokens, seen = total["tokens"] or 0, total["seen"] or 0
    hot = {r["word"] % (1 << 64): r["learned"] for r in counts.where(F.col("seen") > HOT_TOKENS).collect()}
    tasks = max(1, -(-seen // TASK_TOKENS))
    weight = tokens + 0.5 * (total["words"] + 1)
    dealt = rows.mapInArrow(
        dealer(tasks, np.array(list(hot), np.uint64)),
        f"block long, task int, keys array<{kind}>, learn array<boolean>, words binary, sizes binary, before binary, places binary, rows binary")
    sums = dealt.repartition(tasks, "task").mapInArrow(scorer(weight, hot), f"block long, keys array<{kind}>, rows binary, sums binary")
    sums = sums.repartition("block").mapInArrow(summed, f"key {kind}, {', '.join(f'{name} double' for name in SUMS)}")
    found = sums.groupBy("key").agg(*(F.sum(name).alias(name) for name in SUMS))
    models = SUMS[2:]
    likeliest = F.greatest(*models)
    mean = sum((F.pow(F.lit(10.0), F.col(name) - likeliest) for name in models), F.lit(0.0)) / len(models)
    return found.select(
        F.col("key").alias(key), *(F.col(name).cast("long").alias(name) for name in SUMS[:2]),
        F.lit(tokens).cast("long").alias("train_tokens"), F.col("single").alias("base_score"), (likeliest + F.log10(mean)).alias("score"),
    )


def held_out(key: str = "doc_id") -> Column:
    """A fixed fifth of the documents, by key, that the model does not learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The scores of all documents under a model of four fifths of them."""
    return scored(documents(spark, folder), ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
