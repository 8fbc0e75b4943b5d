"""Spelling variants: words that differ by one edit, found with k-d trees over letter counts.

One edit changes the letter counts of a word little: a replaced letter takes
one from one count and adds one to another, and an added letter adds one. So
the near words of a word lie within an L1 distance of two, and a k-d tree
whose boxes are further away is never entered. Counts ignore the order of
letters, so what the tree finds is verified letter by letter.

Words of one length share a tree. Its upper levels, fitted on a bounded sample,
cut long word lists into cells; a word is stored in one cell and looked up in
every cell its near words can lie in. Each cell is one task, with a tree of its
own below.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.common import small, stored, text_of

LETTERS = r"A-Za-zÀ-ÿ"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

LEAST_LENGTH = 7
LEAST_COUNT = 2
RATIO = 10
"""A word is a variant of a near word that is at least so many times as frequent."""

CELL_WORDS = 20_000
"""About how many words a cell holds."""

CELL_LOOKUPS = 100_000
"""About how many words are looked up in a cell by one task."""

SAMPLE = 100_000
"""About how many words the upper levels of the trees are fitted on; all words are stored and looked up."""

LEAF = 256
"""Words that are compared without a further split, by one matrix product."""

COLUMN = np.zeros(256, dtype=np.int64)
COLUMN[97:123] = np.arange(26)
COLUMN[192:256] = np.arange(26, 90)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """A row of 90 letter counts for each word in Latin-1."""
    sizes = [len(word) for word in words]
    column = COLUMN[np.frombuffer(b"".join(words), np.uint8)]
    row = np.repeat(np.arange(len(words)), sizes)
    counts = np.bincount(row * 90 + column, minlength=90 * len(words)).reshape(-1, 90)
    return counts.astype(np.int16 if max(sizes, default=0) < 1 << 15 else np.int32)


def in_reach(counts: np.ndarray, low: np.ndarray, high: np.ndarray, more: int, fewer: int) -> np.ndarray:
    """Whether a box of letter counts can be reached by adding at most ``more`` letters and taking at most ``fewer``."""
    return (np.maximum(low - counts, 0).sum(1) <= more) & (np.maximum(counts - high, 0).sum(1) <= fewer)


@dataclass
class Split:
    """An upper level of a tree: words with at most ``limit`` of a letter lie on the left. A leaf is the number of a cell."""

    letter: int
    limit: int
    left: Split | int
    right: Split | int


def upper_levels(counts: np.ndarray, cells: float, numbers: Iterator[int]) -> Split | int:
    """Cut sampled words at medians into about so many cells."""
    spread = counts.max(0) - counts.min(0) if len(counts) else np.zeros(1)
    if cells <= 1 or not spread.any():
        return next(numbers)
    letter = int(np.argmax(counts.std(0)))
    limit = int(min(np.median(counts[:, letter]), counts[:, letter].max() - 1))
    left = counts[:, letter] <= limit
    share = left.mean()
    return Split(letter, limit, upper_levels(counts[left], cells * share, numbers),
                 upper_levels(counts[~left], cells * (1 - share), numbers))


def cells_in_reach(tree: Split | int, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every cell with the rows that can have near words in it; with no edits, each row's own cell."""
    top = np.iinfo(counts.dtype).max
    waiting = [(tree, np.arange(len(counts)), np.zeros(90, counts.dtype), np.full(90, top, counts.dtype))]
    while waiting:
        node, rows, low, high = waiting.pop()
        rows = rows[in_reach(counts[rows], low, high, more, fewer)]
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        left_high, right_low = high.copy(), low.copy()
        left_high[node.letter], right_low[node.letter] = node.limit, node.limit + 1
        waiting += [(node.left, rows, low, left_high), (node.right, rows, right_low, high)]


def close_counts(index: np.ndarray, asked: np.ndarray, more: int, fewer: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in ``asked`` and ``index`` whose letter counts are one edit apart, by a k-d tree over ``index``.

    Each row carries the letters it may still add and take on its way down.
    At a leaf, where word lengths leave only one added letter, or one added
    and one taken, an L1 distance of one or two is also the squared distance.
    """
    kind = np.float32 if max(index.max(), asked.max()) < 64 else np.float64
    some, held = asked.astype(kind), -2 * index.astype(kind)
    some = np.column_stack([some, np.ones(len(some), kind), (some**2).sum(1)])
    held = np.column_stack([held, (held**2).sum(1) / 4, np.ones(len(held), kind)])
    columns = np.ascontiguousarray(asked.T)
    rows = np.arange(len(asked))
    box = np.zeros(index.shape[1], np.int64), np.full(index.shape[1], 1 << 40)
    waiting = [(np.arange(len(index)), rows, np.full(len(rows), more), np.full(len(rows), fewer), *box)]
    while waiting:
        places, rows, up, down, low, high = waiting.pop()
        if not len(rows):
            continue
        spread = index[places].std(0) if len(places) > LEAF else np.zeros(1)
        letter = int(np.argmax(spread))
        if spread[letter] > 0:
            values, own = index[places, letter], columns[letter][rows].astype(np.int64)
            limit = min(int(np.median(values)), int(values.max()) - 1)
            left, left_high, right_low = values <= limit, high.copy(), low.copy()
            left_high[letter], right_low[letter] = limit, limit + 1
            taken = down - np.maximum(own - limit, 0) + np.maximum(own - high[letter], 0)
            added = up - np.maximum(limit + 1 - own, 0) + np.maximum(low[letter] - own, 0)
            near, far = taken >= 0, added >= 0
            waiting.append((places[left], rows[near], up[near], taken[near], low, left_high))
            waiting.append((places[~left], rows[far], added[far], down[far], right_low, high))
            continue
        step = max(1, (1 << 20) // len(places))
        for start in range(0, len(rows), step):
            block = rows[start : start + step]
            one, other = np.nonzero(some[block] @ held[places].T == more + fewer)
            yield block[one], places[other]


def one_edit(some: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which rows of letters in ``some`` become those in ``other`` by replacing one letter, or adding one if those are longer."""
    if some.shape[1] == other.shape[1]:
        return (some != other).sum(1) == 1
    before = np.logical_and.accumulate(some == other[:, :-1], axis=1).sum(1)
    after = np.logical_and.accumulate((some == other[:, 1:])[:, ::-1], axis=1).sum(1)
    return before + after >= some.shape[1]


def near_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """For the words of a cell and those looked up in it: how many near words were found, and the most frequent one.

    A pair of words of one length is counted from its smaller word only, so
    that every pair is found once in all cells.
    """
    names, often = cell["word"].to_numpy(dtype=object), cell["n"].to_numpy()
    stays = cell["index"].to_numpy()
    words = [name.encode("latin-1") for name in names]
    lengths = np.array([len(word) for word in words])
    index = np.flatnonzero(stays)
    pairs = [np.zeros((2, 0), np.int64)]
    size = lengths[index[0]] if len(index) else 0
    counts = letter_counts(words)
    counts = counts[:, counts.any(0)]
    for length, more, fewer in ((size, 1, 1), (size - 1, 1, 0)) if len(index) else ():
        asked = np.flatnonzero(~stays & (lengths == length))
        if not len(asked):
            continue
        letters = [np.frombuffer(b"".join([words[i] for i in rows]), np.uint8).reshape(len(rows), -1) for rows in (asked, index)]
        for some, other in close_counts(counts[index], counts[asked], more, fewer):
            if length == size:
                once = (names[asked[some]] < names[index[other]]).astype(bool)
                some, other = some[once], other[once]
            step = max(1, (1 << 24) // size)
            for start in range(0, len(some), step):
                a, b = some[start : start + step], other[start : start + step]
                right = one_edit(letters[0][a], letters[1][b])
                pairs.append(np.stack([asked[a[right]], index[b[right]]]))
    some, other = np.concatenate(pairs, axis=1)
    links = pd.DataFrame({"word": names[np.append(some, other)], "near": names[np.append(other, some)],
                          "near_n": often[np.append(other, some)]})
    links = links.sort_values(["near_n", "near"], ascending=[False, True])
    best = links.groupby("word").agg(n_near=("near", "size"), near=("near", "first"), near_n=("near_n", "first"))
    return best.reset_index().astype(object)


def trees(words: DataFrame) -> dict[int, Split | int]:
    """The upper levels for each word length with more words than a cell holds."""
    totals = {r["length"]: r["count"] for r in words.groupBy("length").count().where(F.col("count") > CELL_WORDS).collect()}
    if not totals:
        return {}
    share = min(1.0, SAMPLE / sum(totals.values()))
    drawn = F.pmod(F.xxhash64("word", F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30)
    sample = words.where(F.col("length").isin(list(totals)) & drawn).select("word", "length").toPandas()
    found = {}
    for length, some in sample.groupby("length"):
        counts = letter_counts([word.encode("latin-1") for word in some["word"]])
        found[length] = upper_levels(counts, totals[length] / CELL_WORDS, iter(range(1 << 30)))
    return found


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``near`` and ``near_n`` for every word with a near word; ``near`` is the most frequent one.

    ``words`` has distinct ``word`` and its count ``n``.
    """
    words = words.withColumn("length", F.char_length("word"))
    upper = trees(words)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, some in batch.groupby("length"):
                counts = letter_counts([word.encode("latin-1") for word in some["word"]])
                for index, size, more, fewer in ((True, length, 0, 0), (False, length, 1, 1), (False, length + 1, 1, 0)):
                    for cell, rows in cells_in_reach(upper.get(size, 0), counts, more, fewer):
                        yield some.iloc[rows][["word", "n"]].assign(size=size, cell=cell, index=index)

    places = stored(words.mapInPandas(placed, "word string, n long, size int, cell int, index boolean"), "letter-cells")
    letters = F.greatest(F.col("size"), F.lit(16)) / 16
    held, asked = (F.ceil(F.count_if(rows) * letters / most) for rows, most in
                   ((F.col("index"), CELL_WORDS * 2), (~F.col("index"), CELL_LOOKUPS)))
    blocks = stored(places.groupBy("size", "cell").agg(held.alias("held"), asked.alias("asked")).where("held > 0"), "cell-blocks")
    groups = blocks.agg(F.sum(F.col("held") * F.col("asked"))).first()[0] or 1
    tasks = min(groups, int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def block(side: str, stays: Column) -> Column:
        """The word's own block of its side, and every block of the other side."""
        own = F.array(F.pmod(F.xxhash64("word"), F.col(side)).cast("int"))
        return F.explode(F.when(stays, own).otherwise(F.sequence(F.lit(0), F.col(side).cast("int") - 1))).alias(side)

    found = (
        places.join(small(blocks), ["size", "cell"])
        .select("size", "cell", "word", "n", "index", "asked", block("held", F.col("index")))
        .select("size", "cell", "word", "n", "index", "held", block("asked", ~F.col("index")))
        .repartition(tasks, "size", "cell", "held", "asked")
        .groupBy("size", "cell", "held", "asked")
        .applyInPandas(near_in_cell, "word string, n_near long, near string, near_n long")
    )
    best = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.rarity")).alias("near_n")
    )


def variants(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for every word.

    The form is the most frequent near word, the first in code-point order if
    several are, provided that it is ``RATIO`` times as frequent. The root is
    reached by following forms; a word without a form is its own root.
    """
    words = stored(words, "words")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= RATIO * F.col("n")
    formed = stored(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    links = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    longest = math.log(formed.agg(F.max("n")).first()[0] or 1, RATIO) + 1
    for _ in range(math.ceil(math.log2(longest)) if longest > 1 else 0):
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = stored(links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return formed.join(links, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )


def runs(docs: DataFrame) -> DataFrame:
    """The documents' other columns with ``run``, a row for every run of at least ``LEAST_LENGTH`` letters in ``text``.

    Letters are A to Z, which come out in lower case, and U+00C0 to U+00FF.
    """
    found = F.regexp_extract_all(text_of(), F.lit(f"[{LETTERS}]{{{LEAST_LENGTH},}}"), F.lit(0))
    others = [F.col(name) for name in docs.columns if name.lower() not in ("text", "run")]
    return docs.select(*others, F.explode(found).alias("run")).withColumn("run", F.translate("run", UPPER, UPPER.lower()))


def counted(found: DataFrame) -> DataFrame:
    """``word`` and ``n``: the runs of at least ``LEAST_LENGTH`` letters that occur ``LEAST_COUNT`` times or more."""
    words = found.where(F.char_length("run") >= LEAST_LENGTH).groupBy(F.col("run").alias("word"))
    return words.agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of all documents with their variants, as ``variants`` returns them. Null texts have no words."""
    return variants(counted(runs(docs.select("text"))))
