"""Quality rules whose limits follow the data: quantile sketches per language and source set each group's thresholds.

A document fails outright when it is too short or mostly repeats itself.
Beyond that, fixed cut-offs suit no corpus of many languages and sources, so
each measure (characters a word, symbols a word, share of repeated lines) is
held against the quantiles of the document's own group. The quantiles come
from KLL sketches, which merge: a group with too few documents takes the
sketch of its language, or of the whole corpus.

Everything is built-in Spark SQL. The texts are scanned twice, first for the
cheap measures behind the sketches and then for the verdicts, and never
shuffled; only sketches and thresholds move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.common import SPACE, documents, free_name, stored, text_of

MIN_WORDS = 50
"""Documents with fewer words fail."""

MAX_REPEATED = 50
"""Largest share of words, in percent, that may stand in repeated three-word windows."""

MIN_GROUP = 100
"""Documents that a group needs to have thresholds of its own."""

SPREADS = 4.0
"""How many spreads a measure may lie beyond its group's median."""

LEAST_SPREAD = {"chars_per_word": 0.5, "symbols_per_word": 0.05, "dup_line_share": 0.15}
"""The smallest spread of each measure, so that a group of equal values still tolerates small deviations."""

SKETCHES = list(LEAST_SPREAD)


def with_counts(docs: DataFrame) -> DataFrame:
    """The table as one struct column ``doc``, its words, and the counts that one look at the text gives."""
    words = F.array_remove(F.split("body", f"[{SPACE}]+", -1), "")
    lines = F.filter(F.split("body", "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    return (
        docs.select(F.struct("*").alias("doc"), text_of().alias("body"))
        .select("doc", "body", words.alias("words"), lines.alias("lines"))
        .select(
            "doc",
            "words",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("body", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        )
    )


def with_repeats(counted: DataFrame) -> DataFrame:
    """Replace ``words`` by ``n_repeat_words``: how many words stand in three-word windows that occur twice or more.

    Equal windows are found by sorting. To sort plain numbers, the upper bits
    of each window's 64-bit hash are packed with its position; the few
    windows whose upper bits agree are then compared by their whole hashes.
    Each repeated window covers three words from its start on, less those
    that the next one covers too. Every step is a column of its own because
    Spark computes a column once, but an expression at each place it is used.
    The partition id, which is never negative, keeps later filters from being
    moved below the last step, which would write out all steps in the filter.
    """
    kept = [c for c in counted.columns if c != "words"]
    hashes = F.transform(
        "singles", lambda h, i: F.xxhash64(h, F.get("singles", i + 1), F.get("singles", i + 2))
    )
    mask = F.expr("shiftleft(1L, length(bin(size(windows)))) - 1")
    packed = F.transform("windows", lambda h, i: h.bitwiseAND(F.bitwise_not("mask")).bitwiseOR(i.cast("long")))

    def alike(x: Column, other: Column) -> Column:
        return F.coalesce(x.bitwiseXOR(other).between(F.lit(0), F.col("mask")), F.lit(False))

    near = F.filter(
        "placed", lambda x, i: alike(x, F.get("placed", i + 1)) | alike(x, F.get("placed", i - 1))
    )
    exact = F.transform(near, lambda x: x.bitwiseAND(F.col("mask")).cast("int"))
    pairs = F.transform("places", lambda i: F.struct(F.get("windows", i).alias("h"), i.alias("i")))
    equal = F.filter(
        "pairs",
        lambda x, i: F.coalesce(x.h == F.get("pairs", i + 1).h, F.lit(False))
        | F.coalesce(x.h == F.get("pairs", i - 1).h, F.lit(False)),
    )
    covered = F.aggregate(
        F.transform("starts", lambda x, i: F.least(F.coalesce(F.get("starts", i + 1) - x, F.lit(3)), F.lit(3))),
        F.lit(0),
        lambda total, n: total + n,
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return (
        counted.select(*kept, F.transform("words", lambda w: F.xxhash64(w)).alias("singles"))
        .select(*kept, F.slice(hashes, 1, F.greatest(F.size("singles") - 2, F.lit(0))).alias("windows"))
        .select(*kept, F.when(repeats, F.col("windows")).otherwise(F.array().cast("array<bigint>")).alias("windows"))
        .select(*kept, "windows", mask.alias("mask"))
        .select(*kept, "windows", "mask", packed.alias("packed"))
        .select(*kept, "windows", "mask", F.sort_array("packed").alias("placed"))
        .select(*kept, "windows", exact.alias("places"))
        .select(*kept, F.sort_array(pairs).alias("pairs"))
        .select(*kept, F.sort_array(F.transform(equal, lambda x: x.i)).alias("starts"))
        .select(*kept, F.when(F.spark_partition_id() >= 0, covered.cast("long")).alias("n_repeat_words"))
    )


def ratios() -> dict[str, Column]:
    """The measures that thresholds apply to, from the counts."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_line_share": F.col("n_dup_lines") / lines,
    }


def thresholds(counted: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """The limits of every group: one row per combination of the ``by`` columns of ``doc``, with a lower and an
    upper limit of each measure. Null is a group of its own.

    All documents of at least MIN_WORDS words count. The spread is the
    smaller distance from the median to a quartile, so a group of which a
    quarter is junk on one side keeps tight limits.
    """
    names = [f"key{i}" for i in range(len(by))]
    groups = stored(
        counted.where(F.col("n_words") >= MIN_WORDS)
        .select(*[F.col("doc")[c].alias(n) for c, n in zip(by, names)], *[c.alias(m) for m, c in ratios().items()])
        .groupBy(*names)
        .agg(*[F.kll_sketch_agg_double(m).alias(m) for m in SKETCHES]),
        "group-sketches",
    )
    found = groups
    for depth in range(len(by)):
        wider = groups.groupBy(*names[:depth]).agg(*[F.kll_merge_agg_double(m).alias(m) for m in SKETCHES])
        wider = wider.select(
            *[F.col(n).alias(f"of_{n}") for n in names[:depth]], F.struct(*SKETCHES).alias(f"level{depth}")
        )
        same = F.lit(True)
        for n in names[:depth]:
            same = same & F.col(n).eqNullSafe(F.col(f"of_{n}"))
        found = found.join(wider, same, "left").drop(*[f"of_{n}" for n in names[:depth]])

    def quantile(measure: str, rank: float) -> Column:
        choices = [measure, *[f"level{depth}.{measure}" for depth in range(len(by) - 1, 0, -1)]]
        enough = [F.when(F.kll_sketch_get_n_double(c) >= MIN_GROUP, F.col(c)) for c in choices]
        return F.kll_sketch_get_quantile_double(F.coalesce(*enough, F.col(f"level0.{measure}")), F.lit(rank))

    limits = []
    for m in SKETCHES:
        low, mid, high = (quantile(m, rank) for rank in (0.25, 0.5, 0.75))
        spread = SPREADS * F.greatest(F.least(mid - low, high - mid), F.lit(LEAST_SPREAD[m]))
        limits += [(mid - spread).alias(f"least_{m}"), (mid + spread).alias(f"most_{m}")]
    return found.select(*names, *limits)


def judged(
    docs: DataFrame, by: tuple[str, ...] = ("lang", "source"), into: str = "quality", keep: list[str] | None = None
) -> DataFrame:
    """The documents with a struct column of their counts, ``base_failed`` and ``kept``.

    A null text counts as empty and fails. Groups without a document of
    MIN_WORDS words have no thresholds, and none of their documents passes
    the base rules. Rows are judged one by one, so repeated rows agree. All
    other columns stay; one that has the name of the new column is replaced.

    With ``keep``, only those columns are returned. The texts are then read
    once and their counts written; otherwise they are read twice, which is
    cheaper than writing or shuffling them.
    """
    counted = with_repeats(with_counts(docs))
    if keep is not None:
        columns = list(dict.fromkeys([*keep, *by]))
        counted = counted.withColumn("doc", F.struct(*[F.col("doc")[c].alias(c) for c in columns]))
        counted = stored(counted, "quality-counts")
    limits = stored(thresholds(counted, by), "quality-limits")
    same = F.lit(True)
    for i, c in enumerate(by):
        same = same & F.col("doc")[c].eqNullSafe(F.col(f"key{i}"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")
    )
    within = F.lit(True)
    for m, value in ratios().items():
        within = within & value.between(F.col(f"least_{m}"), F.col(f"most_{m}"))
    verdict = F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & F.coalesce(within, F.lit(False))).alias("kept"),
    )
    others = [F.col("doc")[c].alias(c) for c in keep or docs.columns if c.lower() != into.lower()]
    return counted.join(limits, same, "left").select(*others, verdict.alias(into))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judged(documents(spark, folder), keep=["doc_id"]).select("doc_id", "quality.*")


def passed(docs: DataFrame) -> DataFrame:
    """The documents that meet the rules, with their own columns."""
    verdict = free_name(docs, "quality")
    return judged(docs, into=verdict).where(F.col(verdict)["kept"]).select(docs.columns)
