"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts become letters in lower case with single gaps between words. Every two-
and three-character window is hashed to a bucket, and a language's score is
the sum of its buckets' log probabilities. The model is one matrix of buckets
by languages, whose size does not depend on the corpus; it travels with the
scoring function, which scores many texts at once in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.common import documents

BUCKET_BITS = 15
ORDERS = (2, 3)
SMOOTHING = 0.1

TRAIN_DOCS = 2_000
"""About how many labelled documents of each language the model is fitted on."""

WINDOW = 1 << 19
"""Characters scored at once."""

UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of text numbers and buckets, one for every n-gram, in blocks of bounded size."""
    block: list[tuple[int, str]] = []
    size = 0
    for number, text in enumerate(texts):
        for start in range(0, len(text), WINDOW):
            block.append((number, text[max(0, start - max(ORDERS) + 1) : start + WINDOW]))
            size += len(block[-1][1])
            if size >= WINDOW:
                yield hashed(block)
                block, size = [], 0
    if block:
        yield hashed(block)


def hashed(block: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(f" {part} " for _, part in block).encode("utf-32-le"), dtype="<u4")
    chars = letters()[codes]
    owner = np.repeat(np.arange(len(block)), [len(part) + 2 for _, part in block])
    fresh = np.ones(len(chars), dtype=bool)
    fresh[1:] = (chars[1:] != 0) | (chars[:-1] != 0) | (owner[1:] != owner[:-1])
    chars, owner = chars[fresh], owner[fresh]
    numbers = np.array([number for number, _ in block])
    found, owners = [], []
    for order in ORDERS:
        if len(chars) < order:
            continue
        mixed = np.full(len(chars) - order + 1, order, dtype=np.uint32)
        for shift in range(order):
            mixed = (mixed ^ chars[shift : shift + len(mixed)]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        whole = owner[: len(mixed)] == owner[order - 1 :]
        found.append(mixed[whole] >> np.uint32(32 - BUCKET_BITS))
        owners.append(numbers[owner[: len(mixed)][whole]])
    return np.concatenate(owners), np.concatenate(found)


@dataclass
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray
    """Buckets by languages."""
    log_prior: np.ndarray

    def score(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability, or ``und`` and 0 without a letter."""
        filled = [text or "" for text in texts]
        known = np.array([any(map(str.isalpha, text)) for text in filled], dtype=bool)
        if not self.languages:
            known[:] = False
        if not known.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        sums = np.tile(self.log_prior, (len(texts), 1))
        for owner, bucket in grams(filled):
            for k in range(len(self.languages)):
                sums[:, k] += np.bincount(owner, self.log_probability[bucket, k], minlength=len(texts))
        best = sums.argmax(axis=1)
        share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)], np.where(known, share, 0.0)


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
        per_language: int = TRAIN_DOCS) -> LanguageModel:
    """Fit on the labelled rows: all of a language's, or a sample of about ``per_language`` drawn by key.

    Rows without text or label are left out. What reaches the driver is a
    count per language and bucket.
    """
    rows = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    totals = {r["label"]: r["count"] for r in rows.groupBy(F.col(label).alias("label")).count().collect()}
    languages = sorted(totals)
    buckets = 1 << BUCKET_BITS
    if not languages:
        return LanguageModel([], np.zeros((buckets, 0)), np.zeros(0))
    share = F.lit(1.0)
    for language, total in totals.items():
        if total > per_language:
            share = F.when(F.col(label) == language, per_language / total).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.col(key), F.lit("fit")), F.lit(1 << 30)) < share * (1 << 30)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(languages), buckets), dtype=np.int64)
        for batch in batches:
            row = np.array([languages.index(name) for name in batch["label"]], dtype=np.int64)
            for owner, bucket in grams(list(batch["text"])):
                counts += np.bincount(row[owner] * buckets + bucket, minlength=counts.size).reshape(counts.shape)
        language, bucket = np.nonzero(counts)
        yield pd.DataFrame({"language": language, "bucket": bucket, "n": counts[language, bucket]})

    sums = (
        rows.where(drawn)
        .select(F.col(text).alias("text"), F.col(label).alias("label"))
        .mapInPandas(count, "language long, bucket long, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    counts = np.full((buckets, len(languages)), SMOOTHING)
    counts[sums["bucket"].astype(int), sums["language"].astype(int)] += sums["n"].astype(float)
    prior = np.array([totals[name] for name in languages], dtype=float)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)), np.log(prior / prior.sum()))


def predicted(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """The documents with a struct column of ``lang`` and ``score``; a column of that name is replaced.

    Only the text counts. Null texts and texts without a letter get ``und``
    and 0, as does everything under a model fitted on no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            names, shares = shared.value.score(list(batch))
            yield pd.DataFrame({"lang": names, "score": shares})

    return docs.withColumn(into, score(text))


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by key, that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from fitting."""
    docs = documents(spark, folder)
    model = fit(docs.where(~held_out()))
    return predicted(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )
