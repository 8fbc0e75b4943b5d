"""Finding secrets: assignments, access keys, long hex strings, and strings that a tokenizer finds hard to compress.

Words and names are made of pieces that a BPE vocabulary knows, so they take
few tokens. A random string of the same length takes many: its characters per
token are low. That exposes keys of unknown formats without a rule for each.
Digests, ids and ordinary identifiers are random or odd too, and are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.common import documents
from tabreg.llm.tokens import encode, vocabulary

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGNED_LENGTH = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

KINDS = ("assign", "access", "hex", "random")
"""The order of findings that start at the same place."""

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
"""A run long enough to be a key."""

CHARS_PER_TOKEN = 2.1
"""Runs with fewer characters per token count as random. Random letters and digits lie near 1.6, words above 3."""

DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
"""Hex digits of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512."""

KNOWN = re.compile(
    rf"(?:{'|'.join(f'[0-9a-fA-F]{{{n}}}' for n in DIGEST_LENGTHS)}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9_+/=-]+"
    r"|(?:[A-Z]?[a-z]+|[A-Z]+)(?:[_/+=-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4}))*)"
)
"""Digests, UUIDs, numbers, rules of dashes, and words joined by separators."""

Span = tuple[int, int, int]


def base_spans(text: str) -> list[Span]:
    """Start, kind and end of the findings by format, leftmost and without overlap within a kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def random_spans(text: str, ranks: bytes) -> list[Span]:
    """Start, kind and end of the strings with few characters per token."""
    return [
        (m.start(), 3, m.end())
        for m in CANDIDATE.finditer(text)
        if not KNOWN.fullmatch(m[0]) and len(m[0]) < CHARS_PER_TOKEN * len(encode(m[0], ranks))
    ]


def scanned(docs: DataFrame, into: str = "secrets", tokenizer: str | None = None) -> DataFrame:
    """The documents with an array of their findings: ``kind``, ``start``, ``end`` and ``base``, by start and kind.

    Places are code points, the end exclusive. A null text has none. Rows
    are scanned one by one, so repeated rows agree. All other columns stay;
    one that has the name of the new column is replaced.
    """
    ranks = vocabulary(tokenizer)

    @F.pandas_udf("array<struct<start int, kind int, end int>>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([sorted(base_spans(t) + random_spans(t, ranks)) if t else [] for t in batch])

    names = F.array(*[F.lit(k) for k in KINDS])
    findings = F.transform(
        scan("text"),
        lambda s: F.struct(F.get(names, s.kind).alias("kind"), s.start.alias("start"), s.end.alias("end"),
                           (s.kind < 3).alias("base")),
    )
    return docs.withColumn(into, findings)


def redacted(docs: DataFrame, mask: str = "[SECRET]", tokenizer: str | None = None) -> DataFrame:
    """The documents with every finding replaced, and ``n_chars``, where there is one, brought up to date.

    Findings that overlap or touch are replaced by one mask. Texts without
    findings, null texts included, stay as they are.
    """
    ranks = vocabulary(tokenizer)

    @F.pandas_udf("string")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([masked(t, ranks, mask) if t else t for t in batch], dtype=object)

    cleaned = docs.withColumn("text", clean("text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def masked(text: str, ranks: bytes, mask: str) -> str:
    kept, place = [], 0
    for start, _, end in sorted(base_spans(text) + random_spans(text, ranks)):
        if start > place or not kept:
            kept += [text[place:start], mask]
        place = max(place, end)
    return "".join([*kept, text[place:]]) if kept else text


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Counts by format and places of all findings of every document."""
    found = scanned(documents(spark, folder).select("doc_id", "text")).select("doc_id", "secrets")

    def joined(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ","
        )

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    base = joined(F.filter("secrets", lambda s: s.base))
    return found.select(
        "doc_id", *counts[:3], F.sha2(base, 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"), counts[3]
    )
