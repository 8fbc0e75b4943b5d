"""Licences of files: notices matched to templates by sparse TF-IDF cosine, and inherited from the nearest directory.

Licence files as a whole, and the comment at the head of other files, are held
against full licence texts and standard headers. Where none is contained, a
file's own licence is the template nearest to one of its lines that speak of
licences or copyright. A file without one takes the licence of the nearest
directory above it that holds a recognised licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.common import small, stored, text_of

TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license", "Licensed under the BSD 3-Clause License"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
    "ISC": ["Licensed under the ISC License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal"],
}
"""Notices by SPDX identifier."""

CUE = r"(?i)licen[sc]e|copyright|permission|public domain|under CC"
LICENCE_FILE = r"(?i)^(?:licen[sc]e|copying|unlicense)(?:[._-].*)?$"
TERM = re.compile(r"[a-z0-9]+")
LEAST_SIMILARITY = 0.6

HEADER = r"^(?:#!.*\n)?\s*((?:[ \t]*(?:#|//|/\*|\*|--|;|%|<!--).*(?:\n|$))+)"
"""The comment at the head of a file."""
LEAST_CONTAINED = 0.9
"""Least share of a full text's three-word sequences that a file with this licence has."""


def terms(text: str) -> Counter:
    return Counter(TERM.findall(text.lower()))


def sequences(text: str) -> frozenset[tuple[str, ...]]:
    """The three-word sequences of a text, without its copyright lines, which name the holder."""
    words = TERM.findall(re.sub(r"(?im)^\W*copyright (?:\(c\)|©|\d|<).*$", "", text).lower())
    return frozenset(zip(words, words[1:], words[2:]))


def full_texts() -> list[tuple[str, frozenset]]:
    """Licence texts and standard headers by SPDX identifier, the longest first.

    Where a text has a name in angle brackets, any other may stand.
    """

    def template(text: str) -> frozenset:
        return frozenset().union(*map(sequences, re.split(r"<[^>\n]*>", text)))

    files = (Path(__file__).parent / "licence_texts").glob("*.txt")
    texts = [(f.name.removesuffix(".txt").removesuffix(".header"), template(f.read_text("utf-8"))) for f in files]
    return sorted(texts, key=lambda one: (-len(one[1]), one[0]))


def contained(text: str, texts: list[tuple[str, frozenset]]) -> tuple[str | None, float]:
    """The licence of which most is contained in the text, and that share. Of equal ones the longest counts."""
    own, found = sequences(text), (None, 0.0)
    for name, template in texts:
        share = len(template & own) / len(template)
        if share >= LEAST_CONTAINED and share > found[1]:
            found = (name, share)
    return found


def weighed(counts: Counter, rarity: dict[str, float], unknown: float) -> dict[str, float]:
    """Term weights of length 1."""
    weights = {term: n * rarity.get(term, unknown) for term, n in counts.items()}
    length = math.sqrt(sum(w * w for w in weights.values()))
    return {term: w / length for term, w in weights.items()} if length else {}


def with_notices(files: DataFrame, templates: dict[str, list[str]], least: float) -> DataFrame:
    """The files as a struct ``file`` with the ``license`` of their best notice and its ``similarity``.

    Document frequencies of the templates' terms are counted over the notice
    lines of all files. Of equally near templates the first counts.
    """
    lines = F.filter(F.split(text_of(), "\n", -1), lambda line: line.rlike(CUE))
    is_licence = F.coalesce(F.substring_index("path", "/", -1).rlike(LICENCE_FILE), F.lit(False))
    block = F.when(is_licence, text_of()).otherwise(F.regexp_extract(text_of(), HEADER, 1))
    cue = text_of().rlike(CUE) | text_of().rlike("(?i)redistribut")
    noticed = files.select(F.struct("*").alias("file"), F.when(cue, lines).alias("notices"), F.when(cue, block).alias("block"))
    texts = [one for one in full_texts() if one[0] in templates]
    vocabulary = sorted({term for notices in templates.values() for notice in notices for term in terms(notice)})
    spoken = noticed.select(F.explode("notices").alias("line")).select(
        F.explode(F.array_intersect(F.split(F.lower("line"), "[^a-z0-9]+"), F.array(*map(F.lit, vocabulary)))).alias("term")
    )
    counted = {r["term"]: r["count"] for r in spoken.groupBy("term").count().collect()}
    total = 1 + max(counted.values(), default=0)
    rarity = {term: 1 + math.log((1 + total) / (1 + counted.get(term, 0))) for term in vocabulary}
    unknown = 1 + math.log(1 + total)
    known = [(name, weighed(terms(notice), rarity, unknown)) for name, notices in templates.items() for notice in notices]

    def best(notices: list[str]) -> tuple[str | None, float]:
        found = (None, 0.0)
        for line in notices:
            weights = weighed(terms(line), rarity, unknown)
            for name, template in known:
                similarity = sum(w * weights.get(term, 0.0) for term, w in template.items())
                if similarity > found[1] + 1e-12:
                    found = (name, similarity)
        return found if found[1] >= least else (None, 0.0)

    @F.pandas_udf("license string, similarity double")
    def match(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for notices, blocks in batches:
            found = [(None, 0.0) if n is None else whole if (whole := contained(b, texts))[0] else best(n) for n, b in zip(notices, blocks)]
            yield pd.DataFrame(found, columns=["license", "similarity"])

    return noticed.select("file", match("notices", "block").alias("own")).select("file", "own.*")


def licensed(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = LEAST_SIMILARITY,
             into: str = "license") -> DataFrame:
    """The files, without ``text``, with a struct column of ``id``, ``similarity`` and ``inherited_from``.

    ``files`` has ``path`` and ``text``. Of several licence files in one
    directory, the first by path counts. A file without a path inherits
    nothing, and one without any licence has null fields. All other columns
    stay; one that has the name of the new column is replaced.
    """
    columns = [c for c in files.columns if c.lower() not in ("text", into.lower())]
    own = stored(
        with_notices(files, templates, least).select(F.struct(*[F.col("file")[c].alias(c) for c in columns]).alias("file"), "license", "similarity"),
        "own-licences",
    ).withColumn("folder", F.regexp_extract("file.path", "^(.*)/[^/]*$", 1))
    name = F.substring_index("file.path", "/", -1)
    above = stored(
        own.where(name.rlike(LICENCE_FILE) & F.col("license").isNotNull()).groupBy(F.col("folder").alias("top"))
        .agg(F.min(F.struct("file.path", "license", "similarity")).alias("found")),
        "licensed-folders",
    )
    parts = F.split("folder", "/")
    steps = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        own.where("license is null and folder is not null").select("folder").distinct()
        .select("folder", F.explode(F.array_distinct(steps)).alias("top"))
        .join(above, "top")
        .groupBy(F.col("folder").alias("of"))
        .agg(F.max_by("found", F.length("top")).alias("found"))
    )
    rows = own.join(small(stored(inherited, "inherited-licences")), F.col("license").isNull() & (F.col("folder") == F.col("of")), "left")
    result = F.struct(
        F.coalesce("license", "found.license").alias("id"),
        F.coalesce(F.when(F.col("license").isNotNull(), F.col("similarity")), "found.similarity").alias("similarity"),
        F.when(F.col("license").isNull(), F.col("found.path")).alias("inherited_from"),
    )
    return rows.select(*[F.col("file")[c].alias(c) for c in columns], result.alias(into))
