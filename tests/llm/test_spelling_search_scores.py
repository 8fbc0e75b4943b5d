"""Spelling variants, lexical search and language-model scores against plain versions, on made-up rows with odd cases."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.llm import lexical, ngrams, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, word string, n long, score double, size int"


@pytest.fixture(scope="module")
def texts():
    draws = np.random.default_rng(11)
    stems = ["".join(draws.choice(list("aeinorstéß"), int(draws.integers(2, 11)))) for _ in range(150)]

    def written() -> str:
        words = [stems[min(int(draws.exponential(25)), 149)] for _ in range(int(draws.integers(0, 120)))]
        for place in range(len(words)):
            if draws.random() < 0.1 and len(words[place]) > 2:
                cut = int(draws.integers(0, len(words[place])))
                words[place] = words[place][:cut] + str(draws.choice(["", "a", "É"])) + words[place][cut + 1 :]
        return " ".join(words).replace("r t", "R\n t")

    made = [written() for _ in range(300)]
    return [None, "", " \t\n", "÷×÷×÷×÷×", "a" * 40_000, "日本語 ١٢٣ x_y 7", *made, *made[:40], " ".join(made)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 0.5, 2) for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("small", [False, True])
def test_spelling_variants_match_brute_force(docs, texts, monkeypatch, small):
    if small:  # many cells, each in several blocks
        monkeypatch.setattr(spelling, "CELL_WORDS", 12)
        monkeypatch.setattr(spelling, "CELL_LOOKUPS", 20)
        monkeypatch.setattr(spelling, "LEAF", 3)
    often = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)) if len(w) >= 7)
    often = {w: n for w, n in often.items() if n >= 2}

    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    links = {w: [o for o in often if near(w, o)] for w in often}
    forms = {}
    for word, others in links.items():
        best = min(others, key=lambda o: (-often[o], o), default=None)
        if best and often[best] >= 10 * often[word]:
            forms[word] = best

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    got = {r["word"]: r for r in spelling.spelling_variants(docs).collect()}
    assert forms and got.keys() == often.keys()
    for word, row in got.items():
        assert (row["n"], row["n_near"], row["form"], row["root"], row["form_n"]) == (
            often[word], len(links[word]), forms.get(word), root(word), often.get(forms.get(word)))
    assert spelling.spelling_variants(docs.where("false")).count() == 0


def test_forms_are_followed_to_the_last(spark):
    counts = {"letters": 20_000, "lettersa": 1_500, "lettersab": 90, "lettersabc": 5, "unlikely": 5}
    rows = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r["word"]: r["root"] for r in rows} == {w: w if w == "unlikely" else "letters" for w in counts}


@pytest.mark.parametrize("small", [False, True])
def test_search_matches_scoring_every_document(spark, docs, texts, monkeypatch, small):
    if small:  # several parts and passes, and every interval is split
        monkeypatch.setattr(lexical, "PART_POSTINGS", 400)
        monkeypatch.setattr(lexical, "QUERY_TERMS", 30)
        monkeypatch.setattr(lexical, "SMALL", 1)
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [Counter(term.findall((t or "").translate(LOWER))) for t in texts]
    queries = [(1, texts[10]), (2, "日本語"), (3, None), (4, "nothing_of_it"), (5, texts[20] + " " + texts[21]), (None, texts[9])]
    n_docs, total = sum(bool(c) for c in counts), sum(c.total() for c in counts)
    holding = Counter(t for c in counts for t in c)
    want = []
    for item, text in queries[:-1]:
        scores = []
        for doc, held in enumerate(counts):
            length = 50 + 50 * held.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 20 * length))
                        for t in set(term.findall((text or "").translate(LOWER))) if held[t])
            scores.append((-score, doc))
        want += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:50], 1)]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = lexical.ranked(docs, asked)
    assert sorted(map(tuple, got.collect())) == want
    assert lexical.ranked(docs.where("false"), asked).count() == lexical.ranked(docs, asked.where("false")).count() == 0


@pytest.mark.parametrize("small", [False, True])
def test_scores_match_counted_words_and_pairs(docs, texts, monkeypatch, small):
    if small:  # frequent words are spread over several tasks
        monkeypatch.setattr(ngrams, "TASK_TOKENS", 5_000)
        monkeypatch.setattr(ngrams, "HOT_TOKENS", 300)
        monkeypatch.setattr(ngrams, "BLOCK_TOKENS", 2_000)
    tokens = [["<start>", *re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), "<end>"] for t in texts]
    learned = [t for i, t in enumerate(tokens) if i % 3]
    words, pairs = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip(t, t[1:]))
    total = words.total() - words["<start>"]
    weight = total + 0.5 * len(words)
    rows = {r["doc_id"]: r for r in ngrams.scored(docs, F.col("doc_id") % 3 != 0).collect()}
    assert len(rows) == len(texts)
    for doc, found in enumerate(tokens):
        single = [(words[w] + 0.5) / weight for w in found[1:]]
        models = [sum(map(math.log10, single))]
        for s in ngrams.STRENGTHS:
            models.append(sum(math.log10((pairs[a, b] + s * p) / (words[a] + s)) for a, b, p in zip(found, found[1:], single)))
        score = max(models) + math.log10(sum(10 ** (m - max(models)) for m in models) / len(models))
        row = rows[doc]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(single), sum(words[w] > 0 for w in found[1:]), total)
        assert math.isclose(row["base_score"], models[0], abs_tol=1e-6)
        assert abs(row["score"] - score) <= len(single) / ngrams.STEPS
    assert ngrams.scored(docs.where("false"), F.lit(True)).count() == 0
    assert ngrams.scored(docs, F.lit(False)).where("n_known > 0 OR train_tokens > 0").count() == 0


def test_monotone_sequences_come_back():
    draws = np.random.default_rng(2)
    for count, top in ((1, 0), (5, 3), (1000, 10), (1000, 10**9), (3000, 10**6)):
        values = np.sort(draws.integers(0, top + 1, count))
        assert (ngrams.Monotone(values)[np.arange(count)] == values).all()
