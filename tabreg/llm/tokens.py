"""Byte-level BPE token ids of texts of any length."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""The split pattern that belongs to the vocabulary."""

SLICE = 1 << 19
"""Characters encoded at once."""

CUT = re.compile(r"(?<=\S) (?=\S)")

END_OF_TEXT = "<|endoftext|>"
"""Stands for the id after the vocabulary's last, wherever it is written in a text."""

SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
"""White space too long for the split pattern, which looks back once for each character."""


def vocabulary(folder: str | None = None) -> bytes:
    """The rank file, read where the job is planned, so that executors need no copy of it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoder; each Python worker builds it once."""
    pairs = (line.split() for line in ranks.splitlines())
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def encode(text: str, ranks: bytes) -> np.ndarray:
    """The ids of a whole text, as the tokenizers library gives them by default."""
    first, *others = text.split(END_OF_TEXT)
    found = [encode_plain(first, ranks)]
    for part in others:
        found += [np.array([encoding(ranks).n_vocab], dtype="<u4"), encode_plain(part, ranks)]
    return np.concatenate(found)


def encode_plain(text: str, ranks: bytes) -> np.ndarray:
    """The ids of a text that holds no special token.

    The split pattern keeps white space together up to its last character,
    which goes with what follows. Long white space is cut out so and encoded as
    the one piece that it is. Other long texts are cut before single spaces
    between other characters. A token never spans such a place, so the ids are
    those of the whole.
    """
    parts, start = [], 0
    for spaces in SPACES.finditer(text):
        end = spaces.end() - (spaces.end() < len(text))
        parts += [*encode_slices(text[start : spaces.start()], ranks), encoding(ranks, r"(?s).+").encode_ordinary(text[spaces.start() : end])]
        start = end
    parts += encode_slices(text[start:], ranks)
    return np.concatenate([np.array(part, dtype="<u4") for part in parts])


def encode_slices(text: str, ranks: bytes) -> list[list[int]]:
    encoder = encoding(ranks)
    parts, start = [], 0
    while start < len(text) or not parts:
        cut = CUT.search(text, start + SLICE) if len(text) - start > SLICE else None
        end = cut.start() if cut else len(text)
        parts.append(encoder.encode_ordinary(text[start:end]))
        start = end
    return parts
