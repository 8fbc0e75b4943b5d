"""Word shingles of texts as 64-bit hashes, computed on the bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LENGTH = 5
"""Words in a shingle."""

BLOCK_BYTES = 1 << 20
"""Bytes of text hashed together; a longer text is hashed in parts."""


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit number."""
    x = values + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes() -> np.ndarray:
    """A random number per byte: 0 for white space, and for A to Z that of the lower-case letter."""
    codes = mixed(np.arange(256, dtype=np.uint64), 1) | np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[[32, *range(9, 14)]] = 0
    return codes


CODES = byte_codes()


def powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def word_hashes(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and the number of the text (between two edges) it belongs to."""
    codes = CODES[data]
    inside = codes != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = edges[:-1][edges[:-1] < edges[1:]]
    starts[heads] = inside[heads]
    first = np.flatnonzero(starts)
    if not len(first):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    length = np.diff(np.append(first, len(data)))
    place = np.arange(first[0], len(data)) - np.repeat(first, length)
    scale = powers(0x2545F4914F6CDD1D, int(length.max()))
    sums = np.add.reduceat(codes[first[0] :] * scale[place], first - first[0])
    return mixed(sums), np.searchsorted(edges, first, side="right") - 1


def word_blocks(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The word hashes of every text: the number of the first text of a block, and an array for each of its texts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, content = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8) if content is not None else np.empty(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(edges, edges[start] + BLOCK_BYTES, side="right")) - 1)
        if end == start + 1:
            yield start, [long_text(data[edges[start] : edges[end]])]
        else:
            hashes, owner = word_hashes(data[edges[start] : edges[end]], edges[start : end + 1] - edges[start])
            yield start, np.split(hashes, np.searchsorted(owner, np.arange(1, end - start)))
        start = end


def long_text(data: np.ndarray) -> np.ndarray:
    """The word hashes of one text of any length, cut at white space into blocks."""
    parts, start = [np.empty(0, np.uint64)], 0
    while start < len(data):
        end = start + BLOCK_BYTES
        while end < len(data):
            gaps = np.flatnonzero(CODES[data[end : end + BLOCK_BYTES]] == 0)
            if len(gaps):
                end += int(gaps[0])
                break
            end += BLOCK_BYTES
        block = data[start:end]
        parts.append(word_hashes(block, np.array([0, len(block)]))[0])
        start = end
    return np.concatenate(parts)


SCALE = powers(0xD6E8FEB86659FD93, LENGTH)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The distinct shingles of a text, sorted. Fewer words than a shingle has make one shingle together."""
    if len(words) < LENGTH:
        return mixed((words * SCALE[: len(words)]).sum(keepdims=True, dtype=np.uint64)) if len(words) else words
    count = len(words) - LENGTH + 1
    sums = words[:count].copy()
    for k in range(1, LENGTH):
        sums += words[k : k + count] * SCALE[k]
    found = np.sort(mixed(sums))
    return found[np.append(True, found[1:] != found[:-1])]
