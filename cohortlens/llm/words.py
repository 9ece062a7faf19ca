"""Words and word shingles of whole texts, found by array operations on Arrow buffers.

A word is a run of bytes other than ASCII white space; A-Z count as a-z. Words
and shingles are 64-bit hashes that depend on the text alone, so every task and
every run agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of rows of about max_bytes.

    Yields the first row, the lower-cased UTF-8 bytes of the run, and the
    position where each text starts, followed by the length of the run. Null
    texts are empty. A longer text is a run of its own.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, _LOWER[data[offsets[row]:offsets[end]]], offsets[row:end + 1] - offsets[row]
        row = end


def _power(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        base = _BASE if which == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps)
    return _powers[which][:n]


def word_hashes(data: np.ndarray, starts: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and each text's first word, followed by the number of words.

    gaps: for each of the 256 bytes, whether it stands between words.
    """
    n = len(data)
    if not n:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(starts), dtype=np.int64)
    edge = np.zeros(n + 1, dtype=bool)
    edge[starts] = True
    edge[[0, n]] = True
    space = gaps[data]
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    first = np.flatnonzero(before & ~space)
    last = np.flatnonzero(after & ~space)
    sums = np.cumsum((data + np.uint64(1)) * _power("up", n))
    below = np.where(first > 0, sums[first - 1], np.uint64(0))
    return mixed((sums[last] - below) * _power("down", n)[first]), np.searchsorted(first, starts)


def shingle_sets(data: np.ndarray, starts: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of size words, sorted.

    A text with fewer words has one shingle of all its words; one without
    words has none.
    """
    words, first = word_hashes(data, starts)
    rolled = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        rolled = rolled * _STEP + words[k:k + len(rolled)]
    rolled = mixed(rolled)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            found = np.sort(rolled[a:b - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            whole = np.full(1, b - a, dtype=np.uint64)
            for word in words[a:b]:
                whole = mixed(whole * _STEP + word)
            yield whole
        else:
            yield np.zeros(0, dtype=np.uint64)
