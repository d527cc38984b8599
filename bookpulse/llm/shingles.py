"""Hashes of words and word shingles, computed for many texts at once.

A word is a run of characters other than ASCII white space; A-Z count as
a-z.  Because white space is ASCII, words can be found in the UTF-8 bytes.
Word hashes come from running sums of a polynomial over the bytes, so no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5                  # words in a shingle
CHUNK_BYTES = 1 << 20      # text hashed at a time; bounds the working arrays
_SEED = np.random.default_rng(20240229)
_BYTE = _SEED.integers(1, 2 ** 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _SEED.integers(1, 2 ** 63, 64, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept between calls."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and byte positions of the words of a stretch of text."""
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    inverse = _powers_of(pow(_BASE, -1, 2 ** 64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of one text, in order, in bounded memory."""
    parts, at = [], 0
    while at < len(text):
        end = at + CHUNK_BYTES
        while end < len(text) and not _IS_SPACE[text[end]]:
            end += 1
        parts.append(_hash_words(np.frombuffer(text, np.uint8, min(end, len(text)) - at, at))[0])
        at = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def texts_word_hashes(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """Word hashes of each text; short texts are hashed together."""
    group: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        if group:
            hashes, starts = _hash_words(np.frombuffer(b"\n".join(group) + b"\n", np.uint8))
            bounds = np.cumsum([len(t) + 1 for t in group])
            yield from np.split(hashes, np.searchsorted(starts, bounds[:-1]))

    for text in texts:
        text = text or b""
        if group and size + len(text) > CHUNK_BYTES:
            yield from flush()
            group, size = [], 0
        if len(text) > CHUNK_BYTES:
            yield word_hashes(text)
            continue
        group.append(text)
        size += len(text) + 1
    yield from flush()


def shingles(words: np.ndarray, n: int = WORDS) -> np.ndarray:
    """Hash of every run of ``n`` words; fewer words make one shingle, none make none."""
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total += words[k:len(words) - n + 1 + k] * _PLACE[k]
    return mix(total)
