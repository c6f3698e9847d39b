"""Words and word shingles of whole texts, as NumPy arrays inside Spark tasks.

Texts are handled as UTF-8 bytes. A word becomes a 64-bit hash that is the same
in every task, worked out for all words of a text at once from running sums
over its bytes, so no object is made per word. A long text is hashed piece by
piece; what stays in memory is the text and eight bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE_BYTES = 1 << 20
SPACES = bytes([9, 10, 11, 12, 13, 32])

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)


def word_bytes(gaps: bytes) -> np.ndarray:
    """For each byte value, whether it is part of a word, given the bytes between words."""
    return ~np.isin(np.arange(256), np.frombuffer(gaps, np.uint8))


SPACED = word_bytes(SPACES)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, as far as needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            n = max(1 << 14, 2 * n)
            steps = np.full((2, n), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
            steps[:, 0] = 1
            cls.up, cls.down = np.cumprod(steps, axis=1, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return (values ^ (values >> np.uint64(29))) * _MIX


def pieces(text: bytes, part_of_word: np.ndarray, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """The text in pieces of about `size` bytes that never cut a word."""
    at = 0
    while len(text) - at > size:
        end = at + size
        while end < len(text) and part_of_word[text[end]]:
            end += 1
        yield text[at:end]
        at = end
    yield text[at:]


def hashed_words(text: bytes, part_of_word: np.ndarray = SPACED) -> np.ndarray:
    """Hashes of the words of a text, in text order; words lie between ASCII white space by default."""
    parts = []
    for piece in pieces(text, part_of_word):
        codes = np.frombuffer(piece, np.uint8)
        n = len(codes)
        _Powers.reach(n + 1)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = part_of_word[codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[codes] * _Powers.up[:n], out=sums[1:])
        parts.append(mixed((sums[ends] - sums[starts]) * _Powers.down[starts]))
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each run of n words; a text of fewer words, but not none, is one shingle."""
    if not len(words):
        return words
    k = min(n, len(words))
    last = len(words) - k + 1
    out = words[:last] + np.uint64(n - k)
    for i in range(1, k):
        out = out * np.uint64(_BASE) + words[i:last + i]
    return mixed(out)


def repeated_word_mask(words: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in an n-word window that occurs twice or more in the text."""
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) > n:
        keys = shingles(words, n)
        ordered = np.sort(keys)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            starts = np.flatnonzero(np.isin(keys, twice))
            covered[starts] += 1
            covered[starts + n] -= 1
    return np.cumsum(covered[:-1]) > 0
