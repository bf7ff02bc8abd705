"""Vectorised hashing of the words and word shingles of one text.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are handled as UTF-8 bytes, so a text costs a
few numpy passes and no Python object per word.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PIECE = 1 << 21  # bytes hashed at once; longer texts are cut at white space

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        size = 1 << int(n - 1).bit_length()
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0], _POWERS[1]


def word_spans(buf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in a byte array."""
    inside = np.zeros(len(buf) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[buf]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def _hash_spans(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    powers, inverses = _powers(len(buf) + 1)
    prefix = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[buf] * powers[: len(buf)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * inverses[starts])


def _pieces(text: bytes):
    start = 0
    while len(text) - start > _PIECE:
        end = start + _PIECE
        while end < len(text) and not IS_SPACE[text[end]]:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def word_hashes(text: bytes | None) -> np.ndarray:
    """One 64-bit hash per word, in text order; equal words have equal hashes."""
    if not text:
        return np.zeros(0, np.uint64)
    parts = []
    for piece in _pieces(text):
        buf = np.frombuffer(piece, np.uint8)
        parts.append(_hash_spans(buf, *word_spans(buf)))
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive words; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:k + n]
    return mix(total)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's lower-cased word shingles.

    Only A-Z are lower-cased. A text with fewer than ``size`` words has its
    whole word sequence as one shingle; a text without words has none.
    """
    words = word_hashes(text.lower() if text else None)
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words
