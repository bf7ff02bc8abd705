"""Rules that reject repetitive or incompressible text by how well it compresses.

A text is compressed as a whole and in fixed chunks. Its ratio (compressed by
original bytes) has to lie inside the band of its length: prose of a given
length compresses to a narrow range, while repeated phrases fall below it and
random or encoded characters rise above it. The chunks cover all of the text
and find a bad stretch inside an otherwise ordinary one.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from tickflow.llm.tables import map_rows, text_bytes
from tickflow.llm.text_hashing import IS_SPACE, window_hashes, word_hashes

WINDOW = 8
CHUNK = 4096  # bytes
LEVEL = 3

# (bytes from, least ratio, greatest ratio) of a whole text, and of one chunk. The least
# ratios lie about a twentieth below the lowest that ordinary prose of the length reaches.
# From about 1 MB on, where the compressor's window is full, the ratio of prose stays the same.
BANDS = [(0, 0.60, 1.00), (256, 0.51, 0.85), (512, 0.48, 0.78), (1024, 0.44, 0.70), (2048, 0.425, 0.65),
         (4096, 0.405, 0.65), (8192, 0.39, 0.65), (16384, 0.37, 0.65), (1 << 16, 0.36, 0.65), (1 << 18, 0.34, 0.65)]
CHUNK_BAND = (0.41, 0.65)

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words that occurs twice or more in the text."""
    windows = window_hashes(words, window)
    if len(windows) < 2:
        return 0
    _, of, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[of] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def compression_verdict(text: bytes, compressor) -> bool:
    """Whether the text and each of its chunks compress as prose of their length does; the last chunk ends with the text."""
    low, high = next((low, high) for size, low, high in reversed(BANDS) if len(text) >= size)
    if not low <= len(compressor.compress(text)) / len(text) <= high:
        return False
    if len(text) < CHUNK:
        return True
    low, high = CHUNK_BAND
    chunks = (text[k:k + CHUNK] for k in (*range(0, len(text) - CHUNK, CHUNK), len(text) - CHUNK))
    return all(low <= len(compressor.compress(chunk)) / CHUNK <= high for chunk in chunks)


def text_measures(text: bytes | None, compressor) -> tuple:
    text = text or b""
    buf = np.frombuffer(text, np.uint8)
    words = word_hashes(text)
    n = len(words)
    chars = int(np.count_nonzero(~IS_SPACE[buf] & ((buf & 0xC0) != 0x80)))
    repeats = repeated_words(words)
    failed = n < 20 or 100 * repeats > 30 * n
    return (n, chars, int(np.count_nonzero(_SYMBOL[buf])), repeated_lines(text), repeats, failed,
            not failed and compression_verdict(text, compressor))


def quality_rules(docs: DataFrame) -> DataFrame:
    """Measure every text of ``docs (doc_id, text)`` and decide whether it is kept.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``
    (characters in words), ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` (lines
    equal to an earlier one), ``n_repeat_words`` (words in eight-word windows
    that recur), ``base_failed`` (under 20 words, or over 30 % repeated) and
    ``kept`` (not failed, and compressing like prose of its length).

    Null and empty texts have no words and fail. Repeated rows and rows without
    doc_id are measured like any other.
    """
    def run(rows):
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for doc_id, text in rows:
            yield doc_id, *text_measures(text, compressor)

    return map_rows(docs.select("doc_id", text_bytes()), run,
                    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, base_failed boolean, kept boolean")
