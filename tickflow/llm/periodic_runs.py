"""Periodic runs: stretches of text that repeat the same words four times or more.

A run of period q and at least 4q words has at least 3q consecutive words that
equal the word q places on. So for each period it is enough to look at every
3q-th word: those candidates form a harmonic grid, with about n log n points for
n words. Where a candidate's words agree, longest common extensions to both sides
give the exact run; they are read from a grammar built by recompression.

Texts are searched in blocks of joined texts, with a symbol of its own between
any two, so that short texts share the cost of a grammar.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tickflow.llm.recompression import common_extensions, recompress
from tickflow.llm.tables import map_rows, text_bytes

LEAST_REPEATS = 4
LEAST_WORDS = 6
_BLOCK_WORDS = 1 << 17
_CANDIDATES = 1 << 18  # examined at once

RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def find_runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs, by start and period.

    ``symbols`` starts and ends with a symbol that occurs nowhere else, as does
    every symbol between two texts; ``longest`` is the length of the longest text.
    """
    grammar = None
    found, waiting, held = [], [], 0

    def extend():
        i, period = (np.concatenate(part) for part in zip(*waiting))
        after = common_extensions(grammar[0], i, i + period)
        before = common_extensions(grammar[1], len(symbols) - i - period, len(symbols) - i)
        length = before + after + period
        runs = np.stack([i - before, length, period], axis=1)
        found.append(_smallest_periods(runs[length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)]))
        waiting.clear()

    for period in range(1, longest // LEAST_REPEATS + 1):
        grid = (LEAST_REPEATS - 1) * period
        ahead = symbols[period::grid]
        agree = np.flatnonzero(symbols[::grid][:len(ahead)] == ahead) * grid
        if len(agree):
            grammar = grammar or _both_ways(recompress(symbols))
            waiting.append((agree, np.full(len(agree), period)))
            held += len(agree)
            if held >= _CANDIDATES:
                extend()
                held = 0
    if waiting:
        extend()
    return _smallest_periods(np.concatenate(found)) if found else np.zeros((0, 3), np.int64)


def _both_ways(levels):
    return levels, [level.mirrored() for level in levels]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of the runs over the same words the one with the smallest period: the others' periods are multiples of it."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search_block(block: list[tuple]):
    """Result rows for ``(doc_id, words)`` of several texts."""
    names: dict[bytes, int] = {}
    parts, starts, place = [np.zeros(1, np.int64)], [], 1
    for k, (_, words) in enumerate(block):
        starts.append(place)
        parts.append(np.fromiter((names.setdefault(word, len(names)) for word in words), np.int64, len(words)) + len(block) + 1)
        parts.append(np.array([k + 1]))
        place += len(words) + 1
    runs = find_runs(np.concatenate(parts), max(len(words) for _, words in block))
    bounds = np.searchsorted(runs[:, 0], starts + [place])
    for k, (doc_id, words) in enumerate(block):
        own = runs[bounds[k]:bounds[k + 1]] - [starts[k], 0, 0]
        if len(own):
            kept = np.ones(len(words), bool)
            for start, length, period in own.tolist():
                kept[start + period:start + length] = False
            collapsed = b" ".join(words[i] for i in np.flatnonzero(kept))
        else:
            collapsed = b" ".join(words)
        yield doc_id, len(words), [tuple(run) for run in own.tolist()], collapsed.decode("utf-8", "replace")


def _search(rows):
    block, size = [], 0
    for doc_id, text in rows:
        words = (text or b"").split()
        if size + len(words) > _BLOCK_WORDS and block:
            yield from _search_block(block)
            block, size = [], 0
        block.append((doc_id, words))
        size += len(words)
    if block:
        yield from _search_block(block)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find all periodic runs in the texts of ``docs (doc_id, text)`` and cut the repeats.

    Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` and
    ``collapsed``. A run is a stretch of consecutive words with the smallest
    ``period`` q, at least 4q and at least 6 words long, that the words next to it
    do not continue; ``start`` is the number of its first word, from 0. Runs come
    by start, then period. ``collapsed`` has the text's words, joined by single
    blanks, without those that any run holds after its first q words.

    Words are separated by ASCII white space and compared exactly. Null, empty and
    blank texts have no words and an empty ``collapsed``. Repeated rows and rows
    without doc_id are treated like any other; other columns are ignored; an empty
    table gives an empty result. Memory is bounded by the longest text.
    """
    return map_rows(docs.select("doc_id", text_bytes()), _search, RUNS_SCHEMA, rows_per_batch=500)
