"""Grammars, common extensions and periodic runs against plain comparison of all words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tickflow.llm.periodic_runs import periodic_runs
from tickflow.llm.recompression import common_extensions, recompress


def _plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(6, 4 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("seed", range(5))
def test_common_extensions(seed):
    chance = np.random.default_rng(seed)
    inner = np.concatenate([chance.integers(2, 2 + seed % 3 + 1, 60), np.tile(chance.integers(2, 5, 4), 12)])
    text = np.concatenate([[0], inner, inner, [1]])
    a, b = chance.integers(0, len(text), (2, 3000))
    a, b = a[a != b], b[a != b]
    expected = [next(k for k in range(len(text)) if text[i + k] != text[j + k]) for i, j in zip(a, b)]
    assert common_extensions(recompress(text), a, b).tolist() == expected


def test_runs_equal_plain_search(spark):
    chance = random.Random(3)
    texts = [None, "", " \n\t", "a " * 5, "a " * 6, "ab " * 5000, "a b c " * 4, "a b c " * 3 + "a b"]
    for _ in range(150):
        words = [chance.choice("abc") for _ in range(chance.randint(0, 40))]
        unit = [chance.choice("abé") for _ in range(chance.randint(1, 6))]
        texts.append("\t ".join(words + unit * chance.randint(1, 8) + words[:5]))
    docs = spark.createDataFrame([(k if k % 9 else None, text, k) for k, text in enumerate(texts)], "doc_id long, text string, runs long")
    found = periodic_runs(docs.repartition(3)).collect()
    expected = []
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = _plain_runs(words)
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((k if k % 9 else None, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in repeats)))
    assert sorted(map(repr, ((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found))) == sorted(map(repr, expected))


def test_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
