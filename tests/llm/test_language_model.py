"""The language model against plain counting, and the sequences that its trie consists of."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.llm import language_model
from tickflow.llm.elias_fano import EliasFano
from tickflow.llm.language_model import PAIR_WEIGHT, TRIPLE_WEIGHT, text_log_probabilities


@pytest.mark.parametrize("universe, n", [(10, 0), (1, 1), (1 << 20, 1000), (1 << 20, 700_000), (1 << 48, 5000), (300, 300)])
def test_sequences_are_searched_without_unpacking(universe, n):
    chance = np.random.default_rng(n)
    values = np.unique(chance.integers(0, universe, n))
    packed = EliasFano.mapped(EliasFano(values, universe).to_bytes())
    assert packed.values().tolist() == values.tolist()
    if len(values):
        at = chance.integers(0, len(values), 500)
        assert packed[at].tolist() == values[at].tolist()
        wanted = np.concatenate([values[at], chance.integers(0, universe, 500)])
        place = {value: k for k, value in enumerate(values.tolist())}
        assert packed.find(wanted).tolist() == [place.get(value, -1) for value in wanted.tolist()]


def _plain_scores(texts: list[str | None], held_out: list[bool]):
    tokens = [["", *"".join(c.lower() if c.isascii() else c for c in text or "").split(), ""] for text in texts]
    grams = Counter(tuple(t[i - n + 1:i + 1]) for t, out in zip(tokens, held_out) if not out
                    for n in (1, 2, 3) for i in range(max(n - 1, 1), len(t)))
    words = {gram: n for gram, n in grams.items() if len(gram) == 1}
    total = sum(words.values())

    def one(word):
        return (words.get((word,), 0) + 1) / (total + len(words) + 1)

    def two(before, word):
        return (grams[before, word] + PAIR_WEIGHT * one(word)) / (words.get((before,), 0) + PAIR_WEIGHT)

    for t in tokens:
        base = sum(math.log10(one(word)) for word in t[1:])
        score = math.log10(two(t[0], t[1]))
        for a, b, c in zip(t, t[1:], t[2:]):
            score += math.log10((grams[a, b, c] + TRIPLE_WEIGHT * two(b, c)) / (grams[a, b] + TRIPLE_WEIGHT))
        yield len(t) - 1, sum((word,) in words for word in t[1:]), total, base, score


@pytest.mark.parametrize("block_words", [40, 1 << 20])
def test_scores_equal_plain_counting(spark, monkeypatch, block_words):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 300)
    chance = random.Random(5)
    texts = [None, "", " \t ", "A a É é " * 300] + [" ".join(chance.choices("the The cat sat on mat ÿ".split(), k=chance.randint(0, 30))) for _ in range(60)]
    docs = spark.createDataFrame([(k, text, 1.0) for k, text in enumerate(texts)], "doc_id long, text string, score double")
    found = sorted(text_log_probabilities(docs.repartition(3), F.col("doc_id") % 7 == 2, block_words).collect())
    assert [row.held_out for row in found] == [k % 7 == 2 for k in range(len(texts))]
    for row, (n_tokens, n_known, total, base, score) in zip(found, _plain_scores(texts, [k % 7 == 2 for k in range(len(texts))])):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (n_tokens, n_known, total)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score == pytest.approx(score, abs=n_tokens / 8000)


def test_nothing_learned_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    rows = text_log_probabilities(docs, F.lit(True)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows] == [(3, 0, 0, 0.0)] * 2
    assert text_log_probabilities(docs.limit(0), F.lit(None).cast("boolean")).isEmpty()
