"""Quality scores learned from heuristic labellers, without hand-made labels.

Seven simple labellers each look for one fault of a text and overlap in what
they find. Expectation-maximisation finds how often each of them is right from how
they agree over all texts: it alternates between the probability that a text is good given the
votes, and the rates at which each labeller objects to good and to bad texts. The
probabilities then train a linear scorer over hashed features of a bounded
sample, which also ranks texts that no labeller votes on.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import map_rows, stored, text_bytes
from tickflow.llm.text_hashing import IS_SPACE, word_hashes

LABELLERS = ("length", "symbols", "capitals", "repeats", "variety", "word length", "separators")
FEATURE_BITS = 16
UNCHALLENGED = 0.95  # probability of good where no labeller objects

_SHAPE = bytes(97 if 97 <= c < 123 or c >= 128 else 65 if 65 <= c < 91 else 48 if 48 <= c < 58 else c for c in range(256))
_KIND = np.frombuffer(_SHAPE, np.uint8)


def votes(text: bytes, words: np.ndarray) -> int:
    """The labellers' votes as bits, in the order of LABELLERS: 1 bad, 0 no objection."""
    n = len(words)
    if not n:
        return (1 << len(LABELLERS)) - 1
    buf = np.frombuffer(text, np.uint8)
    kinds = np.bincount(_KIND[buf], minlength=256)
    visible = int(np.count_nonzero(~IS_SPACE[buf]))
    letters = int(kinds[97] + kinds[65])
    marks = visible - letters - int(kinds[48])
    _, counts = np.unique(words, return_counts=True)
    objections = (
        n < 3,
        marks > 0.2 * visible,
        n >= 5 and kinds[65] > 0.5 * letters,
        np.count_nonzero(words[1:] == words[:-1]) > 0.2 * n,
        n >= 20 and counts.max() > 0.3 * n,
        not 2 <= visible / n <= 16,
        n >= 5 and kinds[124] + kinds[9] > 0.1 * n,
    )
    return sum(bool(objection) << k for k, objection in enumerate(objections))


def features(text: bytes, words: np.ndarray) -> np.ndarray:
    """Distinct hashed features: word shapes, words followed by themselves, and the scale of the length."""
    shapes = word_hashes(text.translate(_SHAPE))
    same = words[1:][words[1:] == words[:-1]]
    scale = np.array([len(words).bit_length(), 64 + same.size.bit_length()], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(np.concatenate([shapes, scale]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def fit_label_model(patterns: np.ndarray, n: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a text is good for each vote pattern, by expectation-maximisation.

    ``patterns`` has one row per pattern and one column of objections (0 or 1)
    per labeller. The start takes any objection as a sign of a bad text. Silence
    of a labeller says nothing, since most faults exclude one another.
    """
    silent = ~patterns.any(1)
    p = np.where(silent, UNCHALLENGED, 0.1)
    for _ in range(rounds):
        total = np.array([(n * p).sum(), (n * (1 - p)).sum()]) + 1
        odds = np.full(len(n), np.log(total[0] / total[1]))
        for objects in patterns.T == 1:
            rates = (np.array([(n * p)[objects].sum(), (n * (1 - p))[objects].sum()]) + 0.1) / total
            odds[objects] += np.log(rates[0] / rates[1])
        new = np.where(silent, UNCHALLENGED, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
        done, p = np.abs(new - p).max(initial=0) < 1e-6, new
        if done:
            break
    return p


def fit_linear_scorer(rows: list[np.ndarray], target: np.ndarray, rounds: int = 300, rate: float = 0.3) -> np.ndarray:
    """Weights of a logistic scorer over mean-weighted feature sets; the last entry is the offset."""
    size = 1 << FEATURE_BITS
    of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    columns = np.concatenate(rows)
    share = 1 / np.sqrt(np.array([len(r) for r in rows]))
    weights, moment = np.zeros(size + 1), np.full(size + 1, 1e-8)
    for _ in range(rounds):
        z = np.bincount(of, weights=weights[columns], minlength=len(rows)) * share + weights[size]
        error = (1 / (1 + np.exp(-z)) - target) / len(rows)
        gradient = np.append(np.bincount(columns, weights=(error * share)[of], minlength=size), error.sum())
        gradient += 1e-6 * weights
        moment += gradient ** 2
        weights -= rate * gradient / np.sqrt(moment)
    return weights


def quality_scores(docs: DataFrame, threshold: float = 0.5, sample_rows: int = 4000) -> DataFrame:
    """Score the quality of every text of ``docs (doc_id, text)``.

    Returns one row per input row: ``doc_id``, ``objections``
    (labellers that found a fault), ``label_score`` (probability of good from
    the votes), ``score`` (from the linear scorer) and ``kept`` (``score`` at least
    ``threshold``). The labellers' accuracies are estimated over all texts; the
    scorer is fitted on at most ``sample_rows`` texts, those with the least
    hash of doc_id and text length.

    All labellers object to null, empty and blank texts. Repeated rows and rows
    without doc_id are scored like any other. An empty table gives an empty
    result.
    """
    texts = docs.select("doc_id", text_bytes())

    def cast(rows):
        for doc_id, text in rows:
            yield doc_id, votes(text or b"", word_hashes(text)), len(text or b"")

    cast_votes = stored(map_rows(texts, cast, "doc_id long, pattern int, size long"), "votes")
    patterns = cast_votes.groupBy("pattern").agg(F.count("*").alias("n")).orderBy("pattern").toPandas()
    codes = patterns["pattern"].to_numpy()
    grid = codes[:, None] >> np.arange(len(LABELLERS)) & 1
    posterior = dict(zip(codes.tolist(), fit_label_model(grid, patterns["n"].to_numpy(float)).tolist()))

    order = F.xxhash64("doc_id", F.octet_length("text"))
    count = max(1, int(patterns["n"].sum()))
    share = min(1.0, 1.2 * sample_rows / count)

    def describe(rows):
        for place, text in rows:
            words = word_hashes(text)
            yield place, posterior[votes(text or b"", words)], features(text or b"", words).tolist()

    chosen = texts.select(F.pmod(order, F.lit(1_000_003)).alias("place"), "text").where(F.col("place") <= int(share * 1_000_003))
    sample = (map_rows(chosen, describe, "place long, target double, features array<int>")
              .orderBy("place", "target", "features").limit(sample_rows).collect())
    weights = (fit_linear_scorer([np.array(r.features) for r in sample], np.array([r.target for r in sample]))
               if sample else np.zeros((1 << FEATURE_BITS) + 1))
    model = docs.sparkSession.sparkContext.broadcast((weights, posterior))

    def score(rows):
        weights, posterior = model.value
        for doc_id, text in rows:
            words = word_hashes(text)
            pattern, found = votes(text or b"", words), features(text or b"", words)
            z = weights[found].sum() / np.sqrt(len(found)) + weights[-1]
            p = float(1 / (1 + np.exp(-z)))
            objections = [name for k, name in enumerate(LABELLERS) if pattern >> k & 1]
            yield doc_id, objections, posterior[pattern], p, p >= threshold

    return map_rows(texts, score, "doc_id long, objections array<string>, label_score double, score double, kept boolean")
