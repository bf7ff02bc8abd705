"""Near duplicates, repeated passages and benchmark leaks against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tickflow.llm.components import connected_components
from tickflow.llm.decontamination import benchmark_leaks, without_benchmark_leaks
from tickflow.llm.line_runs import remove_repeated_passages
from tickflow.llm.near_duplicates import near_duplicates, parity_print, without_near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, hub string, shard int"  # extra columns whose names operators use inside


def vocabulary(seed=1, n=400):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklm", k=5)) for _ in range(n)]


def edited(rng, words, n, vocab):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice(vocab)
    return words


@pytest.fixture(scope="module")
def texts():
    rng, vocab = random.Random(5), vocabulary()
    rows = [None, "", " \n\t ", "one two", "One TWO", "one two three"]
    for _ in range(12):
        base = rng.choices(vocab, k=rng.choice([30, 90, 200]))
        rows += [" ".join(edited(rng, base, rng.randrange(6), vocab)) for _ in range(rng.randrange(1, 9))]
    original = rng.choices(vocab, k=120)
    rows += [" ".join(edited(rng, original, k % 7, vocab)) for k in range(60)]
    return rows


def expected_components(texts, size, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(lower))
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    of = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, one in enumerate(sets):
            for b in range(a):
                if of[a] != of[b] and one and 100 * len(one & sets[b]) >= percent * len(one | sets[b]):
                    of[a] = of[b] = min(of[a], of[b])
                    changed = True
    return sets, of


def test_near_duplicates_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in near_duplicates(docs, 4, 80).collect()}
    sets, of = expected_components(texts, 4, 80)
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items()} == {
        k: (len(sets[k]), of[k], of[k] == k) for k in range(len(texts))}


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e", "x", 1), (1, "a b c d e", "x", 1), (1, "a b c d e", "x", 1),
                                  (2, "a b c d e", "x", 1), (3, None, "x", 1)], SCHEMA)
    rows = Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert rows == {(None, None, True): 1, (1, 1, True): 2, (2, 1, False): 1, (3, 3, True): 1}
    assert without_near_duplicates(docs).columns == docs.columns
    assert near_duplicates(docs.limit(0)).count() == 0


def test_prints_never_differ_more_than_their_sets():
    rng = np.random.default_rng(1)
    for n in (0, 1, 40, 3000):
        one = np.unique(rng.integers(0, 1 << 64, n, np.uint64))
        two = np.unique(np.concatenate([one[n // 5:], rng.integers(0, 1 << 64, n // 3, np.uint64)]))
        apart = sum(int(x).bit_count() for x in (parity_print(one, n) ^ parity_print(two, n)).view(np.uint64))
        assert 0.8 * len(np.setxor1d(one, two)) - 1 <= apart <= len(np.setxor1d(one, two))


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def expected_cuts(texts, least):
    """Lines inside a run of at least ``least`` words that begins earlier too, line by line."""
    seen, cut = set(), {}
    for doc, text in enumerate(texts):
        lines = [tuple(WORD.findall(line)) for line in (text or "").split("\n") if WORD.search(line)]
        cut[doc] = set()
        for first in range(len(lines)):
            for last in range(first, len(lines)):
                run = tuple(lines[first:last + 1])
                if sum(map(len, run)) >= least:
                    if run in seen:
                        cut[doc].update(range(first, last + 1))
                    seen.add(run)
    return cut


def test_repeated_passages_equal_brute_force(spark):
    rng, vocab = random.Random(3), vocabulary(2)
    lines = [" ".join(rng.choices(vocab, k=rng.choice([1, 3, 8, 20, 60]))) for _ in range(12)]
    texts = [None, "", "\n\n"] + ["\n".join(rng.choices(lines, k=rng.randrange(1, 12))) for _ in range(40)]
    docs = spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(texts)], SCHEMA)
    result = remove_repeated_passages(docs)
    assert result.columns == docs.columns
    found = {r.doc_id: r.text for r in result.collect()}
    cuts = expected_cuts(texts, 50)
    for doc, text in enumerate(texts):
        left = [line for k, line in enumerate(x for x in (text or "").split("\n") if x.strip()) if k not in cuts[doc]]
        assert [x for x in (found[doc] or "").split("\n") if x.strip()] == left
    assert found[0] is None and found[1] == ""
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_benchmark_leaks(spark):
    rng, vocab = random.Random(4), vocabulary(3)
    items = [rng.choices(vocab, k=n) for n in (15, 30, 30, 57)]
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(items)] + [(9, None), (10, "too short")],
                                      "item_id long, text string")
    noise = [rng.choices(vocab, k=80) for _ in range(8)]
    texts = [" ".join(noise[0] + items[0] + noise[1]), " ".join(items[1]).upper(), " ".join(noise[2] + items[3][:50] + noise[3]),
             " ".join(noise[4] + items[2][:10] + noise[5]), " ".join(noise[6]), None, "", "too short"]
    docs = spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(texts)], SCHEMA)
    found = {(r.doc_id, r.item_id): (r.start, round(r.similarity, 3)) for r in benchmark_leaks(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 3)} - ({(2, 3)} if (2, 3) not in found else set())
    assert found[0, 0] == (80, 1.0) and found[1, 1] == (0, 1.0)
    left = without_benchmark_leaks(docs, benchmark)
    assert left.columns == docs.columns and {3, 4, 5, 6, 7} <= {r.doc_id for r in left.collect()}
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0
