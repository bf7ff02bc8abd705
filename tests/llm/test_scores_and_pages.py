"""Scores, counts, web pages and mixing, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import tempfile
from collections import Counter

import numpy as np
import pytest
import zstandard

from tickflow.llm import toxicity
from tickflow.llm.html_blocks import text_blocks
from tickflow.llm.main_text import extract_main_text, label_pages, train_labeller
from tickflow.llm.mixing import mixed_documents, mixing_plan
from tickflow.llm.page_layouts import made_up_page
from tickflow.llm.text_rules import LEVEL, compression_verdict, quality_rules
from tickflow.llm.token_counts import MARK, TrieCounter
from tickflow.llm.toxicity import FOLDS, held_out, toxicity_scores, without_toxic_documents, word_contrasts, word_counts
from tickflow.llm.warc import capture_digests, read_captures, write_archives
from tickflow.llm.weak_labels import quality_scores

WORDS = ["ba", "cedo", "figu", "hajeki", "lo", "munapo", "ri", "setu", "vawexo", "yi"]


def prose(rng, n=60):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def test_toxicity_is_learned_from_other_rows(spark):
    """The words "cedzok" and "figzoks" stand for insults and are made up."""
    rng = random.Random(1)
    rows = [(k, prose(rng, 40) + (" cedzok figzoks" if k % 4 == 0 else "")) for k in range(600)]
    docs = spark.createDataFrame(rows + [(1000, None), (1001, ""), (None, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)] + [(5000, 1), (3, None)], "doc_id long, toxic int")
    found = toxicity_scores(docs, labels).collect()
    assert len(found) == 603 and all(0 <= r.score <= 1 for r in found)
    unseen = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 600]
    assert len(unseen) > 100 and all(r.predicted == int(r.doc_id % 4 == 0) for r in unseen)
    assert {r.score for r in toxicity_scores(docs, labels.limit(0)).collect()} == {0.0}
    assert docs.where(held_out()).count() == sum(r.held_out for r in found)


def test_toxicity_of_words_made_of_ordinary_syllables(spark):
    """The word "figuribalo" stands for an insult and is made up; ordinary words have all its parts."""
    rng = random.Random(8)
    syllables = WORDS + ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 3))) for _ in range(200)]
    rows = [(k, " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(300))
             + (" figuribalo" * 4 if k % 10 == 0 else "")) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 10 == 0)) for k in range(600)], "doc_id long, toxic int")
    unseen = [r for r in toxicity_scores(docs, labels).collect() if r.held_out]
    assert len(unseen) > 100 and all(r.predicted == int(r.doc_id % 10 == 0) for r in unseen)


def test_words_and_word_starts():
    counts, length = word_counts("“Élan” élan, naïvely 12 毒舌家。".encode())
    assert counts == {"élan": 2, "naïvely": 1, "naïve": 1, "毒舌": 1, "舌家": 1} and length == 20
    assert word_counts(None) == ({}, 0)


def test_rare_words_count_among_many(spark):
    """A word in 30 of 1,000 toxic texts moves the score, however many other words there are."""
    rows = [("", *[0] * 4, 9000, 9000, 500, 500), ("common", *[10 ** 10] * 4, 9000, 9000, 500, 500), ("rare", 0, 0, 15, 15, 0, 0, 15, 15)]
    columns = [f"{kind}{k}" for kind in ("n", "texts") for k in range(4)]
    counts = spark.createDataFrame(rows, "word string, " + ", ".join(f"{c} long" for c in columns))
    found = {r.word: r for r in counts.select("word", *word_contrasts(counts, FOLDS)).collect()}
    assert all(found["rare"][name] > 1 for name in FOLDS) and found["common"]["all"] == 0


def test_scores_do_not_depend_on_the_bitmap(spark, monkeypatch):
    """The word "figuribalo" stands for an insult and is made up."""
    rng = random.Random(9)
    texts = [prose(rng, 40) + (" figuribalo" * 2 if k % 4 == 0 else "") for k in range(400)]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)] + [(0, texts[0], 7), (None, texts[4], 8), (900, None, 9)],
                                 "doc_id long, text string, extra int")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    scores = sorted(map(str, toxicity_scores(docs, labels).collect()))
    monkeypatch.setattr(toxicity, "_SLOTS", 1 << 15)
    monkeypatch.setattr(toxicity, "_slot_bits", lambda words: b"\xff" * (1 << 12))
    assert sorted(map(str, toxicity_scores(docs, labels).collect())) == scores
    left = without_toxic_documents(docs, labels)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {k for k in range(400) if k % 4} | {900}


def test_quality_scores_reject_faulty_texts(spark):
    rng = random.Random(2)
    good = [prose(rng) for _ in range(150)]
    bad = [" ".join(w + "###" for w in prose(rng).split()) for _ in range(30)] + ["word " * 80] * 20 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    kept = {r.doc_id for r in quality_scores(docs).collect() if r.kept}
    assert len(kept & set(range(150))) >= 145 and len(kept - set(range(150))) <= 3
    assert quality_scores(docs.limit(0)).count() == 0


def test_quality_rules(spark):
    rng = random.Random(3)
    phrase = "a b c d e f g h"
    texts = [None, "", "a b", prose(rng, 300), phrase + " " + prose(rng, 30) + " " + phrase, "x y\nx y\n\n\nx y#$é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert [rows[k].n_words for k in range(6)] == [0, 0, 2, 300, 46, 6]
    assert rows[4].n_repeat_words == 16 and rows[4].base_failed
    assert (rows[5].n_dup_lines, rows[5].n_symbols, rows[5].word_chars) == (1, 2, 9)
    assert not rows[0].kept and rows[0].base_failed and not rows[3].base_failed


def long_prose(rng, size):
    """Text of made-up words that compresses about as ordinary prose does."""
    syllables = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(1, 4))) for _ in range(100)]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(9000)]
    return " ".join(rng.choices(words, k=size // 4)).encode()[:size]


@pytest.mark.parametrize("size", [3000, 12288, 16384, 24576])
def test_encoded_bytes_are_found_wherever_they_are(size):
    """The encoded bytes are random and made up."""
    rng = random.Random(5)
    text, junk = long_prose(rng, size), base64.b64encode(rng.randbytes(3000))
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    assert compression_verdict(text, compressor)
    assert not compression_verdict(text + junk, compressor) and not compression_verdict(junk + text, compressor)


def test_very_long_prose_is_kept():
    text = long_prose(random.Random(5), 1 << 19)
    assert compression_verdict(text, zstandard.ZstdCompressor(level=LEVEL))
    assert not compression_verdict(text[:1 << 18] * 2, zstandard.ZstdCompressor(level=LEVEL))


def test_token_counts_equal_plain_dynamic_programming():
    rng = random.Random(4)
    pieces = {"".join(rng.choices("abc", k=rng.randint(1, 4))).encode(): -rng.random() * 9 for _ in range(30)}
    pieces |= {MARK: -3.0, MARK + b"a": -2.0}
    words = {"".join(rng.choices("abcd", k=rng.randint(1, 12))).encode() for _ in range(300)}
    counter = TrieCounter(pieces)
    counter.add(words)
    for word in words:
        path = MARK + word
        best = [(0.0, 0)]
        for end in range(1, len(path) + 1):
            steps = [(best[end - 1][0] + counter.unknown, best[end - 1][1] + 1)]
            steps += [(best[k][0] + pieces[path[k:end]], best[k][1] + 1) for k in range(end) if path[k:end] in pieces]
            best.append(max(steps, key=lambda x: x[0]))
        assert counter.counts[word] == best[-1][1]


@pytest.fixture(scope="module")
def labeller():
    return train_labeller()


def test_blocks_of_broken_markup():
    page = "<ul><li>a<li>b &amp; c</ul><script>var x='</p>';</script><p><b>d\n\n e<br><p>f <!-- x --><a href='>'>g</a>"
    assert [text for _, text, _ in text_blocks(page)] == ["a", "b & c", "d e", "f g"]


def test_labeller_on_unseen_layouts(labeller):
    rng = random.Random(77)
    pages = [made_up_page(rng, WORDS) for _ in range(300)]
    found = label_pages(labeller, [text_blocks(page) for page, _ in pages])
    right = sum(int((a == np.array(b)).sum()) for a, (_, b) in zip(found, pages))
    assert right / sum(len(b) for _, b in pages) > 0.98


def test_main_text(spark, labeller):
    page = ("<html><body><nav><a href='/'>Home</a></nav><article><h1>A &lt;title&gt;</h1><p>First\n  text.</p></article>"
            "<div class='comments'><p>Me too</p></div><footer>Imprint</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    rows = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages, labeller).collect()}
    assert rows == {1: ("A <title>\nFirst text.", 21), 2: ("", 0), 3: ("", 0)}


def test_archive_round_trip(spark):
    htmls = ["<p>é\r\n\r\nWARC/1.1</p>", None, "", "same", "same", "same", "x" * 10000]
    pages = spark.createDataFrame([(k, f"http://h.example/{k}" if k else None, h) for k, h in enumerate(htmls)],
                                  "page_id long, url string, html string")
    path = tempfile.mkdtemp(prefix="tickflow-warc-") + "/archive"
    write_archives(pages, path)
    captures = read_captures(spark, path)
    stored = {r.response.uri: r for r in captures.collect()}
    assert stored["http://h.example/6"].response.payload == b"x" * 10000
    assert stored["http://h.example/6"].request.startswith("GET /6 HTTP/1.1")
    rows = {r.page_id: tuple(r)[1:] for r in capture_digests(captures).collect()}
    last = {(h or ""): k for k, h in enumerate(htmls)}
    for k, h in enumerate(htmls):
        data, first = (h or "").encode(), last[h or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert rows[k] == (len(data), digest, "response" if first == k else "revisit", None if first == k else first)


def test_mix_reaches_its_targets(spark):
    rng = random.Random(6)
    rows = [(k, rng.choice(["a", "b", "c", None]), rng.randint(0, 40)) for k in range(3000)] + [(9000, "tiny", 5), (9001, "zero", 0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = mixing_plan(sized, shards=8, block_docs=50).collect()
    taken, targets = Counter(), {}
    for r in plan:
        assert r.taken == r.size * len(r.shards) <= 3 * r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert len(plan) == len(rows) and targets["tiny"] == 15 and targets["zero"] == 0
    assert sum(targets.values()) == pytest.approx(sum(size for _, _, size in rows))
    assert all(abs(taken[s] - targets[s]) <= 40 for s in targets)
    assert sorted(map(str, plan)) == sorted(map(str, mixing_plan(sized, shards=8, block_docs=50).collect()))
    shards = Counter(s for r in plan for s in r.shards)
    assert len(shards) == 8 and max(shards.values()) < 2 * min(shards.values())
    docs = sized.selectExpr("doc_id", "source", "repeat('w ', int(size)) as text", "1 as taken")
    mixed = mixed_documents(docs, shards=8)
    assert mixed.columns == ["doc_id", "source", "text", "taken", "shard"] and mixed.count() > 0
    assert mixed_documents(docs.limit(0), shards=8).count() == 0
