"""Repeated and missing ids, null columns and empty tables."""

from __future__ import annotations

import random

import pytest

from tickflow.llm.text_rules import quality_rules
from tickflow.llm.token_counts import token_counts
from tickflow.llm.toxicity import toxicity_scores, without_toxic_documents
from tickflow.llm.warc import base32_sha1, capture_digests, read_captures, write_archives
from tickflow.llm.weak_labels import quality_scores

PAGES = "page_id long, url string, html string"
DOCS = "doc_id long, text string, source string"
LABELS = "doc_id long, toxic int"


def test_every_page_is_one_capture_whatever_its_id(spark, tmp_path):
    rows = [(1, "u", "x"), (1, "u", "x"), (1, "u", "y"), (None, "v", "x"), (None, None, None), (7, "a", ""), (3, "a", "y")]
    pages = spark.createDataFrame(rows, PAGES)
    write_archives(pages, str(tmp_path / "a"))
    found = capture_digests(read_captures(spark, str(tmp_path / "a")))
    digests = {row.html or "": row.d for row in pages.select("html", base32_sha1(pages["html"].cast("binary")).alias("d")).collect()}
    assert sorted(((r.page_id or 0, r.payload_digest) for r in found.collect())) == sorted((p or 0, digests[h or ""]) for p, _, h in rows)
    assert sorted((r.payload_digest, r.refers_to) for r in found.where("record_type = 'revisit'").collect()) == sorted(
        [(digests["x"], 1), (digests["x"], 1), (digests["y"], 3), (digests[""], 7)])


def test_empty_archive(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "a"))
    assert read_captures(spark, str(tmp_path / "a")).isEmpty()


def test_quality_does_not_depend_on_the_partitions(spark):
    """The texts are made up of random letters."""
    chance = random.Random(2)
    texts = [" ".join("".join(chance.choices("abcdefg .", k=7)) for _ in range(chance.randint(1, 80))) for _ in range(300)]
    docs = spark.createDataFrame([(k, text, None) for k, text in enumerate(texts)], DOCS)
    one, other = (quality_scores(docs.repartition(n), sample_rows=100).orderBy("doc_id").collect() for n in (2, 7))
    assert one == other


@pytest.mark.parametrize("operator", [token_counts, quality_rules])
def test_no_documents(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).isEmpty()


def test_toxicity_without_documents_or_labels(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert toxicity_scores(docs, labels).isEmpty()
    some = spark.createDataFrame([(1, None, None), (None, "a", "s"), (None, "a", "s")], DOCS)
    assert [row.score for row in toxicity_scores(some, labels).collect()] == [0.0] * 3
    assert without_toxic_documents(some, labels).count() == 3
