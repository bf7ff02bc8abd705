"""Removal of passages that repeat across or within documents, by whole lines.

The lines of all documents form sequences of line ids. In the suffix array of
these sequences, suffixes that begin with the same lines stand next to each
other, in an interval with a common prefix. Prefix doubling finds the
intervals: in round k, suffixes have the same rank if their first 2^k lines
agree, and pairing a suffix's rank with that of the suffix 2^k lines further on
gives the ranks of the next round. A suffix whose prefix occurs nowhere else
leaves at once, so all rounds but the first work on repeated text only, and no
round needs the suffixes in one place.

Every passage of at least ``least_words`` words is looked up as the pair of
ranks that covers it. The first suffix of its interval in document order is the
original, the others are later copies. Copies that overlap add up to the maximal
repeated run: passages are measured forwards from each first line and backwards
from each last line, so that a run is covered from end to end.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import map_rows, stored, text_bytes

_SPACE = " \t\n\v\f\r"


def passage_lengths(words: list[int], least_words: int) -> list[list[int]]:
    """For each line, the lengths in lines of the passages to look up from there.

    A passage is the shortest with ``least_words`` words from its first line on,
    or the shortest up to its last line.
    """
    total = np.concatenate(([0], np.cumsum(words, dtype=np.int64)))
    lengths: list[list[int]] = [[] for _ in words]
    ends = np.searchsorted(total, total[:-1] + least_words)
    for first, end in enumerate(ends.tolist()):
        if end <= len(words):
            lengths[first].append(end - first)
    begins = np.searchsorted(total, total[1:] - least_words, side="right") - 1
    for last, first in enumerate(begins.tolist()):
        if first >= 0 and last + 1 - first not in lengths[first]:
            lengths[first].append(last + 1 - first)
    return lengths


def _lines(least_words: int):
    def run(rows):
        for doc_id, text in rows:
            lines = [words for line in (text or b"").split(b"\n") if (words := line.split())]
            lengths = passage_lengths([len(words) for words in lines], least_words)
            for pos, words in enumerate(lines):
                digest = hashlib.blake2b(b" ".join(words), digest_size=8).digest()
                yield doc_id, pos, int.from_bytes(digest, "little", signed=True), lengths[pos]
    return run


def _repeated(suffixes: DataFrame) -> DataFrame:
    """Suffixes whose rank another suffix has too."""
    return suffixes.join(suffixes.groupBy("rank").count().where("count > 1").select("rank"), "rank")


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Later copies of passages of whole lines with at least ``least_words`` words.

    Returns ``doc_id``, ``pos`` (first line) and ``n_lines``, where lines are
    counted from 0 and blank lines do not count; passages may overlap. The copy
    with the smallest doc_id and position is the original and is not returned.
    """
    lines = map_rows(docs.where("doc_id is not null").select("doc_id", text_bytes()), _lines(least_words),
                     "doc_id long, pos int, rank long, lengths array<int>")
    ranks = stored(_repeated(stored(lines, "lines")).groupBy("doc_id", "pos")
                   .agg(F.min("rank").alias("rank"), F.min("lengths").alias("lengths")), "line-ranks")
    longest = ranks.agg(F.max(F.array_max("lengths"))).first()[0] or 0
    copies, size = [], 1
    while True:
        copies.append(_later_copies(ranks, size))
        if 2 * size > longest:
            return reduce(DataFrame.union, copies)
        ahead = ranks.select("doc_id", (F.col("pos") - size).alias("pos"), F.col("rank").alias("next"))
        doubled = ranks.join(ahead, ["doc_id", "pos"]).select(
            "doc_id", "pos", F.xxhash64("rank", "next").alias("rank"), "lengths")
        ranks = stored(_repeated(stored(doubled, "line-ranks")), "line-ranks")
        size *= 2


def _later_copies(ranks: DataFrame, size: int) -> DataFrame:
    """Passages of ``size`` to ``2 * size - 1`` lines that an earlier suffix begins with."""
    passages = ranks.select("doc_id", "pos", "rank", F.explode("lengths").alias("n_lines")).where(
        F.col("n_lines").between(size, 2 * size - 1))
    ends = ranks.select("doc_id", F.col("pos").alias("end"), F.col("rank").alias("end_rank"))
    passages = (passages.withColumn("end", F.col("pos") + F.col("n_lines") - size).join(ends, ["doc_id", "end"])
                .select("doc_id", "pos", "n_lines", F.xxhash64("n_lines", "rank", "end_rank").alias("interval")))
    originals = (passages.groupBy("interval").agg(F.min(F.struct("doc_id", "pos")).alias("original"), F.count("*").alias("n"))
                 .where("n > 1").select("interval", "original"))
    return (passages.join(originals, "interval").where(F.struct("doc_id", "pos") != F.col("original"))
            .select("doc_id", "pos", "n_lines"))


def without_lines(text: str, passages: list[tuple[int, int]]) -> str:
    """The text without the given passages ``(first line, number of lines)``; blank lines do not count."""
    gone = {pos for first, n in passages for pos in range(first, first + n)}
    kept, pos = [], 0
    for line in text.split("\n"):
        if not line.strip(_SPACE):
            kept.append(line)
            continue
        if pos not in gone:
            kept.append(line)
        pos += 1
    return "\n".join(kept)


def remove_repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Cut later copies of repeated passages out of ``docs (doc_id, text, ...)``.

    Returns the rows and columns of ``docs`` with the copies cut out of
    ``text``. Passages consist of whole lines and have at least ``least_words``
    words; shorter repeats, such as licence or navigation lines, stay. A
    document all of whose lines are copies keeps its row with what is left,
    which may be an empty text.

    Null texts stay null. Rows without doc_id are neither cut nor looked at.
    Rows that share a doc_id count as one document, whose text they should
    share. An empty table gives an empty result.
    """
    cuts = repeated_passages(docs, least_words).groupBy("doc_id").agg(
        F.collect_set(F.struct("pos", "n_lines")).alias("cuts"))

    @F.udf("string", useArrow=True)
    def cut(text, cuts):
        if text is None or cuts is None:
            return text
        return without_lines(text, [(c["pos"], c["n_lines"]) for c in cuts])

    documents = docs.select("doc_id", F.struct("*").alias("document")).join(cuts, "doc_id", "left")
    text = cut("document.text", "cuts")
    return documents.select(*[text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])
