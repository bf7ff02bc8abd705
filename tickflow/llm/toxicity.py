"""Toxicity scores from class-conditional Kneser-Ney models over words and word starts.

Two language models, one of toxic and one of ordinary text, give each word and
each word's first five letters a probability. Both discount their own counts and
give the freed mass to one shared lower-order model, which counts in how many
different texts a word occurs. Word starts also catch new words with a known stem.

Only words move the score whose numbers of texts differ between the classes by
more than chance explains, and that are several times likelier in one class. The
many others would add up to noise; in a large corpus nearly every word's numbers
differ by more than chance, if only a little.

The log-likelihood difference of a text, divided by its length to the power
0.75, is turned into a probability by a logistic curve. The curve is fitted on
labelled texts scored by models that did not see them.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import map_rows, stored, text_bytes

START = 5           # letters of a word start
DISCOUNT = 0.75
CLEAR = 20.0        # least log-likelihood ratio statistic of a word's text counts, one in 100,000 by chance
TELLING = 2.0       # least log-probability ratio of a word between the classes, a factor of 7.4
LENGTH_POWER = 0.75
THRESHOLD = 0.7
FOLDS = {"fold0": (1,), "fold1": (0,), "all": (0, 1)}  # the folds that texts of a fold, and all texts, are scored by
BROADCAST_LABELS = 1 << 22  # most labels, of 12 bytes each, that are sent to every executor
BROADCAST_PRINTS = 1 << 20  # most digests of toxic texts, of 32 bytes each, that are sent to every executor
_HELD_WORDS = 1 << 18  # distinct words counted in memory at once
_SLOTS = 1 << 26       # bits that tell which words may move the score
_PAGE = 1 << 15        # bits of one Spark bitmap

# Scripts written without blanks between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(r"[^\x00-@\[-`{-\xbf\u060c\u061b\u061f\u0964\u0965\u2000-\u206f\u3000-\u303f\uff00-\uff20" + _UNSPACED + "]+")
_PAIR = re.compile(f"(?=([{_UNSPACED}]{{2}}))")


def word_counts(text: bytes | None) -> tuple[Counter, int]:
    """How often each lower-cased word and word start occurs in a text, and the text's length.

    A word of more than five letters counts as itself and as its start. In
    scripts without blanks every pair of neighbouring letters counts as a word.
    The length is the number of letters and single blanks.
    """
    text = (text or b"").decode("utf-8", "replace").lower()
    words = _WORD.findall(text)
    counts = Counter(words)
    counts.update([word[:START] for word in words if len(word) > START])
    length = sum(map(len, words)) + len(words)
    if not text.isascii():
        pairs = _PAIR.findall(text)
        counts.update(pairs)
        length += len(pairs)
    return counts, length


def _count_words(rows):
    """(word, part, n, texts) of labelled texts, added up in memory; the empty word counts the texts themselves."""
    held: dict[int, tuple[Counter, Counter]] = {}

    def flush():
        for part, (n, texts) in held.items():
            for word, count in texts.items():
                yield word, part, n[word], count
        held.clear()

    for part, text in rows:
        n, texts = held.setdefault(part, (Counter(), Counter()))
        counts, _ = word_counts(text)
        n.update(counts)
        texts.update(counts.keys())
        texts[""] += 1
        if len(texts) > _HELD_WORDS:
            yield from flush()
    yield from flush()


def word_contrasts(counts: DataFrame, folds: dict[str, tuple[int, ...]]) -> list[Column]:
    """For each name, the log-probability ratio of a word between the classes, learned from the given folds.

    It is 0 for words whose text counts do not clearly differ or that are hardly
    likelier in one class, and for all words if a class has none.
    """
    def of_class(kind, toxic, learned):
        return sum((F.col(f"{kind}{2 * toxic + fold}") for fold in learned[1:]), F.col(f"{kind}{2 * toxic + learned[0]}"))

    is_word = F.col("word") != ""
    totals = counts.agg(*[total.alias(f"{name}_{kind}{toxic}") for name, learned in folds.items() for toxic in (0, 1)
                          for kind, total in [("words", F.sum(of_class("n", toxic, learned))),
                                              ("kinds", F.sum((of_class("n", toxic, learned) > 0).cast("long"))),
                                              ("seen", F.sum(F.when(is_word, of_class("texts", toxic, learned)))),
                                              ("texts", F.sum(F.when(~is_word, of_class("texts", toxic, learned))))]]).first()

    def surprise(found, expected):
        return F.when(found > 0, found * F.ln(found / expected)).otherwise(0.0)

    columns = []
    for name, learned in folds.items():
        words, kinds, seen, texts = ([totals[f"{name}_{kind}{toxic}"] or 0 for toxic in (0, 1)]
                                     for kind in ("words", "kinds", "seen", "texts"))
        if not all(words):
            columns.append(F.lit(0.0).alias(name))
            continue
        having = [of_class("texts", toxic, learned).cast("double") for toxic in (0, 1)]
        both = having[0] + having[1]
        differ = sum((surprise(having[c], both * (texts[c] / sum(texts)))
                      + surprise(texts[c] - having[c], (sum(texts) - both) * (texts[c] / sum(texts))) for c in (0, 1)), F.lit(0.0))
        ordinary, toxic = ((F.greatest(of_class("n", c, learned) - DISCOUNT, F.lit(0.0))
                            + both * (DISCOUNT * kinds[c] / sum(seen))) / words[c] for c in (0, 1))
        ratio = F.ln(toxic / ordinary)
        columns.append(F.when(is_word & (2 * differ >= CLEAR) & (F.abs(ratio) >= TELLING), ratio).otherwise(0.0).alias(name))
    return columns


def _slot_bits(words: DataFrame) -> bytes:
    """A bit for each possible end of a word's checksum, set if one of ``words`` has it."""
    slot = F.crc32(F.col("word").cast("binary")) % _SLOTS
    pages = (words.groupBy(F.floor(slot / _PAGE).cast("int").alias("page"))
             .agg(F.expr(f"bitmap_construct_agg(crc32(cast(word as binary)) % {_PAGE})").alias("bits")).collect())
    bits = bytearray(_SLOTS // 8)
    for page, part in pages:
        bits[page * _PAGE // 8:(page + 1) * _PAGE // 8] = part
    return bytes(bits)


def _text_evidence(docs: DataFrame, contrasts: DataFrame) -> DataFrame:
    """The log-likelihood difference of each row of ``docs (doc_id, held_out, print, text)`` over its length to the power 0.75.

    ``contrasts`` has a row per word that moves the score, and is joined with the
    words of each text. Words that it cannot have are left out before, by a
    bitmap of fixed size.
    """
    known = docs.sparkSession.sparkContext.broadcast(_slot_bits(contrasts))

    def known_words(rows):
        bits = known.value
        for *keys, text in rows:
            counts, length = word_counts(text)
            slots = ((word, n, crc32(word.encode()) % _SLOTS) for word, n in counts.items())
            yield *keys, length, [(word, n) for word, n, slot in slots if bits[slot >> 3] >> (slot & 7) & 1]

    keys = ["doc_id", "held_out", "print", "length"]
    counted = stored(map_rows(docs.select("doc_id", "held_out", "print", "text"), known_words,
                              "doc_id long, held_out boolean, print string, length long, words map<string,long>")
                     .withColumn("row", F.monotonically_increasing_id()), "known-words")
    scale = F.pow(F.greatest("length", F.lit(1)), F.lit(LENGTH_POWER))
    sums = (counted.select("row", F.explode("words").alias("word", "n")).join(contrasts, "word")
            .groupBy("row").agg(*[F.sum(F.col("n") * F.col(name)).alias(name) for name in FOLDS]))
    return (counted.select("row", *keys).join(sums, "row", "left")
            .select(*keys[:3], *[F.round(F.coalesce(name, F.lit(0.0)) / scale, 9).alias(name) for name in FOLDS]))


def _logistic_curve(x: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through binned class counts, with a weak prior on the slope."""
    slope, offset = 1.0, 0.0
    n = toxic + ordinary
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        w = n * p * (1 - p) + 1e-9
        gradient = np.array([((toxic - n * p) * x).sum() - 0.01 * slope, (toxic - n * p).sum() - 0.01 * offset])
        hessian = np.array([[(w * x * x).sum() + 0.01, (w * x).sum()], [(w * x).sum(), w.sum() + 0.01]])
        step = np.clip(np.linalg.solve(hessian, gradient), -2, 2)
        slope, offset = slope + step[0], offset + step[1]
        if np.abs(step).max() < 1e-6:
            break
    return max(slope, 0.0), offset


def text_print() -> Column:
    """A digest that only equal texts share; null for a null text."""
    return F.md5(F.col("text").cast("binary"))


def held_out():
    """Whether a document is kept from all fitting: crc32 of its id's text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def _scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``print`` (a digest of the text) and ``score`` of every row of ``docs (doc_id, text)``.

    All labelled rows that are not held out are learned from, but those with a
    null doc_id or label. A doc_id that is repeated in ``labels (doc_id, toxic)``
    is toxic if any of its rows says so. Without rows of both classes every score is 0.
    """
    docs = docs.select("doc_id", held_out().alias("held_out"), text_print().alias("print"), text_bytes())
    known = stored(labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                   .select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic")), "labelled-documents")
    fold = F.when(F.xxhash64("doc_id") % 2 == 0, 0).otherwise(1)
    if known.count() <= BROADCAST_LABELS:
        known = F.broadcast(known)  # or else the join shuffles all texts
    train = docs.where("not held_out").join(known, "doc_id").select((2 * F.col("toxic") + fold).alias("part"), "text")
    counts = stored(map_rows(train, _count_words, "word string, part int, n long, texts long").groupBy("word").agg(*[
        F.sum(F.when(F.col("part") == k, F.col(kind)).otherwise(0)).alias(f"{kind}{k}")
        for kind in ("n", "texts") for k in range(4)]), "word-counts")
    ordinary, toxic = counts.where("word = ''").agg(F.sum(F.expr("texts0 + texts1")), F.sum(F.expr("texts2 + texts3"))).first()
    if not ordinary or not toxic:
        return docs.select("doc_id", "held_out", "print", F.lit(0.0).alias("score"))
    contrasts = stored(counts.select("word", *word_contrasts(counts, FOLDS))
                       .where(" or ".join(f"{name} != 0" for name in FOLDS)), "word-contrasts")
    evidence = stored(_text_evidence(docs, contrasts), "text-evidence")

    unseen = F.round(F.when(fold == 0, F.col("fold0")).otherwise(F.col("fold1")), 2)
    bins = (evidence.where("not held_out").join(known, "doc_id").groupBy(unseen.alias("evidence"))
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")).toPandas())
    slope, offset = _logistic_curve(*(bins[c].to_numpy(float) for c in ("evidence", "toxic", "ordinary")))
    exponent = F.greatest(F.least(-(F.col("all") * float(slope) + float(offset)), F.lit(500.0)), F.lit(-500.0))
    return evidence.select("doc_id", "held_out", "print", (1 / (1 + F.exp(exponent))).alias("score"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every text of ``docs (doc_id, text)`` for toxicity as ``labels (doc_id, toxic)`` marks it.

    Returns one row per input row: ``doc_id``, ``held_out`` (the row is never
    learned from), ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).
    Null and empty texts get the score of a text without evidence. Repeated rows
    and rows without doc_id are scored like any other.
    """
    return (_scored(docs, labels).select("doc_id", "held_out", "score")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def without_toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose toxicity score is below ``threshold``, with all their columns; null texts stay."""
    toxic = stored(_scored(docs, labels).where(F.col("score") >= threshold).select("print").distinct(), "toxic-texts")
    if toxic.count() <= BROADCAST_PRINTS:
        toxic = F.broadcast(toxic)  # or else the join shuffles all texts
    return docs.join(toxic, text_print() == toxic["print"], "left_anti")
