"""Benchmark passages in documents, found with column expressions only.

1. Gate: a window that is similar to a benchmark item shares a five-word shingle
   with some item. Such shingles fix where windows of an item's length have to
   start; all other text is left out without loss.
2. SimHash: each window and each item gets a 64-bit fingerprint of its words.
3. Multi-index Hamming search: a fingerprint has eight blocks of eight bits. Two
   fingerprints that differ in at most 15 bits differ in at most one bit of some
   block, so items are indexed under each block and its eight neighbours, and
   every pair within the radius meets in an equi-join.
4. Candidates are verified by the exact similarity of their five-word shingles,
   each weighted by how often it occurs: shared weight by total weight.

At a similarity of 0.8 fingerprints differ in about 7 bits, with a standard
deviation under 3.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import stored

SHINGLE = 5
RADIUS = 15
_BLOCKS = 8


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words; none if there are fewer words."""
    starts = F.sequence(F.lit(0), F.size(words) - SHINGLE)
    hashes = F.transform(starts, lambda k: F.xxhash64(*[F.get(words, k + j) for j in range(SHINGLE)]))
    return F.when(F.size(words) >= SHINGLE, hashes).otherwise(F.array().cast("array<bigint>"))


def _fingerprinted(df: DataFrame, words: str) -> DataFrame:
    """Add the SimHash of a word array: 64 bits, each set if most words' hashes have it set."""
    def bit(k):
        ones = F.aggregate("word_hashes", F.lit(0), lambda n, h: n + F.getbit(h, k).cast("int"))
        return F.when(ones * 2 > F.size("word_hashes"), F.call_function("shiftleft", F.lit(1).cast("long"), k)).otherwise(
            F.lit(0).cast("long"))

    bits = F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda found, k: found.bitwiseOR(bit(k)))
    return (df.withColumn("word_hashes", F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn("fingerprint", bits).drop("word_hashes"))


def _block(fingerprint: Column, k: Column) -> Column:
    return F.call_function("shiftrightunsigned", fingerprint, k * 8).bitwiseAND(F.lit(255)).cast("int")


def _weighted(shingles: Column) -> Column:
    """Shingles made distinct by how often they have occurred before, so that set sizes are weights."""
    counted = F.transform(shingles, lambda x, i: F.xxhash64(
        x, F.size(F.filter(F.slice(shingles, F.lit(1), i + 1), lambda y: y == x))))
    plain = F.transform(shingles, lambda x: F.xxhash64(x, F.lit(1)))
    return F.when(F.size(F.array_distinct(shingles)) == F.size(shingles), plain).otherwise(counted)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Where texts of ``docs (doc_id, text)`` contain items of ``benchmark (item_id, text)``.

    Returns one row per document and item: ``doc_id``, ``item_id``, ``start``
    (first word of the most similar window, from 0), ``n_words`` and
    ``similarity``. Words are compared in lower case.

    Null and blank texts and rows without doc_id match nothing. Items with fewer
    than five words can't be told from chance and match nothing. Items with
    equal texts are all reported. Repeated rows of a document are reported once.
    """
    items = (benchmark.select("item_id", _words("text").alias("item_words")).where(F.size("item_words") >= SHINGLE))
    items = _fingerprinted(items, "item_words").withColumn("item_shingles", _shingles(F.col("item_words")))
    items = stored(items.select("item_id", F.size("item_words").cast("int").alias("n_words"), "fingerprint", "item_shingles"),
                   "benchmark-items")
    gates = stored(items.select("n_words", F.posexplode("item_shingles").alias("item_pos", "shingle")).distinct(),
                   "benchmark-shingles")

    words = docs.where("doc_id is not null and text is not null").select("doc_id", _words("text").alias("words"))
    found = words.select("doc_id", F.size("words").alias("doc_words"), F.posexplode(_shingles(F.col("words"))).alias("pos", "shingle"))
    starts = (found.join(gates, "shingle")
              .select("doc_id", F.greatest(F.lit(0), F.least(F.col("pos") - F.col("item_pos"), F.col("doc_words") - F.col("n_words")))
                      .alias("start"), "n_words").distinct())
    starts = stored(starts, "window-starts").groupBy("doc_id").agg(F.collect_set(F.struct("start", "n_words")).alias("windows"))

    texts = docs.select("doc_id", "text").join(starts, "doc_id").select("doc_id", _words("text").alias("words"), "windows")
    windows = texts.select("doc_id", "words", F.explode("windows").alias("w")).select(
        "doc_id", "w.*", F.slice("words", F.col("w.start") + 1, F.col("w.n_words")).alias("window_words"))
    windows = stored(_fingerprinted(windows, "window_words").select(
        "doc_id", "start", "n_words", "fingerprint", _shingles(F.col("window_words")).alias("shingles")), "windows")

    blocks = F.explode(F.sequence(F.lit(0), F.lit(_BLOCKS - 1)))
    near = F.explode(F.array(F.lit(0), *[F.lit(1 << k) for k in range(8)]))
    index = (items.select("*", blocks.alias("block")).select("*", near.alias("flip"))
             .select("item_id", F.col("fingerprint").alias("item_fingerprint"), "item_shingles", F.col("n_words").alias("item_n"),
                     "block", _block(F.col("fingerprint"), F.col("block")).bitwiseXOR(F.col("flip")).alias("key")))
    probes = windows.select("*", blocks.alias("block")).withColumn("key", _block(F.col("fingerprint"), F.col("block")))
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS
    same = (probes["block"] == index["block"]) & (probes["key"] == index["key"]) & (F.col("n_words") == F.col("item_n"))
    pairs = probes.join(index, same & close)

    a, b = _weighted(F.col("shingles")), _weighted(F.col("item_shingles"))
    shared = F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))
    return (pairs.withColumn("similarity", shared).where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("start"), "n_words")).alias("best"))
            .select("doc_id", "item_id", (-F.col("best")["col2"]).alias("start"), "best.n_words", "best.similarity"))


def without_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain no item of ``benchmark``, with all their columns."""
    leaked = stored(benchmark_leaks(docs, benchmark, similarity).select("doc_id").distinct(), "leaky-documents")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
