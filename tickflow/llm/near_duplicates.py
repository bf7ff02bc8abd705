"""Near-duplicate groups by SuperMinHash signatures, banding and verified links.

1. Each text becomes the set of its word shingles. Texts with equal sets form
   one class at once, so a text copied a million times costs one signature row
   from here on.
2. SuperMinHash signs each class. Every shingle ranks all signature slots by
   its own random permutation and offers ``rank + fraction`` to each slot; a
   slot keeps the least offer. A shingle stops as soon as its next rank exceeds
   every kept offer, so long texts need only a few ranks per shingle.
3. Bands of slots put similar classes into common buckets. In each bucket every
   member is compared with the hub, the member with the least share of shingles
   that no other candidate has: among edited copies, that is the one nearest to
   their original. Verified links are merged.
4. Where a bucket still holds several components, the members outside its largest
   component are compared with all members they are not yet connected with, but
   for pairs that can't be similar: shingles that occur nowhere else bound what
   two sets can have in common, and short bit prints of the sets bound from below
   how much they differ. Pairs that share a component add no link.
5. Every comparison uses the full shingle sets.

A pair at the similarity threshold 0.8 is missed by all 28 bands of 5 slots
with a probability below 0.00002.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.components import connected_components
from tickflow.llm.tables import map_rows, stored, text_bytes
from tickflow.llm.text_hashing import mix, shingle_set

BANDS = 28
SLOTS_PER_BAND = 5
_BLOCK = 8192


def superminhash(elements: np.ndarray, slots: int) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes, as integers ``rank * 2^32 + fraction``."""
    best = np.full(slots, np.iinfo(np.uint64).max, np.uint64)
    half = np.uint64(32)
    for start in range(0, len(elements), _BLOCK):
        state = elements[start:start + _BLOCK]
        rows = np.arange(len(state))
        order = np.tile(np.arange(slots, dtype=np.uint16), (len(state), 1))
        for rank in range(slots):
            if rank > int(best.max() >> half):
                break
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            pick = rank + ((state >> half) * np.uint64(slots - rank) >> half).astype(np.int64)
            slot = order[rows, pick]
            order[rows, pick] = order[:, rank]
            np.minimum.at(best, slot, (state & np.uint64(0xFFFFFFFF)) | np.uint64(rank << 32))
    return best


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One signed 64-bit bucket key per band; keys of different bands differ."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in signature.reshape(bands, -1).T:
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + column)
    return keys.view(np.int64)


def _sign(size: int, bands: int, slots_per_band: int):
    def run(rows):
        for doc_id, text in rows:
            elements = shingle_set(text, size)
            if len(elements):
                digest = hashlib.blake2b(elements.tobytes(), digest_size=16).digest()
                keys = band_keys(superminhash(elements, bands * slots_per_band), bands)
                yield doc_id, len(elements), digest, keys.tolist()
            else:
                yield doc_id, 0, None, None
    return run


def _sets(size: int):
    def run(rows):
        for doc_id, text in rows:
            yield doc_id, shingle_set(text, size).tobytes()
    return run


def parity_print(elements: np.ndarray, size: int) -> np.ndarray:
    """A bit array over hashed places, at least four times ``size`` long: 1 where an odd number of elements falls.

    Two sets differ in at least as many elements as their prints differ in bits.
    """
    bits = max(6, int(4 * size).bit_length())
    places = np.bincount((elements >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.packbits((places & 1).astype(np.uint8)).view(np.int64)


def _overlaps(rows):
    for a, b, one, two in rows:
        one, two = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
        places = parity_print(two, len(one))
        short, long = (one, two) if len(one) <= len(two) else (two, one)
        at = np.searchsorted(long, short)
        at[at == len(long)] = 0
        shared = int(np.count_nonzero(long[at] == short))
        yield a, b, shared, len(one) + len(two) - shared, places.tolist()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    bands: int = BANDS, slots_per_band: int = SLOTS_PER_BAND) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (the smallest doc_id reachable over links) and ``kept``
    (whether it is that document). Words are compared with A-Z lower-cased; a
    text with fewer words than a shingle is one shingle.

    Null, empty and blank texts have no shingles and stay alone. Repeated rows
    of one doc_id each get the same result. A row without doc_id is linked
    with nothing: its component is null and it is kept. An empty table gives an
    empty result.
    """
    docs = docs.select("doc_id", text_bytes())
    prints = stored(
        map_rows(docs, _sign(shingle_words, bands, slots_per_band),
                 "doc_id long, n_shingles long, digest binary, bands array<long>"), "signatures")
    classes = stored(
        prints.where("doc_id is not null and digest is not null").groupBy("digest")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
        .select("digest", "first.*"), "copy-classes")
    members = classes.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket"), "shared-buckets")

    sets = stored(
        map_rows(docs.join(members.select("doc_id").distinct(), "doc_id"), _sets(shingle_words),
                 "doc_id long, elements binary").dropDuplicates(["doc_id"]), "shingle-sets")
    members = stored(_with_hubs(members, sets), "bucket-hubs")
    starred = members.where("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    similar = f"100 * shared >= {percent} * total"
    with_hubs = stored(_compared(starred, sets), "hub-overlaps")
    links = with_hubs.where(similar).select("a", "b")
    groups = connected_components(links)
    rest = stored(_unconnected(members, with_hubs, groups, percent), "open-pairs")
    more = stored(_compared(rest, sets).where(similar).select("a", "b"), "more-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    found = (classes.join(groups, classes.doc_id == groups.node, "left")
             .select("digest", F.coalesce("component", "doc_id").alias("class_component")))
    result = prints.select("doc_id", "n_shingles", "digest").join(found, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_component", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _with_hubs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``common`` (how many of the member's shingles another candidate has) and each bucket's ``hub``."""
    lone = (sets.mapInArrow(_shingle_rows, "doc_id long, shingle long").groupBy("shingle")
            .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
            .groupBy("doc_id").agg(F.count("*").alias("lone")))
    members = members.join(lone, "doc_id", "left").withColumn("common", F.col("n_shingles") - F.coalesce("lone", F.lit(0)))
    hubs = members.groupBy("bucket").agg(F.min(F.struct((1 - F.col("common") / F.col("n_shingles")).alias("lone"), "doc_id")).alias("hub"))
    return members.drop("lone").join(hubs.select("bucket", F.col("hub.doc_id").alias("hub")), "bucket")


def _shingle_rows(batches):
    for batch in batches:
        for doc_id, elements in zip(batch.column(0).to_pylist(), batch.column(1)):
            shingles = np.frombuffer(elements.as_py(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shingles), doc_id)), pa.array(shingles)], ["doc_id", "shingle"])


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For each pair, the sizes of the intersection and the union of the full sets, and the print of ``b`` on the scale of ``a``."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("one"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("two"))
    both = pairs.join(two, "b").join(one, "a").select("a", "b", "one", "two")
    return map_rows(both, _overlaps, "a long, b long, shared long, total long, places array<long>")


def _unconnected(members: DataFrame, with_hubs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a bucket but no component yet and were not compared with the bucket's hub.

    All such pairs have a member outside the bucket's largest component, so only
    those members look for partners. Two sets share no more than the lesser of
    what each shares with the hub, and the lesser of their other common shingles.
    They differ in no fewer shingles than their prints differ in bits. Where
    either rules out the similarity, they are not paired.
    """
    placed = (members.where("n > 2").join(groups, members.doc_id == groups.node, "left")
              .select("bucket", "doc_id", "n_shingles", "common", "hub", F.coalesce("component", "doc_id").alias("component")))
    counts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = (counts.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                            F.count("*").alias("components")).where("components > 1"))
    of_hub = with_hubs.select(F.col("a").alias("hub"), F.col("b").alias("doc_id"), F.col("shared").alias("of_hub"), "places")
    placed = placed.join(largest.select("bucket"), "bucket").join(of_hub, ["hub", "doc_id"])
    seekers = placed.join(largest, "bucket").where("component <> largest")
    a, b = seekers.alias("a"), placed.alias("b")
    most = F.least("a.of_hub", "b.of_hub") + F.least(F.col("a.common") - F.col("a.of_hub"), F.col("b.common") - F.col("b.of_hub"))
    both = F.col("a.n_shingles") + F.col("b.n_shingles")
    apart = F.aggregate(F.zip_with("a.places", "b.places", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, k: n + k)
    possible = (100 * most >= percent * (both - most)) & ((100 + percent) * apart <= (100 - percent) * both)
    return (a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.component") != F.col("b.component")) & possible)
            .select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).distinct())


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document left of each group of near duplicates, with all their columns."""
    dropped = stored(near_duplicates(docs, shingle_words, percent).where("not kept").select("doc_id"), "dropped-documents")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
