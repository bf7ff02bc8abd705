"""Log-probabilities of texts under a three-word language model of the corpus.

1. Documents are packed into blocks of about a million words. A block keeps its
   texts as word numbers.
2. Every block sends its distinct words, pairs and triples, as hashes in Elias-Fano
   form, to the shards that count them. An n-gram goes to one shard by its hash, and
   a block sends it once with its count, so frequent n-grams make no hot shard.
3. The shards answer with the corpus counts, in the order in which they were asked.
4. Each block builds a trie of just the n-grams that its texts need, with smoothed
   probabilities, and looks its texts up in it. So no task holds the whole model.

A count is smoothed by the next shorter n-gram, which weighs as much as a fixed number
of further occurrences; single words are smoothed by one added occurrence each.
"""

from __future__ import annotations

import zlib
from operator import itemgetter

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.elias_fano import EliasFano
from tickflow.llm.ngram_trie import NgramTrie
from tickflow.llm.tables import map_rows, stored, text_bytes
from tickflow.llm.text_hashing import mix, word_hashes

BLOCK_WORDS = 1 << 20
SHARD_TOKENS = 1 << 21    # tokens of text whose n-grams one shard counts
PAIR_WEIGHT = 100.0       # occurrences that the probability of a word weighs in that of a pair
TRIPLE_WEIGHT = 50.0      # occurrences that the probability of a pair weighs in that of a triple
_END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text
_GRAM_BITS = 48           # of a pair's or triple's hash; two of them are taken for one with a chance of n / 2^48

BLOCK_SCHEMA = "block long, n_tokens long, n_learned long, doc_ids array<long>, held_out binary, lengths binary, vocabulary binary, words binary"
RESULT_SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
                 "score double")


def _pack(block_words: int):
    """Blocks of documents ``(doc_id, held_out, text)``."""
    def block(number, held):
        vocabulary, words = np.unique(np.concatenate([h for *_, hashes in held for h in (hashes, [_END])]), return_inverse=True)
        out, lengths = np.array([out for _, out, _ in held]), np.array([len(hashes) + 1 for *_, hashes in held])
        return (number, int(lengths.sum()), int(lengths[~out].sum()), [doc_id for doc_id, *_ in held],
                out.tobytes(), lengths.tobytes(), vocabulary.tobytes(), zlib.compress(words.astype("<u4").tobytes(), 1))

    def run(rows):
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for doc_id, out, text in rows:
            hashes = word_hashes(text.lower() if text else None)
            if held and size + len(hashes) > block_words:
                yield block(number, held)
                number, held, size = number + 1, [], 0
            held.append((doc_id, out, hashes))
            size += len(hashes) + 1
        if held:
            yield block(number, held)
    return run


class _Grams:
    """The distinct n-grams of a block."""

    def __init__(self, held_out: bytes, lengths: bytes, vocabulary: bytes, words: bytes):
        self.vocabulary = np.frombuffer(vocabulary, np.uint64)
        self.words = np.frombuffer(zlib.decompress(words), "<u4").astype(np.int64)
        self.lengths = np.frombuffer(lengths, np.int64)
        self.learned = np.repeat(~np.frombuffer(held_out, bool), self.lengths)
        n, end = len(self.vocabulary), np.searchsorted(self.vocabulary, _END)
        self.before = np.append(end, self.words[:-1])
        self.has_context = self.before != end
        self.pairs, self.pair_of = np.unique(self.before * n + self.words, return_inverse=True)
        at = np.flatnonzero(self.has_context)
        self.triples, self.triple_of = np.unique(self.pair_of[at - 1] * n + self.words[at], return_inverse=True)
        first, second = np.divmod(self.pairs, n)
        pair_hash = mix(self.vocabulary[first] * np.uint64(3) + self.vocabulary[second])
        context, third = np.divmod(self.triples, n)
        triple_hash = mix(pair_hash[context] * np.uint64(5) + self.vocabulary[third])
        self.hashes = np.concatenate([pair_hash, triple_hash]) >> np.uint64(64 - _GRAM_BITS)
        self.order = np.argsort(self.hashes, kind="stable")

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often the learned texts have each word, and each pair and triple in the order of their hashes."""
        grams = [np.bincount(of, learned, len(distinct)) for of, learned, distinct in (
            (self.pair_of, self.learned, self.pairs), (self.triple_of, self.learned[self.has_context], self.triples))]
        return np.bincount(self.words, self.learned, len(self.vocabulary)), np.concatenate(grams)[self.order]


def _small(counts: np.ndarray) -> bytes:
    return zlib.compress(counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _questions(shards: int):
    """For each block and shard the distinct n-grams whose hashes fall to the shard, and their counts in the block."""
    def run(rows):
        for block, *packed in rows:
            grams = _Grams(*packed)
            for kind, bits, hashes, counts in zip((1, 2), (64, _GRAM_BITS), (grams.vocabulary, grams.hashes[grams.order]), grams.counts()):
                width = -(-(1 << bits) // shards)
                bounds = np.searchsorted(hashes, np.array([k * width for k in range(1, shards)], np.uint64))
                for shard, (own, count) in enumerate(zip(np.split(hashes, bounds), np.split(counts, bounds))):
                    if len(own):
                        yield kind * shards + shard, block, EliasFano(own - np.uint64(shard * width), width).to_bytes(), _small(count)
    return run


def _count(frame):
    """The corpus counts of the n-grams of one shard, for each block that asked; ``kinds`` has how many are known at all."""
    asked = [EliasFano.mapped(data).values() for data in frame["grams"]]
    distinct, which = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(which, np.concatenate([_unpacked(data) for data in frame["counts"]]), len(distinct))
    bounds = np.cumsum([len(part) for part in asked])[:-1]
    frame["counts"] = [_small(part) for part in np.split(totals[which], bounds)]
    frame["kinds"] = [np.count_nonzero(totals)] + [0] * (len(frame) - 1)
    return frame[["shard", "block", "counts", "kinds"]]


def _score(all_words: int, kinds: int):
    unseen = all_words + kinds + 1

    def run(rows):
        for doc_ids, *packed, answers in rows:
            grams = _Grams(*packed)
            counts = np.concatenate([_unpacked(answer["counts"]) for answer in sorted(answers, key=itemgetter("shard"))])
            words = counts[:len(grams.vocabulary)]
            ordered = np.empty(len(grams.hashes))
            ordered[grams.order] = counts[len(words):]
            pairs, triples = ordered[:len(grams.pairs)], ordered[len(grams.pairs):]
            base = (words + 1) / unseen
            first, second = np.divmod(grams.pairs, len(words))
            of_pair = (pairs + PAIR_WEIGHT * base[second]) / (words[first] + PAIR_WEIGHT)
            contexts, endings = grams.triples // len(words), np.empty(len(triples), np.int64)
            endings[grams.triple_of] = grams.pair_of[grams.has_context]
            of_triple = (triples + TRIPLE_WEIGHT * of_pair[endings]) / (pairs[contexts] + TRIPLE_WEIGHT)
            trie = NgramTrie(len(words), grams.pairs, contexts, endings, np.log10(of_pair), np.log10(of_triple))

            starts = np.cumsum(grams.lengths) - grams.lengths
            per_text = [np.add.reduceat(values, starts) for values in (
                (words > 0)[grams.words].astype(np.int64), np.log10(base)[grams.words],
                trie.scores(grams.words, grams.before, grams.has_context))]
            held_out = np.frombuffer(packed[0], bool)
            known, base_score, score = (x.tolist() for x in per_text)
            yield from zip(doc_ids, held_out.tolist(), grams.lengths.tolist(), known, [all_words] * len(known), base_score, score)
    return run


def text_log_probabilities(docs: DataFrame, held_out: Column, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Score all texts of ``docs (doc_id, text)`` under a model of those for which ``held_out`` is not true.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and
    one end), ``n_known`` (tokens that the learned texts have), ``train_tokens``
    (tokens of all learned texts), ``base_score`` (base-10 log-probability if words
    were independent, with one added occurrence each) and ``score`` (the model's).
    Words are separated by ASCII white space; A-Z are lower-cased.

    Null and empty texts consist of their end. Repeated rows and rows without doc_id
    count like any other. If nothing is learned, all words are equally unlikely. An
    empty table gives an empty result. Memory is bounded by a block, or the longest text.
    """
    chosen = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), text_bytes())
    blocks = stored(map_rows(chosen, _pack(block_words), BLOCK_SCHEMA, rows_per_batch=1), "text-blocks")
    packed = ["held_out", "lengths", "vocabulary", "words"]
    tokens, learned = blocks.agg(F.sum("n_tokens"), F.sum("n_learned")).first()
    if tokens is None:
        return docs.sparkSession.createDataFrame([], RESULT_SCHEMA)
    shards = -(-tokens // SHARD_TOKENS)
    questions = map_rows(blocks.select("block", *packed), _questions(shards),
                         "shard int, block long, grams binary, counts binary", rows_per_batch=1)
    answers = stored(questions.groupBy("shard").applyInPandas(_count, "shard int, block long, counts binary, kinds long"), "ngram-counts")
    kinds = answers.where(F.col("shard") < 2 * shards).agg(F.sum("kinds")).first()[0]
    answered = answers.groupBy("block").agg(F.collect_list(F.struct("shard", "counts")).alias("answers"))
    return map_rows(blocks.join(answered, "block").select("doc_ids", *packed, "answers"), _score(learned, kinds), RESULT_SCHEMA)

