"""Token counts of whole texts under a unigram vocabulary.

Texts are cut into pre-tokens (words with a leading word mark). The distinct
pre-tokens of a run of texts form a trie; its branches are walked depth first,
and the forward scores of the best segmentation are computed once per shared
prefix. Every terminal keeps its token count, and a text's count is the sum
over its words.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame

from tickflow.llm.tables import map_rows, text_bytes

MARK = "▁".encode()
_RUN = 1 << 22      # bytes of text whose words share one trie
_REMEMBERED = 500_000  # words whose counts are kept from one trie to the next


def unigram_pieces(model_file: str) -> dict[bytes, float]:
    """Pieces of a sentencepiece vocabulary with log-probabilities.

    Files made for pair merging hold merge ranks instead of probabilities. The
    pieces then get Zipf probabilities by rank: ``1 / (rank + 1)``, scaled to 1.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ids.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / (rank + 1) for rank in range(len(ids))))
    return {model.id_to_piece(i).encode(): -math.log(rank + 1) - total for rank, i in enumerate(ids)}


class TrieCounter:
    """Counts the tokens of words; unknown characters cost one token per byte."""

    def __init__(self, pieces: dict[bytes, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10
        self.counts: dict[bytes, int] = {}

    def add(self, words: set[bytes]) -> None:
        """Count the new words in trie order, going back to the fork from one word to the next."""
        if len(self.counts) > _REMEMBERED:
            self.counts = {}
        pieces, longest, unknown = self.pieces, self.longest, self.unknown
        scores, tokens, before = [0.0], [0], b""
        for word in sorted(words - self.counts.keys()):
            path = MARK + word
            fork = 0
            top = min(len(path), len(before))
            while fork < top and path[fork] == before[fork]:
                fork += 1
            del scores[fork + 1:], tokens[fork + 1:]
            for end in range(fork + 1, len(path) + 1):
                best, n = scores[end - 1] + unknown, tokens[end - 1] + 1
                for start in range(max(0, end - longest), end):
                    score = pieces.get(path[start:end])
                    if score is not None and scores[start] + score > best:
                        best, n = scores[start] + score, tokens[start] + 1
                scores.append(best)
                tokens.append(n)
            before = path
            self.counts[word] = tokens[-1]

    def count(self, texts: list[list[bytes]]) -> list[int]:
        words = set().union(*texts)
        self.add(words)
        return [sum(map(self.counts.__getitem__, text)) for text in texts]


def token_counts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every text of ``docs (doc_id, text)``.

    ``model_file`` is a sentencepiece vocabulary; by default the one in the
    folder that TOKENIZER_DIR names. Null, empty and blank texts have no
    tokens. Repeated rows and rows without doc_id are counted like any other.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = docs.sparkSession.sparkContext.broadcast(unigram_pieces(path))

    def run(rows):
        counter = TrieCounter(pieces.value)
        ids, texts, size = [], [], 0

        def flush():
            for doc_id, text, n in zip(ids, texts, counter.count(texts)):
                yield doc_id, len(text), n

        for doc_id, text in rows:
            ids.append(doc_id)
            texts.append((text or b"").split())
            size += len(text or b"")
            if size > _RUN:
                yield from flush()
                ids, texts, size = [], [], 0
        if ids:
            yield from flush()

    return map_rows(docs.select("doc_id", text_bytes()), run, "doc_id long, n_words long, n_tokens long")
