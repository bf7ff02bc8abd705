"""A three-word language model as a trie of Elias-Fano levels.

Level 1 has the words, level 2 the words that follow each word, level 3 the words
that follow each pair. Monotone pointers tell where the successors of a word begin.
A third word is stored relative to its context: as its rank among the successors of
the second word, which is a far smaller number than the word's own. The search for
a triple therefore starts from the place where its last two words were found.
Log-probabilities are rounded to steps of 1/4096.
"""

from __future__ import annotations

import numpy as np

from tickflow.llm.elias_fano import EliasFano

_STEPS = 4096


def _rounded(log_probabilities: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-log_probabilities * _STEPS), 65535).astype(np.uint16)


class NgramTrie:
    """``pairs`` holds ``first word * n_words + second word``, rising.

    A triple is given by the places, among the pairs, of its first two words
    (``contexts``) and of its last two (``endings``); triples rise by context, then
    ending. The probabilities are base-10 logarithms, in the same order.
    """

    def __init__(self, n_words: int, pairs: np.ndarray, contexts: np.ndarray, endings: np.ndarray,
                 pair_scores: np.ndarray, triple_scores: np.ndarray):
        self.n_words = n_words
        begins = np.searchsorted(pairs, np.arange(n_words + 1) * n_words)
        self.pointers = EliasFano(begins, len(pairs) + 1)
        self.successors = EliasFano(pairs, n_words * n_words)
        second = pairs % n_words
        offsets = np.append(0, np.cumsum(begins[second + 1] - begins[second]))
        self.offsets = EliasFano(offsets, int(offsets[-1]) + 1)
        self.third_words = EliasFano(offsets[contexts] + endings - begins[second[contexts]], int(offsets[-1]) + 1)
        self.pair_scores, self.triple_scores = _rounded(pair_scores), _rounded(triple_scores)

    def scores(self, words: np.ndarray, before: np.ndarray, has_context: np.ndarray) -> np.ndarray:
        """The log-probability of each of ``words``, whose predecessors are ``before``.

        Where ``has_context`` is set, the word two places earlier counts too: the
        predecessor of the word before in the same array. All n-grams must be in the trie.
        """
        pair = self.successors.find(before * self.n_words + words)
        result = self.pair_scores[pair] / -_STEPS
        at = np.flatnonzero(has_context)
        rank = pair[at] - self.pointers[before[at]]
        triple = self.third_words.find(self.offsets[pair[at - 1]] + rank)
        result[at] = self.triple_scores[triple] / -_STEPS
        return result
