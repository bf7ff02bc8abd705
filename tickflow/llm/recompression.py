"""Grammars by recompression, and longest common extensions read from them.

A sequence is shortened round by round. Block compression replaces every stretch
of one repeated symbol by a single symbol. Pair compression splits the alphabet
into left and right symbols and replaces every left symbol that stands before a
right one, together with it. Equal parts of the sequence are cut alike, but for
one symbol at each end. So two places are compared by climbing from level to
level, skipping at most one symbol on each, and by descending to the first
difference: a few steps however long the common part is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickflow.llm.text_hashing import mix


@dataclass
class Level:
    """One level: its symbols, and how they are joined on the next level.

    ``starts`` has the first position of each joined symbol and ``parent`` the
    joined symbol of each position. ``right`` tells which positions hold right
    symbols; it is None where blocks were joined.
    """

    symbols: np.ndarray
    starts: np.ndarray
    parent: np.ndarray
    right: np.ndarray | None

    def mirrored(self) -> Level:
        """The same level for the reversed sequence."""
        ends = np.append(self.starts[1:], len(self.symbols))
        return Level(self.symbols[::-1], (len(self.symbols) - ends)[::-1], (len(self.starts) - 1 - self.parent)[::-1],
                     None if self.right is None else ~self.right[::-1])


def _join(symbols: np.ndarray, follows: np.ndarray, names: np.ndarray, right: np.ndarray | None, unused: int):
    """A level, and the next one's symbols: positions that ``follows`` marks join the symbol before.

    Joined symbols are named by ``names``, one value each; the others stay as they are.
    """
    starts = np.flatnonzero(~follows)
    level = Level(symbols, starts, np.cumsum(~follows) - 1, right)
    joined = np.flatnonzero(np.diff(np.append(starts, len(symbols))) > 1)
    shorter = symbols[starts]
    shorter[joined] = unused + np.unique(names, return_inverse=True)[1]
    return level, shorter


def _compress_blocks(symbols: np.ndarray, unused: int):
    follows = np.append(False, symbols[1:] == symbols[:-1])
    starts = np.flatnonzero(~follows)
    lengths = np.diff(np.append(starts, len(symbols)))
    names = (symbols[starts] * (len(symbols) + 1) + lengths)[lengths > 1]
    return _join(symbols, follows, names, None, unused)


def _compress_pairs(symbols: np.ndarray, unused: int, turn: int):
    right = (mix(symbols.astype(np.uint64) + np.uint64(turn << 40)) & np.uint64(1)).astype(bool)
    if np.count_nonzero(right[:-1] & ~right[1:]) > np.count_nonzero(~right[:-1] & right[1:]):
        right = ~right
    follows = np.append(False, ~right[:-1] & right[1:])
    second = np.flatnonzero(follows)
    return _join(symbols, follows, symbols[second - 1] * unused + symbols[second], right, unused)


def recompress(sequence: np.ndarray) -> list[Level]:
    """The grammar of a sequence of symbols (integers from 0), whose first and last symbol occur nowhere else."""
    levels: list[Level] = []
    symbols, unused, turn = sequence.astype(np.int64), int(sequence.max()) + 1, 0
    while len(symbols) > 1:
        turn += 1
        level, shorter = _compress_blocks(symbols, unused)
        if len(shorter) == len(symbols):
            level, shorter = _compress_pairs(symbols, unused, turn)
        if len(shorter) < len(symbols):
            levels.append(level)
            symbols, unused = shorter, max(unused, int(shorter.max()) + 1)
    return levels


def common_extensions(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of different positions, how many symbols from there on are equal."""
    query, i, j = np.arange(len(a)), a.copy(), b.copy()
    stopped = []
    for level in levels:
        equal = level.symbols[i] == level.symbols[j]
        if level.right is None:
            ends = np.append(level.starts[1:], len(level.symbols))
            rest_i, rest_j = ends[level.parent[i]] - i, ends[level.parent[j]] - j
            step = np.where(equal, np.minimum(rest_i, rest_j), 0)
            climbs = equal & (rest_i == rest_j)
        else:
            step, climbs = (equal & level.right[i]).astype(np.int64), equal
        i, j = i + step, j + step
        stopped.append((query[~climbs], i[~climbs], j[~climbs]))
        query, i, j = query[climbs], level.parent[i[climbs]], level.parent[j[climbs]]
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        if len(query):
            lengths = np.diff(np.append(level.starts, len(level.symbols)))
            step = np.minimum(lengths[i], lengths[j]) if level.right is None else 1
            i, j = level.starts[i], level.starts[j]
            step = np.where(level.symbols[i] == level.symbols[j], step, 0)
            i, j = i + step, j + step
        query, i, j = (np.concatenate(parts) for parts in zip((query, i, j), stopped[depth]))
    found = np.empty(len(a), np.int64)
    found[query] = i
    return found - a
