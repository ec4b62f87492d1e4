"""A compressed full-text index over sequences of words.

The Burrows-Wheeler transform of the text is held in a wavelet matrix: one bit vector per bit of
the word numbers, packed 64 to a machine word, with a running count per machine word. Backward
search finds all places of a pattern by reading it from its last word to its first, for many
patterns at once.
"""

from __future__ import annotations

import numpy as np

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


class _Bits:
    """A bit vector that counts its ones up to any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.packed = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.packed), dtype=np.int64)[:-1]]).astype(np.int32)

    def ones(self, end: np.ndarray) -> np.ndarray:
        word = end >> 6
        below = ~(_ALL << (end & 63).astype(np.uint64))
        return self.before[word] + np.bitwise_count(self.packed[word] & below)


class WordIndex:
    """An index of ``sequences`` for patterns of up to ``longest`` words.

    ``weights`` says how many copies each sequence stands for. Patterns are stretches of the
    indexed text, given by position; see ``repeated``.
    """

    def __init__(self, sequences: list[np.ndarray], weights: np.ndarray, longest: int):
        lengths = np.array([len(s) + 1 for s in sequences])
        self.starts = np.cumsum(lengths) - lengths
        end = np.zeros(1, dtype=np.uint64)
        words = np.concatenate([x for s in sequences for x in (s, end)])
        alphabet, text = np.unique(words, return_inverse=True)
        # Number 0 ends every sequence and is in no pattern.
        stops = self.starts + lengths - 1
        text = text + 1
        text[stops] = 0
        self.text, n = text, len(text)

        # Order the suffixes by their first ``longest`` words, doubling the compared length each time.
        # Backward search only needs that much: it never compares beyond the pattern.
        rank, compared = text.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while compared < longest:
            after = np.zeros(n, dtype=np.int64)
            after[:-compared] = rank[compared:] + 1
            key = rank * (n + len(alphabet) + 2) + after
            order = np.argsort(key, kind="stable")
            ranked = key[order]
            rank = np.empty(n, dtype=np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
            compared *= 2

        self.weight = np.concatenate([[0], np.cumsum(np.repeat(weights, lengths)[order])])
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(alphabet) + 1))])
        column = text[order - 1]
        self.levels = []
        for bit in reversed(range(int(len(alphabet)).bit_length())):
            ones = (column >> bit) & 1
            self.levels.append((bit, _Bits(ones), n - int(ones.sum())))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        self.base = np.zeros(len(alphabet) + 1, dtype=np.int64)
        every = np.arange(len(alphabet) + 1)
        for bit, bits, zeros in self.levels:
            ones = bits.ones(self.base)
            self.base = np.where((every >> bit) & 1, zeros + ones, self.base - ones)

    def _count(self, word: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``word`` occurs in the first ``end`` places of the transformed text."""
        at = end
        for bit, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((word >> bit) & 1, zeros + ones, at - ones)
        return at - self.base[word]

    def repeated(self, starts: np.ndarray, length: int) -> np.ndarray:
        """For each position in ``starts``, whether its ``length`` words occur at least twice."""
        result = np.zeros(len(starts), dtype=bool)
        alive = np.arange(len(starts))
        last = self.text[starts + length - 1]
        low, high = self.first[last], self.first[last + 1]
        for back in range(2, length + 1):
            word = self.text[starts[alive] + length - back]
            low = self.first[word] + self._count(word, low)
            high = self.first[word] + self._count(word, high)
            keep = self.weight[high] - self.weight[low] >= 2
            alive, low, high = alive[keep], low[keep], high[keep]
        result[alive] = True
        return result
