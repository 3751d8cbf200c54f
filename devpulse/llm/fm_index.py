"""An FM-index over a sequence of symbols, searched for many patterns at once with numpy.

The sequence is held as the wavelet matrix of its Burrows-Wheeler transform, whose levels are
packed bits with a count for each 64 of them. Symbol 0 ends a run of text: patterns never
match across it. The last symbol has to be 0.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """Packed bits that answer how many of the first ``i`` are set."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.zeros(len(self.words), np.int32)
        np.cumsum(np.bitwise_count(self.words)[:-1], out=self.before[1:])

    def rank(self, i: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[i >> 6] + np.bitwise_count(self.words[i >> 6] & low)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) == 1


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    Zeros count as different symbols that rise with their position, so comparisons end there.
    """
    n = len(symbols)
    key = np.where(symbols == 0, np.arange(n), n + symbols.astype(np.int64))
    order = np.argsort(key, kind="stable")
    rank, place, found, key = np.empty(n, np.int64), np.arange(n), order, key[order]
    reach = 1
    while True:
        new = np.ones(len(key) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        rank[found] = place[np.maximum.accumulate(np.where(new[:-1], np.arange(len(key)), 0))]
        place = place[~(new[:-1] & new[1:])]
        if not len(place):
            return order
        found = order[place]
        key = rank[found] * n + rank[found + reach]
        by = np.argsort(key, kind="stable")
        found, key = found[by], key[by]
        order[place] = found
        reach *= 2


class FMIndex:
    """Finds patterns by backward search; every ``sample``-th suffix position is kept."""

    def __init__(self, symbols: np.ndarray, order: np.ndarray | None = None, sample: int = 8):
        order = suffix_order(symbols) if order is None else order
        last = symbols[order - 1]
        size = int(symbols.max()) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=size))])
        self.levels = []
        level = last
        for b in reversed(range(max(1, (size - 1).bit_length()))):
            bits = (level >> b & 1).astype(bool)
            self.levels.append((b, Bits(bits), int((~bits).sum())))
            level = np.concatenate([level[~bits], level[bits]])
        self.base = np.zeros(size, np.int64)
        self.base = self._walk(np.arange(size), np.zeros(size, np.int64))
        # Steps to the left end at a zero, so the position after each zero is kept too.
        kept = (order % sample == 0) | (last == 0)
        self.kept, self.positions = Bits(kept), order[kept]

    def _walk(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        for b, bits, zeros in self.levels:
            ones = bits.rank(i)
            i = np.where(symbol >> b & 1, zeros + ones, i - ones)
        return i

    def extend(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Row bounds after each pattern grows by ``symbol`` at its left end."""
        return self.first[symbol] + self._walk(symbol, i) - self.base[symbol]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that begin with each row of ``patterns``."""
        low, high = np.zeros(len(patterns), np.int64), np.zeros(len(patterns), np.int64)
        alive = np.flatnonzero((patterns > 0).all(1) & (patterns < len(self.base)).all(1))
        a, b = np.zeros(len(alive), np.int64), np.full(len(alive), self.first[-1])
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[alive, column]
            a, b = self.extend(symbol, a), self.extend(symbol, b)
            some = a < b
            if not some.all():
                alive, a, b = alive[some], a[some], b[some]
        low[alive], high[alive] = a, b
        return low, high

    def symbol_before(self, i: np.ndarray) -> np.ndarray:
        symbol = np.zeros(len(i), np.int64)
        for b, bits, zeros in self.levels:
            one, ones = bits[i], bits.rank(i)
            symbol |= one.astype(np.int64) << b
            i = np.where(one, zeros + ones, i - ones)
        return symbol

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by steps to the left until a kept position."""
        found, steps = np.zeros(len(rows), np.int64), 0
        todo, at = np.arange(len(rows)), rows
        while len(todo):
            here = self.kept[at]
            found[todo[here]] = self.positions[self.kept.rank(at[here])] + steps
            todo, at = todo[~here], at[~here]
            at = self.extend(self.symbol_before(at), at)
            steps += 1
        return found
