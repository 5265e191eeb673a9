"""A full-text index over a sequence of small integers: Burrows-Wheeler transform, wavelet matrix, sampled suffixes."""

from __future__ import annotations

import numpy as np

#: Every suffix position that is a multiple of this is stored; others are reached by at most this many steps.
SAMPLE_STEP = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        key = rank * (n + 1)
        key[:-length or n] += rank[length:] + 1
        order = np.argsort(key, kind="stable")
        step = np.empty(n, dtype=np.int64)
        step[0] = 0
        step[1:] = key[order[1:]] != key[order[:-1]]
        rank[order] = np.cumsum(step)
        length *= 2
        if rank[order[-1]] == n - 1 or length >= n:
            return order


class FMIndex:
    """Finds where given sequences occur in ``symbols`` (integers from 1)."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int64)
        order = suffix_order(text)
        column = text[order - 1]
        self.size = len(text)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = order % SAMPLE_STEP == 0
        self.positions = np.where(self.sampled, order, -1)
        self.levels = []
        for shift in range(max(int(text.max()).bit_length(), 1) - 1, -1, -1):
            bit = (column >> shift) & 1
            ones = np.concatenate([[0], np.cumsum(bit)]).astype(np.int32)
            zeros = self.size - int(ones[-1])
            self.levels.append((shift, bit.astype(bool), ones, zeros))
            column = np.concatenate([column[bit == 0], column[bit == 1]])

    def _rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before the position beside it."""
        begin = np.zeros(len(symbol), dtype=np.int64)
        end = upto
        for shift, _, ones, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            begin = np.where(one, zeros + ones[begin], begin - ones[begin])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - begin

    def _previous(self, row: np.ndarray) -> np.ndarray:
        """The rows of the suffixes that start one position earlier."""
        symbol = np.zeros(len(row), dtype=np.int64)
        at = row
        for shift, bit, ones, zeros in self.levels:
            one = bit[at]
            symbol |= one.astype(np.int64) << shift
            at = np.where(one, zeros + ones[at], at - ones[at])
        return self.smaller[symbol] + self._rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the suffixes that begin with each row of ``phrases``, all of one length."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.size, dtype=np.int64)
        live = np.flatnonzero((phrases < len(self.smaller) - 1).all(axis=1))
        high[np.setdiff1d(np.arange(len(phrases)), live)] = 0
        for k in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[live, k]
            low[live] = self.smaller[symbol] + self._rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self._rank(symbol, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(high, low)

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text positions of all suffixes in the given row ranges, and the range that each belongs to."""
        counts = high - low
        phrase = np.repeat(np.arange(len(low)), counts)
        row = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        found = np.zeros(len(row), dtype=np.int64)
        steps = np.zeros(len(row), dtype=np.int64)
        open_ = np.arange(len(row))
        while len(open_):
            done = self.sampled[row[open_]]
            at = open_[done]
            found[at] = self.positions[row[at]] + steps[at]
            open_ = open_[~done]
            row[open_] = self._previous(row[open_])
            steps[open_] += 1
        return found, phrase
