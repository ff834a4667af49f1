"""An FM-index over a run of small integers: suffix order, wavelet-matrix ranks and sampled positions."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    size = len(text)
    rank, width = text.astype(np.int64), 1
    while True:
        following = np.zeros(size, dtype=np.int64)
        following[:max(size - width, 0)] = rank[width:] + 1
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        if rank[order[-1]] == size - 1:
            return order
        width *= 2


class FMIndex:
    """Finds phrases in ``text``, an array of positive integers, in time that does not depend on its length."""

    def __init__(self, text: np.ndarray):
        text = np.concatenate((text, [0]))
        order = suffix_order(text)
        self.last = text[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        sampled = order % SAMPLE_EVERY == 0
        self.sample_rank = np.concatenate(([0], np.cumsum(sampled)))
        self.samples = order[sampled]
        self.bits = max(int(text.max()).bit_length(), 1)
        self.zeros = []
        level = self.last
        for bit in reversed(range(self.bits)):
            one = (level >> bit) & 1 == 1
            self.zeros.append(np.concatenate(([0], np.cumsum(~one))))
            level = np.concatenate((level[~one], level[one]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol stands among the first ``ends`` values of the transformed text."""
        first = np.zeros_like(ends)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            one = (symbols >> bit) & 1 == 1
            first = np.where(one, zeros[-1] + first - zeros[first], zeros[first])
            ends = np.where(one, zeros[-1] + ends - zeros[ends], zeros[ends])
        return ends - first

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backward search of all phrases at once; rows of ``phrases`` are padded on the left.

        Returns the phrases found and, for each, its interval of suffixes.
        """
        alive = np.arange(len(phrases))
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        for column in reversed(range(phrases.shape[1])):
            moving = lengths[alive] >= phrases.shape[1] - column
            symbols = phrases[alive[moving], column]
            known = symbols < len(self.before) - 1
            symbols = np.where(known, symbols, 0)
            low[moving] = self.before[symbols] + self.rank(symbols, low[moving])
            high[moving] = np.where(known, self.before[symbols] + self.rank(symbols, high[moving]), 0)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        return alive, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, walking back from each to the nearest sampled position."""
        places, steps = np.zeros_like(rows), 0
        open_rows = np.arange(len(rows))
        while len(open_rows):
            at = rows[open_rows]
            sampled = self.sample_rank[at + 1] > self.sample_rank[at]
            places[open_rows[sampled]] = self.samples[self.sample_rank[at[sampled]]] + steps
            open_rows, at = open_rows[~sampled], at[~sampled]
            symbols = self.last[at]
            rows[open_rows] = self.before[symbols] + self.rank(symbols, at)
            steps += 1
        return places
