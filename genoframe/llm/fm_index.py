"""A full-text index of a word sequence: counts and places of phrases by backward search."""

from __future__ import annotations

import numpy as np

# Every suffix position divisible by this is stored; others are found by walking back to one.
SAMPLED_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes. Each 0 is a break of its own, smaller than every symbol, so no comparison passes it."""
    n = len(symbols)
    breaks = np.cumsum(symbols == 0)
    key = np.where(symbols == 0, breaks - 1, symbols + (breaks[-1] if n else 0))
    order = np.argsort(key, kind="stable")

    def ranks(first: np.ndarray, group_start: np.ndarray) -> np.ndarray:
        return group_start[np.cumsum(first) - 1]

    new = np.append(True, key[order][1:] != key[order][:-1]) if n else np.zeros(0, bool)
    rank = np.empty(n, np.int64)
    rank[order] = ranks(new, np.flatnonzero(new))
    tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    depth = 1
    while len(tied):  # sort what is still equal by the ranks `depth` symbols further on, then look twice as far
        further = rank[np.minimum(tied + depth, n - 1)]
        at = np.argsort(rank[tied] * np.int64(n) + further, kind="stable")
        tied, further = tied[at], further[at]
        own = rank[tied]
        group = np.append(True, own[1:] != own[:-1])
        part = group | np.append(True, further[1:] != further[:-1])
        begin = np.flatnonzero(group)[np.cumsum(group) - 1]
        rank[tied] = own + np.flatnonzero(part)[np.cumsum(part) - 1] - begin
        single = part & np.append(part[1:], True)
        tied = tied[~single]
        depth *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


class BitRanks:
    """Bits that tell how many ones stand before a position."""

    def __init__(self, bits: np.ndarray):
        words = np.zeros(len(bits) // 64 + 1, np.uint64)
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[:len(packed)] = packed
        self.words = words
        self.before = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))

    def ones(self, i: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[i >> 6] + np.bitwise_count(self.words[i >> 6] & low)

    def bit(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) == 1


class WaveletTree:
    """Ranks of any symbol in a sequence, one level of bits per binary digit of the symbol."""

    def __init__(self, sequence: np.ndarray, alphabet: int):
        self.levels = []
        self.digits = max(1, int(alphabet - 1).bit_length())
        for digit in range(self.digits - 1, -1, -1):
            ones = (sequence >> digit) & 1 == 1
            self.levels.append((BitRanks(ones), int((~ones).sum())))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])
        self.start = self._follow(np.arange(alphabet), np.zeros(alphabet, np.int64))

    def _follow(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        for level, (bits, zeros) in enumerate(self.levels):
            ones = bits.ones(i)
            i = np.where((symbol >> (self.digits - 1 - level)) & 1 == 1, zeros + ones, i - ones)
        return i

    def rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often each symbol stands before position i."""
        return self._follow(symbol, i) - self.start[symbol]

    def symbol_and_rank(self, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position, and how often it stands before."""
        symbol = np.zeros(len(i), np.int64)
        for bits, zeros in self.levels:
            one, ones = bits.bit(i), bits.ones(i)
            symbol = symbol << 1 | one
            i = np.where(one, zeros + ones, i - ones)
        return symbol, i - self.start[symbol]


class FMIndex:
    """Index of `symbols`, whole numbers below `alphabet`; 0 is a break that no phrase contains."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        symbols = np.append(symbols, 0)
        order = suffix_order(symbols)
        previous = symbols[order - 1]  # the last symbol is a break, so position 0 follows one too
        self.tree = WaveletTree(previous, alphabet)
        self.first = np.append(0, np.cumsum(np.bincount(symbols, minlength=alphabet)))
        # Places after a break are always stored, so no walk has to cross one.
        stored = (order % SAMPLED_EVERY == 0) | (previous == 0)
        self.stored, self.places = BitRanks(stored), order[stored]

    def search(self, phrases: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each phrase, given as rows of symbols filled up on the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.first[-1])
        live = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            live = live[(length[live] >= back) & (low[live] < high[live])]
            symbol = phrases[live, length[live] - back]
            low[live] = self.first[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.tree.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Positions in the sequence of suffixes given by their place in the order."""
        place, steps, live = np.empty(len(suffix), np.int64), 0, np.arange(len(suffix))
        while len(live):
            known = self.stored.bit(suffix)
            place[live[known]] = self.places[self.stored.ones(suffix[known])] + steps
            live, suffix = live[~known], suffix[~known]
            symbol, rank = self.tree.symbol_and_rank(suffix)
            suffix = self.first[symbol] + rank
            steps += 1
        return place
