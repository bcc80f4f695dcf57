"""Suffix arrays of byte strings by two-stage sorting, and how much neighbours in them have in common."""

from __future__ import annotations

import numpy as np


BLOCK = 48


class Suffixes:
    """Suffixes of byte strings laid end to end; `stop` marks the separator byte behind each string."""

    def __init__(self, data: np.ndarray, stop: np.ndarray):
        self.n = len(data)
        # Separators are 0, bytes 1 to 256.
        self.symbol = np.where(stop, 0, data.astype(np.int64) + 1)
        self.block = self._name_blocks()

    def _name_blocks(self) -> np.ndarray:
        """A number for the BLOCK symbols from each position; numbers are in the order of the blocks."""
        n = self.n
        padded = np.append(self.symbol, np.zeros(BLOCK, np.int64))
        word = np.zeros(n, np.int64)
        for k in range(6):
            word = word * 257 + padded[k:k + n]
        name, length = np.unique(word, return_inverse=True)[1], 6
        while length < BLOCK:
            further = np.append(name, np.zeros(length, np.int64))[length:length + n]
            name = np.unique(name << 32 | further, return_inverse=True)[1]
            length *= 2
        return name

    def sort_directly(self, suffix: np.ndarray, depth: int) -> np.ndarray:
        """Sort the given suffixes by `depth` symbols, block by block; only what is still equal is looked at again."""
        rank, tied = np.zeros(len(suffix), np.int64), np.arange(len(suffix))
        for step in range(0, depth, BLOCK):
            at = suffix[tied] + step
            key = np.where(at < self.n, self.block[np.minimum(at, self.n - 1)], -1)
            order = np.argsort(rank[tied] << 32 | (key + 1), kind="stable")
            tied, key = tied[order], key[order]
            own = rank[tied]
            group = np.append(True, own[1:] != own[:-1])[:len(own)]
            part = group | np.append(True, key[1:] != key[:-1])[:len(own)]
            rank[tied] = own + np.flatnonzero(part)[np.cumsum(part) - 1] - np.flatnonzero(group)[np.cumsum(group) - 1]
            tied = tied[~(part & np.append(part[1:], True)[:len(own)])]
            if not len(tied):
                break
        return suffix[np.argsort(rank, kind="stable")]

    def order(self, depth: int) -> np.ndarray:
        """All suffixes in order of their first `depth` symbols at least, by two-stage sorting.

        Only suffixes smaller than their successor are compared directly. The others follow from one scan over the
        buckets of first symbols in rising order: what stands left of a sorted suffix and is larger than it comes next
        in its own bucket.
        """
        symbol, n = self.symbol, self.n
        # Equal neighbours are of the type of the next change; separators count as smaller.
        change = np.flatnonzero(np.append(symbol[1:] != symbol[:-1], True))
        smaller = np.repeat(np.append(symbol[1:] > symbol[:-1], True)[change], np.diff(np.append(-1, change))) | (symbol == 0)
        direct = self.sort_directly(np.flatnonzero(smaller & (symbol > 0)), depth)
        size, count = np.bincount(symbol, minlength=257), np.bincount(symbol[direct], minlength=257)
        bucket = np.append(0, np.cumsum(size))
        order = np.empty(n, np.int64)
        order[:size[0]] = np.flatnonzero(symbol == 0)
        own = symbol[direct]  # in rising order; these take the end of each bucket
        order[np.arange(len(direct)) + (bucket[1:] - np.cumsum(count))[own]] = direct
        head = bucket[:-1].copy()

        def induce(done: np.ndarray) -> None:
            left = done[done > 0] - 1
            left = left[~smaller[left]]
            left = left[np.argsort(symbol[left], kind="stable")]
            number = np.bincount(symbol[left], minlength=257)
            order[np.arange(len(left)) + (head - np.cumsum(number) + number)[symbol[left]]] = left
            head[:] += number

        induce(order[:size[0]])
        for c in np.flatnonzero(size[1:]) + 1:
            done = bucket[c]
            while done < head[c]:  # a run of one byte adds to its own bucket, one byte further left each time
                done, part = head[c], order[done:head[c]]
                induce(part)
            induce(order[bucket[c + 1] - count[c]:bucket[c + 1]])
        return order

    def repeated(self, length: int) -> np.ndarray:
        """True where a string of `length` bytes starts that starts elsewhere too.

        Neighbours in the suffix order are compared for a common prefix of `length`, which must hold no separator.
        """
        order = self.order(length)
        stops = np.flatnonzero(np.append(self.symbol, 0) == 0)
        room = np.repeat(stops, np.diff(np.append(-1, stops)))[:self.n] - np.arange(self.n)
        order = order[room[order] >= length]
        a, b = order[:-1], order[1:]
        for step in [*range(0, length - BLOCK, BLOCK), length - BLOCK] if length >= BLOCK else range(0):
            same = self.block[a + step] == self.block[b + step]
            a, b = a[same], b[same]
        for step in range(length if length < BLOCK else 0):
            same = self.symbol[a + step] == self.symbol[b + step]
            a, b = a[same], b[same]
        found = np.zeros(self.n, bool)
        found[a] = found[b] = True
        return found
