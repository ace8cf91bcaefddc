"""A compressed FM-index over integer sequences, searched for many patterns at a time."""

from __future__ import annotations

import numpy as np

ORDERED = 64  # symbols by which suffixes are sorted; patterns may be as long


class WaveletMatrix:
    """Bit planes of a sequence, packed into 64-bit words with running counts, for rank queries."""

    def __init__(self, values: np.ndarray, bits: int):
        self.planes = []
        for level in range(bits - 1, -1, -1):
            bit = (values >> level & 1).astype(bool)
            packed = np.packbits(np.pad(bit, (0, 64 - len(bit) % 64)), bitorder="little").view("<u8")
            counts = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)]
            self.planes.append((level, packed, counts, len(bit) - int(bit.sum())))
            values = np.concatenate([values[~bit], values[bit]])

    def follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where position ``at`` ends up when the planes are followed by each symbol's bits."""
        for level, packed, counts, zeros in self.planes:
            word, below = at >> 6, (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[word] + np.bitwise_count(packed[word] & below)
            at = np.where(symbols >> level & 1, zeros + ones, at - ones)
        return at


class FmIndex:
    """Index of sequences of symbols from 1 on, each closed by the symbol 0, for windows of ``width`` symbols."""

    def __init__(self, text: np.ndarray, width: int):
        n = len(text)
        ranks, rank, step = {1: text}, text.astype(np.int64), 1
        while step < ORDERED:
            pair = rank * (n + 1)
            pair[:-step] += rank[step:] + 1
            rank = np.unique(pair, return_inverse=True)[1]
            step *= 2
            ranks[step] = rank
        self.suffixes = np.argsort(rank, kind="stable")
        self.bits = int(text.max()).bit_length()
        self.wavelet = WaveletMatrix(text[self.suffixes - 1], self.bits)
        symbols = np.arange(int(text.max()) + 1)
        before = np.r_[0, np.cumsum(np.bincount(text))[:-1]]
        self.shift = before - self.wavelet.follow(symbols, np.zeros(len(symbols), np.int64))
        # Neighbouring suffixes that agree in their first ``width`` symbols form one group.
        new, at, step = np.zeros(n, bool), 0, ORDERED
        while at < width:
            if at + step <= width:
                r = np.pad(ranks[step], (0, at), constant_values=-1)[self.suffixes + at]
                new[1:] |= r[1:] != r[:-1]
                at += step
            step = step if at + step <= width else step // 2
        new[0] = True
        self.group = np.cumsum(new) - 1
        self.bounds = np.r_[np.flatnonzero(new), n]

    def extend(self, symbols: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search step: suffixes ``first`` to ``last`` (exclusive) begin with a pattern; put a symbol before it."""
        both = self.wavelet.follow(np.r_[symbols, symbols], np.r_[first, last]) + np.tile(self.shift[symbols], 2)
        return both[:len(symbols)], both[len(symbols):]


def earliest_owners(sequences: list[np.ndarray], owners: np.ndarray, width: int) -> list[np.ndarray]:
    """For each window of ``width`` symbols of each sequence, the least owner of a sequence that holds it.

    The sequences are streamed backwards through an index of all of them. A match that has grown beyond
    ``width`` symbols is cut back to them, so each step costs one backward search step.
    """
    sizes = np.array([len(s) for s in sequences])
    _, codes = np.unique(np.concatenate(sequences), return_inverse=True)
    ends = np.cumsum(sizes + 1)
    text = np.zeros(ends[-1], np.int64)
    text[np.arange(len(codes)) + np.repeat(np.arange(len(sizes)), sizes)] = codes + 1
    index = FmIndex(text, width)
    owner = np.repeat(owners, sizes + 1)[index.suffixes]
    least = np.minimum.reduceat(owner, index.bounds[:-1])

    order = np.argsort(-sizes, kind="stable")
    found = [np.empty(max(0, n - width + 1), np.int64) for n in sizes]
    starts = np.r_[0, np.cumsum([len(f) for f in found])]
    flat = np.empty(starts[-1], np.int64)
    first, last = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(text))
    live = order
    for step in range(1, sizes.max() + 1):
        live = live[:np.searchsorted(-sizes[live], -step, side="right")]
        first, last = index.extend(text[ends[live] - 1 - step], first[:len(live)], last[:len(live)])
        if step >= width:
            group = index.group[first]
            flat[starts[live] + sizes[live] - step] = least[group]
            first, last = index.bounds[group], index.bounds[group + 1]
    return np.split(flat, starts[1:-1])
