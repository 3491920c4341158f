"""A signature tree over sets: each node holds the combined bits of its sets' tokens and the range of their sizes.

Two nodes can only hold a similar pair if their bits leave room for enough common tokens. A set of ``a`` tokens with
``m`` bits that the other node lacks shares at most ``a - m`` of them. Both sides of the tree are walked at once,
from the roots down, and pairs of nodes without room are dropped with everything below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FAN = 8
PAIRS_AT_ONCE = 1 << 14


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """The bits of a set's token hashes: a power of two of them, four to eight times as many as there are tokens."""
    bits = np.zeros(max(64, 1 << (4 * len(tokens)).bit_length()), bool)
    bits[(tokens >> np.uint64(16)).astype(np.int64) & (len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little").view("<u8")


def stacked(bitmaps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps as rows of one length, that of the shortest: longer ones are folded."""
    words, out = min(map(len, bitmaps)), []
    for bits in bitmaps:
        while len(bits) > words:
            bits = bits[: len(bits) // 2] | bits[len(bits) // 2 :]
        out.append(bits)
    return np.array(out)


class SignatureTree:
    """Sets given by bitmap, size and label; sets of one label need not be compared, but for label 0, which is none."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, labels: np.ndarray):
        self.order = np.lexsort((sizes, labels))
        bits, sizes, labels = bits[self.order], sizes[self.order], labels[self.order]
        set_bits = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        level = (bits, set_bits, sizes, sizes, labels, labels)
        self.levels = [level]
        while len(level[0]) > 1:
            cuts = np.arange(0, len(level[0]), FAN)
            by = (np.bitwise_or, np.minimum, np.minimum, np.maximum, np.minimum, np.maximum)
            level = tuple(f.reduceat(x, cuts, axis=0) for f, x in zip(by, level, strict=True))
            self.levels.append(level)

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether sets of nodes ``a`` and ``b`` can have ``percent`` of their union in common."""
        bits, fewest, least, most, low, high = self.levels[level]
        both = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64)
        room = (low[a] != high[b]) | (high[a] != low[b]) | (low[a] == 0)
        for x, y in ((a, b), (b, a)):
            missing = np.maximum(fewest[x] - both, 0)
            room &= 100 * most[x] - (100 + percent) * missing >= percent * least[y]
        return room

    def pairs(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of sets that may link, each pair once, in pieces of bounded size."""
        root = np.zeros(1, np.int64)
        todo = [(len(self.levels) - 1, root, root)]
        step = np.arange(FAN)
        while todo:
            level, a, b = todo.pop()
            if len(a) > PAIRS_AT_ONCE:
                half = len(a) // 2
                todo += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            keep = self.may_link(level, a, b, percent)
            a, b = a[keep], b[keep]
            if level == 0:
                yield self.order[a], self.order[b]
                continue
            n = len(self.levels[level - 1][0])
            a, b = (np.broadcast_to(x, (len(a), FAN, FAN)).ravel() for x in ((a[:, None] * FAN + step)[:, :, None], (b[:, None] * FAN + step)[:, None]))
            # A node is paired with itself too, but a set is not.
            real = (a < n) & (b < n) & ((a < b) if level == 1 else (a <= b))
            if real.any():
                todo.append((level - 1, a[real], b[real]))
