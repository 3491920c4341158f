"""Deep-shallow suffix sorting of chosen positions of a text, many groups of suffixes at once.

Suffixes are first ordered by multikey quicksort, a symbol of eight bytes at a time, to a shallow depth.
Groups that still agree there usually share a long prefix, where going on symbol by symbol would read the
same bytes for every member again. They are ordered by blind tries instead: each member is compared with one
leaf only, which gives the depth and the byte at which it branches off; members that branch off at the same
place form the next, smaller trie.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 16


def _as_symbols(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as big-endian numbers, so that they sort like the text."""
    return np.ndarray((len(text) - 7,), ">u8", text, strides=(1,))


def _common_prefix(text, symbols, a, b, depth, length) -> np.ndarray:
    """Length of the common prefix of suffixes ``a`` and ``b``, known to agree up to ``depth``; ``length`` at most."""
    found, at, live = np.full(len(a), length), depth.copy(), np.arange(len(a))
    while len(live):
        x = (symbols[a[live] + at[live]] ^ symbols[b[live] + at[live]]).astype(np.uint64)
        same = sum((x < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8))
        ended = x != 0
        found[live[ended]] = at[live[ended]] + same[ended]
        live = live[~ended]
        at[live] += 8
        live = live[at[live] < length]
    return np.minimum(found, length)


class _Order:
    """The order found so far, and the suffixes in groups that are not told apart yet."""

    def __init__(self, group: np.ndarray):
        self.order = np.argsort(group, kind="stable")
        self.fresh = np.ones(len(group), bool)
        self.slot, self.idx = np.arange(len(group)), self.order
        self._regroup(group[self.order])

    def _regroup(self, *keys: np.ndarray) -> np.ndarray:
        """Members with the same keys as their neighbour form a group; single ones have found their place."""
        new = np.ones(len(self.slot), bool)
        if len(new):
            new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
        self.fresh[self.slot] = new
        starts = np.flatnonzero(new)
        self.head = np.repeat(starts, np.diff(np.append(starts, len(new))))
        alone = new & np.append(new[1:], True)
        return ~alone

    def split(self, key: np.ndarray) -> np.ndarray:
        """Sort each group by ``key`` and split it where the key changes; returns the sorting."""
        by = np.lexsort((key, self.head))
        self.idx = self.idx[by]
        self.order[self.slot] = self.idx
        head = self.head
        self.keep = self._regroup(head, key[by])
        return by

    def narrow(self, keep: np.ndarray) -> None:
        kept = np.cumsum(keep) - 1
        # Whole groups stay or go, so a kept member's head is kept as well.
        self.slot, self.idx, self.head = self.slot[keep], self.idx[keep], kept[self.head[keep]]


def sort_suffixes(
    text: np.ndarray, at: np.ndarray, group: np.ndarray, length: int, shallow: int = SHALLOW
) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes of ``text`` that start ``at``, within each ``group``, by their first ``length`` bytes.

    Every suffix must have ``length`` bytes. Returns the order and, for each place in it, whether that suffix
    differs from the one before (or belongs to another group). Equal suffixes keep no particular order.
    """
    text = np.concatenate([text, np.zeros(16, np.uint8)])
    symbols = _as_symbols(text)
    found = _Order(group)
    found.narrow(~(found.fresh & np.append(found.fresh[1:], True)))
    depth = 0
    while depth + 8 <= min(shallow, length) and len(found.idx):
        found.split(symbols[at[found.idx] + depth].astype(np.uint64))
        found.narrow(found.keep)
        depth += 8
    deep = np.full(len(found.idx), depth)
    while len(found.idx):
        mine, leaf = at[found.idx], at[found.idx[found.head]]
        branch = _common_prefix(text, symbols, mine, leaf, deep, length)
        byte, trunk = text[mine + branch].astype(np.int64), text[leaf + branch]
        whole = branch == length
        # Before the leaf: the shorter the common prefix, the earlier. After it: the other way round.
        key = np.where(byte < trunk, branch * 256 + byte, (3 * length - branch) * 256 + byte)
        key[whole] = (length + length // 2) * 256
        by = found.split(key)
        keep = found.keep & ~whole[by]
        deep = (branch[by] + 1)[keep]
        found.narrow(keep)
    return found.order, found.fresh
