"""An adaptive radix tree over keys of fixed-width parts, each part a big-endian number.

Nodes grow with their children: up to 4 or 16 in a short list, up to 48 behind a table of 256 places, then 256
places of their own. A run of bytes that all keys below a node share is kept once, as the node's path.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ROOMS = (4, 16, 48, 256)


class Node:
    """Bytes shared by all keys below, how often a key ends here, and the children by their next byte."""

    __slots__ = ("path", "ends", "room", "places", "kids")

    def __init__(self, path: bytes):
        self.path, self.ends = path, 0
        self.room, self.places, self.kids = 4, bytearray(), []

    def child(self, byte: int) -> Node | None:
        if self.room == 256:
            return self.kids[byte]
        at = self.places.find(byte) if self.room < 48 else self.places[byte] - 1
        return self.kids[at] if at >= 0 else None

    def children(self) -> Iterator[tuple[int, Node]]:
        """In the order of their bytes."""
        if self.room < 48:
            return iter(sorted(zip(self.places, self.kids, strict=True), key=lambda x: x[0]))
        return ((b, kid) for b in range(256) if (kid := self.child(b)) is not None)

    def add(self, byte: int, kid: Node) -> None:
        if self.room < 256 and len(self.kids) == self.room:
            self.grow()
        if self.room == 256:
            self.kids[byte] = kid
            return
        self.kids.append(kid)
        if self.room == 48:
            self.places[byte] = len(self.kids)
        else:
            self.places.append(byte)

    def grow(self) -> None:
        """Move the children to the next larger layout."""
        held = list(self.children())
        self.room = ROOMS[ROOMS.index(self.room) + 1]
        if self.room == 256:
            self.places, self.kids = bytearray(), [None] * 256
        elif self.room == 48:
            self.places, self.kids = bytearray(256), []
        else:
            return
        for byte, kid in held:
            self.add(byte, kid)

    def split(self, at: int) -> None:
        """End the path after ``at`` bytes; what follows becomes the only child."""
        lower = Node(self.path[at + 1 :])
        lower.ends, lower.room, lower.places, lower.kids = self.ends, self.room, self.places, self.kids
        byte, self.path, self.ends = self.path[at], self.path[:at], 0
        self.room, self.places, self.kids = 4, bytearray([byte]), [lower]


def shared_bytes(a: bytes, b: bytes, at: int = 0) -> int:
    """Length of the longest start that ``a`` has in common with ``b`` from ``at`` on."""
    if b.startswith(a, at):
        return len(a)
    n = min(len(a), len(b) - at)
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n, at)) if n else ()
    return int(differ[0]) if len(differ) else n


class Parts(NamedTuple):
    """One row per distinct start of whole parts, each before those that go on from it, in the order of the keys."""

    depth: np.ndarray  # in parts; the first row is the empty start
    parent: np.ndarray  # row of the start that is one part shorter; -1 for the first
    key: np.ndarray  # the first distinct key with this start, by rank
    ends: np.ndarray  # keys equal to this start


class RadixTree:
    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, times: int = 1) -> None:
        node, at = self.root, 0
        while True:
            same = shared_bytes(node.path, key, at)
            if same < len(node.path):
                node.split(same)
            at += same
            if at == len(key):
                break
            below = node.child(key[at])
            if below is None:
                below = Node(key[at + 1 :])
                node.add(key[at], below)
                node = below
                break
            node, at = below, at + 1
        node.ends += times

    def starts(self, width: int) -> Parts:
        """The distinct starts at depths that are multiples of ``width`` bytes; other depths make no rows."""
        rows = [(0, -1, 0, self.root.ends)]
        todo = [(kid, 0, 0) for _, kid in self.root.children()][::-1]
        keys = int(self.root.ends > 0)
        while todo:
            node, at, above = todo.pop()
            end = at + 1 + len(node.path)
            for depth in range(at // width + 1, end // width + 1):
                rows.append((depth, above, keys, 0))
                above = len(rows) - 1
            if node.ends:
                rows[above] = (*rows[above][:3], node.ends)
                keys += 1
            todo += [(kid, end, above) for _, kid in node.children()][::-1]
        return Parts(*np.array(rows, np.int64).T)
