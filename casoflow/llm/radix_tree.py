"""An adaptive radix tree over sequences of fixed-width ids, for the part of the sequences one task holds.

Keys are the ids' big-endian bytes end to end. An inner node branches on one byte, and changes its layout as
children come: up to 16 are kept in a sorted list, up to 48 behind a table of 256 slots, and more directly
by their byte. Bytes that all keys below a node share are kept once, in the node's path.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

_SORTED, _INDEXED = 16, 48


class Node:
    """A node, its path from the parent's branching byte on, and the value of the key that ends here."""

    __slots__ = ("children", "labels", "path", "value")

    def __init__(self, path: bytes, value=None):
        self.path = path
        self.value = value
        self.labels = bytearray()
        self.children: list = []

    def child(self, label: int) -> Node | None:
        count = len(self.children)
        if count <= _SORTED:
            at = self.labels.find(label)
            return self.children[at] if at >= 0 else None
        if count <= _INDEXED:
            return self.children[self.labels[label] - 1] if self.labels[label] else None
        return self.children[label]

    def put(self, label: int, node: Node) -> None:
        """Set the child for a byte, growing the layout when it is full."""
        count = len(self.children)
        if count <= _SORTED:
            at = bisect_left(self.labels, label)
            if at < count and self.labels[at] == label:
                self.children[at] = node
                return
            self.labels.insert(at, label)
            self.children.insert(at, node)
            if count == _SORTED:
                slots = bytearray(256)
                for place, known in enumerate(self.labels, 1):
                    slots[known] = place
                self.labels = slots
        elif count <= _INDEXED:
            if self.labels[label]:
                self.children[self.labels[label] - 1] = node
                return
            self.children.append(node)
            self.labels[label] = len(self.children)
            if count == _INDEXED:
                self.children = [self.children[slot - 1] if slot else None for slot in self.labels]
                self.labels = bytearray()
        else:
            self.children[label] = node

    def in_order(self) -> Iterator[Node]:
        """The children by ascending byte."""
        if _SORTED < len(self.children) <= _INDEXED:
            return (self.children[slot - 1] for slot in self.labels if slot)
        return (child for child in self.children if child is not None)


class RadixTree:
    """Values by key; every key may be put in once."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value) -> None:
        node, above, at = self.root, self.root, 0
        while True:
            path = node.path
            shared = 0
            if key.startswith(path, at):
                shared = len(path)
            else:
                while at + shared < len(key) and path[shared] == key[at + shared]:
                    shared += 1
            if shared < len(path):
                upper = Node(path[:shared])
                above.put(path[0], upper)
                node.path = path[shared:]
                upper.put(node.path[0], node)
                node = upper
            at += shared
            if at == len(key):
                node.value = value
                return
            below = node.child(key[at])
            if below is None:
                node.put(key[at], Node(key[at:], value))
                return
            above, node = node, below
