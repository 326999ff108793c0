"""An adaptive radix tree: byte strings with a value each, in order, with shared beginnings kept once.

A node's children are looked up by the next byte.  Their layout grows with their number: up to 4, then up to 16 sorted bytes beside the
children, up to 48 children behind an index of 256 slots, and 256 children by position.  Bytes without a branch are kept as the node's prefix.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class Sorted:
    """Few children: their bytes in order, searched one by one."""

    __slots__ = ("room", "keys", "nodes")

    def __init__(self, room: int = 4) -> None:
        self.room, self.keys, self.nodes = room, bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.keys.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> Sorted | Indexed:
        """Add or replace a child; returns the layout that holds all children now."""
        at = bisect_left(self.keys, byte)
        if at < len(self.keys) and self.keys[at] == byte:
            self.nodes[at] = node
            return self
        if len(self.keys) == self.room:
            if self.room == 16:
                return Indexed(self).put(byte, node)
            self.room = 16
        self.keys.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class Indexed:
    """Up to 48 children, behind one slot number for each byte; 0 is free."""

    __slots__ = ("slots", "nodes")

    def __init__(self, fewer: Sorted) -> None:
        self.slots, self.nodes = bytearray(256), list(fewer.nodes)
        for slot, byte in enumerate(fewer.keys, 1):
            self.slots[byte] = slot

    def get(self, byte: int) -> Node | None:
        slot = self.slots[byte]
        return self.nodes[slot - 1] if slot else None

    def put(self, byte: int, node: Node) -> Indexed | Direct:
        if self.slots[byte]:
            self.nodes[self.slots[byte] - 1] = node
            return self
        if len(self.nodes) == 48:
            return Direct(self).put(byte, node)
        self.nodes.append(node)
        self.slots[byte] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[slot - 1] for slot in self.slots if slot)


class Direct:
    """A place for every byte."""

    __slots__ = ("nodes",)

    def __init__(self, fewer: Indexed) -> None:
        self.nodes = [fewer.get(byte) for byte in range(256)]

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Direct:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (n for n in self.nodes if n is not None)


class Node:
    """The bytes that lead here after the branch, the value of the key that ends here, if any, and the children."""

    __slots__ = ("prefix", "value", "children")

    def __init__(self, prefix: bytes, value: object = None) -> None:
        self.prefix, self.value, self.children = prefix, value, Sorted()


def insert(root: Node, key: bytes, value: object) -> None:
    """Add a key with a value that is not None.  ``root`` has no prefix."""
    node, at = root, 0
    while at < len(key):
        child = node.children.get(key[at])
        if child is None:
            node.children = node.children.put(key[at], Node(key[at + 1 :], value))
            return
        byte, at = key[at], at + 1
        if not key.startswith(child.prefix, at):
            prefix = child.prefix
            same = next((i for i, (a, b) in enumerate(zip(prefix, key[at : at + len(prefix)])) if a != b), len(key) - at)
            fork = Node(prefix[:same])
            fork.children.put(prefix[same], child)
            child.prefix = prefix[same + 1 :]
            node.children = node.children.put(byte, fork)
            child = fork
        node, at = child, at + len(child.prefix)
    node.value = value
