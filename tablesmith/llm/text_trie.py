"""A compressed trie (radix tree) over byte strings with a record at every stored text."""

from __future__ import annotations

from collections.abc import Iterator


def shared_length(edge: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``edge`` agree with ``text`` from ``at`` on."""
    low, high, step = 0, min(len(edge), len(text) - at), 16
    while low < high:
        end = min(low + step, high)
        if edge[low:end] == text[at + low : at + end]:
            low, step = end, step * 2
        elif end - low == 1:
            return low
        else:
            high, step = end, max((end - low) // 2, 1)
    return low


class Node:
    __slots__ = ("edge", "children", "record")

    def __init__(self, edge: bytes):
        self.edge, self.children, self.record = edge, {}, None


class TextTrie:
    """Every distinct text has one node; common beginnings are stored once."""

    def __init__(self):
        self.root = Node(b"")

    def record(self, text: bytes) -> list:
        """The record of ``text``, empty when it is new."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = child = Node(text[at:])
            elif not text.startswith(child.edge, at):
                same = shared_length(child.edge, text, at)
                upper = node.children[text[at]] = Node(child.edge[:same])
                child.edge = child.edge[same:]
                upper.children[child.edge[0]] = child
                child = upper
            node, at = child, at + len(child.edge)
        if node.record is None:
            node.record = []
        return node.record

    def records(self) -> Iterator[list]:
        """The records of all stored texts."""
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            if node.record is not None:
                yield node.record
            waiting.extend(node.children.values())
