"""A trie of token sets that finds every set overlapping a given one by enough.

Sets are written as paths of token numbers in one global order, most frequent
first, so that near copies share long paths.  A search walks the trie once,
carrying the overlap counted so far, and leaves a subtree as soon as what is
left of either set could not make up the required similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class _Node:
    __slots__ = ("tokens", "children", "members", "least", "most")

    def __init__(self, tokens: np.ndarray, size: int):
        self.tokens, self.children, self.members = tokens, {}, []
        self.least = self.most = size


def _shared_length(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0]) if len(differ) else size


class OverlapTrie:
    """Holds sets of numbers below ``vocabulary``; two match at a Jaccard similarity of ``percent`` or more."""

    def __init__(self, vocabulary: int, percent: int):
        self.root = _Node(np.zeros(0, np.int64), 0)
        self.root.least = 1 << 62
        self.percent = percent
        self._inside = np.zeros(vocabulary, bool)

    def add(self, member: int, path: np.ndarray) -> None:
        """``path``: the set's numbers, ascending."""
        node, at, size = self.root, 0, len(path)
        node.least, node.most = min(node.least, size), max(node.most, size)
        while at < size:
            child = node.children.get(path[at])
            if child is None:
                child = node.children[path[at]] = _Node(path[at:], size)
            common = _shared_length(child.tokens, path[at:])
            if common < len(child.tokens):
                upper = _Node(child.tokens[:common], size)
                upper.least, upper.most = child.least, child.most
                child.tokens = child.tokens[common:]
                upper.children[child.tokens[0]] = child
                node.children[path[at]] = child = upper
            child.least, child.most = min(child.least, size), max(child.most, size)
            node, at = child, at + common
        node.members.append(member)

    def matches(self, path: np.ndarray) -> Iterator[int]:
        """Members whose similarity to the set ``path`` reaches the percentage."""
        percent, size = self.percent, len(path)
        self._inside[path] = True
        open_nodes = [(child, 0, 0) for child in self.root.children.values()]
        while open_nodes:
            node, depth, overlap = open_nodes.pop()
            depth += len(node.tokens)
            overlap += int(np.count_nonzero(self._inside[node.tokens]))
            passed = int(np.searchsorted(path, node.tokens[-1], "right"))
            # Tokens of this path that the set lacks, and of the set that this path has passed by.
            lacking, skipped = depth - overlap, passed - overlap
            if (100 * node.most < percent * size + (100 + percent) * lacking
                    or 100 * size < percent * node.least + (100 + percent) * skipped):
                continue
            if node.members and (100 + percent) * overlap >= percent * (size + depth):
                yield from node.members
            open_nodes.extend((child, depth, overlap) for child in node.children.values())
        self._inside[path] = False
