"""Dynamic programming over word prefixes, memoised so that shared prefixes are computed once."""

from collections.abc import Callable, Mapping
from typing import Any

MAX_NODES = 600_000


class PrefixTrie:
    """A trie in which each node caches the dynamic programming state of one word prefix.

    ``extend(word, path)`` computes the value of ``word[:len(path)]`` from the values of its shorter
    prefixes and is called only on a cache miss. A full trie is cleared on the next insert.
    """

    def __init__(self, root_value: Any, extend: Callable, max_nodes: int = MAX_NODES):
        self._extend, self._max_nodes = extend, max_nodes
        self._values = [root_value]
        self._children: dict[int, int] = {}

    def insert(self, word: bytes) -> list:
        """Insert ``word`` and return the values of all its prefixes, from empty to full length."""
        children, values = self._children, self._values
        if len(values) >= self._max_nodes:
            children.clear()
            del values[1:]
        node, path = 0, values[:1]
        for byte in word:
            # An odd multiplier distributes the edge keys evenly across the hash table.
            edge_key = node * 257 + byte
            if node := children.get(edge_key):
                path.append(values[node])
                continue
            path.append(self._extend(word, path))
            if (node := len(values)) < self._max_nodes:
                children[edge_key] = node
                values.append(path[-1])
        return path


def build_suffix_table(vocabulary: Mapping) -> dict:
    """Return the vocabulary, extended to map out-of-vocabulary suffixes of its entries to None.

    This lets a search for entries ending at a given position stop at the first missing suffix.
    """
    suffixes = (entry[start:] for entry in vocabulary for start in range(1, len(entry)))
    return {**dict.fromkeys(suffixes), **vocabulary}
