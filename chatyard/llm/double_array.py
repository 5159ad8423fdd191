"""A double-array trie (Aoe) of byte strings, with vectorized common prefix search."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

NO_VALUE = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Node ``s`` transitions on byte ``b`` to node ``t = base[s] + b`` if ``check[t] == s``."""

    base: np.ndarray
    check: np.ndarray
    #: The value of the key that ends at each node.
    values: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from non-empty keys with non-negative values. Node 0 is the root."""
        base, check, values = {}, {}, {}
        occupied = bytearray(b"\1") + bytes(512)
        search_start = 1
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[node] = entries[keys.pop(0)]
            branches = {
                byte: list(group) for byte, group in groupby(keys, lambda k: k[depth])
            }
            if not branches:
                continue
            min_byte = min(branches)
            # A single child fits any gap. With several, skip earlier gaps, which are slow to search.
            slot = occupied.find(
                0, max(min_byte, search_start if len(branches) > 1 else 0)
            )
            while any(occupied[slot - min_byte + byte] for byte in branches):
                slot = occupied.find(0, slot + 1)
            search_start, base[node] = max(search_start, slot), slot - min_byte
            occupied.extend(bytes(max(0, slot + 768 - len(occupied))))
            for byte, child_keys in branches.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                queue.append((child, depth + 1, child_keys))

        def to_dense(sparse: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, -1), to_dense(values, NO_VALUE))

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Find the keys of up to ``max_lengths`` bytes that begin at each of ``starts`` in ``data``.

        Column ``n`` of the result holds the value of the key of ``n + 1`` bytes, or ``NO_VALUE``.
        """
        columns = []
        active = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int32)
        while len(active):
            children = self.base[nodes] + data[starts[active] + len(columns)]
            exists = self.check[children] == nodes
            active, nodes = active[exists], children[exists]
            columns.append(np.full(len(starts), NO_VALUE, np.int32))
            columns[-1][active] = self.values[nodes]
            can_extend = max_lengths[active] > len(columns)
            active = active[can_extend]
            nodes = nodes[can_extend]
        return np.column_stack(columns)
