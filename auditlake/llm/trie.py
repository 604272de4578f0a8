"""A double-array trie (Aoe, 1989): byte-string keys stored in flat arrays, with one addition per transition."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

ROOT = 0
NO_VALUE = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie in which ``node`` transitions to ``child = base[node] + byte`` if ``check[child] == node``."""

    base: list[int]
    check: list[int]
    value: list[int]

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build the trie, placing each node's children at the first offset where all their slots are free."""
        base = [0] * 512
        check = [-1] * 512
        value = [NO_VALUE] * 512
        occupied = bytearray(512)
        queue = deque([(ROOT, 0, sorted(entries))])
        first_free = 256
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_byte = min(children)
            slot = first_free = occupied.index(0, first_free)
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.index(0, slot + 1)
            base[node] = slot - min_byte
            # Grow the arrays so that a full set of children always fits after the last occupied slot.
            extra_slots = max(slot + 512 - len(occupied), 0)
            for array, fill_value in (
                (base, 0),
                (check, -1),
                (value, NO_VALUE),
                (occupied, 0),
            ):
                array.extend([fill_value] * extra_slots)
            for byte, child_keys in children.items():
                occupied[base[node] + byte], check[base[node] + byte] = 1, node
                queue.append((base[node] + byte, depth + 1, child_keys))
        return cls(base, check, value)

    def get(self, key: bytes) -> int:
        """Return the value for ``key``, or ``NO_VALUE`` if it is not found."""
        node = ROOT
        for byte in key:
            parent, node = node, self.base[node] + byte
            if self.check[node] != parent:
                return NO_VALUE
        return self.value[node]
