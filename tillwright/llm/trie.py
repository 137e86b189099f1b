"""A double-array trie (Aoe, 1989) with vectorized prefix matching from multiple text offsets."""

from collections.abc import Mapping
from itertools import groupby

import numpy as np

# This byte never occurs in UTF-8, so it terminates every traversal.
TERMINATOR = 0xFF
_FAN_OUT = 256


class DoubleArrayTrie:
    """Map byte strings to integers. Node ``n`` has the child ``base[n] + byte`` if that child's ``check`` is ``n``."""

    def __init__(self, values: Mapping[bytes, int]):
        base, check, value = {}, {}, {}
        used = bytearray(2 * _FAN_OUT)
        first_free = _FAN_OUT
        stack = [(0, 0, sorted(values))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node] = values[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_byte = min(children)
            slot = first_free = used.find(0, first_free)
            while any(used[slot - min_byte + byte] for byte in children):
                slot = used.find(0, slot + 1)
            used.extend(bytes(max(0, slot + 2 * _FAN_OUT + 1 - len(used))))
            base[node] = slot - min_byte
            for byte, group in children.items():
                child = base[node] + byte
                used[child], check[child] = 1, node
                stack.append((child, depth + 1, group))
        self.base = _to_dense_array(base, len(used), 0)
        self.check = _to_dense_array(check, len(used), -1)
        self.value = _to_dense_array(value, len(used), -1)

    def matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key matching at an offset in ``starts``, shortest first.

        ``data`` must end with ``TERMINATOR``.
        """
        results = []
        node = np.zeros(len(starts), np.int32)
        ends = starts
        while not results or len(ends):
            child = self.base[node] + data[ends]
            active = np.flatnonzero(self.check[child] == node)
            node, ends = child[active], ends[active] + 1
            value = self.value[node]
            matched = np.flatnonzero(value >= 0)
            results.append(
                (ends[matched] - len(results) - 1, ends[matched], value[matched])
            )
        return tuple(map(np.concatenate, zip(*results)))


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
