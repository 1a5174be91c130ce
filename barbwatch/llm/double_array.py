"""A double-array trie over byte strings (Aoe, 1989)."""

from collections import deque
from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

ROOT = 0
NO_VALUE = -1

# To keep construction fast, nodes with multiple children search only this far back for free slots.
_SEARCH_WINDOW = 512


class DoubleArray(NamedTuple):
    """A trie where byte ``b`` transitions from ``node`` to ``base[node] + b``.

    A transition is valid if ``check`` at the target equals ``node``. ``value`` holds the value of
    the key ending at each node, or `NO_VALUE`. The arrays are padded so that any byte can be looked
    up from any node without a bounds check.
    """

    base: list[int]
    check: list[int]
    value: list[int]


def build_double_array(entries: Mapping[bytes, int]) -> DoubleArray:
    """Build the trie breadth-first, using first-fit slot allocation for each node's children."""
    base, check, value = {}, {}, {}
    occupied = bytearray(b"\x01" * 256)
    end = first_free = len(occupied)
    queue = deque([(ROOT, 0, sorted(entries))])
    while queue:
        node, depth, keys = queue.popleft()
        if keys and len(keys[0]) == depth:
            value[node], keys = entries[keys[0]], keys[1:]
        branches = {
            byte: list(group) for byte, group in groupby(keys, lambda key: key[depth])
        }
        if not branches:
            continue
        occupied.extend(bytes(end + 257 - len(occupied)))
        min_byte, first_free = min(branches), occupied.find(0, first_free)
        slot = (
            first_free if len(branches) == 1 else max(first_free, end - _SEARCH_WINDOW)
        )
        while any(occupied[slot - min_byte + byte] for byte in branches):
            slot = occupied.find(0, slot + 1)
        base[node] = slot - min_byte
        for byte, group in branches.items():
            child = base[node] + byte
            occupied[child], check[child], end = 1, node, max(end, child + 1)
            queue.append((child, depth + 1, group))

    slots = range(end + 256)
    return DoubleArray(
        [base.get(slot, 0) for slot in slots],
        [check.get(slot, NO_VALUE) for slot in slots],
        [value.get(slot, NO_VALUE) for slot in slots],
    )
