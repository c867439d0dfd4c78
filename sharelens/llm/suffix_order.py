"""Put suffixes of a byte string in order by their first bytes, and find the equal ones.

Multikey quicksort goes through a shallow depth in characters of eight bytes, and only
suffixes that are still alike go on.  Groups that share all of it are ordered by blind
tries: one suffix of each group is followed down its path, and every other suffix hangs
where it leaves that path, known by the length and the byte of the branch alone.  What
hangs at one branch forms the next, smaller trie.  All groups are worked on at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

CHAR = 8
SHALLOW = 2 * CHAR


def eight_bytes(data: np.ndarray, length: int) -> np.ndarray:
    """The eight bytes from every place as one number in reading order; zeros follow the end."""
    wide = np.concatenate([data, np.zeros(length + 2 * CHAR, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        wide = (wide[:-step] << np.uint64(8 * step)) | wide[step:]
    return wide


def branches(chars: np.ndarray, members: np.ndarray, paths: np.ndarray, length: int) -> np.ndarray:
    """Where each member hangs on the path of another suffix: a number that grows in reading order, 0 for equal ones."""
    key = np.zeros(len(members), np.int64)
    alike = np.flatnonzero(members != paths)
    for depth in range(SHALLOW, length, CHAR):
        ours, theirs = chars[members[alike] + depth], chars[paths[alike] + depth]
        beyond = np.uint64(8 * max(0, depth + CHAR - length))
        differ = (ours ^ theirs) >> beyond << beyond
        apart = differ > 0
        ours, less, differ = ours[apart], (ours < theirs)[apart], differ[apart]
        same = sum((differ >> np.uint64(8 * (CHAR - n)) == 0).astype(np.int64) for n in range(1, CHAR))
        byte = (ours >> (8 * (CHAR - 1 - same)).astype(np.uint64) & np.uint64(255)).astype(np.int64)
        shared = depth + same
        # What is smaller comes first, the sooner it leaves the path; what is larger comes last, the later it leaves.
        key[alike[apart]] = np.where(less, shared - length - 1, length - shared) * 256 + byte
        alike = alike[~apart]
    return key


def equal_prefixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes into ``starts`` in the order of the suffixes there, and marks where another prefix of ``length`` begins.

    ``length`` is over 16, and all prefixes lie within the data.
    """
    chars = eight_bytes(data, length)
    order = np.argsort(chars[starts])
    heads = np.ones(len(starts), bool)
    heads[1:] = np.diff(chars[starts[order]]) != 0

    def refine(slots: np.ndarray, keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Sort the classes that lie in these slots by another key; returns the slots of those that still hold several."""
        group = np.cumsum(heads[slots]) - 1
        members = starts[order[slots]]
        key = keys(members, members[heads[slots]][group])
        sorting = np.lexsort((key, group))
        order[slots], key = order[slots][sorting], key[sorting]
        heads[slots[1:]] |= key[1:] != key[:-1]
        several = ~(heads[slots] & np.append(heads[slots[1:]], True))
        return slots[several], key[several]

    slots = np.flatnonzero(~(heads & np.append(heads[1:], True)))
    for depth in range(CHAR, SHALLOW, CHAR):
        if len(slots):
            slots, _ = refine(slots, lambda members, _: chars[members + depth])
    while len(slots):
        slots, key = refine(slots, lambda members, paths: branches(chars, members, paths, length))
        slots = slots[key != 0]
    return order, heads
