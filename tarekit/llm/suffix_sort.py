"""Deep-shallow sorting of suffixes held as positions in one byte array.

Multikey quicksort orders all groups at once, eight bytes at a time, down to a
shallow depth. Groups that still agree there have long common prefixes; blind
tries order those. A trie node holds only the depth at which suffixes part and
the byte on which they part, so no prefix is read twice.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 16


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one big-endian number; zeros follow the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    out = np.zeros(len(data), np.uint64)
    for k in range(8):
        out = out << np.uint64(8) | padded[k : k + len(data)]
    return out


def _regroup(group: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by group and keys, and number the groups of equal ones anew."""
    order = np.lexsort((*reversed(keys), group))
    new = np.zeros(len(group), bool)
    for key in (group, *keys):
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, np.cumsum(new)


def _common(at: np.ndarray, other: np.ndarray, words: np.ndarray, depth: np.ndarray, length: int) -> np.ndarray:
    """Length of the common prefix of two suffixes that agree up to `depth`, `length` at most."""
    common = depth.copy()
    open_ = np.arange(len(at))
    while len(open_):
        d = common[open_]
        differ = words[np.minimum(at[open_] + d, len(words) - 1)] ^ words[np.minimum(other[open_] + d, len(words) - 1)]
        same = 8 - np.searchsorted(np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64), differ, "right")
        common[open_] = np.minimum(d + same, length)
        open_ = open_[(same == 8) & (common[open_] < length)]
    return common


def sort_suffixes(data: np.ndarray, at: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes `at` within each group by their first `length` bytes.

    Returns their order and, in that order, a number that only suffixes with
    the same group and the same `length` bytes share.
    """
    words = eight_bytes(data)
    n = len(at)
    place = np.lexsort((group,))
    start = np.append(True, group[place][1:] != group[place][:-1]) if n else np.zeros(0, bool)
    first = np.maximum.accumulate(np.where(start, np.arange(n), 0)) if n else np.zeros(0, np.int64)
    active, segment, depth = place, first, np.zeros(n, np.int64)
    rank = np.zeros(n, np.int64)
    rank[place] = first
    deep = []
    shallow = min(SHALLOW, length)
    while len(active):
        alone = np.bincount(segment, minlength=n)[segment] == 1
        ready = ~alone & (depth >= shallow)
        deep.append((active[ready], segment[ready], depth[ready]))
        active, segment, depth = (x[~alone & ~ready] for x in (active, segment, depth))
        if not len(active):
            break
        size = np.bincount(segment, minlength=n)
        where = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        key = words[np.minimum(at[active] + depth, len(words) - 1)]
        left = length - depth
        key = np.where(left < 8, key >> (np.uint64(8) * (8 - np.minimum(left, 8)).astype(np.uint64)), key)
        pivot = np.repeat(key[where + size[segment[where]] // 2], size[segment[where]])
        side = (key > pivot).astype(np.int64) - (key < pivot) + 1
        order = np.argsort(segment * 3 + side, kind="stable")
        active, segment, depth, side = active[order], segment[order], depth[order], side[order]
        new = np.append(True, (segment[1:] != segment[:-1]) | (side[1:] != side[:-1]))
        begin = np.maximum.accumulate(np.where(np.append(True, segment[1:] != segment[:-1]), np.arange(len(active)), 0))
        segment = segment + np.maximum.accumulate(np.where(new, np.arange(len(active)), 0)) - begin
        depth = np.where(side == 1, np.minimum(depth + 8, length), depth)
        rank[active] = segment
    active, segment, depth = (np.concatenate(x) for x in zip(*deep)) if deep else (place[:0], first[:0], first[:0])
    order = np.argsort(segment, kind="stable")
    active, segment, depth = active[order], segment[order], depth[order]
    while len(active):
        fresh = np.append(True, segment[1:] != segment[:-1])
        begin = np.maximum.accumulate(np.where(fresh, np.arange(len(active)), 0))
        leaf = at[active[begin]]
        common = _common(at[active], leaf, words, depth, length)
        byte = np.where(common < length, data[np.minimum(at[active] + common, len(data) - 1)], 0).astype(np.int64)
        own = np.where(common < length, data[np.minimum(leaf + common, len(data) - 1)], 0).astype(np.int64)
        # Below the leaf, a shorter common prefix comes first; above it, last.
        branch = np.where(common == length, 0, np.where(byte < own, common - length - 1, length + 1 - common))
        order, _ = _regroup(segment, branch, byte)
        active, segment, common, branch, byte = (x[order] for x in (active, segment, common, branch, byte))
        fresh = np.append(True, segment[1:] != segment[:-1])
        begin = np.maximum.accumulate(np.where(fresh, np.arange(len(active)), 0))
        new = fresh | np.append(True, (branch[1:] != branch[:-1]) | (byte[1:] != byte[:-1]))
        segment = segment + np.maximum.accumulate(np.where(new, np.arange(len(active)), 0)) - begin
        rank[active] = segment
        more = (common < length) & (np.bincount(segment, minlength=n)[segment] > 1)
        active, segment, depth = active[more], segment[more], common[more] + 1
    order = np.argsort(rank, kind="stable")
    return order, rank[order]
