"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across all unsorted groups of an array.

A radix step buckets the suffixes by their first bytes. Multikey quicksort, treating eight bytes as one character,
sorts each bucket up to ``SHALLOW_DEPTH``. Groups that are still tied have long common prefixes, on which quicksort
is slow, so they are sorted with blind tries.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from foldsmith.llm.arrays import (
    lengths_to_offsets,
    changes,
    sliding_uint64,
    segment_ids,
    concat_ranges,
    runs,
)

SHALLOW_DEPTH = 16


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, bucket_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their one-byte bucket id, then by their first ``depth`` bytes.

    Each suffix must have at least ``depth`` bytes, and ``depth`` must be at least 8. Returns the sort order, as
    indices into ``starts``, and a mask of the sorted positions whose suffix differs from the previous one.
    """
    characters = sliding_uint64(data, ">")
    shallow_depth = min(SHALLOW_DEPTH, depth // 8 * 8)
    order, is_group_start = _radix_step(
        characters[starts].astype(np.uint64), bucket_ids
    )
    _multikey_quicksort(characters, starts, order, is_group_start, shallow_depth)
    if shallow_depth < depth:
        _blind_trie_sort(
            sliding_window_view(data[shallow_depth:], depth - shallow_depth),
            starts,
            order,
            is_group_start,
        )
    return order, is_group_start


def _radix_step(
    prefixes: np.ndarray, bucket_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort 64-bit keys that pack the bucket id, as many prefix bits as fit, and the suffix index."""
    index_bits = np.uint64(len(prefixes).bit_length())
    keys = (
        (bucket_ids.astype(np.uint64) << np.uint64(56) | prefixes >> np.uint64(8))
        >> index_bits
        << index_bits
    )
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    return (keys & (np.uint64(1) << index_bits) - np.uint64(1)).view(np.int64), changes(
        keys >> index_bits
    )


def _tied_groups(is_group_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    group_starts, sizes = runs(is_group_start)
    return group_starts[sizes > 1], sizes[sizes > 1]


def _multikey_quicksort(
    characters: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    is_group_start: np.ndarray,
    max_depth: int,
) -> None:
    """Three-way partition each group around a pivot character; the equal partition advances to the next character."""
    rng = np.random.default_rng(0)
    group_starts, sizes = _tied_groups(is_group_start)
    depths = np.zeros(len(sizes), np.int64)
    while len(sizes):
        positions = concat_ranges(group_starts, sizes)
        group_ids = segment_ids(sizes)
        members = order[positions]
        keys = characters[starts[members] + depths[group_ids]].astype(np.uint64)
        pivots = keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][group_ids]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = members[np.argsort(partition_ids, kind="stable")]

        counts = np.bincount(partition_ids, minlength=3 * len(sizes))
        non_empty = np.flatnonzero(counts)
        group_starts = positions[lengths_to_offsets(counts)[non_empty]]
        sizes = counts[non_empty]
        depths = depths[non_empty // 3] + 8 * (non_empty % 3 == 1)
        is_group_start[group_starts] = True
        unsorted = (sizes > 1) & (depths < max_depth)
        group_starts = group_starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]


def _blind_trie_sort(
    tails: np.ndarray, starts: np.ndarray, order: np.ndarray, is_group_start: np.ndarray
) -> None:
    """Build each group's blind trie level by level, writing the leaves to ``order`` from left to right.

    A node skips the common prefix of its suffixes and branches on the next byte only. A node with no mismatching
    byte is a leaf of equal suffixes.
    """
    group_starts, sizes = _tied_groups(is_group_start)
    length = tails.shape[1]
    while len(sizes):
        positions = concat_ranges(group_starts, sizes)
        group_offsets = lengths_to_offsets(sizes)[:-1]
        rows = tails[starts[order[positions]]]
        mismatches = np.ones((len(rows), length + 1), bool)
        mismatches[1:, :length] = rows[1:] != rows[:-1]
        lcp = mismatches.argmax(axis=1)
        lcp[group_offsets] = length
        group_lcp = np.repeat(np.minimum.reduceat(lcp, group_offsets), sizes)

        non_leaf = np.flatnonzero(group_lcp < length)
        positions = positions[non_leaf]
        branch_keys = (
            segment_ids(sizes)[non_leaf] << 8 | rows[non_leaf, group_lcp[non_leaf]]
        )
        branch_order = np.argsort(branch_keys, kind="stable")
        order[positions] = order[positions[branch_order]]
        is_group_start[positions] = changes(branch_keys[branch_order])
        child_starts, sizes = _tied_groups(is_group_start[positions])
        group_starts = positions[child_starts]
