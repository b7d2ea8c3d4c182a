"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for many small buckets at once.

Multikey quicksort orders suffixes by their leading bytes. Suffixes that remain tied are likely to
share a long prefix, so they are sorted with blind tries, which compare each suffix in full only
once. Every step is vectorized across all groups with NumPy.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from crewload.llm.batches import expand_ranges

SHALLOW_BYTES = 32
# Quicksort continues past the shallow depth until a group has at most this many suffixes.
MAX_TRIE_SUFFIXES = 32

_KEY_BYTES = 8


def _compute_blind_trie_paths(
    windows: np.ndarray, starts: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Build a binary blind trie per group, and return each suffix's path as an integer sort key.

    Node i is the leaf for suffix i, and node n + i is the branch node created by inserting it. A
    group's first suffix creates no branch node, so that slot points to the root instead.
    """
    num_suffixes = len(starts)
    leaf_sentinel = 8 * windows.shape[1]
    group_starts = np.cumsum(group_sizes) - group_sizes
    head = num_suffixes + np.repeat(group_starts, group_sizes)
    tested_bit = np.full(2 * num_suffixes, leaf_sentinel)
    child = np.zeros((2 * num_suffixes, 2), np.int64)
    child[num_suffixes + group_starts, 0] = group_starts

    def get_bit(suffix: np.ndarray, bit_index: np.ndarray) -> np.ndarray:
        return windows[starts[suffix], bit_index >> 3] >> (7 - bit_index % 8) & 1

    def descend(suffix: np.ndarray, bit_limit: np.ndarray) -> tuple[np.ndarray, ...]:
        parent = head[suffix]
        side = np.zeros_like(suffix)
        path = np.zeros_like(suffix)
        active = np.arange(len(suffix))
        weight = 1 << MAX_TRIE_SUFFIXES
        while len(active):
            node = child[parent[active], side[active]]
            can_descend = tested_bit[node] < bit_limit[active]
            active = active[can_descend]
            node = node[can_descend]
            weight = weight >> 1
            parent[active], side[active] = node, get_bit(
                suffix[active], tested_bit[node]
            )
            path[active] += side[active] * weight
        return parent, side, path

    for i in range(1, group_sizes.max(initial=0)):
        suffix = group_starts[group_sizes > i] + i
        parent, side, _ = descend(suffix, np.full(len(suffix), leaf_sentinel))
        diff = windows[starts[suffix]] ^ windows[starts[child[parent, side]]]
        byte_index = (diff != 0).argmax(axis=1)
        diff_bits = diff[np.arange(len(suffix)), byte_index]
        bit_index = 8 * byte_index + np.unpackbits(diff_bits[:, None], axis=1).argmax(
            axis=1
        )
        suffix, bit_index = suffix[diff_bits != 0], bit_index[diff_bits != 0]
        parent, side, _ = descend(suffix, bit_index)
        branch = num_suffixes + suffix
        leaf_side = get_bit(suffix, bit_index)
        tested_bit[branch], child[branch, leaf_side], child[branch, 1 - leaf_side] = (
            bit_index,
            suffix,
            child[parent, side],
        )
        child[parent, side] = branch
    return descend(np.arange(num_suffixes), np.full(num_suffixes, leaf_sentinel))[2]


def sort_suffixes(
    data: bytes, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes within each contiguous bucket.

    Returns the sort order and a mask of the sorted positions whose prefix equals the previous one.
    Every suffix must be at least ``depth`` bytes long, and ``depth`` must be at least 8.
    """
    keys_by_offset = np.ndarray(
        len(data) - _KEY_BYTES + 1, ">u8", data, strides=(1,)
    ).astype(np.uint64)
    order = np.arange(len(starts))
    equals_previous = np.zeros(len(starts), bool)
    group_sizes, group_starts = bucket_sizes, np.cumsum(bucket_sizes) - bucket_sizes
    common_prefix_len, trie_groups, rng = (
        np.zeros_like(group_sizes),
        [],
        np.random.default_rng(0),
    )
    while True:
        all_equal = (group_sizes > 1) & (common_prefix_len >= depth)
        equals_previous[
            expand_ranges(group_starts[all_equal] + 1, group_sizes[all_equal] - 1)[1]
        ] = True
        unsorted = (group_sizes > 1) & ~all_equal
        use_trie = (
            unsorted
            & (common_prefix_len >= SHALLOW_BYTES)
            & (group_sizes <= MAX_TRIE_SUFFIXES)
        )
        trie_groups.append((group_starts[use_trie], group_sizes[use_trie]))
        group_starts, group_sizes, common_prefix_len = (
            values[unsorted & ~use_trie]
            for values in (group_starts, group_sizes, common_prefix_len)
        )
        if not len(group_sizes):
            break
        group_ids, positions = expand_ranges(group_starts, group_sizes)
        suffix = order[positions]
        key = keys_by_offset[
            starts[suffix]
            + np.minimum(common_prefix_len, depth - _KEY_BYTES)[group_ids]
        ]
        pivot = key[np.cumsum(group_sizes) - group_sizes + rng.integers(group_sizes)][
            group_ids
        ]
        partition_ids = 3 * group_ids + (key >= pivot) + (key > pivot)
        order[positions] = suffix[np.argsort(partition_ids, kind="stable")]
        partition_sizes = np.bincount(
            partition_ids, minlength=3 * len(group_sizes)
        ).reshape(-1, 3)
        group_starts = (
            group_starts[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        group_sizes, common_prefix_len = (
            partition_sizes.ravel(),
            (common_prefix_len[:, None] + [0, _KEY_BYTES, 0]).ravel(),
        )
    group_starts, group_sizes = map(np.concatenate, zip(*trie_groups, strict=True))
    group_ids, positions = expand_ranges(group_starts, group_sizes)
    windows = sliding_window_view(np.frombuffer(data, np.uint8), depth)
    sort_keys = group_ids << MAX_TRIE_SUFFIXES | _compute_blind_trie_paths(
        windows, starts[order[positions]], group_sizes
    )
    trie_order = np.argsort(sort_keys, kind="stable")
    order[positions], equals_previous[positions] = (
        order[positions][trie_order],
        np.diff(sort_keys[trie_order], prepend=-1) == 0,
    )
    return order, equals_previous
