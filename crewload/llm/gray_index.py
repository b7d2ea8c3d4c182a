"""A hierarchical index of 64-bit fingerprints in Gray code order (Tang et al., EDBT 2015).

Adjacent fingerprints in Gray code order share many bits. Each node covers a window of consecutive
children and stores the bits common to all of them, excluding those stored by an ancestor. A search
accumulates the Hamming distance as it descends, so it compares each bit once and prunes a subtree
as soon as the distance exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 4

# Maximum number of nodes to visit at once; larger search frontiers are split into batches.
_MAX_VISITS = 1 << 17


class IndexLevel(NamedTuple):
    """One index level: ``mask`` selects each node's bits and ``pattern`` holds their values."""

    mask: np.ndarray
    pattern: np.ndarray


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned fingerprint in the reflected binary Gray code."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def build_index(fingerprints: np.ndarray) -> list[IndexLevel]:
    """Build the index levels, leaves first, over unsigned fingerprints in their input order."""
    common_mask = ~np.zeros_like(fingerprints)
    pattern = fingerprints
    levels = []
    while len(common_mask) > 1:
        window_starts = np.arange(0, len(common_mask), FANOUT)
        parent = np.arange(len(common_mask)) // FANOUT
        matching_bits = common_mask & ~(pattern ^ pattern[window_starts][parent])
        parent_mask = np.bitwise_and.reduceat(matching_bits, window_starts)
        levels.append(IndexLevel(common_mask & ~parent_mask[parent], pattern))
        common_mask = parent_mask
        pattern = pattern[window_starts]
    return [*levels, IndexLevel(common_mask, pattern)]


def find_pairs_within_distance(
    index: list[IndexLevel], stops: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of leaf index pairs whose Hamming distance is at most ``max_distance``.

    Only pairs ``(i, j)`` with ``i < j < stops[i]`` are considered.
    """
    leaves = index[0].pattern
    probes = np.flatnonzero(np.arange(len(leaves)) + 1 < stops)
    stack = [
        (len(index) - 1, probes, np.zeros_like(probes), np.zeros(len(probes), np.uint8))
    ]
    while stack:
        height, probe, node, distances = stack.pop()
        mask, pattern = index[height]
        distances = distances + np.bitwise_count(
            (leaves[probe] ^ pattern[node]) & mask[node]
        )
        within_distance = distances <= max_distance
        probe = probe[within_distance]
        node = node[within_distance]
        distances = distances[within_distance]
        if not height:
            yield probe, node
            continue
        child = FANOUT * node[:, None] + np.arange(FANOUT)
        width = FANOUT ** (height - 1)
        in_range = ((child + 1) * width > probe[:, None] + 1) & (
            child * width < stops[probe, None]
        )
        probe_idx = in_range.nonzero()[0]
        child = child[in_range]
        for start in range(0, len(probe_idx), _MAX_VISITS):
            batch = slice(start, start + _MAX_VISITS)
            stack.append(
                (
                    height - 1,
                    probe[probe_idx[batch]],
                    child[batch],
                    distances[probe_idx[batch]],
                )
            )
