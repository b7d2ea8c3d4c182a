"""A K2-treap (Brisaboa et al., 2014) over a term-document matrix, with top-k ranked retrieval.

The matrix is partitioned as a quadtree. Each node extracts the highest-impact point of its cell,
so the tree is a max-heap on impact with one node per point. A packed node stores a four-bit child
mask, its point's offset within the cell, and its impact delta-encoded against its parent's. Nodes
are ordered by level and then along the Z-order curve.
"""

from typing import NamedTuple

import numpy as np
import zstandard

# Number of highest-bound ranges the search initially splits per iteration. It doubles after each
# iteration that scores documents.
_INITIAL_RANGE_COUNT = 64
# Columns are searched in chunks so that at most this many row paths are open at once.
_MAX_OPEN_PATHS = 1 << 22


class PackedTreap(NamedTuple):
    """A treap's compressed node arrays and its distinct impacts in descending order."""

    height: int
    impacts: bytes
    children: bytes
    rows: bytes
    columns: bytes
    drops: bytes


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Most are small, so the high bytes compress well."""
    return zstandard.compress(
        numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(data: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(byte_planes.T).view("<i4")[:, 0]


def _z_order(rows: np.ndarray, columns: np.ndarray, height: int) -> np.ndarray:
    coords = np.arange(1 << height)
    spread_bits = sum((coords >> bit & 1) << 2 * bit for bit in range(height))
    return spread_bits[rows] << 1 | spread_bits[columns]


def pack_treap(
    rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray
) -> PackedTreap:
    """Build a packed treap by level from one or more distinct points with positive impacts."""
    height = int(max(rows.max(), columns.max(), 1)).bit_length()
    is_present = np.bincount(impacts)[::-1] > 0
    impact_ranks = (np.cumsum(is_present) - 1)[::-1][impacts]
    z_codes = _z_order(rows, columns, height)
    point_idx = np.argsort(z_codes)
    z_codes = z_codes[point_idx]
    heap_keys = impact_ranks[point_idx] << 32 | point_idx
    child_masks, nodes = [], []
    parent_cells = parent_ranks = np.zeros(1, np.int64)
    for side_bits in range(height, -1, -1):
        point_cells = z_codes >> 2 * side_bits
        cell_starts = np.flatnonzero(np.diff(point_cells, prepend=-1))
        cells = point_cells[cell_starts]
        min_keys = np.minimum.reduceat(heap_keys, cell_starts)
        ranks = min_keys >> 32
        point_idx = min_keys & 0xFFFFFFFF
        offset_mask = (1 << side_bits) - 1
        parent = np.searchsorted(parent_cells, cells >> 2)
        child_masks.append(np.bincount(parent, 1 << (cells & 3), len(parent_cells)))
        nodes.append(
            (
                rows[point_idx] & offset_mask,
                columns[point_idx] & offset_mask,
                ranks - parent_ranks[parent],
            )
        )
        remaining = heap_keys != min_keys.repeat(
            np.diff(cell_starts, append=len(heap_keys))
        )
        z_codes = z_codes[remaining]
        heap_keys = heap_keys[remaining]
        parent_cells = cells
        parent_ranks = ranks
    distinct_impacts = len(is_present) - 1 - np.flatnonzero(is_present)
    node_arrays = map(np.concatenate, (child_masks[1:], *zip(*nodes, strict=True)))
    return PackedTreap(height, *map(_compress_ints, (distinct_impacts, *node_arrays)))


class Treap:
    """An unpacked, searchable treap. Node 1 is the root; node 0 is the sentinel for empty cells."""

    def __init__(self, packed: PackedTreap):
        self.height = packed.height
        impacts = _decompress_ints(packed.impacts)
        child_masks = _decompress_ints(packed.children)
        self.row, self.column, ranks = (
            np.insert(_decompress_ints(blob), 0, 0) for blob in packed[3:]
        )
        # The n-th set bit across the child masks corresponds to the n-th node after the root.
        slots = 4 + np.flatnonzero(
            child_masks.astype(np.uint8)[:, None] & np.uint8([1, 2, 4, 8])
        )
        self.child = np.zeros(4 * len(ranks), np.int32)
        self.child[slots] = np.arange(2, len(ranks))
        level_start = 2
        for side_bits in reversed(range(self.height)):
            level = slice(level_start, np.searchsorted(slots, 4 * level_start) + 2)
            parent, quadrant = np.divmod(slots[level_start - 2 : level.stop - 2], 4)
            for coords, axis_bit in (
                (self.row, quadrant >> 1),
                (self.column, quadrant & 1),
            ):
                coords[level] += (
                    coords[parent] >> side_bits & ~1 | axis_bit
                ) << side_bits
            ranks[level] += ranks[parent]
            level_start = level.stop
        self.impact = impacts[ranks].astype(np.int64)
        self.impact[0], self.row[0] = 0, -1
        self.width = int(self.column.max()) + 1

    def best_columns(
        self, rows: np.ndarray, weights: np.ndarray, count: int, min_score: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``count`` columns by weighted sum over ``rows``, and their scores.

        Includes all ties at the cutoff. Excludes scores below ``min_score``, which must be positive.
        """
        search = _TopKSearch(self, rows, weights, count, min_score)
        chunk_size = max(_MAX_OPEN_PATHS // len(rows), 1)
        for start in range(0, self.width, chunk_size):
            search.run(start, min(start + chunk_size, self.width))
        return search.columns, search.sums


class _Ranges(NamedTuple):
    """Column ranges, each with the ``nodes`` on the query's row paths and an upper ``bound``."""

    first: np.ndarray
    side_bits: np.ndarray
    nodes: np.ndarray
    bound: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Ranges":
        return _Ranges(*(field[indexer] for field in self))


class _TopKSearch:
    """Best-first branch-and-bound search that descends all of a query's row paths together.

    When a node on a path holds a point in that path's row, the point is added to its column's
    partial score. A range's upper bound is its highest partial score plus the weighted impacts of
    its nodes. In a single-column range the nodes are leaves, so the score is final.
    """

    def __init__(
        self,
        treap: Treap,
        rows: np.ndarray,
        weights: np.ndarray,
        count: int,
        min_score: int,
    ):
        self.treap = treap
        self.rows = rows.astype(np.int32)
        self.weights = weights
        self.count, self.floor = count, min_score
        self.turns = (rows >> np.arange(treap.height)[:, None] & 1).astype(np.int32) * 2
        self.columns = self.sums = np.empty(0, np.int64)

    def run(self, start: int, end: int) -> None:
        """Search the columns in ``[start, end)``."""
        partial_scores = np.zeros(self.treap.width + 1, np.int64)
        batch_size = _INITIAL_RANGE_COUNT
        root = (
            np.array([0]),
            np.array([self.treap.height]),
            np.ones((1, len(self.rows)), np.int32),
        )
        frontier = self._entered(*root, partial_scores)
        while len(candidates := np.flatnonzero(frontier.bound >= self.floor)):
            best_first = candidates[np.argsort(-frontier.bound[candidates])]
            first, side_bits, nodes = self._halved(
                frontier.take(best_first[:batch_size])
            )
            overlaps = (first < end) & (first + (1 << side_bits) > start)
            subranges = self._entered(
                first[overlaps], side_bits[overlaps], nodes[overlaps], partial_scores
            )
            if (is_leaf := subranges.side_bits == 0).any():
                self._rank(subranges.first[is_leaf], partial_scores)
                subranges = subranges.take(~is_leaf)
                batch_size = min(2 * batch_size, end)
            unexpanded = frontier.take(best_first[len(first) // 2 :])
            frontier = _Ranges(
                *map(np.concatenate, zip(unexpanded, subranges, strict=True))
            )

    def _halved(self, ranges: _Ranges) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        side_bits = ranges.side_bits - 1
        slots = 4 * ranges.nodes + self.turns[side_bits]
        return (
            np.concatenate((ranges.first, ranges.first + (1 << side_bits))),
            np.concatenate((side_bits, side_bits)),
            self.treap.child.take(np.concatenate((slots, slots + 1))),
        )

    def _entered(
        self,
        first: np.ndarray,
        side_bits: np.ndarray,
        nodes: np.ndarray,
        partial_scores: np.ndarray,
    ) -> _Ranges:
        treap = self.treap
        column_order = np.argsort(first)
        first = first[column_order]
        side_bits = side_bits[column_order]
        nodes = nodes[column_order]
        impacts = treap.impact.take(nodes)
        row_matches = np.flatnonzero(treap.row.take(nodes) == self.rows)
        contributions = (
            impacts.take(row_matches) * self.weights[row_matches % len(self.rows)]
        )
        np.add.at(partial_scores, treap.column[nodes.take(row_matches)], contributions)
        boundaries = np.column_stack(
            (first, np.minimum(first + (1 << side_bits), treap.width))
        )
        max_scores = np.maximum.reduceat(partial_scores, boundaries.ravel())[::2]
        return _Ranges(first, side_bits, nodes, max_scores + impacts @ self.weights)

    def _rank(self, columns: np.ndarray, partial_scores: np.ndarray) -> None:
        scores = np.append(self.sums, partial_scores[columns])
        columns = np.append(self.columns, columns)
        if len(scores) >= self.count:
            self.floor = max(self.floor, np.partition(scores, -self.count)[-self.count])
        self.columns, self.sums = (
            columns[scores >= self.floor],
            scores[scores >= self.floor],
        )
