"""Content-defined anchors and chunking based on a Gear rolling hash.

The anchor of each sliding window is the position of its minimum hash. Identical passages get the
same anchors regardless of offset and, unlike with bit-mask selection, every window has an anchor.
"""

from typing import NamedTuple

import numpy as np
from xxhash import xxh32_intdigest

MAX_WINDOW = 1 << 15

_GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
# Hashes are compared by their upper 16 bits. The lower 16 bits hold the position as a tiebreaker.
_POSITION_MASK = np.uint32(0xFFFF)


class AnchorRuns(NamedTuple):
    """Runs of windows in text ``row`` that start in ``[first, stop)`` and share ``anchor``."""

    row: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def compute_gear_hashes(data: np.ndarray, span: int) -> np.ndarray:
    """Compute ``hash = (hash << 32 / span) + gear[byte]`` over every run of ``span`` bytes.

    ``span`` must be a power of two.
    """
    hashes, width = _GEAR_TABLE.take(data), 1
    while width < span:
        hashes = (hashes[:-width] << np.uint32(width * 32 // span)) + hashes[width:]
        width *= 2
    return hashes


def _sliding_argmin(hashes: np.ndarray, count: int) -> np.ndarray:
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint32)
    width = 1
    while width < count:
        step = min(width, count - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima & _POSITION_MASK


def find_anchor_runs(
    data: bytes, offsets: np.ndarray, window: int, span: int
) -> AnchorRuns:
    """Find the anchors of all windows fully contained in a text delimited by ``offsets``."""
    view = np.frombuffer(data, np.uint8)
    num_windows = len(data) - window + 1
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for base in range(0, num_windows, MAX_WINDOW):
        hashes = compute_gear_hashes(view[base : base + MAX_WINDOW + window - 1], span)
        positions = _sliding_argmin(hashes, window - span + 1)
        changes = np.append(0, np.flatnonzero(positions[1:] != positions[:-1]) + 1)
        run_starts.append(base + changes)
        anchors.append(base + positions[changes].astype(np.int64))
    first, anchor = np.concatenate(run_starts), np.concatenate(anchors)
    is_new = np.diff(anchor, prepend=-1) > 0
    first, anchor = first[is_new], anchor[is_new]
    row = np.searchsorted(offsets, anchor, "right") - 1
    stop = np.minimum(np.append(first, num_windows)[1:], offsets[row + 1] - window + 1)
    first = np.maximum(first, offsets[row])
    return AnchorRuns(*(column[first < stop] for column in (row, first, stop, anchor)))


def find_chunk_bounds(
    data: bytes, offsets: np.ndarray, window: int, span: int = 16, min_bytes: int = 8
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts at anchors and return each chunk's text index, start and end.

    Chunks average about ``(window - span) / 2`` bytes. Where anchors are less than ``min_bytes``
    apart, e.g. when a short word repeats, only one per half window becomes a boundary. Chunks are
    always shorter than two windows, and boundaries never split a UTF-8 character.
    """
    anchors = find_anchor_runs(data, offsets, window, span).anchor
    starts_cluster = np.diff(anchors, prepend=-min_bytes) >= min_bytes
    cluster_offsets = anchors - np.maximum.accumulate(anchors * starts_cluster)
    bounds = anchors[
        starts_cluster | (np.diff(cluster_offsets // (window // 2), prepend=0) > 0)
    ]
    view = np.frombuffer(data, np.uint8)
    for _ in range(3):
        bounds += view[bounds] & 0xC0 == 0x80
    bounds = np.union1d(bounds, offsets)
    return np.searchsorted(offsets, bounds[:-1], "right") - 1, bounds[:-1], bounds[1:]


def slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Return ``data[start:end]`` for each pair of start and end offsets."""
    return [
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
