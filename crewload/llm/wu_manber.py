"""Word-level Wu-Manber multi-pattern search for all windows (n-grams) of a set of texts."""

from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np

_MAX_BLOCK_WORDS = 3
_SLOTS_PER_BLOCK = 8


class SearchTables(NamedTuple):
    """Lookup tables for all windows of ``length`` words, stored as flat arrays.

    ``shifts`` gives how far the search may skip after a block of words. Each distinct window is
    stored once, as its start offset in ``text``. Windows are sorted by ``keys``: first by the hash
    of their last block, which defines the bucket, then by the hash of the whole window.
    """

    length: int
    text: bytes
    shifts: bytes
    keys: array
    starts: array
    first_owners: array
    owners: array

    def items_with(self, window: int) -> array:
        """Return the ids of the items that contain the given window."""
        return self.owners[self.first_owners[window] : self.first_owners[window + 1]]


def _get_block_size(length: int) -> int:
    return min(_MAX_BLOCK_WORDS, (length + 1) // 2)


def _deduplicate_windows(text: bytes, *occurrences: array) -> tuple[array, ...]:
    """Group parallel key, start, end and item id arrays into distinct windows and their items."""
    order = np.argsort(occurrences[0], kind="stable")
    keys, starts, ends, item_ids = (np.asarray(column)[order] for column in occurrences)
    is_new_window = np.append(True, keys[1:] != keys[:-1])
    for i in np.flatnonzero(~is_new_window):
        is_new_window[i] = (
            text[starts[i] : ends[i]] != text[starts[i - 1] : ends[i - 1]]
        )
    is_new_pair = is_new_window | np.append(True, item_ids[1:] != item_ids[:-1])
    item_offsets = np.flatnonzero(np.append(is_new_window[is_new_pair], True)).astype(
        item_ids.dtype
    )
    columns = (
        keys[is_new_window],
        starts[is_new_window],
        item_offsets,
        item_ids[is_new_pair],
    )
    return tuple(array(column.dtype.char, column.tobytes()) for column in columns)


def build_tables(items: Sequence[tuple[int, bytes]], length: int) -> SearchTables:
    """Build search tables for all ``length``-word windows of (id, single-spaced text) pairs."""
    block_size = _get_block_size(length)
    text = b"".join(item + b" " for _, item in items)
    num_slots = 1 << (_SLOTS_PER_BLOCK * text.count(b" ")).bit_length()
    shifts = bytearray([length - block_size + 1]) * num_slots
    keys = array("Q")
    starts = array("I")
    ends = array("I")
    item_ids = array("I")
    start = 0
    for item_id, item in items:
        words = item.split()
        next_item_start = start + len(item) + 1
        for end in range(block_size, len(words) + 1):
            block_hash = crc32(b" ".join(words[end - block_size : end]))
            shifts[block_hash % num_slots] = min(
                shifts[block_hash % num_slots], max(length - end, 0)
            )
            if end >= length:
                window = b" ".join(words[end - length : end])
                keys.append(block_hash << 32 | crc32(window))
                starts.append(start)
                ends.append(start + len(window))
                item_ids.append(item_id)
                start += len(words[end - length]) + 1
        start = next_item_start
    return SearchTables(
        length,
        text,
        bytes(shifts),
        *_deduplicate_windows(text, keys, starts, ends, item_ids)
    )


def search(words: list[bytes], tables: SearchTables) -> Iterator[tuple[range, int]]:
    """Yield the word positions and window index of every match in ``words``."""
    length, text, shifts, keys, starts, *_ = tables
    block_size = _get_block_size(length)
    num_slots = len(shifts)
    end = length
    while end <= len(words):
        block_hash = crc32(b" ".join(words[end - block_size : end]))
        shift = shifts[block_hash % num_slots]
        if not shift:
            window = b" ".join(words[end - length : end])
            key = block_hash << 32 | crc32(window)
            index = bisect_left(keys, key)
            while index < len(keys) and keys[index] == key:
                if text.startswith(window + b" ", starts[index]):
                    yield range(end - length, end), index
                index += 1
        end += shift or 1
