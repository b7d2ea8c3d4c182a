"""Near-duplicate clustering with SimHash (Charikar, 2002) and exact Hamming distance search.

Only distinct fingerprints are shuffled. If the bits are split into d + 1 bands, two fingerprints
within Hamming distance d match on at least one band, so each is assigned to one cell per band.
Oversized cells are split recursively by banding their remaining bits. Tasks search their cells with
a Gray-order index and emit a spanning forest instead of every edge.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crewload.llm.batches import (
    Batches,
    as_bytes,
    get_document_keys,
    map_batches,
    expand_ranges,
    slice_batches,
    slice_batches_by_key,
)
from crewload.llm.documents import (
    KEY_SCHEMA,
    keep_group_representatives,
    select_keyed_text,
    document_sort_key,
    materialize_and_clean_shuffles,
)
from crewload.llm.gray_index import build_index, find_pairs_within_distance, gray_rank
from crewload.llm.rolling_hash import slice_bytes
from crewload.operators.graphs import connected_components
from crewload.operators.skew import find_hot_keys, salted_join, repartition_for_explode

SEED = 42

_CELL_KEYS = ["mask", "pattern"]
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


def _hash_shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every shingle, including duplicates."""
    words = [text.lower().split() for text in texts]
    counts = np.array([len(text_words) for text_words in words])
    data = b"".join(b" ".join(text_words) + b" " for text_words in words if text_words)
    starts = np.append(0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1)
    widths = np.minimum(counts, width)
    row, word = expand_ranges(
        np.cumsum(counts) - counts, counts - widths + (counts > 0)
    )
    shingles = slice_bytes(data, starts[word], starts[word + widths[row]] - 1)
    return row, np.array(
        [xxh64_intdigest(shingle, SEED) for shingle in shingles], "<u8"
    )


def _compute_fingerprints(batches: Batches, width: int) -> Iterator[dict]:
    """Compute SimHash fingerprints, counting set bits with a per-text histogram of each hash byte."""
    for batch in slice_batches(batches):
        row, hashes = _hash_shingles(as_bytes(batch["text"]), width)
        shingle_counts = np.bincount(row, minlength=len(batch))[:, None]
        majority_bits = []
        for byte in hashes.view(np.uint8).reshape(-1, 8).T:
            histogram = np.bincount(
                256 * row + byte, minlength=256 * len(batch)
            ).reshape(-1, 256)
            majority_bits.append(
                np.packbits(2 * (histogram @ _BITS_OF_BYTE) > shingle_counts, axis=1)
            )
        yield get_document_keys(batch) | {
            "fingerprint": np.hstack(majority_bits).view("<i8")[:, 0]
        }


def _refine_masks(mask: Column, num_bands: int) -> Column:
    """Split the unset bits of ``mask`` into bands and return ``mask`` extended with each band."""
    bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    unset_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def add_band(band: Column) -> Column:
        band_bits = F.filter(unset_bits, lambda _, i: i % num_bands == band)
        return F.aggregate(band_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(num_bands - 1)), add_band)


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Assign distinct fingerprints to cells of at most ``cell_size`` rows.

    Every pair within ``max_distance`` shares at least one cell.
    """
    num_bands = max_distance + 1
    initial_masks = (
        F.expr(
            " | ".join(
                f"shiftleft(1L, {position})" for position in range(band, 64, num_bands)
            )
        )
        for band in range(num_bands)
    )
    pending = fingerprints.withColumn("finer", F.array(*initial_masks))
    completed = []
    while True:
        assigned = pending.select("fingerprint", F.explode("finer").alias("mask"))
        assigned = assigned.withColumn("pattern", F.expr("fingerprint & mask"))
        sizes = assigned.groupBy(*_CELL_KEYS).count().filter(F.col("count") > cell_size)
        refined_masks = _refine_masks(F.col("mask"), num_bands).alias("finer")
        oversized = materialize_and_clean_shuffles(
            sizes.select(*_CELL_KEYS, refined_masks), "crowded-cells"
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, assigned)
        flagged = materialize_and_clean_shuffles(
            salted_join(
                assigned,
                oversized,
                _CELL_KEYS,
                "left",
                find_hot_keys(assigned, _CELL_KEYS),
            ),
            "cells",
        )
        completed.append(flagged.filter("finer IS NULL").drop("finer"))
        pending = flagged.filter("finer IS NOT NULL")


def _union_components(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each edge's endpoints (union-find), updating ``root`` in place."""
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root[:] = root[root]


def _build_spanning_forest(batches: Batches, max_distance: int) -> Iterator[dict]:
    """Yield edges with the same connectivity as all pairs within ``max_distance`` in each cell."""
    for batch in slice_batches_by_key(batches, "cell"):
        cell = batch["cell"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        fingerprints = fingerprints[
            np.lexsort((gray_rank(fingerprints.view(np.uint64)), cell))
        ]
        index = build_index(fingerprints.view(np.uint64))
        positions = np.arange(len(batch))
        root = positions.copy()
        for pairs in find_pairs_within_distance(
            index, np.searchsorted(cell, cell, "right"), max_distance
        ):
            _union_components(root, *pairs)
        yield {
            "node": fingerprints[root != positions],
            "other": fingerprints[root[root != positions]],
        }


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, cell_size: int = 2000
) -> DataFrame:
    """Return each ``fingerprint`` within ``max_distance`` of another, with its ``component``.

    A component is identified by one of its fingerprints. ``fingerprints`` must be distinct.
    ``cell_size`` limits how many values a task searches at once and does not affect the groups.
    """
    if not 0 <= max_distance < 8 or cell_size < 2 << max_distance:
        raise ValueError(
            "max_distance must be from 0 to 7, and cell_size twice 2 to that power"
        )
    cells = _partition_into_cells(
        fingerprints.select("fingerprint"), max_distance, cell_size
    )
    with_cell_ids = cells.select(F.xxhash64(*_CELL_KEYS).alias("cell"), "fingerprint")
    forest = map_batches(
        repartition_for_explode(with_cell_ids, "cell").sortWithinPartitions("cell"),
        partial(_build_spanning_forest, max_distance=max_distance),
        "node long, other long",
    )
    return connected_components(forest).withColumnRenamed("node", "fingerprint")


def _assign_representatives(
    docs: DataFrame, width: int, max_distance: int, cell_size: int
) -> DataFrame:
    """Return each row's key and ``fingerprint``, with its group representative's key as ``leader``."""
    if width < 1:
        raise ValueError("width must be positive")
    fingerprint_fn = partial(_compute_fingerprints, width=width)
    doc_fingerprints = materialize_and_clean_shuffles(
        map_batches(
            select_keyed_text(docs), fingerprint_fn, f"{KEY_SCHEMA}, fingerprint long"
        ),
        "fingerprints",
    )
    min_keys = doc_fingerprints.groupBy("fingerprint").agg(
        F.min(document_sort_key()).alias("first")
    )
    distinct_fingerprints = materialize_and_clean_shuffles(min_keys, "fingerprints")
    groups = group_fingerprints(distinct_fingerprints, max_distance, cell_size)
    members = materialize_and_clean_shuffles(
        distinct_fingerprints.join(groups, "fingerprint"), "groups"
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = salted_join(members.drop("first"), representatives, ["component"])
    all_assignments = distinct_fingerprints.join(
        assignments, "fingerprint", "left"
    ).select("fingerprint", F.coalesce("leader", "first").alias("leader"))
    return salted_join(
        doc_fingerprints,
        all_assignments,
        ["fingerprint"],
        hot=find_hot_keys(doc_fingerprints, ["fingerprint"]),
    )


def group_by_simhash(
    docs: DataFrame, width: int = 3, max_distance: int = 3, cell_size: int = 2000
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    A fingerprint bit is set if it is set in the XXH64 of more than half the ``width``-word
    shingles. Words are split on ASCII whitespace, and A-Z is case-insensitive. Fingerprints match
    if their Hamming distance is at most ``max_distance``. Groups are the connected components of
    those matches, and ``component_id`` is the lowest id in the group.

    A text with fewer than ``width`` words is a single shingle. Null or blank texts get fingerprint
    0, which is matched like any other; long texts are never truncated. Duplicate rows are grouped
    as duplicates, and rows with the same id remain separate documents; each gets a result. A group
    whose ids are all null has a null ``component_id``. Extra columns are ignored, and empty input
    produces empty output.
    """
    return _assign_representatives(docs, width, max_distance, cell_size).selectExpr(
        "doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_simhash_duplicates(
    docs: DataFrame, width: int = 3, max_distance: int = 3, cell_size: int = 2000
) -> DataFrame:
    """Deduplicate to one row per :func:`group_by_simhash` group, keeping all columns.

    The row with the lowest id is kept, nulls last. Ties are broken by the lowest text hash, then
    the lowest hash of the whole row.
    """
    return keep_group_representatives(
        docs, _assign_representatives(docs, width, max_distance, cell_size)
    )
