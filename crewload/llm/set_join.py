"""Exact, size-aware Jaccard similarity join that returns similar pairs or connected components.

With elements sorted by ascending frequency, two similar sets share two prefix elements. Small sets
enumerate the two-element subsets of their prefix and join on those. Large sets would produce too
many subsets, so they scan single-element posting lists instead. A cost model chooses the size
boundary between the two strategies (Deng, Tao and Li, SIGMOD 2018).

Clustering near-duplicates does not require every pair. When grouping, the members of each long
posting list are first compared with a single hub set, and the join skips already connected pairs.

Pages generated from one template share all their elements with many others, so prefix filtering
cannot separate them. A bitmap filter prunes such pairs during the join (Sandes, Teodoro and Melo,
2020). The remaining candidates are verified in blocks, so a set is shuffled once per block rather
than once per pair.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewload.llm.batches import Batches, map_batches, slice_batches
from crewload.llm.documents import listed, materialize_and_clean_shuffles
from crewload.operators.graphs import connected_components
from crewload.operators.skew import salted_join

SUBSET_SIZE = 2

# Posting lists longer than this are assigned a hub.
_LONG_LIST_THRESHOLD = 8
# Approximate number of sets per block on each side of a posting list's self-join.
_BLOCK_SETS = 1000
# Cost of comparing two postings, relative to shuffling one.
_COMPARISON_COST = 0.25
# Assumed fraction of a posting list that also shares a second element, as shingles occur in runs.
_SUBSET_SELECTIVITY = 0.5
# The bitmap's 64-bit words. The filter is effective for set differences of up to about half the
# total number of bits.
_BITMAP_COLUMNS = tuple(f"word_{number}" for number in range(8))
# Approximate limits on the build-side sets and elements a block buffers while streaming probe sets.
_BLOCK_HOSTS, _BLOCK_ELEMENTS = 128, 1 << 20
_OVERLAP_COLUMNS = ("node", "size", "other", "other_size", "shared")


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    return (100 + percent) * overlap >= percent * (size + other_size)


def _passes_positional_filter(percent: int) -> Column:
    """Check whether two postings can be the first or second common element of similar sets."""
    max_overlap = F.least(
        F.least("rest", "other_rest") + (SUBSET_SIZE - 1), "size", "other_size"
    )
    return _meets_jaccard_threshold(
        max_overlap, F.col("size"), F.col("other_size"), percent
    )


def _build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build postings for the prefix elements that occur in more than one set.

    ``rest`` is the number of elements remaining in the set, including the current one.
    """
    elements = sets.select("node", "size", F.explode("elements").alias("element"))
    shared_elements = elements.groupBy("element").count().filter("count > 1")
    by_frequency_desc = Window.partitionBy("node").orderBy(
        F.desc("count"), F.desc("element")
    )
    return (
        salted_join(elements, shared_elements, ["element"])
        .withColumn("rest", F.row_number().over(by_frequency_desc).cast("long"))
        .filter(100 * (F.col("rest") + (SUBSET_SIZE - 1)) >= percent * F.col("size"))
        .drop("count")
    )


def _build_bitmaps(batches: Batches) -> Iterator[dict]:
    """Build an XOR bitmap for each set.

    Each element flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    num_bits = 64 * len(_BITMAP_COLUMNS)
    for batch in slice_batches(batches, "size"):
        bit_offsets = np.repeat(num_bits * np.arange(len(batch)), batch["size"])
        bit_indices = bit_offsets + batch["elements"].flatten().to_numpy() % num_bits
        parity = np.bincount(bit_indices, minlength=num_bits * len(batch)) % 2
        words = np.packbits(parity).view(np.int64).reshape(len(batch), -1).T
        yield {
            "node": batch["node"],
            "bitmap": pa.StructArray.from_arrays(words, _BITMAP_COLUMNS),
        }


def _passes_bitmap_filter(percent: int) -> Column:
    hamming_distance = sum(
        F.expr(f"bit_count(bitmap.{word} ^ other_bitmap.{word})")
        for word in _BITMAP_COLUMNS
    )
    size = F.col("size")
    other_size = F.col("other_size")
    return _meets_jaccard_threshold(
        size + other_size - hamming_distance, 2 * size, 2 * other_size, percent
    )


def _blocks(pairs: DataFrame) -> DataFrame:
    """Assign both sides of the candidate pairs to verification blocks.

    Each ``node`` (build side) gets one ``block``. Each ``other`` (probe side) is replicated to the
    blocks of its paired nodes, which are listed in ``hosts``. Nodes with the same maximum neighbor
    id tend to share their other neighbors too, so they are co-located.
    """
    nodes = pairs.groupBy("node").agg(
        F.max("other").alias("crowd"), F.max("size").alias("size")
    )
    num_blocks = F.greatest(
        F.sum("size") / _BLOCK_ELEMENTS, F.count("*") / _BLOCK_HOSTS
    )
    block_counts = nodes.groupBy("crowd").agg(F.ceil(num_blocks).alias("blocks"))
    block = F.xxhash64("crowd", F.pmod(F.xxhash64("node"), "blocks")).alias("block")
    node_blocks = salted_join(nodes, block_counts, ["crowd"]).select("node", block)
    return (
        salted_join(pairs, node_blocks, ["node"])
        .selectExpr("block", "stack(2, other, node, node, NULL) AS (node, host)")
        .groupBy("block", "node", F.isnotnull("host").alias("visits"))
        .agg(F.collect_list("host").alias("hosts"))
    )


def _compute_overlaps(batches: Batches) -> Iterator[dict]:
    """Compute the intersection size of each probe set with its paired build-side sets.

    Build-side sets must come first in each block, and are buffered in memory.
    """
    current_block, build_sets = None, {}
    for batch in slice_batches(batches, "size"):
        results = []
        columns = (batch[name].to_pylist() for name in ("block", "node", "hosts"))
        for block, node, build_ids, elements in zip(
            *columns, batch["elements"], strict=True
        ):
            values = np.sort(elements.values)
            if block != current_block:
                current_block, build_sets = block, {}
            if not build_ids:
                build_sets[node] = values
                continue
            sizes = np.array([len(build_sets[build_id]) for build_id in build_ids])
            build_values = np.concatenate(
                [build_sets[build_id] for build_id in build_ids]
            )
            is_shared = (
                values.take(values.searchsorted(build_values), mode="clip")
                == build_values
            )
            overlaps = np.add.reduceat(
                is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
            )
            results.append(
                np.broadcast_arrays(build_ids, sizes, node, len(values), overlaps)
            )
        if results:
            yield dict(
                zip(_OVERLAP_COLUMNS, np.concatenate(results, axis=1), strict=True)
            )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return ``(node, other, jaccard)`` for the candidate pairs that meet the threshold.

    The ``size`` column of ``pairs`` may be the size of either set.
    """
    members = listed(
        sets,
        materialize_and_clean_shuffles(
            _blocks(materialize_and_clean_shuffles(pairs, "pairs")), "blocks"
        ),
        ["node"],
    )
    sorted_members = members.repartition("block").sortWithinPartitions(
        "block", "visits"
    )
    overlaps = map_batches(
        sorted_members,
        _compute_overlaps,
        ", ".join(f"{name} long" for name in _OVERLAP_COLUMNS),
    )
    is_similar = _meets_jaccard_threshold(
        F.col("shared"), F.col("size"), F.col("other_size"), percent
    )
    jaccard = F.expr("shared / (size + other_size - shared) AS jaccard")
    return overlaps.filter(is_similar).select("node", "other", jaccard)


def _build_hub_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Pair each member of a long posting list with the list's hub.

    The hub is the most typical member: the one with the smallest fraction of rarer elements.
    """
    hub = F.struct(
        (F.col("rest") / F.col("size")).alias("typical"),
        F.col("node").alias("other"),
        F.col("size").alias("other_size"),
        F.col("rest").alias("other_rest"),
    )
    hubs = (
        postings.groupBy("element")
        .agg(F.count("*").alias("length"), F.max(hub).alias("hub"))
        .filter(F.col("length") > _LONG_LIST_THRESHOLD)
        .select("element", "hub.*")
    )
    pairs = (
        salted_join(postings, hubs, ["element"])
        .filter("node != other")
        .filter(_passes_positional_filter(percent))
    )
    return pairs.select("node", "other", "size").distinct()


def _filter_cross_group_postings(
    postings: DataFrame, components: DataFrame, percent: int
) -> DataFrame:
    """Keep postings from lists that span multiple known components.

    ``outside`` flags the postings that are not in their list's largest component.
    """
    labeled = salted_join(postings, components, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    list_stats = (
        labeled.groupBy("element", "component")
        .agg(F.count("*").alias("members"), F.min("size").alias("smallest"))
        .groupBy("element")
        .agg(
            F.sum("members").alias("length"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.max(F.struct("members", "component"))["component"].alias("largest"),
            F.min("smallest").alias("smallest"),
        )
        .filter("outsiders > 0")
    )
    max_overlap = F.col("rest") + (SUBSET_SIZE - 1)
    return (
        salted_join(labeled, list_stats, ["element"])
        .filter(
            _meets_jaccard_threshold(
                max_overlap, F.col("size"), F.col("smallest"), percent
            )
        )
        .withColumn("outside", F.col("component") != F.col("largest"))
        .drop("largest", "smallest")
    )


def choose_size_boundary(postings: DataFrame) -> int:
    """Choose the minimum size of a large set from both strategies' estimated cost per size class."""
    entries = F.col("entries")
    comparison_cost = F.col("compared") * _COMPARISON_COST
    subset_cost = (entries - 1) / 2 * (entries + comparison_cost * _SUBSET_SELECTIVITY)
    size_classes = (
        postings.groupBy("node", "size")
        .agg(F.count("*").alias("entries"), F.sum("outsiders").alias("compared"))
        .groupBy(F.floor(4 * F.log2("size")))
        .agg(
            F.max("size").alias("size"),
            F.sum(subset_cost - entries - comparison_cost).alias("extra"),
        )
        .collect()
    )
    costs_by_size = [(0, 0.0), *sorted((row.size, row.extra) for row in size_classes)]
    extra_costs = accumulate(extra for _, extra in costs_by_size)
    return min(zip(extra_costs, (size + 1 for size, _ in costs_by_size), strict=True))[
        1
    ]


def _build_subset_postings(postings: DataFrame) -> DataFrame:
    """Build a posting for each two-element subset of a set's prefix.

    Each posting inherits the rarer element's list statistics and has weight ``SUBSET_SIZE``.
    """
    entry = F.struct("rest", "element", "outside", "length", "outsiders")
    return (
        postings.groupBy("node", "size", "component", "bitmap")
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("prefix"))
        .select("*", F.posexplode("prefix").alias("place", "rarer"))
        .withColumn(
            "second", F.explode(F.slice("prefix", F.col("place") + 2, F.size("prefix")))
        )
        .selectExpr(
            "node",
            "size",
            "component",
            "bitmap",
            "xxhash64(rarer.element, second.element) AS element",
            "second.rest",
            "rarer.outside",
            "rarer.length",
            "rarer.outsiders",
            f"{SUBSET_SIZE} AS weight",
        )
    )


def _generate_candidate_pairs(
    postings: DataFrame, boundary: int, percent: int
) -> DataFrame:
    """Return cross-component pairs sharing a subset, or two posting lists if either set is large."""
    size = F.col("size")
    element_postings = postings.filter(100 * size >= percent * boundary).withColumn(
        "weight", F.lit(1)
    )
    entries = _build_subset_postings(postings.filter(size < boundary)).unionByName(
        element_postings
    )

    def assign_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.ceil(F.col(count_col) / _BLOCK_SETS))

    def explode_blocks(count_col: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(count_col) / _BLOCK_SETS) - 1)
        )

    join_keys = ["element", "weight", "row", "column"]
    comparison_cols = ("size", "rest", "component", "outside", "bitmap")
    left = entries.filter("outside").select(
        "*",
        assign_block("outsiders").alias("row"),
        explode_blocks("length").alias("column"),
    )
    right = entries.select(
        "element",
        "weight",
        explode_blocks("outsiders").alias("row"),
        assign_block("length").alias("column"),
        F.col("node").alias("other"),
        *(F.col(name).alias(f"other_{name}") for name in comparison_cols),
    )
    return (
        left.join(right, join_keys)
        .filter("component != other_component AND (NOT other_outside OR node < other)")
        .filter(
            (F.col("weight") == SUBSET_SIZE)
            | (F.greatest(size, "other_size") >= boundary)
        )
        .filter(_passes_positional_filter(percent) & _passes_bitmap_filter(percent))
        .groupBy(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
        .agg(F.sum("weight").alias("shared"), F.max("size").alias("size"))
        .filter(F.col("shared") >= SUBSET_SIZE)
        .drop("shared")
    )


def _find_cross_group_pairs(
    postings: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    percent: int,
    boundary: int | None,
) -> DataFrame:
    """Find candidate pairs whose sets belong to different known ``components``."""
    bitmap_fields = ", ".join(f"{word}: long" for word in _BITMAP_COLUMNS)
    bitmaps = map_batches(
        sets, _build_bitmaps, f"node long, bitmap struct<{bitmap_fields}>"
    )
    with_bitmaps = salted_join(
        _filter_cross_group_postings(postings, components, percent), bitmaps, ["node"]
    )
    postings = materialize_and_clean_shuffles(with_bitmaps, "postings")
    return _generate_candidate_pairs(
        postings, boundary or choose_size_boundary(postings), percent
    )


def find_similar_set_pairs(
    sets: DataFrame, percent: int, boundary: int | None = None
) -> DataFrame:
    """Return ``(node, other, jaccard)`` once per pair with Jaccard similarity of at least ``percent``.

    ``sets`` must contain distinct sets as ``(node, size, elements)``, and ``percent`` must exceed
    50. ``boundary`` overrides the cost-based size boundary and does not affect the result.
    """
    postings = materialize_and_clean_shuffles(
        _build_prefix_postings(sets, percent), "postings"
    )
    singletons = sets.selectExpr("node", "node AS component")
    return _verified(
        _find_cross_group_pairs(postings, sets, singletons, percent, boundary),
        sets,
        percent,
    )


def group_similar_sets(
    sets: DataFrame, percent: int, boundary: int | None = None
) -> DataFrame:
    """Return ``(node, component)`` for each set that :func:`find_similar_set_pairs` would pair."""

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return _verified(pairs, sets, percent).drop("jaccard")

    postings = materialize_and_clean_shuffles(
        _build_prefix_postings(sets, percent), "postings"
    )
    hub_components = materialize_and_clean_shuffles(
        connected_components(verify_pairs(_build_hub_pairs(postings, percent))),
        "groups",
    )
    edges = verify_pairs(
        _find_cross_group_pairs(postings, sets, hub_components, percent, boundary)
    )
    return connected_components(
        edges.union(hub_components.selectExpr("node", "component AS other"))
    )
