"""Near-duplicate document pairs and groups, based on exact Jaccard similarity of word shingles.

Most documents have no near duplicate. A prefix filter prunes them first by counting only the first
quarter of their shingles in hash order, since similar sets must overlap within that prefix. The
remaining sets are deduplicated and passed to the size-aware set similarity join.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from crewload.llm.batches import (
    Batches,
    as_bytes,
    get_document_keys,
    map_batches,
    slice_batches,
)
from crewload.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    keep_group_representatives,
    select_keyed_text,
    join_distinct_with_stored,
    document_sort_key,
    materialize_and_clean_shuffles,
)
from crewload.llm.set_join import group_similar_sets, find_similar_set_pairs
from crewload.llm.spans import compute_digests
from crewload.operators.skew import find_hot_keys, salted_join

_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
# Each sample extends the prefix that guarantees one shared shingle by the set size divided by this.
_SAMPLE_SLACK_DIVISOR = 20
_SAMPLES_SCHEMA = (
    f"{KEY_SCHEMA}, size long, digest binary, sample array<long>, max_own long"
)


class NearDuplicateLinks(NamedTuple):
    """Similarity join result, where documents with equal shingle sets form an equivalence class."""

    members: DataFrame
    pairs: DataFrame


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct hashes of ``width``-word shingles. Shorter text is one shingle."""
    word_hashes = compute_digests(text.lower().split())
    n_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + n_shingles]
    hashes = np.sort(hashes)
    return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))


def _sample_shingles(batches: Batches, width: int, percent: int) -> Iterator[dict]:
    """Yield each set's prefix. A similar set's prefix lacks at most ``max_own`` of its shingles.

    A similar set shares at least ``min_overlap`` shingles, so the first ``min_overlap / 20`` shared
    shingles appear in both prefixes. Truncating the hashes can only add false positives.
    """
    for batch in slice_batches(batches):
        shingle_sets = [hash_shingles(text, width) for text in as_bytes(batch["text"])]
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        min_overlap = -(-sizes * percent // 100)
        prefix_lengths = sizes - min_overlap + sizes // _SAMPLE_SLACK_DIVISOR + 1
        yield get_document_keys(batch) | {
            "size": sizes,
            "digest": [xxh3_128_digest(hashes) for hashes in shingle_sets],
            "sample": [
                hashes[:n] >> 16
                for hashes, n in zip(shingle_sets, prefix_lengths, strict=True)
            ],
            "max_own": prefix_lengths - (min_overlap // _SAMPLE_SLACK_DIVISOR + 1),
        }


def _build_shingle_sets(batches: Batches, width: int) -> Iterator[dict]:
    for batch in slice_batches(batches):
        shingle_sets = [hash_shingles(text, width) for text in as_bytes(batch["text"])]
        yield {
            "node": batch["node"],
            "size": [len(hashes) for hashes in shingle_sets],
            "elements": shingle_sets,
        }


def _find_candidate_sets(samples: DataFrame) -> DataFrame:
    """Return a ``node`` and ``first`` row per distinct set that may have an equal or similar set."""
    unshared_counts = (
        samples.select("node", F.explode("sample").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("sets"), F.min("node").alias("node"))
        .filter("sets = 1")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    return (
        samples.join(unshared_counts, "node", "left")
        .filter("size > 0 AND coalesce(own, 0) <= max_own")
        .groupBy("digest")
        .agg(F.min("node").alias("node"), F.min(document_sort_key()).alias("first"))
    )


def _prefilter_documents(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's key, ``size`` and ``digest``; the candidates; and their full shingle sets."""
    if width < 1 or not 50 < percent <= 100:
        raise ValueError("width must be positive, and percent above 50 and at most 100")
    texts = select_keyed_text(docs)
    raw_samples = map_batches(
        texts, partial(_sample_shingles, width=width, percent=percent), _SAMPLES_SCHEMA
    )
    # Materialize the generated ids immediately so that task retries cannot change them.
    samples = materialize_and_clean_shuffles(
        raw_samples.withColumn("node", F.monotonically_increasing_id()), "samples"
    )
    candidates = materialize_and_clean_shuffles(
        _find_candidate_sets(samples), "suspects"
    )
    candidate_texts = join_distinct_with_stored(
        texts, candidates.select("node", "first.*")
    )
    shingle_sets = map_batches(
        candidate_texts.select("node", "text"),
        partial(_build_shingle_sets, width=width),
        "node long, size long, elements array<long>",
    )
    return (
        samples.select(*KEY_COLUMNS, "size", "digest"),
        candidates,
        materialize_and_clean_shuffles(shingle_sets, "sets"),
    )


def _assign_representatives(
    docs: DataFrame, width: int, percent: int, boundary: int | None
) -> DataFrame:
    """Return each row's key, ``size`` and, if grouped, its representative's key as ``leader``."""
    doc_digests, candidates, shingle_sets = _prefilter_documents(docs, width, percent)
    components = group_similar_sets(shingle_sets, percent, boundary)
    grouped_candidates = candidates.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    representatives = grouped_candidates.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    assignments = salted_join(
        grouped_candidates, representatives, ["component"]
    ).select("digest", "leader")
    return salted_join(
        doc_digests,
        assignments,
        ["digest"],
        "left",
        hot=find_hot_keys(doc_digests, ["digest"]),
    )


def group_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, boundary: int | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's lowest id).

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent``. Words are split on ASCII whitespace and ASCII case is ignored. Groups are
    the connected components of these links. ``boundary`` sets the size threshold for heavy sets; by
    default it is chosen by cost.

    Text with fewer than ``width`` words is one shingle. Text that is null or has no words is never
    linked, and long text is never truncated. Identical rows count as duplicates, and rows that share
    an id are still separate documents; each produces a result. A group whose ids are all null has a
    null ``component_id``. Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    return _assign_representatives(docs, width, percent, boundary).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(leader.doc_id, doc_id) AS component_id",
    )


def link_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, boundary: int | None = None
) -> NearDuplicateLinks:
    """Return the links underlying :func:`group_near_duplicates`, with the same edge-case handling.

    Rows with equal shingle sets form an equivalence class, identified by its lowest id, and are not
    paired with each other. ``pairs`` has one row of ``class_id``, ``other_id`` and ``jaccard`` per
    pair of linked classes, with the lower id first and nulls last; classes that share an id still
    get separate rows. ``members`` has each row's ``doc_id``, ``n_shingles``, ``class_id`` and
    ``n_links``, the number of other rows linked to it, including those in its own class.

    The number of pairs is quadratic in the number of distinct, mutually similar texts. Use
    :func:`group_near_duplicates` instead when such clusters are large.
    """
    doc_digests, candidates, shingle_sets = _prefilter_documents(docs, width, percent)
    links = materialize_and_clean_shuffles(
        find_similar_set_pairs(shingle_sets, percent, boundary), "links"
    )
    classes = materialize_and_clean_shuffles(
        candidates.join(doc_digests.groupBy("digest").count(), "digest"), "classes"
    )
    other_classes = classes.selectExpr(
        "node AS other", "first AS other_first", "count AS other_count"
    )
    symmetric_links = links.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)", "jaccard"
    )
    neighbours = salted_join(symmetric_links, other_classes, ["other"])
    pairs = (
        salted_join(neighbours, classes, ["node"])
        .filter("first < other_first")
        .selectExpr(
            "first.doc_id AS class_id", "other_first.doc_id AS other_id", "jaccard"
        )
    )
    neighbour_counts = neighbours.groupBy("node").agg(
        F.sum("other_count").alias("near")
    )
    class_counts = classes.join(neighbour_counts, "node", "left")
    members = salted_join(
        doc_digests,
        class_counts,
        ["digest"],
        "left",
        hot=find_hot_keys(doc_digests, ["digest"]),
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS class_id",
        "coalesce(count - 1, 0) + coalesce(near, 0) AS n_links",
    )
    return NearDuplicateLinks(members, pairs)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate to one row per :func:`group_near_duplicates` group, preserving all columns.

    Keeps the lowest id, with nulls last. Ties are broken by the lowest text hash, then row hash.
    """
    return keep_group_representatives(
        docs, _assign_representatives(docs, width, percent, None)
    )
