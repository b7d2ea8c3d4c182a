"""Exact substring deduplication using a bucketed suffix array.

A full suffix array would be many times the size of the corpus. Instead, each suffix is bucketed by
the anchor in its first ``min_bytes`` bytes, so suffixes sharing that prefix are in the same bucket.
Adjacent suffixes usually share an anchor, so they are shuffled together as one text segment.

1. Buckets with a single segment contain no duplicates and are dropped before any text is shuffled.
2. Identical segments are shuffled once with their count, so common passages do not cause skew.
3. Each bucket's suffixes are deep-shallow sorted. Prefixes with a total count of two or more are
   duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewload.llm.batches import (
    Batches,
    concat_texts,
    get_document_keys,
    map_batches,
    slice_batches,
    slice_batches_by_key,
)
from crewload.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_text,
    materialize_and_clean_shuffles,
)
from crewload.llm.rolling_hash import MAX_WINDOW, find_anchor_runs, slice_bytes
from crewload.llm.spans import compute_digests, remove_spans, with_span_bytes
from crewload.llm.suffix_sort import sort_suffixes
from crewload.operators.skew import salted_join, repartition_for_explode

ANCHOR_BYTES = 32

_SEGMENTS_SCHEMA = (
    f"{KEY_SCHEMA}, start int, end int, reach int, copies int, anchor long, digest long"
)
_SEGMENT_KEYS = ("anchor", "digest")


def _extract_segments(batches: Batches, min_bytes: int) -> Iterator[dict]:
    """Split each text into segments, collapsing consecutive identical segments into one row.

    ``copies`` is the number of collapsed segments and ``reach`` is the end offset of the last one.
    """
    for batch in slice_batches(batches):
        data, offsets = concat_texts(batch["text"])
        row, start, stop, anchor = find_anchor_runs(
            data, offsets, min_bytes, ANCHOR_BYTES
        )
        end = stop - 1 + min_bytes
        digest = compute_digests(slice_bytes(data, start, end))
        run_starts = np.flatnonzero(
            np.diff(row, prepend=-1) | np.diff(digest, prepend=0)
        )
        run_lengths = np.diff(run_starts, append=len(row))
        doc_offsets = offsets[row[run_starts]]
        yield get_document_keys(batch, row[run_starts]) | {
            "start": start[run_starts] - doc_offsets,
            "end": end[run_starts] - doc_offsets,
            "reach": end[run_starts + run_lengths - 1] - doc_offsets,
            "copies": run_lengths,
            "anchor": compute_digests(
                slice_bytes(data, anchor[run_starts], anchor[run_starts] + ANCHOR_BYTES)
            ),
            "digest": digest[run_starts],
        }


def _bucketed(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Assign each segment's ``suffixes`` to buckets, splitting skewed anchors by prefix hash."""
    suffix_offsets = F.sequence(F.lit(0), F.length("bytes") - min_bytes)

    def get_sub_bucket(i: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.substring("bytes", i + 1, min_bytes)), F.col("parts")
        )

    is_skewed = F.col("parts") > 1
    sub_bucket_offsets = F.filter(
        suffix_offsets, lambda i: F.get("part_of", i) == F.col("part")
    )
    bucketed_segments = (
        segments.withColumn(
            "part_of", F.when(is_skewed, F.transform(suffix_offsets, get_sub_bucket))
        )
        .withColumn("part", F.explode_outer(F.array_distinct("part_of")))
        .withColumns(
            {
                "bucket": F.xxhash64("anchor", "part"),
                "suffixes": F.when(is_skewed, sub_bucket_offsets),
            }
        )
        .select(*_SEGMENT_KEYS, "copies", "bytes", "bucket", "suffixes")
    )
    partitioned_segments = repartition_for_explode(
        bucketed_segments, "bucket"
    ).sortWithinPartitions("bucket")
    return partitioned_segments.withColumn(
        "suffixes", F.coalesce("suffixes", suffix_offsets)
    )


def _find_repeats(batches: Batches, min_bytes: int) -> Iterator[dict]:
    """Find repeated spans by sorting the suffixes in each bucket.

    Each span is described by the number of bytes ``before`` and ``after`` it in its segment.
    """
    for batch in slice_batches_by_key(batches, "bucket"):
        data, offsets = concat_texts(batch["bytes"])
        row = np.repeat(np.arange(len(batch)), batch["suffixes"].value_lengths())
        starts = offsets[row] + batch["suffixes"].flatten().to_numpy()
        bucket_ids = np.unique(batch["bucket"], return_inverse=True)[1]
        order, equals_previous = sort_suffixes(
            data, starts, np.bincount(bucket_ids[row]), min_bytes
        )
        dense_rank = np.empty_like(order)
        dense_rank[order] = np.cumsum(~equals_previous)
        is_duplicate = (
            np.bincount(dense_rank, batch["copies"].to_numpy()[row])[dense_rank] > 1
        )
        row, starts = row[is_duplicate], starts[is_duplicate]
        run_starts = np.flatnonzero(np.diff(starts, prepend=-2) > 1)
        row, start = row[run_starts], starts[run_starts]
        end = start + np.diff(run_starts, append=len(starts)) - 1 + min_bytes
        margins = {"before": start - offsets[row], "after": offsets[row + 1] - end}
        yield {name: batch[name].take(row) for name in _SEGMENT_KEYS} | margins


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 200, segments_per_bucket: int = 2000
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes for
    each input row. Occurrences may be in the same or different texts and may overlap. All of them
    are removed, and a span boundary may split a multi-byte character. ``segments_per_bucket``
    limits memory per task and does not affect the result.

    Null text is treated as empty, and texts are never truncated. IDs do not affect matching and may
    be null or non-unique. Duplicate rows count as repeated text, and each produces an output row.
    Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    if not ANCHOR_BYTES <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be from {ANCHOR_BYTES} to {MAX_WINDOW}")
    texts = select_keyed_text(docs)
    raw_segments = map_batches(
        texts, partial(_extract_segments, min_bytes=min_bytes), _SEGMENTS_SCHEMA
    )
    segments = materialize_and_clean_shuffles(raw_segments, "segments")
    total_copies = F.sum("copies").alias("copies")
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(total_copies)
        .filter("copies > 1")
        .select("anchor")
    )
    candidates = materialize_and_clean_shuffles(
        salted_join(segments, repeated_anchors, ["anchor"], "left_semi"), "segments"
    )
    first_occurrence = F.min(F.struct(*KEY_COLUMNS, "start", "end")).alias("place")
    segment_counts = candidates.groupBy(*_SEGMENT_KEYS).agg(
        total_copies, first_occurrence
    )
    distinct_segments = materialize_and_clean_shuffles(
        segment_counts.select(*_SEGMENT_KEYS, "copies", "place.*"), "segments"
    )
    num_sub_buckets = F.ceil(F.count("*") / segments_per_bucket).alias("parts")
    segments_with_bytes = with_span_bytes(
        texts,
        salted_join(
            distinct_segments,
            distinct_segments.groupBy("anchor").agg(num_sub_buckets),
            ["anchor"],
        ),
    )
    repeats = map_batches(
        _bucketed(segments_with_bytes, min_bytes),
        partial(_find_repeats, min_bytes=min_bytes),
        "anchor long, digest long, before int, after int",
    )
    duplicate_spans = salted_join(
        candidates, materialize_and_clean_shuffles(repeats, "repeats"), _SEGMENT_KEYS
    ).selectExpr(*KEY_COLUMNS, "start + before AS start", "reach - after AS end")
    return remove_spans(texts, duplicate_spans)
