"""Extract and remove document byte spans, given as rows of document key, ``start`` and ``end``."""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from crewload.llm.batches import Batches, concat_texts, map_batches, slice_batches
from crewload.llm.documents import (
    KEY_COLUMNS,
    join_distinct_with_stored,
    materialize_and_clean_shuffles,
    left_join_stored,
)
from crewload.llm.expressions import let
from crewload.llm.rolling_hash import slice_bytes

_REMOVALS_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, "
    "spans array<struct<start:int,end:int>>, kept binary"
)
_WHITESPACE_PATTERN = re.compile(rb"\s")
_MAX_WORD_BYTES = 40


def compute_digests(values: Sequence[bytes]) -> np.ndarray:
    """Return a signed 64-bit hash of each value."""
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values)).view(
        np.int64
    )


def with_span_bytes(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each span's content as ``bytes``. Spans are grouped so each text is joined only once."""
    span_struct = F.struct(*(name for name in spans.columns if name not in KEY_COLUMNS))
    spans_by_doc = materialize_and_clean_shuffles(
        spans.groupBy(*KEY_COLUMNS).agg(F.collect_list(span_struct).alias("spans")),
        "spans",
    )

    def add_bytes(data: Column, span: Column) -> Column:
        span_bytes = F.substring(data, span["start"] + 1, span["end"] - span["start"])
        return span.withField("bytes", span_bytes)

    spans_with_bytes = let(
        F.col("text").cast("binary"),
        lambda d: F.transform("spans", lambda s: add_bytes(d, s)),
    )
    return join_distinct_with_stored(texts, spans_by_doc).select(
        *KEY_COLUMNS, F.inline(spans_with_bytes)
    )


def _merged(
    starts: np.ndarray, ends: np.ndarray, min_bytes: int
) -> list[tuple[int, int]]:
    if not len(starts):
        return []
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.concatenate(([True], starts[1:] > ends[:-1], [True]))
    merged_starts = starts[is_boundary[:-1]]
    merged_ends = ends[is_boundary[1:]]
    is_long_enough = merged_ends - merged_starts >= min_bytes
    return list(
        zip(
            merged_starts[is_long_enough].tolist(),
            merged_ends[is_long_enough].tolist(),
            strict=True,
        )
    )


def _trim_to_word_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a span to the whitespace nearest each end, if any (some writing systems have none)."""
    max_trim = min(_MAX_WORD_BYTES, (end - start - 1) // 2)
    start_match = (
        _WHITESPACE_PATTERN.search(text, start, start + max_trim) if start else None
    )
    end_match = (
        _WHITESPACE_PATTERN.search(text[end - max_trim : end + 1][::-1])
        if end < len(text)
        else None
    )
    return start_match.start() if start_match else start, (
        end - end_match.start() if end_match else end
    )


def remove_spans(
    texts: DataFrame,
    marked_spans: DataFrame,
    min_bytes: int = 1,
    whole_words: bool = False,
    widen: Callable[..., tuple[np.ndarray, np.ndarray]] | None = None,
) -> DataFrame:
    """Remove the marked spans from each text.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes.

    Overlapping or adjacent spans are merged, and merged spans of at least ``min_bytes`` are
    removed. If given, ``widen(data, low, high, marks)`` runs first and returns new start and end
    offsets for the marked spans; each span's document occupies ``[low, high)`` in ``data``.
    """

    def remove_from_batches(batches: Batches) -> Iterator[dict]:
        for batch in slice_batches(batches):
            data, offsets = concat_texts(batch["text"])
            marks = batch["marks"].flatten()
            counts = batch["marks"].value_lengths().fill_null(0).to_numpy()
            if widen:
                bounds = widen(
                    data, offsets[:-1].repeat(counts), offsets[1:].repeat(counts), marks
                )
            else:
                bounds = (marks.field(name).to_numpy() for name in ("start", "end"))
            bounds_by_doc = (
                np.split(bound, np.cumsum(counts)[:-1]) for bound in bounds
            )
            removed_spans, cleaned_texts = [], []
            for text, *doc_bounds in zip(
                slice_bytes(data, offsets[:-1], offsets[1:]),
                *bounds_by_doc,
                strict=True
            ):
                merged_spans = _merged(*doc_bounds, min_bytes)
                if whole_words:
                    merged_spans = [
                        _trim_to_word_boundaries(text, *span) for span in merged_spans
                    ]
                boundaries = [
                    0,
                    *(offset for span in merged_spans for offset in span),
                    len(text),
                ]
                retained_ranges = zip(boundaries[::2], boundaries[1::2], strict=True)
                removed_spans.append(merged_spans)
                cleaned_texts.append(
                    b"".join(text[start:end] for start, end in retained_ranges)
                )
            sizes = np.diff(offsets)
            yield {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "n_removed": sizes - [len(cleaned) for cleaned in cleaned_texts],
                "spans": removed_spans,
                "kept": cleaned_texts,
            }

    fields = marked_spans.drop(*KEY_COLUMNS).columns if widen else ["start", "end"]
    marks_by_doc = marked_spans.groupBy(*KEY_COLUMNS).agg(
        F.collect_set(F.struct(*fields)).alias("marks")
    )
    return map_batches(
        left_join_stored(texts, materialize_and_clean_shuffles(marks_by_doc, "marks")),
        remove_from_batches,
        _REMOVALS_SCHEMA,
    )
