"""Deduplicate passages using content-defined chunking.

Texts are split at local minima of a gear rolling hash. An insertion only moves nearby boundaries,
so a passage produces the same chunks regardless of its position. Only digests and offsets are
shuffled to find duplicate chunks. The chunks at either end of a passage also contain other text, so
matches are extended by comparing bytes with those around the first occurrence.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewload.llm.batches import (
    Batches,
    concat_texts,
    get_document_keys,
    map_batches,
    slice_batches,
)
from crewload.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_text,
    materialize_and_clean_shuffles,
)
from crewload.llm.rolling_hash import MAX_WINDOW, find_chunk_bounds, slice_bytes
from crewload.llm.spans import compute_digests, remove_spans, with_span_bytes
from crewload.operators.skew import salted_join

_CHUNKS_SCHEMA = f"{KEY_SCHEMA}, start int, end int, digest long, own_first int"
_MAX_DOC_ID = 2**63 - 1
# A passage too short for a full chunk still contains a chunk boundary, so it is matched on a seed:
# this many bytes after the boundary.
_SEED_BYTES = 32


def _split_into_chunks(
    data: bytes, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, end and digest of every chunk and seed, sorted by start."""
    row, start, end = find_chunk_bounds(data, offsets, window)
    has_seed = (start + _SEED_BYTES <= offsets[row + 1]) & (start + _SEED_BYTES != end)
    end = np.append(end, start[has_seed] + _SEED_BYTES)
    row = np.append(row, row[has_seed])
    start = np.append(start, start[has_seed])
    order = np.argsort(start, kind="stable")
    row = row[order]
    start = start[order]
    end = end[order]
    return row, start, end, compute_digests(slice_bytes(data, start, end))


def _compute_chunk_digests(batches: Batches, window: int) -> Iterator[dict]:
    for batch in slice_batches(batches):
        yield {"digest": _split_into_chunks(*concat_texts(batch["text"]), window)[-1]}


def _extract_chunks(batches: Batches, window: int) -> Iterator[dict]:
    """Yield all chunks and seeds; ``own_first`` is the offset where each first occurs in its text."""
    for batch in slice_batches(batches):
        data, offsets = concat_texts(batch["text"])
        row, start, end, digest = _split_into_chunks(data, offsets, window)
        order = np.argsort(digest, kind="stable")
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[order[1:]] = (np.diff(digest[order]) == 0) & (
            np.diff(row[order]) == 0
        )
        bounds = {"start": start - offsets[row], "end": end - offsets[row]}
        first_idx = np.empty_like(order)
        first_idx[order] = order[
            np.maximum.accumulate(np.arange(len(order)) * ~is_duplicate[order])
        ]
        dedup_columns = {"digest": digest, "own_first": bounds["start"][first_idx]}
        yield get_document_keys(batch, row) | bounds | dedup_columns


def _find_duplicate_chunks(texts: DataFrame, window: int) -> DataFrame:
    """Return the chunks from :func:`_extract_chunks` whose digest occurs more than once.

    A table of all chunks would be as large as the corpus, and writing it would cost more than
    chunking twice. So the first pass only counts digests, and the second locates the duplicates.
    """
    by_digest = map_batches(
        texts, partial(_compute_chunk_digests, window=window), "digest long"
    ).groupBy("digest")
    duplicate_digests = materialize_and_clean_shuffles(
        by_digest.count().filter("count > 1").drop("count"), "repeated-digests"
    )
    chunks = map_batches(texts, partial(_extract_chunks, window=window), _CHUNKS_SCHEMA)
    return materialize_and_clean_shuffles(
        chunks.join(duplicate_digests, "digest", "left_semi"), "shared-chunks"
    )


def _merge_adjacent_chunks(duplicate_chunks: DataFrame) -> DataFrame:
    """Merge adjacent duplicate chunks into runs when their first occurrences are also adjacent.

    Each run's first occurrence is in the ``source`` document, at offset ``start + shift``.
    """
    rank = F.coalesce("doc_id", F.lit(_MAX_DOC_ID))
    location = F.struct(
        rank.alias("rank"), F.struct(*KEY_COLUMNS).alias("key"), "own_first"
    )
    first_occurrences = duplicate_chunks.groupBy("digest").agg(
        F.min(location).alias("first")
    )
    first = F.when(rank > F.col("first.rank"), F.col("first")).otherwise(location)
    source_columns = {
        "source": first["key"],
        "shift": first["own_first"] - F.col("start"),
    }
    later_occurrences = (
        salted_join(duplicate_chunks, first_occurrences, ["digest"])
        .filter((rank > F.col("first.rank")) | (F.col("start") > F.col("own_first")))
        .withColumns(source_columns)
    )
    window_spec = Window.partitionBy(*KEY_COLUMNS, *source_columns).orderBy(
        "start", "end"
    )
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gaps = later_occurrences.withColumn("gap", prev_max_end < F.col("start"))
    return (
        with_gaps.withColumn("run", F.count_if("gap").over(window_spec))
        .groupBy(*KEY_COLUMNS, *source_columns, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _add_context_bytes(
    texts: DataFrame, runs: DataFrame, context_bytes: int
) -> DataFrame:
    """Return two rows per run, with the bytes before and after its first occurrence.

    ``margin`` holds the context bytes, and ``before`` indicates which side they come from.
    """
    context_bounds = runs.selectExpr(
        "*",
        f"""stack(2, true, greatest(start + shift - {context_bytes}, 0), start + shift,
            false, end + shift, end + shift + {context_bytes}) AS (before, low, high)""",
    )
    source_spans = context_bounds.selectExpr(
        "source.*", "low AS start", "high AS end"
    ).distinct()
    contexts = with_span_bytes(texts, source_spans).select(
        F.struct(*KEY_COLUMNS).alias("source"),
        F.col("start").alias("low"),
        F.col("end").alias("high"),
        F.col("bytes").alias("margin"),
    )
    joined = salted_join(context_bounds, contexts, ["source", "low", "high"])
    return joined.select(*KEY_COLUMNS, "start", "end", "before", "margin")


def _extend_matches(
    data: bytes, low: np.ndarray, high: np.ndarray, marks: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's bounds, extended on one side while the text matches its ``margin`` bytes."""
    start, end, is_before = (
        np.asarray(marks.field(name)) for name in ("start", "end", "before")
    )
    context_data, offsets = concat_texts(marks.field("margin"))
    text, context = (np.frombuffer(buffer, np.uint8) for buffer in (data, context_data))
    step = np.where(is_before, -1, 1)
    text_pos = low + np.where(is_before, start - 1, end)
    context_pos = np.where(is_before, offsets[1:] - 1, offsets[:-1])
    max_len = np.minimum(np.diff(offsets), np.where(is_before, start, high - low - end))
    match_len = np.zeros(len(marks), np.int64)
    active = np.flatnonzero(max_len)
    while len(active):
        delta = step[active] * match_len[active]
        active = active[
            text[text_pos[active] + delta] == context[context_pos[active] + delta]
        ]
        match_len[active] += 1
        active = active[match_len[active] < max_len[active]]
    return start - match_len * is_before, end + match_len * ~is_before


def remove_repeated_chunks(
    docs: DataFrame, min_bytes: int = 100, window: int = 96
) -> DataFrame:
    """Remove duplicate passages from ``docs``.

    Returns each row's ``doc_id``, ``n_bytes``, ``n_removed``, removed byte ``spans`` and
    deduplicated ``text``.

    The first occurrence of a chunk is kept: the earliest in the document with the lowest id. Runs
    of later occurrences are extended byte by byte against the first and removed only if they reach
    ``min_bytes``, which preserves common phrases. Words are never split. A passage is detected by
    any full chunk it contains, or by the 32 bytes after a chunk boundary. Chunks average about 45
    bytes with the default ``window``. Only the start of a long run of one repeated word or
    character is kept.

    Null texts are treated as empty, and input texts are never truncated. Null ids sort last. Rows
    with the same id, including duplicate rows, are not deduplicated against each other, and each
    gets an output row. Extra columns are ignored, and empty input produces empty output.
    """
    if not 32 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be from 32 to {MAX_WINDOW} bytes")
    texts = select_keyed_text(docs)
    runs = materialize_and_clean_shuffles(
        _merge_adjacent_chunks(_find_duplicate_chunks(texts, window)), "runs"
    )
    # Chunks are shorter than two windows, so this much context covers the chunk adjacent to a run.
    runs_with_context = _add_context_bytes(texts, runs, 2 * window)
    deduplicated = remove_spans(
        texts, runs_with_context, min_bytes, whole_words=True, widen=_extend_matches
    )
    return deduplicated.withColumn("text", F.col("kept").cast("string")).drop("kept")
