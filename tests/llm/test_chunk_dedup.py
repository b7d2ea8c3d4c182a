"""Tests for content-defined chunking and chunk-level deduplication."""

from itertools import accumulate, groupby
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from crewload.llm import plans, rolling_hash
from crewload.llm.chunk_dedup import remove_repeated_chunks
from crewload.llm.rolling_hash import (
    find_anchor_runs,
    find_chunk_bounds,
    compute_gear_hashes,
    slice_bytes,
)
from tests.helpers import tuples
from tests.llm.corpus import (
    make_corpus_df,
    sort_rows,
    generate_text,
    sliding_windows,
    with_edge_cases,
    write_corpus,
)


def split_into_chunks(text: str) -> list[bytes]:
    data = text.encode()
    return slice_bytes(data, *find_chunk_bounds(data, np.array([0, len(data)]), 96)[1:])


@pytest.mark.parametrize("span", [16, 32])
def test_gear_hashes_match_rolling_recurrence(span):
    data = Random(1).randbytes(500)
    state = 0
    expected = []
    for byte in data:
        state = ((state << 32 // span) + int(rolling_hash._GEAR_TABLE[byte])) % 2**32
        expected.append(state)
    assert (
        compute_gear_hashes(np.frombuffer(data, np.uint8), span).tolist()
        == expected[span - 1 :]
    )


def test_window_anchor_is_leftmost_minimum_hash():
    texts = [
        b"",
        generate_text(1, 5000).encode(),
        b"short",
        b"a" * 300,
        b"abc" * 100,
        b"x" * 64,
        b"",
    ]
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    hashes = compute_gear_hashes(np.frombuffer(data, np.uint8), 16) >> 16
    expected = [
        (row, start, start + hashes[start : start + 49].argmin())
        for row in range(len(texts))
        for start in range(offsets[row], offsets[row + 1] - 63)
    ]
    runs = zip(*find_anchor_runs(data, offsets, 64, 16), strict=True)
    assert [
        (row, start, anchor)
        for row, first, stop, anchor in runs
        for start in range(first, stop)
    ] == expected


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(2, 2000)
    before = split_into_chunks(text)
    after = split_into_chunks(f"{text[:5000]} inserted {text[5000:]}")
    assert "".join(chunk.decode() for chunk in before) == text
    assert len(before) > 200 and len(set(before) - set(after)) <= 4


@pytest.mark.parametrize("unit", ["z", "no ", "spam ", "語", "😀 ", "longer word "])
def test_periodic_text_splits_into_short_repeating_chunks(unit):
    text = f"{generate_text(3, 30)} {unit * 3000}{generate_text(4, 30)}"
    chunks = split_into_chunks(text)
    assert "".join(chunk.decode() for chunk in chunks) == text
    assert max(map(len, chunks)) < 2 * 96 and len(set(chunks)) < 25 < len(chunks)


def test_removes_only_later_occurrences_of_duplicate_passages(spark, tmp_path):
    passages = [generate_text(f"passage {n}", 51) for n in range(30)]
    texts = [
        f"{generate_text(100 * copy + n + 10, 20 + n)} {passage}\n{generate_text(f'{n} {copy}', 30)}"
        for copy in range(2)
        for n, passage in enumerate(passages)
    ]
    texts += [
        f"{generate_text(n, 40)} This sentence is in many clean documents."
        for n in range(5)
    ]
    rows = with_edge_cases(texts)
    results = plans.chunk_dedup(spark, write_corpus(tmp_path, documents=rows)).collect()
    deduped_rows = [row for row in results if row.doc_id in range(130, 160)]
    for row in deduped_rows:
        words, passage = (
            set(texts[row.doc_id - 100].split()),
            passages[row.doc_id - 130],
        )
        assert row.n_spans == 1 and len(passage.encode()) / 2 < row.n_removed
        assert row.n_bytes - row.n_removed == len(row.text.encode())
        assert words - set(passage.split()) <= set(row.text.split()) < words
    # A run of one repeated letter keeps only its first chunk, which is half a window long.
    expected_others = [
        (n, "z" * 48 if n == 8 else text or "")
        for n, text in rows
        if n not in range(130, 160)
    ]
    assert len(deduped_rows) == 30
    assert sort_rows(
        (r.doc_id, r.text) for r in results if r not in deduped_rows
    ) == sort_rows(expected_others)


def test_fully_removes_duplicate_passages_of_short_words(spark, tmp_path):
    rng = Random(4)
    words = [a + b for a in "bdklmnst" for b in ("a", "e", "io", "un")]
    passages = [" ".join(rng.choices(words, k=51)) for _ in range(100)]
    contexts = [
        (f"{generate_text(n, 20)} {n}", f"{n} {generate_text(f'end {n}', 20)}")
        for n in range(200)
    ]
    rows = [
        (n, f"{prefix} {passages[n % 100]} {suffix}")
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    expected = rows[:100] + [(n, " ".join(contexts[n])) for n in range(100, 200)]
    result_df = remove_repeated_chunks(make_corpus_df(spark, tmp_path, rows))
    assert tuples(result_df, "doc_id", "text") == sort_rows(expected)


def test_removed_spans_match_sequential_reference(spark, tmp_path):
    rng = Random(3)
    parts = [generate_text(n, 10 + 9 * n) for n in range(12)]
    rows = [(n, " ".join(rng.choices(parts, k=4))) for n in [*range(25), None]]
    seen, expected = {}, {}
    for doc_id, text in rows:
        data, chunks = text.encode(), split_into_chunks(text)
        mask, starts = [False] * len(data), [0, *accumulate(map(len, chunks[:-1]))]
        seeds = [
            (start, data[start : start + 32])
            for start in starts
            if start + 32 <= len(data)
        ]
        for start, chunk in sorted({*zip(starts, chunks, strict=True), *seeds}):
            end = start + len(chunk)
            if chunk in seen:
                source, source_start = seen[chunk]
                for scan_range in (
                    range(start, end + 192),
                    range(start - 1, start - 193, -1),
                ):
                    for pos in scan_range:
                        source_pos = pos - start + source_start
                        in_bounds = 0 <= pos < len(data) and 0 <= source_pos < len(
                            source
                        )
                        if not in_bounds or data[pos] != source[source_pos]:
                            break
                        mask[pos] = True
            seen.setdefault(chunk, (data, start))
        runs = (
            list(run)
            for is_duplicate, run in groupby(range(len(mask)), mask.__getitem__)
            if is_duplicate
        )
        expected[doc_id] = [(run[0], run[-1] + 1) for run in runs if len(run) >= 100]
    for row in remove_repeated_chunks(make_corpus_df(spark, tmp_path, rows)).collect():
        for (start, end), (expected_start, expected_end) in zip(
            row.spans, expected.pop(row.doc_id), strict=True
        ):
            assert 0 <= start - expected_start < 16 and 0 <= expected_end - end < 16
    assert not expected


def duplicate_byte_masks(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Return a mask per text of the bytes covered by a previously seen ``length``-byte window."""
    seen = set()
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks, strict=True):
        for start, window in enumerate(sliding_windows(text, length)):
            if window in seen:
                mask[start : start + length] = True
            seen.add(window)
    return masks


def test_high_recall_and_precision_against_exact_search(spark, larger_dir):
    docs = pq.read_table(f"{larger_dir}/documents.parquet").sort_by("doc_id")
    texts = [(text or "").encode() for text in docs["text"].to_pylist()]
    removed_masks = [np.zeros(len(text), bool) for text in texts]
    result_df = remove_repeated_chunks(plans.read_corpus(spark, larger_dir)).orderBy(
        "doc_id"
    )
    for mask, row in zip(removed_masks, result_df.collect(), strict=True):
        for start, end in row.spans:
            mask[start:end] = True
    removed = np.concatenate(removed_masks)
    duplicated = np.concatenate(duplicate_byte_masks(texts, 100))
    assert duplicated.sum() > 100_000
    assert removed[duplicated].mean() >= 0.98 and duplicated[removed].mean() >= 0.98
