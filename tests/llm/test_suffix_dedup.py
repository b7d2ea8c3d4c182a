"""Test deep-shallow suffix sorting and substring deduplication against brute force."""

from collections import Counter
from itertools import compress, groupby
from random import Random

import numpy as np
import pytest

from crewload.llm import plans, suffix_dedup
from crewload.llm.suffix_dedup import remove_repeated_strings
from crewload.llm.suffix_sort import sort_suffixes
from tests.helpers import tuples
from tests.llm.corpus import (
    sha256_hex,
    edited,
    make_corpus_df,
    sort_rows,
    generate_text,
    sliding_windows,
    with_edge_cases,
    write_corpus,
)


def reference_suffix_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window for _, text in texts for window in sliding_windows(text, min_length)
    )
    results = []
    for doc_id, text in texts:
        keep_mask = bytearray([1]) * len(text)
        for start, window in enumerate(sliding_windows(text, min_length)):
            if counts[window] > 1:
                keep_mask[start : start + min_length] = bytes(min_length)
        num_spans = sum(not keep for keep, _ in groupby(keep_mask))
        results.append(
            (
                doc_id,
                len(text),
                keep_mask.count(0),
                num_spans,
                bytes(compress(text, keep_mask)),
            )
        )
    return results


@pytest.mark.parametrize("depth", [8, 33, 200])
@pytest.mark.parametrize("seed", range(4))
def test_sorts_suffixes_and_flags_ties(seed, depth):
    rng = Random(seed)
    data = bytearray(
        bytes(rng.choices(b"\x00a\xff", k=rng.choice([1, 7, 150]))) * 3000
    )[:3000]
    for _ in range(20):
        data[rng.randrange(len(data))] = rng.randrange(256)
    sizes = [1, 2, 40, 700, 1500]
    starts = np.array(rng.sample(range(len(data) - depth + 1), sum(sizes)))
    buckets = np.repeat(range(len(sizes)), sizes)
    keys = [
        (bucket, data[start : start + depth])
        for bucket, start in zip(buckets, starts, strict=True)
    ]
    order, tied = sort_suffixes(bytes(data), starts, np.array(sizes), depth)
    assert [keys[index] for index in order] == sorted(keys)
    assert tied.tolist() == [
        False,
        *(a == b for a, b in sliding_windows(sorted(keys), 2)),
    ]


def test_removes_exactly_the_bytes_of_duplicate_substrings(
    spark, tmp_path, sample_texts
):
    rng = Random(1)
    passage = generate_text("passage", 400)
    at_threshold, below_threshold = (
        "".join(rng.choices("abcdefgh", k=length)) for length in (200, 199)
    )
    texts = [
        *(edited(passage, n, n) for n in range(8)),
        *(
            f"{n}{part}{n}"
            for n in range(2)
            for part in (at_threshold, below_threshold)
        ),
        *("q" * 200, "r" * 201, "ab" * 150 + "c", below_threshold),
        f"{generate_text(1, 60)} | {generate_text(1, 60)} | {generate_text(2, 60)}",
        f"é{generate_text(3, 50)}語",
        f"©{generate_text(3, 50)}誠",
    ]
    rows = with_edge_cases(texts + sample_texts)
    expected = (
        (*row[:4], sha256_hex(row[4])) for row in reference_suffix_dedup(rows, 200)
    )
    actual = plans.suffix_dedup(spark, write_corpus(tmp_path, documents=rows))
    assert tuples(actual) == sort_rows(expected)


def test_splitting_oversized_buckets_preserves_results(spark, tmp_path):
    rng = Random(2)
    parts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(8)]
    rows = [(n, "".join(rng.choices(parts, k=rng.randint(1, 12)))) for n in range(150)]
    deduplicated = remove_repeated_strings(
        make_corpus_df(spark, tmp_path, rows), 90, segments_per_bucket=3
    )
    actual = deduplicated.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "kept"
    )
    assert sort_rows(map(tuple, actual.collect())) == sort_rows(
        reference_suffix_dedup(rows, 90)
    )


def test_identical_documents_are_deduplicated_only_by_suffix_sort(
    spark, tmp_path, monkeypatch
):
    docs = make_corpus_df(
        spark, tmp_path, [(n, generate_text(1, 100)) for n in range(3)]
    )
    assert tuples(remove_repeated_strings(docs), "kept") == [(b"",)] * 3
    original_bucketed = suffix_dedup._bucketed
    monkeypatch.setattr(
        suffix_dedup, "_bucketed", lambda *args: original_bucketed(*args).limit(0)
    )
    assert tuples(remove_repeated_strings(docs), "n_removed") == [(0,)] * 3
