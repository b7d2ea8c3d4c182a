"""Test SimHash grouping and the Gray-order index against brute-force pairwise comparison."""

from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from crewload.llm import gray_index, plans, simhash
from crewload.llm.gray_index import (
    FANOUT,
    build_index,
    find_pairs_within_distance,
    gray_rank,
)
from crewload.llm.simhash import drop_simhash_duplicates, group_fingerprints
from tests.helpers import tuples
from tests.llm.corpus import (
    edited,
    make_corpus_df,
    sort_rows,
    ascii_lower,
    generate_text,
    split_on_whitespace,
    sliding_windows,
    with_edge_cases,
    write_corpus,
)


def generate_clustered_fingerprints(
    seed: int, num_clusters: int, count: int, max_flips: int
) -> np.ndarray:
    """Return unique Gray-ordered fingerprints within ``max_flips`` bits of a cluster centre."""
    rng = np.random.default_rng(seed)
    fingerprints = rng.choice(
        rng.integers(2**64, size=num_clusters, dtype=np.uint64), count
    )
    for _ in range(max_flips):
        flip_masks = np.uint64(1) << rng.integers(64, size=count, dtype=np.uint64)
        fingerprints ^= flip_masks * (rng.random(count) < 0.8)
    fingerprints = np.unique(fingerprints)
    return fingerprints[np.argsort(gray_rank(fingerprints))]


def reference_connected_components(fingerprints: np.ndarray) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component."""
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    labels = np.arange(len(fingerprints))
    while (
        labels
        != (min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
    ).any():
        labels = min_labels
    return labels


def reference_simhash(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = sliding_windows(words, 3) or [words] * bool(words)
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_neighbours_in_gray_order_differ_in_one_bit():
    fingerprints = np.arange(1024, dtype=np.uint64) << np.uint64(54)
    ordered = fingerprints[np.argsort(gray_rank(fingerprints))]
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


def test_index_stores_each_bit_once_per_path_mostly_in_internal_nodes():
    fingerprints = generate_clustered_fingerprints(1, 5, 2000, 4)
    index = build_index(fingerprints)
    bit_counts = 0
    reconstructed = np.zeros_like(fingerprints)
    for height, (mask, pattern) in enumerate(index):
        node = np.arange(len(fingerprints)) // FANOUT**height
        bit_counts += np.bitwise_count(mask[node])
        reconstructed |= (mask & pattern)[node]
    assert set(bit_counts) == {64} and (reconstructed == fingerprints).all()
    assert np.bitwise_count(index[0].mask).mean() < 16


@pytest.mark.parametrize(
    "count, distance", [(1, 3), (2, 64), (700, 0), (700, 3), (700, 6)]
)
def test_index_finds_each_pair_within_hamming_distance_once(
    monkeypatch, count, distance
):
    monkeypatch.setattr(gray_index, "_MAX_VISITS", 500)
    fingerprints = generate_clustered_fingerprints(2, 3, count, 3)
    stops = np.minimum(
        np.arange(len(fingerprints)) // 300 * 300 + 300, len(fingerprints)
    )
    within_distance = np.triu(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance, 1
    )
    expected = [
        (a, b) for a, b in zip(*within_distance.nonzero(), strict=True) if b < stops[a]
    ]
    batches = find_pairs_within_distance(build_index(fingerprints), stops, distance)
    assert (
        sorted(pair for batch in batches for pair in zip(*batch, strict=True))
        == expected
    )


def test_splitting_oversized_cells_preserves_connected_components(spark):
    fingerprints = generate_clustered_fingerprints(3, 3, 1500, 5)
    signed = fingerprints.view(np.int64).tolist()
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in signed], "fingerprint long"
    ).cache()
    expected = defaultdict(set)
    actual = defaultdict(set)
    for fingerprint, group in zip(
        signed, reference_connected_components(fingerprints), strict=True
    ):
        expected[group].add(fingerprint)
    for fingerprint, component in group_fingerprints(df, cell_size=60).collect():
        actual[component].add(fingerprint)
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(group) for group in expected.values() if len(group) > 1
    )
    sizes = (
        simhash._partition_into_cells(df, 3, 60)
        .groupBy("mask", "pattern")
        .count()
        .collect()
    )
    assert (
        max(size for _, _, size in sizes) <= 60
        and len({mask for mask, _, _ in sizes}) > 4
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    revisions = [generate_text(1, 600)]
    for step in range(40):
        revisions.append(edited(revisions[-1], step, 2))
    short_texts = [
        "one",
        "One",
        "one two",
        "ONE\ttwo ",
        "one two three",
        "a b a b",
        "É",
        "é",
    ]
    return with_edge_cases(
        [
            *revisions,
            *short_texts,
            *[generate_text(2, 50)] * 30,
            *(generate_text(n, n) for n in range(30)),
        ]
    )


def reference_simhash_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = reference_connected_components(np.array(fingerprints, np.uint64))
    ids_by_group = defaultdict(list)
    for (doc_id, _), group in zip(rows, groups, strict=True):
        ids_by_group[group] += [doc_id] * (doc_id is not None)
    return [
        (doc_id, f"{fingerprint:016x}", min(ids_by_group[group], default=None))
        for (doc_id, _), fingerprint, group in zip(
            rows, fingerprints, groups, strict=True
        )
    ]


def test_groups_match_brute_force(spark, tmp_path, rows, sample_texts):
    rows = [*rows, *enumerate(sample_texts, 1000)]
    expected = reference_simhash_groups(rows)
    assert (
        len({group for _, _, group in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 10
    )
    actual = plans.compute_simhash_groups(spark, write_corpus(tmp_path, documents=rows))
    assert tuples(actual) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark, tmp_path, rows):
    docs = make_corpus_df(spark, tmp_path, rows)
    representatives = {
        row for row in reference_simhash_groups(rows) if row[0] == row[2]
    }
    deduplicated = drop_simhash_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert tuples(deduplicated, "doc_id") == sort_rows(
        row[:1] for row in representatives
    )


def test_empty_corpus_returns_no_groups(spark, tmp_path):
    assert plans.compute_simhash_groups(
        spark, write_corpus(tmp_path, documents=[])
    ).isEmpty()
