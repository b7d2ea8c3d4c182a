"""Tests for the size-aware Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from math import comb
from random import Random

import pytest

from crewload.llm import plans, set_join
from crewload.llm.near_duplicates import group_near_duplicates, link_near_duplicates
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


def shingle_sets(rows: list[tuple], width: int = 5) -> list[frozenset]:
    tokenized_texts = (
        tuple(split_on_whitespace(ascii_lower(text))) for _, text in rows
    )
    return [
        frozenset(words and sliding_windows(words, min(width, len(words))))
        for words in tokenized_texts
    ]


def reference_near_duplicate_groups(
    rows: list[tuple], width: int = 5, percent: int = 80
) -> list[tuple]:
    sets = shingle_sets(rows, width)
    groups = [{n} for n in range(len(rows))]
    for (m, a), (n, b) in combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap):
            merged = groups[m] | groups[n]
            for member in merged:
                groups[member] = merged
    return [
        (doc_id, len(shingles), min({rows[n][0] for n in group} - {None}, default=None))
        for (doc_id, _), shingles, group in zip(rows, sets, groups, strict=True)
    ]


def test_groups_match_brute_force(spark, tmp_path, sample_texts):
    base = generate_text("base", 150)
    passage = generate_text("passage", 60)
    words = generate_text("chain", 400).split()
    texts = [
        *(edited(base, n, n % 7) for n in range(60)),
        *(f"{passage} {generate_text(n, n)}" for n in range(1, 40)),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            generate_text("grows", length)
            for length in (1, 2, 4, 5, 6, 8, 9, 83, 104, 129, 161)
        ),
        *("Ab  CD\n", "ab cd", "ab É", "ab é", "a a a a a", "a a a a a a a", "a a a a"),
    ]
    rows = with_edge_cases(Random(1).sample(texts, len(texts)) + sample_texts)
    result_df = plans.near_duplicate_groups(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert tuples(result_df) == sort_rows(reference_near_duplicate_groups(rows))


@pytest.mark.parametrize(("percent", "boundary"), [(80, 1), (70, 9), (60, 1000)])
def test_groups_are_independent_of_boundary_and_block_size(
    spark, tmp_path, monkeypatch, percent, boundary
):
    monkeypatch.setattr(set_join, "_BLOCK_SETS", 4)
    monkeypatch.setattr(set_join, "_BLOCK_HOSTS", 3)
    rng = Random(percent)
    base_texts = [
        " ".join(map(str, rng.sample(range(60), rng.randint(5, 16)))) for _ in range(50)
    ]
    rows = [
        (n, edited(rng.choice(base_texts), n, rng.randint(0, 4))) for n in range(250)
    ]
    result_df = group_near_duplicates(
        make_corpus_df(spark, tmp_path, rows), 1, percent, boundary
    )
    expected = reference_near_duplicate_groups(rows, 1, percent)
    assert 30 < len({row[2] for row in expected}) < 200
    assert tuples(result_df) == sort_rows(expected)


def test_links_and_link_counts_match_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(set_join, "_BLOCK_SETS", 4)
    monkeypatch.setattr(set_join, "_BLOCK_HOSTS", 3)
    texts = [
        edited(generate_text("base", size), n, n % 4)
        for size in (30, 60, 150)
        for n in range(20)
    ]
    rows = with_edge_cases(
        [
            *texts,
            generate_text("no id", 58),
            generate_text("repeated", 58),
            generate_text("tied", 38),
        ]
    )
    sets = shingle_sets(rows)

    def is_near_duplicate(a: frozenset, b: frozenset) -> bool:
        return bool(a) and 180 * len(a & b) >= 80 * (len(a) + len(b))

    def nulls_last_key(doc_id: int | None) -> tuple:
        return doc_id is None, doc_id

    canonical_ids = {}
    for (doc_id, _), shingles in zip(rows, sets, strict=True):
        canonical_ids[shingles] = min(
            canonical_ids.get(shingles), doc_id, key=nulls_last_key
        )
    expected_pairs = [
        (
            *sorted((canonical_ids[a], canonical_ids[b]), key=nulls_last_key),
            len(a & b) / len(a | b),
        )
        for a, b in combinations(canonical_ids, 2)
        if is_near_duplicate(a, b)
    ]
    expected_members = [
        (
            doc_id,
            len(a),
            canonical_ids[a] if a else doc_id,
            sum(is_near_duplicate(a, b) for b in sets) - bool(a),
        )
        for (doc_id, _), a in zip(rows, sets, strict=True)
    ]
    links = link_near_duplicates(make_corpus_df(spark, tmp_path, rows), boundary=56)
    assert len(expected_pairs) > 30 and tuples(links.pairs) == sort_rows(expected_pairs)
    assert tuples(links.members) == sort_rows(expected_members)


def test_empty_table_has_no_links(spark, tmp_path):
    assert [
        *map(tuples, link_near_duplicates(make_corpus_df(spark, tmp_path, [])))
    ] == [[], []]


def test_large_cluster_avoids_all_pairs_comparison(spark, tmp_path, monkeypatch):
    pair_counts = []
    original_verified = set_join._verified

    def spy_verified(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(set_join, "_verified", spy_verified)
    rows = [(n, edited(generate_text("crowd", 120), n, 1)) for n in range(1000)]
    result_df = group_near_duplicates(make_corpus_df(spark, tmp_path, rows))
    assert tuples(result_df, "component_id") == [(0,)] * 1000
    assert sum(pair_counts) < 3000


def templated_pages(count: int, num_phrases: int) -> list[tuple]:
    """Generate pages of shared phrases with random a/b suffixes, plus a near duplicate of every 50th page."""
    rng = Random(8)
    phrases = [generate_text(f"phrase {n}", 7) for n in range(num_phrases)]
    pages = [
        " ".join(f"{phrase} {rng.choice('ab')}" for phrase in phrases)
        for _ in range(count)
    ]
    return list(enumerate([*pages, *(edited(page, 9, 2) for page in pages[::50])]))


@pytest.fixture
def traffic(monkeypatch) -> Counter:
    """Count the candidate pairs that reach verification and the full sets shuffled to verify them."""
    counts = Counter()
    original_blocks = set_join._blocks

    def spy_blocks(pairs_df):
        counts.update(pairs=pairs_df.count(), sets=original_blocks(pairs_df).count())
        return original_blocks(pairs_df)

    monkeypatch.setattr(set_join, "_blocks", spy_blocks)
    return counts


def test_prunes_templated_page_pairs_before_verification(spark, tmp_path, traffic):
    rows = templated_pages(1000, 40)
    result_df = group_near_duplicates(make_corpus_df(spark, tmp_path, rows))
    assert tuples(result_df) == sort_rows(reference_near_duplicate_groups(rows))
    assert traffic["pairs"] < comb(len(rows), 2) / 20 and traffic["sets"] < 3 * len(
        rows
    )


def test_sets_too_large_for_bitmap_filter_are_shuffled_once_per_block(
    spark, tmp_path, traffic
):
    rows = templated_pages(150, 400)
    result_df = group_near_duplicates(make_corpus_df(spark, tmp_path, rows))
    assert tuples(result_df) == sort_rows(reference_near_duplicate_groups(rows))
    assert traffic["sets"] < 6 * len(rows) < traffic["pairs"] / 10


def test_size_boundary_is_at_subset_cost_crossover(spark):
    posting_counts_by_size = {5: 2, 10: 3, 100: 20, 1000: 200}
    rows = [
        (size, size, 1)
        for size, count in posting_counts_by_size.items()
        for _ in range(count)
    ]
    postings_df = spark.createDataFrame(rows, "node long, size long, outsiders long")
    assert set_join.choose_size_boundary(postings_df) == 11
