"""Tests for Wu-Manber benchmark contamination search against a brute-force n-gram lookup."""

from collections import defaultdict
from random import Random

import pytest
from pyspark import TaskContext

from crewload.llm import decontamination, plans, wu_manber
from crewload.llm.decontamination import find_contamination
from tests.helpers import tuples
from tests.llm.corpus import (
    sha256_hex,
    make_corpus_df,
    sort_rows,
    normalized_words,
    generate_text,
    sliding_windows,
    with_edge_cases,
    write_corpus,
)

BENCHMARK_ITEMS = [(n, generate_text(n, 25)) for n in (2, 10, 30)]
BENCHMARK_ITEMS += [
    (2, generate_text(2, 25)),
    (11, generate_text(10, 12)),
    (None, "has no id"),
    (40, None),
    (41, " ?! "),
]
BENCHMARK_ITEMS += [(50, "Needle"), (51, "two words"), (52, generate_text(52, 9))]
ROWS = with_edge_cases(
    [
        f"{generate_text(2, 10)}, and {generate_text(10, 25).replace(' ', ' - ')}!",
        f"{generate_text(30, 9)} broken {generate_text(52, 8)}",
        f"NEEDLE_needles two\nwords {generate_text(52, 9)}",
        "it has no id",
    ]
)


def reference_benchmark_overlap(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tuple(normalized_words(text))
        for ngram in sliding_windows(words, min(10, len(words))) if words else []:
            item_ids_by_ngram[ngram].add(item_id)
    results = []
    for doc_id, text in rows:
        words = tuple(normalized_words(text))
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(words, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def test_benchmark_overlap_matches_brute_force(spark, tmp_path):
    expected = [
        (
            doc_id,
            word_count,
            len(hit_positions),
            len(item_ids),
            sha256_hex(",".join(item_ids)),
            bool(hit_positions),
        )
        for doc_id, word_count, hit_positions, item_ids in reference_benchmark_overlap(
            ROWS, BENCHMARK_ITEMS
        )
    ]
    assert [row[0] for row in expected if row[-1]] == [100, 102, 103]
    result_df = plans.benchmark_overlap(
        spark, write_corpus(tmp_path, documents=ROWS, benchmark=BENCHMARK_ITEMS)
    )
    assert tuples(result_df) == sort_rows(expected)


def test_finds_contamination_in_sample_corpus(spark, sample_dir):
    docs_df, benchmark_df = (
        plans.read_corpus(spark, sample_dir, t) for t in ("documents", "benchmark")
    )
    expected = reference_benchmark_overlap(
        tuples(docs_df, "doc_id", "text"), tuples(benchmark_df)
    )
    assert any(hit_positions for _, _, hit_positions, _ in expected)
    assert tuples(find_contamination(docs_df, benchmark_df)) == sort_rows(expected)


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []])
def test_handles_multi_block_and_empty_benchmarks(spark, tmp_path, items):
    docs_df = make_corpus_df(spark, tmp_path, ROWS)
    benchmark_df = make_corpus_df(spark, tmp_path, items, "benchmark")
    result_df = find_contamination(docs_df, benchmark_df, block_bytes=1000)
    assert tuples(result_df) == sort_rows(reference_benchmark_overlap(ROWS, items))


def test_search_tables_are_built_on_executors(spark, tmp_path, monkeypatch):
    def checked_build_tables(items, length):
        assert TaskContext.get() is not None
        return wu_manber.build_tables(items, length)

    monkeypatch.setattr(decontamination, "build_tables", checked_build_tables)
    docs_df = make_corpus_df(spark, tmp_path, ROWS)
    benchmark_df = make_corpus_df(spark, tmp_path, BENCHMARK_ITEMS, "benchmark")
    assert tuples(find_contamination(docs_df, benchmark_df)) == sort_rows(
        reference_benchmark_overlap(ROWS, BENCHMARK_ITEMS)
    )


@pytest.mark.parametrize("length", [1, 2, 3, 6, 10])
@pytest.mark.parametrize("collisions", [False, True])
def test_search_is_exact_despite_shifts_and_hash_collisions(
    monkeypatch, length, collisions
):
    if collisions:
        monkeypatch.setattr(wu_manber, "crc32", lambda block: sum(block) % 3)
    rng = Random(length)
    alphabet = [b"a", b"b", b"ab", b"c", b"d"]
    items = [rng.choices(alphabet[:4], k=length + n) for n in range(3)]
    words = [
        w for _ in range(200) for w in rng.choice([*items, rng.choices(alphabet, k=7)])
    ]
    tables = wu_manber.build_tables(list(enumerate(map(b" ".join, items))), length)
    matches = wu_manber.search(words, tables)
    assert {
        (positions, item_id)
        for positions, window in matches
        for item_id in tables.items_with(window)
    } == {
        (range(start, start + length), item_id)
        for start, window in enumerate(sliding_windows(words, length))
        for item_id, item in enumerate(items)
        if window in sliding_windows(item, length)
    }


def test_duplicate_ngrams_match_once_per_position():
    item = b" ".join([b"no"] * 20_000)
    words = [b"no"] * 20_000
    tables = wu_manber.build_tables([(item_id, item) for item_id in range(3)], 10)
    assert len(tables.keys) == 1 and list(tables.items_with(0)) == [0, 1, 2]
    assert sum(1 for _ in wu_manber.search(words, tables)) == 20_000 - 9


def test_long_periodic_item_matches_entire_periodic_text(spark, tmp_path):
    rows = [(1, "no " * 20_000)]
    result_df = plans.benchmark_overlap(
        spark, write_corpus(tmp_path, documents=rows, benchmark=rows)
    )
    assert tuples(result_df, "n_hit", "n_items") == [(20_000, 1)]
