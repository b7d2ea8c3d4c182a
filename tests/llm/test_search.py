"""Tests for the K2-treap against a dense grid, and for ranked search against exhaustive scoring."""

from collections import Counter, defaultdict
from math import floor, log
from random import Random

import numpy as np
import pytest

from crewload.llm import k2_treap, plans
from crewload.llm.k2_treap import Treap, pack_treap
from crewload.llm.search import build_index, rank_documents
from tests.helpers import tuples
from tests.llm.corpus import (
    make_corpus_df,
    sort_rows,
    normalized_words,
    generate_text,
    with_edge_cases,
    write_corpus,
)


def random_grid(
    seed: int, shape: tuple[int, int], density: float, max_value: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    grid = rng.integers(1, max_value + 1, shape) * (rng.random(shape) < density)
    grid[-1, -1] = 1
    return grid


def build_treap(grid: np.ndarray) -> Treap:
    return Treap(pack_treap(*grid.nonzero(), grid[grid > 0]))


GRIDS = [
    ((1, 1), 1, 5),
    ((1, 70), 1, 2),
    ((70, 1), 1, 9),
    ((16, 16), 1, 1),
    ((40, 300), 0.3, 3),
    ((500, 200), 0.02, 10**6),
]


@pytest.mark.parametrize("shape, density, highest", GRIDS)
def test_treap_has_one_node_per_point_and_satisfies_heap_property(
    shape, density, highest
):
    grid = random_grid(1, shape, density, highest)
    treap = build_treap(grid)
    restored = np.zeros_like(grid)
    np.add.at(restored, (treap.row[1:], treap.column[1:]), treap.impact[1:])
    assert (restored == grid).all() and len(treap.impact) == np.count_nonzero(grid) + 1
    assert (treap.impact[treap.child.reshape(-1, 4)] <= treap.impact[:, None]).all()


def test_packed_treap_is_compact():
    grid = random_grid(2, (2000, 1000), 0.05, 200)
    packed = pack_treap(*grid.nonzero(), grid[grid > 0])
    assert sum(map(len, packed[1:])) < 2.5 * np.count_nonzero(grid)


@pytest.mark.parametrize("open_paths", [1 << 22, 50])
@pytest.mark.parametrize("shape, density, highest", GRIDS)
def test_top_k_search_returns_highest_scoring_columns(
    monkeypatch, shape, density, highest, open_paths
):
    monkeypatch.setattr(k2_treap, "_MAX_OPEN_PATHS", open_paths)
    grid = random_grid(3, shape, density, highest)
    rng = np.random.default_rng(4)
    treap = build_treap(grid)
    for top_k in (1, 3, 10, 1000):
        rows = np.unique(rng.integers(shape[0], size=7))
        weights = rng.integers(1, 4, len(rows))
        scores = weights @ grid[rows]
        for min_score in (1, max(scores.max(), 1)):
            expected = np.flatnonzero(
                scores >= max(np.sort(scores)[-top_k:][0], min_score)
            )
            columns, actual_scores = treap.best_columns(rows, weights, top_k, min_score)
            assert (
                sorted(columns) == list(expected)
                and (actual_scores == scores[columns]).all()
            )


def test_top_k_search_prunes_low_scoring_ranges(monkeypatch):
    grid = random_grid(5, (64, 4096), 0.5, 10)
    scored_columns = []
    grid[:3, 1000] = 1000
    original_rank = k2_treap._TopKSearch._rank

    def spy_rank(search, columns, partial_scores):
        scored_columns.extend(columns)
        original_rank(search, columns, partial_scores)

    monkeypatch.setattr(k2_treap._TopKSearch, "_rank", spy_rank)
    assert build_treap(grid).best_columns(np.arange(3), np.ones(3, int), 1)[0] == [1000]
    assert len(scored_columns) < 200


def reference_ranked_search(
    docs: list[tuple], items: list[tuple], count: int = 10
) -> list[tuple]:
    doc_terms = [
        (doc_id, Counter(normalized_words(text)))
        for doc_id, text in docs
        if normalized_words(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    total_words = sum(term_freqs.total() for _, term_freqs in doc_terms)
    query_terms = defaultdict(set)
    ranked = []
    for item_id, text in items:
        query_terms[item_id].update(normalized_words(text))
    length_norms = [
        10 + 90 * term_freqs.total() * len(doc_terms) // total_words
        for _, term_freqs in doc_terms
    ]
    for item_id, terms in query_terms.items():
        scores = []
        for (doc_id, term_freqs), length_norm in zip(
            doc_terms, length_norms, strict=True
        ):
            score = sum(
                floor(1000 * log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1)))
                * (
                    10**9
                    * term_freqs[term]
                    // (1000 * term_freqs[term] + 8 * length_norm)
                )
                for term in terms & term_freqs.keys()
            )
            scores += [(-score, doc_id is None, doc_id)] * (score > 0)
        top_hits = enumerate(sorted(scores)[:count], 1)
        ranked += [
            (item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in top_hits
        ]
    return sort_rows(ranked)


@pytest.fixture(scope="module")
def docs_and_items() -> tuple[list[tuple], list[tuple]]:
    rng = Random(6)
    words = generate_text(7, 150).split()
    texts = [", ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(200)]
    docs = [
        *with_edge_cases([*texts, *[texts[0]] * 100]),
        (None, texts[0]),
        (None, texts[1]),
    ]
    items = [(n, " ".join(rng.choices(words, k=n % 9 + 1)).upper()) for n in range(20)]
    items += [(20, None), (21, ""), (22, "unheard of"), (23, texts[0]), (23, texts[0])]
    items += [
        (24, generate_text("long", 30_000)),
        (25, "İ K ſ ΟΔΟΣ a b"),
        (26, "z" * 40_000),
    ]
    items += [
        (None, generate_text("no id", 3)),
        (None, generate_text("repeated", 3)),
        (27, texts[1]),
    ]
    return docs, items


def test_rankings_match_brute_force(spark, tmp_path, docs_and_items):
    docs, items = docs_and_items
    result_df = plans.ranked_search(
        spark, write_corpus(tmp_path, documents=docs, benchmark=items)
    )
    assert tuples(result_df) == reference_ranked_search(docs, items)


def test_rankings_are_unchanged_with_small_shards_and_blocks(
    spark, tmp_path, docs_and_items
):
    docs, items = docs_and_items
    index = build_index(make_corpus_df(spark, tmp_path, docs), shard_bytes=5000)
    result_df = rank_documents(
        index, make_corpus_df(spark, tmp_path, items, "benchmark"), 3, block_bytes=3000
    )
    assert index.shards.count() > 12
    assert tuples(result_df) == reference_ranked_search(docs, items, 3)


@pytest.mark.parametrize(
    "docs, items",
    [([], [(1, "word")]), ([(1, None)], [(1, "word")]), ([(1, "word")], [])],
)
def test_returns_no_rows_without_terms_or_queries(spark, tmp_path, docs, items):
    corpus_dir = write_corpus(tmp_path, documents=docs, benchmark=items)
    assert plans.ranked_search(spark, corpus_dir).isEmpty()
