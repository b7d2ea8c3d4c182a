"""Tests for quality metrics against a pure-Python reference, and for host-level filtering."""

from collections import Counter
from random import Random

import pytest

from crewload.llm import plans, quality
from crewload.llm.quality import drop_low_quality, fit_prior
from tests.helpers import tuples
from tests.llm.corpus import (
    make_corpus_df,
    sort_rows,
    generate_text,
    split_on_whitespace,
    sliding_windows,
    with_edge_cases,
    write_corpus,
)


def reference_quality_metrics(text: str | None) -> tuple:
    words = tuple(split_on_whitespace(text))
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(sliding_windows(words, 5))
    repeated_positions = {
        n + i
        for n, w in enumerate(sliding_windows(words, 5))
        if ngram_counts[w] > 1
        for i in range(5)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    counts = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, failed


def passes_quality_checks(text: str | None) -> bool:
    word_count, _, symbol_count, *_, failed = reference_quality_metrics(text)
    return not failed and 10 * symbol_count <= word_count


def test_metrics_match_python_reference(spark, tmp_path, sample_texts):
    rng, parts = Random(1), ["a ", "b ", "A ", "a\n", "\n", " \n", "#😀 ", "<|>\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 150))) for _ in range(100)]
    texts += [
        f"{generate_text(1, 5)} {generate_text(2, gap)} {generate_text(1, 5)}"
        for gap in (39, 40)
    ]
    texts += [generate_text(3, 9), generate_text(3, 10), "a " * 6, "a b c " * 20_000]
    rows = with_edge_cases(texts + sample_texts)
    expected = [
        (n, *reference_quality_metrics(text), passes_quality_checks(text), None)
        for n, text in rows
    ]
    result_df = plans.quality_verdicts(spark, write_corpus(tmp_path, documents=rows))
    assert tuples(result_df) == sort_rows(expected)


def test_hash_collisions_are_not_counted_as_repeats(spark, tmp_path, monkeypatch):
    # Leave only two bits for the hash so that nearly every window has a collision.
    monkeypatch.setattr(quality, "_START_BITS", 62)
    texts = [
        generate_text(1, 200),
        f"{generate_text(2, 7)} {generate_text(3, 90)} {generate_text(2, 7)}",
        "ab c d e f a bc d e f",
    ]
    result_df = quality.evaluate_document_quality(
        make_corpus_df(spark, tmp_path, list(enumerate(texts)))
    )
    assert tuples(result_df, "doc_id", "n_repeat_words") == [(0, 0), (1, 14), (2, 0)]


def test_drops_symbol_heavy_document_from_trusted_host(spark, tmp_path):
    rows = [
        (n, f"{generate_text(n, 20)}{'#' * (n % 3)}", "site.org") for n in range(20)
    ]
    # Synthetic low-quality documents.
    low_quality_rows = [
        (20, f"{generate_text(20, 20)}#$%", "site.org"),
        (21, f"{generate_text(21, 20)}<|>", None),
    ]
    filtered_df = drop_low_quality(
        make_corpus_df(spark, tmp_path, rows + low_quality_rows)
    )
    assert tuples(filtered_df, "doc_id", "text", "source") == sort_rows(rows)


def test_rejects_host_only_with_sufficient_evidence(spark, tmp_path):
    def make_pages(
        host, num_good: int, num_bad: int, bad_text: str = "too short"
    ) -> list[tuple]:
        return [
            (n, generate_text(n, 20) if n < num_good else bad_text, host)
            for n in range(num_good + num_bad)
        ]

    rows = [row for n in range(40) for row in make_pages(f"site{n}.org", 18 + n % 3, 2)]
    rows += (
        make_pages("unlucky.org", 1, 2)
        + make_pages(None, 1, 30)
        + make_pages("", 1, 30)
    )
    spam_rows = make_pages("https://WWW.Spam.example:80/a", 5, 0) + make_pages(
        "spam.example", 0, 40
    )
    spam_rows += make_pages(
        "symbols.example", 5, 40, bad_text=f"{generate_text(0, 20)} ### $$$"
    )
    filtered_df = drop_low_quality(
        make_corpus_df(spark, tmp_path / "in", rows + spam_rows)
    )
    expected_df = make_corpus_df(
        spark, tmp_path / "out", [row for row in rows if row[1] != "too short"]
    )
    assert filtered_df.columns == expected_df.columns and tuples(filtered_df) == tuples(
        expected_df
    )


def test_fit_prior_recovers_beta_parameters(spark):
    rng = Random(2)
    hosts = ((rng.randint(5, 80), rng.betavariate(2, 8)) for _ in range(4000))
    rows = [
        (num_docs, sum(rng.random() < failure_rate for _ in range(num_docs)))
        for num_docs, failure_rate in hosts
    ]
    prior = fit_prior(spark.createDataFrame(rows, "documents long, failures long"))
    assert prior == pytest.approx((2, 8), rel=0.15)
