"""Tests for the corpus pipeline stages and for invariants shared by all corpus jobs."""

import re

import pytest

import corpus_pipeline
from crewload.llm import documents, plans
from crewload.llm.chat import audit_chats, format_chats
from crewload.operators import skew
from tests.helpers import tuples
from tests.llm.corpus import (
    COLUMNS,
    edited,
    make_corpus_df,
    generate_text,
    with_edge_cases,
    write_corpus,
)

ORIGINAL = generate_text("original", 200)
QUESTION = generate_text("question", 30)
# Fake password, used only for testing.
LEAKY, MASKED = (
    f"{generate_text('leaky', 30)} password={value}"
    for value in ("hunter2", "[SECRET]")
)
TEXTS = [
    ORIGINAL,
    ORIGINAL,
    edited(ORIGINAL, 1, 2),
    f"{generate_text(1, 30)} {QUESTION}",
    LEAKY,
]
ROWS = [
    (n, text, n and "host", None, text and len(text) or 0)
    for n, text in with_edge_cases(TEXTS)
]

NATIVE_JOBS = [
    plans.secret_scan,
    plans.url_verdicts,
    plans.quality_verdicts,
    plans.license_scan,
]
PYTHON_JOBS = [
    plans.bpe_round_trip,
    plans.chunk_dedup,
    plans.suffix_dedup,
    plans.near_duplicate_groups,
    plans.benchmark_overlap,
]


def rows_excluding(*doc_ids: int) -> list[tuple]:
    return [row for row in ROWS if row[0] not in doc_ids]


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    tables = dict.fromkeys(COLUMNS, []) | {
        "documents": ROWS,
        "benchmark": [(1, QUESTION)],
    }
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_rules", [row for row in rows_excluding(3, -6, 8) if row[1]]),
        (
            "near_duplicates",
            [*rows_excluding(4, 101, 102), next(row for row in ROWS if row[0] == 4)],
        ),
        ("decontamination", rows_excluding(103)),
        (
            "secret_scan",
            [*rows_excluding(104), (104, MASKED, "host", None, len(MASKED))],
        ),
    ],
)
def test_stage_changes_only_targeted_rows(spark, data, tmp_path, stage, kept):
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, plans.read_corpus(spark, data), data
    )
    expected_df = make_corpus_df(spark, tmp_path, kept)
    assert result_df.dtypes == expected_df.dtypes and tuples(result_df) == tuples(
        expected_df
    )


def test_pipeline_tokenizes_documents_that_pass_all_stages(spark, data, tmp_path):
    retained_rows = {
        (n, text) for n, text, *_ in ROWS if text and n in (None, 4, 5, 7, 100)
    }
    clean_dir = write_corpus(tmp_path, documents=[*retained_rows, (104, MASKED)])
    columns = ("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    result_df = corpus_pipeline.run(spark, data)
    assert tuples(result_df, *columns) == tuples(
        plans.bpe_round_trip(spark, clean_dir), *columns
    )


def test_results_are_unchanged_when_keys_exceed_broadcast_limit(
    spark, data, monkeypatch
):
    def run_jobs() -> list:
        return [
            tuples(job(spark, data)) for job in (corpus_pipeline.run, plans.chunk_dedup)
        ]

    expected = run_jobs()
    monkeypatch.setattr(skew, "_MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(documents, "_MAX_FILTER_WORDS", 1)
    assert run_jobs() == expected


@pytest.mark.parametrize("job", [*NATIVE_JOBS, *PYTHON_JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    result_df = job(spark, write_corpus(tmp_path, **dict.fromkeys(COLUMNS, [])))
    assert result_df.columns and not result_df.collect()


def test_native_jobs_use_no_python_udfs(spark, data, monkeypatch):
    intermediate_dfs = []
    original_materialize = documents.materialize

    def spy_materialize(df, purpose):
        intermediate_dfs.append(df)
        return original_materialize(df, purpose)

    monkeypatch.setattr(documents, "materialize", spy_materialize)
    result_dfs = [job(spark, data) for job in NATIVE_JOBS]
    chats_df = audit_chats(
        format_chats(plans.read_corpus(spark, data, "conversations"))
    )
    for df in (*intermediate_dfs, *result_dfs, chats_df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search(
            "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plan
        )
