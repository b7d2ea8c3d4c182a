"""Tests for joins against a stored key table, with and without broadcasting it."""

import re

import pytest

from crewload.llm import documents
from crewload.llm.documents import (
    listed,
    join_distinct_with_stored,
    anti_join_stored,
    left_join_stored,
)
from crewload.operators import skew
from tests.helpers import tuples
from tests.llm.corpus import sort_rows

IDS = [None, *range(1, 2000)]
LISTED_IDS = [None, *range(10, 2000, 10)]


def table(spark, step: int, value_expr: str):
    ids_df = spark.range(0, len(IDS), step)
    return ids_df.selectExpr("nullif(id, 0) AS doc_id", "7L AS text_hash", value_expr)


@pytest.mark.parametrize(
    ("broadcast_rows", "filter_words"), [(1000, 1000), (0, 1000), (0, 1)]
)
def test_stored_key_joins_return_exact_results(
    spark, monkeypatch, broadcast_rows, filter_words
):
    monkeypatch.setattr(skew, "_MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(documents, "_MAX_FILTER_WORDS", filter_words)
    texts_df = table(spark, 1, "'a' AS text")
    stored_df = table(spark, 10, "true AS found")
    duplicated_df = texts_df.union(texts_df)
    assert tuples(listed(duplicated_df, stored_df), "doc_id") == sort_rows(
        (n,) for n in LISTED_IDS * 2
    )
    assert tuples(join_distinct_with_stored(duplicated_df, stored_df)) == sort_rows(
        (n, 7, "a", True) for n in LISTED_IDS
    )
    assert tuples(anti_join_stored(duplicated_df, stored_df)) == sort_rows(
        (n, 7, "a") for n in IDS * 2 if n and n % 10
    )
    assert tuples(
        left_join_stored(duplicated_df, stored_df), "doc_id", "found"
    ) == sort_rows((n, n in LISTED_IDS or None) for n in IDS * 2)


def test_prefilter_has_low_false_positive_rate(spark):
    texts_df = table(spark, 1, "'a' AS text")
    stored_df = table(spark, 10, "true AS found")
    candidates_df, unmatched_df = documents._prefilter_by_key(
        texts_df, stored_df, documents.KEY_COLUMNS
    )
    assert len(LISTED_IDS) <= candidates_df.count() < len(LISTED_IDS) + len(IDS) / 50
    assert unmatched_df.rdd.getNumPartitions() == texts_df.rdd.getNumPartitions()


def test_distinct_join_shuffles_text_once(spark):
    stored_df = documents.materialize_and_clean_shuffles(
        table(spark, 10, "true AS found"), "keys"
    )
    result_df = join_distinct_with_stored(table(spark, 1, "'a' AS text"), stored_df)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("Exchange hashpartitioning.*_key", plan)) == 2
