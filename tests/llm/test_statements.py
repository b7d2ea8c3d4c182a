"""Test SQL-expressible corpus jobs against their SQL statements on 1,000 documents."""

import pytest

from crewload.llm import plans
from crewload.plans.statements import get_job_statement
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import COLUMNS

PLANS_WITH_SQL = [
    plans.suffix_dedup,
    plans.near_duplicate_groups,
    plans.quality_verdicts,
    plans.benchmark_overlap,
    plans.ranked_search,
    plans.vector_codes,
]


@pytest.mark.parametrize("job", PLANS_WITH_SQL)
def test_job_matches_sql_statement(spark, larger_dir, job):
    expected = run_sql(larger_dir, get_job_statement(job), COLUMNS)
    assert_same_rows(job(spark, larger_dir).toArrow(), expected)
