"""Realistic text fixtures for comparisons against brute-force reference implementations."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> list[str]:
    """Text in four languages, with duplicates, noise, secrets, license lines and benchmark passages."""
    return pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
