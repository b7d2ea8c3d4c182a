"""From raw documents to token ids: filter, deduplicate, decontaminate, mask secrets, encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, including extra columns of any name. Every stage treats
null text as empty, never truncates text, passes through nulls in other columns, and returns empty
output for empty input. Duplicate rows and rows that share an id are evaluated independently; only
the second stage deduplicates.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from crewload.llm.decontamination import drop_contaminated
from crewload.llm.documents import materialize_and_clean_shuffles
from crewload.llm.near_duplicates import drop_near_duplicates
from crewload.llm.plans import get_default_tokenizer, read_corpus, with_token_digests
from crewload.llm.quality import drop_low_quality
from crewload.llm.secrets import mask_secrets
from crewload.llm.tokenization import encode_documents
from crewload.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive and symbol-heavy texts, and all from hosts where most fail."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, by lowest id. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the ``benchmark`` table. Texts without words are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` for the affected rows. No rows are dropped."""
    return mask_secrets(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids (none for null text) and hash the ids and the decoded text."""
    return with_token_digests(
        encode_documents(docs, get_default_tokenizer(), decode=True)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
