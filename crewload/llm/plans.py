"""Jobs that run the operators with production settings, given a SparkSession and data directory.

When an operator returns full texts or token lists, its job reports their counts and SHA-256 digests
so that two runs can be compared cheaply.
"""

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewload.llm.chunk_dedup import remove_repeated_chunks
from crewload.llm.decontamination import find_contamination
from crewload.llm.licenses import find_licenses
from crewload.llm.near_duplicates import group_near_duplicates
from crewload.llm.quality import evaluate_document_quality
from crewload.llm.search import build_index, rank_documents
from crewload.llm.secrets import BASE_RULES, find_secrets
from crewload.llm.simhash import group_by_simhash
from crewload.llm.suffix_dedup import remove_repeated_strings
from crewload.llm.tokenization import encode_documents
from crewload.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    label_by_host,
    train_url_model,
)
from crewload.llm.vector_codes import encode_vectors, train_codebooks, with_label_errors
from crewload.sources.tables import table_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet corpus table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def get_default_tokenizer() -> str:
    """Return the path of the word-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _array_size_as(array_col: Column | str, alias: str) -> Column:
    return F.size(array_col).cast("long").alias(alias)


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add the token count and digests of the token ids and decoded text, dropping the text."""
    return encoded.select(
        "doc_id",
        _array_size_as("ids", "n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
        "ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode each document to token ids and decode them back to text."""
    docs = read_corpus(spark, data_dir)
    encoded = encode_documents(docs, tokenizer or get_default_tokenizer(), decode=True)
    return with_token_digests(encoded).drop("ids")


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks that already occurred in the same document or an earlier one."""
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return remove_repeated_chunks(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size_as("spans", "n_spans"),
        F.array_join(spans, ",").alias("spans"),
        "text",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and summarize each document's remaining text."""
    return remove_repeated_strings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size_as("spans", "n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials and report them as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_secrets(secrets: Column | str) -> Column:
        formatted = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(_array_size_as(filter_by_kind(kind), f"n_{kind}") for kind in base_kinds),
        F.sha2(format_secrets(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_secrets("secrets").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using URL rules or a model trained to detect unwanted sites' URLs."""
    pages = read_corpus(spark, data_dir, "pages")
    return classify_urls(pages, URL_RULES, train_url_model(label_by_host(pages)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return group_near_duplicates(read_corpus(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals and whether it and its host pass the checks."""
    return evaluate_document_quality(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_failure_rate",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched items."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        _array_size_as("hit_words", "n_hit"),
        _array_size_as("item_ids", "n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact license name matches and the labels of all detected notices."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    notices = F.col("notices")
    exact_matches = F.filter(notices, lambda notice: notice["exact"])
    return find_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size_as(exact_matches, "n_base"),
        F.array_min(exact_matches["start"]).cast("long").alias("first_word"),
        F.array_max(exact_matches["start"]).cast("long").alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(notices).alias("labels"),
        F.coalesce(F.array_max(notices["similarity"]), F.lit(0.0)).alias("score"),
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item."""
    index = build_index(read_corpus(spark, data_dir))
    return rank_documents(index, read_corpus(spark, data_dir, "benchmark"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to a 16-byte code and report the error per vector and per label."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    codebooks = train_codebooks(embeddings)
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return with_label_errors(encode_vectors(embeddings, codebooks, "label")).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def compute_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and group documents with near-identical fingerprints."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return group_by_simhash(read_corpus(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )
