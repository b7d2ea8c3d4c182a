"""Helpers for keying documents, materializing intermediate results and joining them back."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewload.operators.skew import (
    first_per_key,
    fits_broadcast,
    salted_join,
    split_by_bloom_filter,
)
from crewload.session import materialize

# Ids may be null or duplicated, so results are joined back on both id and text hash. Unlike a row
# number, this key is stable across reads. Unlike the text alone, it avoids skew from duplicates.
KEY_COLUMNS = ("doc_id", "text_hash")
KEY_SCHEMA = "doc_id long, text_hash long"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Size limit for the Bloom filter broadcast to the tasks that scan document text.
_MAX_FILTER_WORDS = 1 << 22


def select_keyed_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``KEY_COLUMNS``, ``text`` (with nulls as empty strings) and ``extra_cols``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(
        doc_id, F.xxhash64(text).alias("text_hash"), text.alias("text"), *extra_cols
    )


def row_as_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return F.struct("*").alias("row")


def document_sort_key() -> Column:
    """Return ``KEY_COLUMNS`` as a struct that sorts by id, nulls last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), *KEY_COLUMNS)


def _prefilter_by_key(
    rows: DataFrame, stored: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``stored`` and definite misses, without a shuffle."""
    return split_by_bloom_filter(
        rows, stored.select(*key), stored.count(), _MAX_FILTER_WORDS
    )


def listed(
    rows: DataFrame, stored: DataFrame, key: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Inner join ``rows`` with ``stored``, prefiltering so that few unmatched rows are shuffled."""
    return salted_join(_prefilter_by_key(rows, stored, key)[0], stored, key)


def join_distinct_with_stored(texts: DataFrame, stored: DataFrame) -> DataFrame:
    """Join like :func:`listed`, but deduplicate ``texts`` by key using the join's single shuffle."""
    # Keys that differ in nullability would be cast for the join, causing an extra shuffle.
    join_key = F.array(*KEY_COLUMNS).cast("array<long>").alias("_key")
    row_number = F.row_number().over(Window.partitionBy("_key").orderBy(*KEY_COLUMNS))
    candidates = _prefilter_by_key(texts, stored, KEY_COLUMNS)[0].select(join_key, "*")
    deduplicated = candidates.withColumn("_place", row_number).filter("_place = 1")
    return deduplicated.join(
        stored.select(join_key, "*").drop(*KEY_COLUMNS), "_key"
    ).drop("_key", "_place")


def anti_join_stored(
    rows: DataFrame, stored: DataFrame, key: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``stored``, shuffling few or none of them."""
    keys = stored.select(*key)
    if fits_broadcast(keys.count()):
        return salted_join(rows, F.broadcast(keys), key, "left_anti")
    candidates, unmatched = _prefilter_by_key(rows, keys, key)
    return unmatched.union(salted_join(candidates, keys, key, "left_anti"))


def left_join_stored(
    rows: DataFrame, stored: DataFrame, key: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Left join ``rows`` with ``stored``. Rows rejected by the Bloom filter are not shuffled."""
    candidates, unmatched = _prefilter_by_key(rows, stored, key)
    return salted_join(candidates, stored, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def materialize_and_clean_shuffles(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to the shared directory and have Spark delete the upstream shuffle files.

    A job with several such steps only needs enough disk for the largest, and losing an executor
    requires recomputing at most one step.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def keep_group_representatives(docs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Keep one representative row of ``docs`` per group.

    ``assignments`` holds each row's key and, in ``leader``, its representative's key or null. If
    several rows share the representative's key, the one with the lowest row hash is kept.
    """
    is_non_leader = ~F.col("doc_id").eqNullSafe(F.col("leader.doc_id")) | (
        F.col("text_hash") != F.col("leader.text_hash")
    )
    key_counts = (
        assignments.filter("leader IS NOT NULL")
        .groupBy(*KEY_COLUMNS, is_non_leader.alias("follows"))
        .count()
    )
    duplicate_keys = materialize_and_clean_shuffles(
        key_counts.filter("follows OR count > 1"), "duplicates"
    )
    rows = select_keyed_text(docs, row_as_struct()).drop("text")
    duplicate_leaders = listed(
        rows, duplicate_keys.filter("NOT follows").select(*KEY_COLUMNS)
    )
    unique_leaders = first_per_key(
        duplicate_leaders, KEY_COLUMNS, [F.xxhash64(F.to_json("row"))]
    )
    return anti_join_stored(rows, duplicate_keys).union(unique_leaders).select("row.*")
