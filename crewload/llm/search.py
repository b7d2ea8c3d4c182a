"""BM25 document ranking, using integer scores so that the order is deterministic.

Each task indexes its input texts into size-bounded shards. A shard is a K2-treap with terms as rows
and documents as columns. Texts and postings are never shuffled, and the index is partitioned by
document, so common terms cause no skew. Queries are broadcast in size-bounded blocks, and each task
emits only its top-k documents per query.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewload.llm.batches import (
    BYTE_NORMALIZATION_TABLE,
    Batches,
    as_bytes,
    map_batches,
    slice_batches,
)
from crewload.llm.documents import (
    select_keyed_text,
    listed,
    materialize_and_clean_shuffles,
)
from crewload.llm.expressions import WORD_PATTERN, ascii_lower, extract_matches
from crewload.llm.k2_treap import PackedTreap, Treap, pack_treap
from crewload.operators.skew import BlockedWindow, salted_join

_SHARDS_SCHEMA = """doc_ids array<long>, terms array<binary>, documents array<int>, height int,
    impacts binary, children binary, rows binary, columns binary, drops binary"""
_HITS_SCHEMA = "query long, doc_id long, score long"
_BYTES_PER_TERM = 32
_QUERY_GROUPS = 1024
# Number of tasks whose top hits are merged together before the global merge.
_TASKS_PER_MERGE = 1000


class Bm25Params(NamedTuple):
    """Term frequency saturation ``k1`` (in tenths) and length normalization ``b`` (in percent)."""

    k1: int = 8
    b: int = 90

    def impacts(self, frequency: np.ndarray, length_factor: np.ndarray) -> np.ndarray:
        """Return each posting's impact score, in millionths of the term's weight."""
        return 10**9 * frequency // (1000 * frequency + self.k1 * length_factor)

    def length_factors(
        self, lengths: np.ndarray, num_docs: int, num_terms: int
    ) -> np.ndarray:
        """Return length normalization factors in percent (100 for an average-length document)."""
        return np.array(
            [
                100 - self.b + self.b * n * num_docs // num_terms
                for n in lengths.tolist()
            ]
        )


class SearchIndex(NamedTuple):
    """Materialized index ``shards`` and the number of ``documents`` with at least one term."""

    shards: DataFrame
    documents: int


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts and return the flattened terms, in order, and the term count per text."""
    normalized = pa.array(
        [text.translate(BYTE_NORMALIZATION_TABLE) for text in as_bytes(texts)],
        pa.large_binary(),
    )
    tokens = pc.split_pattern(normalized, b" ")
    non_empty = pc.greater(pc.binary_length(tokens.flatten()), 0)
    text_indices = tokens.value_parent_indices().filter(non_empty)
    return tokens.flatten().filter(non_empty), np.bincount(
        text_indices, minlength=len(texts)
    )


def _count_documents_and_terms(batches: Batches) -> Iterator[dict]:
    for batch in slice_batches(batches):
        lengths = _extract_terms(batch["text"])[1]
        yield {"documents": [np.count_nonzero(lengths)], "terms": [lengths.sum()]}


def _group_batches_by_size(
    batches: Batches, shard_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer, size = [], 0
    for batch in slice_batches(batches, max_bytes=shard_bytes):
        buffer.append(batch)
        if (size := size + batch.nbytes) >= shard_bytes:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _build_shards(
    batches: Batches, bm25: Bm25Params, totals: tuple, shard_bytes: int
) -> Iterator[dict]:
    """Build one index shard per group of batches.

    Common terms and long documents sort first, so the matrix is sparse away from the origin.
    """
    for group in _group_batches_by_size(batches, shard_bytes):
        terms, lengths = zip(
            *(_extract_terms(batch["text"]) for batch in group), strict=True
        )
        lengths = np.concatenate(lengths)
        encoded = pa.concat_arrays(terms).dictionary_encode()
        if not lengths.any():
            continue
        doc_order = np.argsort(-lengths, kind="stable")
        column = np.argsort(doc_order).repeat(lengths)
        points, frequency = np.unique(
            column << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        column, term = points >> 32, points & 0xFFFFFFFF
        doc_freqs = np.bincount(term)
        term_order = np.argsort(-doc_freqs, kind="stable")
        factors = bm25.length_factors(lengths[doc_order], *totals)
        treap = pack_treap(
            np.argsort(term_order)[term],
            column,
            bm25.impacts(frequency, factors[column]),
        )
        arrays = {
            "doc_ids": pa.concat_arrays([batch["doc_id"] for batch in group]).take(
                doc_order
            ),
            "terms": encoded.dictionary.take(term_order).cast(pa.binary()),
            "documents": pa.array(doc_freqs[term_order], pa.int32()),
        }
        shard = {
            name: pa.ListArray.from_arrays([0, len(a)], a) for name, a in arrays.items()
        }
        yield shard | {name: [value] for name, value in treap._asdict().items()}


def build_index(
    docs: DataFrame, bm25: Bm25Params = Bm25Params(), shard_bytes: int = 8 << 20
) -> SearchIndex:
    """Build a reusable search index over all terms in ``docs``.

    Terms are runs of ASCII letters, digits and non-ASCII characters; A-Z is case-insensitive.
    ``shard_bytes`` limits how much text a task buffers and does not affect rankings.

    Null or empty texts have no terms and are not counted; long texts are never truncated.
    Duplicate rows and rows with null or duplicate ids are separate documents. Extra columns are
    ignored, and empty input produces an index that matches nothing.
    """
    if bm25.k1 < 0 or not 0 <= bm25.b <= 100 or shard_bytes < 1:
        raise ValueError(
            "k1 must not be negative, b a percentage, and shard_bytes positive"
        )
    texts = select_keyed_text(docs).select("doc_id", "text")
    counts = map_batches(
        texts.select("text"), _count_documents_and_terms, "documents long, terms long"
    )
    totals = tuple(total or 0 for total in counts.groupBy().sum().first())
    build_fn = partial(_build_shards, bm25=bm25, totals=totals, shard_bytes=shard_bytes)
    return SearchIndex(
        materialize_and_clean_shuffles(
            map_batches(texts, build_fn, _SHARDS_SCHEMA), "search-index"
        ),
        totals[0],
    )


def _build_weighted_queries(
    index: SearchIndex, items: DataFrame, block_bytes: int
) -> DataFrame:
    """Return each item's ``query`` id, its ``block``, and its ``terms`` with a positive IDF weight."""
    words = F.array_distinct(
        extract_matches(ascii_lower(F.col("text").cast("string")), WORD_PATTERN)
    )
    query_terms = items.select(
        "item_id", F.explode(words.cast("array<binary>")).alias("term")
    )
    query_terms = materialize_and_clean_shuffles(query_terms.distinct(), "query-terms")
    index_terms = index.shards.select(
        F.inline(F.arrays_zip(F.col("terms").alias("term"), "documents"))
    )
    idf = F.log(F.lit(2.0 * index.documents + 2) / (2 * F.sum("documents") + 1))
    weights = (
        listed(
            index_terms,
            materialize_and_clean_shuffles(
                query_terms.select("term").distinct(), "query-terms"
            ),
            ["term"],
        )
        .groupBy("term")
        .agg(F.floor(1000 * idf).alias("weight"))
        .filter("weight > 0")
    )
    queries = (
        salted_join(query_terms, weights, ["term"])
        .groupBy("item_id")
        .agg(
            F.collect_list(F.struct("term", "weight")).alias("terms"),
            F.sum(F.length("term") + _BYTES_PER_TERM).alias("size"),
        )
    )
    window = BlockedWindow(
        [], F.pmod(F.xxhash64("item_id"), F.lit(_QUERY_GROUPS)), ["item_id"]
    )
    with_offsets = window.sum_before(
        materialize_and_clean_shuffles(queries, "queries"), F.col("size"), "query"
    )
    return materialize_and_clean_shuffles(
        with_offsets.withColumn("block", F.expr(f"query DIV {max(block_bytes, 1)}")),
        "queries",
    )


def _search_shards(batches: Batches, shipped: Broadcast, count: int) -> Iterator[dict]:
    """Yield this task's top ``count`` hits for each broadcast query.

    Hits from earlier shards set the minimum score used to prune later ones.
    """
    query_ids, offsets, terms, weights = shipped.value
    top_hits = [[] for _ in query_ids]
    for shard in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        treap = Treap(PackedTreap(**shard.select(PackedTreap._fields).to_pylist()[0]))
        doc_ids = shard["doc_ids"].flatten()
        tie_order = pc.rank(doc_ids).to_numpy()
        rows = pc.index_in(terms, shard["terms"].flatten()).fill_null(-1).to_numpy()
        for hits, start, stop in zip(top_hits, offsets, offsets[1:], strict=False):
            if len(matched := start + np.flatnonzero(rows[start:stop] >= 0)):
                min_score = hits[-1][1] if len(hits) == count else 1
                columns, scores = treap.best_columns(
                    rows[matched], weights[matched], count, min_score
                )
                top = np.lexsort((tie_order[columns], -scores))[:count]
                hits += zip(
                    doc_ids.take(columns[top]).tolist(),
                    scores[top].tolist(),
                    strict=True,
                )
                hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
                del hits[count:]
    yield {
        "query": np.repeat(query_ids, [len(hits) for hits in top_hits]),
        "doc_id": [doc_id for hits in top_hits for doc_id, _ in hits],
        "score": [score for hits in top_hits for _, score in hits],
    }


def _select_top_hits(hits: DataFrame, count: int, *partition_cols: str) -> DataFrame:
    by_score = Window.partitionBy(*partition_cols).orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", F.row_number().over(by_score)).filter(
        F.col("rank") <= count
    )


def rank_documents(
    index: SearchIndex, items: DataFrame, count: int = 10, block_bytes: int = 16 << 20
) -> DataFrame:
    """Return each item's top documents as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``items`` has ``item_id`` and ``text`` columns. Each distinct query term contributes its impact
    in the document times its IDF weight, floor(1000 * ln((2N + 2) / (2df + 1))). Documents scoring
    zero are omitted, and ties are broken by ascending id, nulls last. ``block_bytes`` limits the
    size of the queries broadcast per pass over the index and does not affect the result.

    Items whose text is null, empty or has no indexed terms produce no rows; long texts are never
    truncated. Rows with the same id, including null, are merged into one item with the union of
    their terms. Extra columns are ignored, and empty input produces empty output.
    """
    if count < 1:
        raise ValueError("count must be positive")
    spark = items.sparkSession
    queries = _build_weighted_queries(index, items, block_bytes)
    block_results = [spark.createDataFrame([], _HITS_SCHEMA)]
    for (block,) in queries.select("block").distinct().collect():
        block_queries = (
            queries.filter(F.col("block") == block).select("query", "terms").toArrow()
        )
        term_lists = block_queries["terms"].combine_chunks()
        terms, weights = term_lists.flatten().flatten()
        broadcast_queries = spark.sparkContext.broadcast(
            (
                block_queries["query"].to_pylist(),
                term_lists.offsets.to_numpy(),
                terms,
                weights.to_numpy(),
            )
        )
        search_fn = partial(_search_shards, shipped=broadcast_queries, count=count)
        hits = map_batches(index.shards.drop("documents"), search_fn, _HITS_SCHEMA)
        merge_group = F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
        merged = _select_top_hits(
            hits.withColumn("merge", merge_group), count, "query", "merge"
        )
        block_results.append(
            materialize_and_clean_shuffles(merged.select(*hits.columns), "hits")
        )
        broadcast_queries.destroy()
    ranked = _select_top_hits(reduce(DataFrame.union, block_results), count, "query")
    return ranked.join(queries, "query").select("item_id", "rank", "doc_id", "score")
