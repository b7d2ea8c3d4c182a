"""Detect benchmark contamination in a corpus.

The benchmark's search tables are built on executors and broadcast, so the search shuffles no
document text. A benchmark too large for one broadcast is split into blocks, with one corpus scan
per block.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewload.llm.batches import (
    BYTE_NORMALIZATION_TABLE,
    Batches,
    as_bytes,
    get_document_keys,
    map_batches,
    slice_batches,
)
from crewload.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_text,
    materialize_and_clean_shuffles,
    anti_join_stored,
    row_as_struct,
)
from crewload.llm.wu_manber import SearchTables, build_tables, search
from crewload.operators.skew import BlockedWindow, salted_join, repartition_for_explode

_HITS_SCHEMA = (
    f"{KEY_SCHEMA}, n_words long, hit_words array<int>, item_ids array<string>"
)
_BYTES_PER_ITEM = 200
_ITEM_GROUPS = 1024
_PART_BYTES = 1 << 16


def _normalize_items(batches: Batches) -> Iterator[dict]:
    for batch in slice_batches(batches):
        word_lists = (
            text.translate(BYTE_NORMALIZATION_TABLE).split()
            for text in as_bytes(batch["text"])
        )
        yield {
            "item_id": batch["item_id"],
            "words": [b" ".join(words) for words in word_lists],
        }


def _blocks(benchmark: DataFrame, block_bytes: int) -> DataFrame:
    """Return each item's id and single-spaced ``words``, assigned to a size-limited ``block``."""
    texts = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    normalized = map_batches(
        texts.dropna(subset="text"), _normalize_items, "item_id string, words binary"
    )
    items = materialize_and_clean_shuffles(
        normalized.filter(F.length("words") > 0), "items"
    )
    bucket = F.pmod(F.xxhash64("item_id", "words"), F.lit(_ITEM_GROUPS))
    with_offsets = BlockedWindow([], bucket, ["item_id", "words"]).sum_before(
        items, F.length("words") + _BYTES_PER_ITEM, "place"
    )
    return with_offsets.select(
        "item_id", "words", F.expr(f"place DIV {max(block_bytes, 1)} AS block")
    )


def _build_lookup_tables(
    block: list[tuple[str | None, bytes]], window: int
) -> list[tuple]:
    """Build one set of tables per window length, so short items do not reduce all skip distances."""
    items_by_length = defaultdict(list)
    for item_idx, (_, words) in enumerate(block):
        items_by_length[min(window, words.count(b" ") + 1)].append((item_idx, words))
    # Plain tuples can be unpickled by executors that lack this package.
    return [
        tuple(build_tables(items, length)) for length, items in items_by_length.items()
    ]


def _iter_block_tables(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[tuple]:
    """Yield each block's item ids and search tables, collecting one block at a time.

    An empty benchmark yields a single empty block.
    """

    def build_serialized_tables(items: pa.Table) -> pa.Table:
        item_ids = items["item_id"].to_pylist()
        words = items["words"].to_pylist()
        payload = pickle.dumps(
            (
                item_ids,
                _build_lookup_tables(list(zip(item_ids, words, strict=True)), window),
            )
        )
        block_id = items["block"][0].as_py()
        return pa.Table.from_pylist(
            [
                {
                    "block": block_id,
                    "start": start,
                    "part": payload[start : start + _PART_BYTES],
                }
                for start in range(0, len(payload), _PART_BYTES)
            ]
        )

    blocks = repartition_for_explode(_blocks(benchmark, block_bytes), "block").groupBy(
        "block"
    )
    table_parts = materialize_and_clean_shuffles(
        blocks.applyInArrow(
            build_serialized_tables, "block long, start long, part binary"
        ),
        "tables",
    )
    block_ids = table_parts.filter("start = 0").select("block").collect()
    for (block_id,) in block_ids:
        parts = (
            table_parts.filter(F.col("block") == block_id)
            .select("start", "part")
            .collect()
        )
        yield pickle.loads(b"".join(part for _, part in sorted(parts)))
    if not block_ids:
        yield [], []


def _search_batches(batches: Batches, shipped: Broadcast) -> Iterator[dict]:
    item_ids, table_tuples = shipped.value
    all_tables = [SearchTables(*fields) for fields in table_tuples]
    for batch in slice_batches(batches):
        results = {"n_words": [], "hit_words": [], "item_ids": []}
        for text in as_bytes(batch["text"]):
            words = text.translate(BYTE_NORMALIZATION_TABLE).split()
            hit_positions = set()
            matched_ids = set()
            for tables in all_tables:
                matched_windows = set()
                for positions, window in search(words, tables):
                    hit_positions.update(positions)
                    matched_windows.add(window)
                matched_ids.update(
                    item_ids[i]
                    for window in matched_windows
                    for i in tables.items_with(window)
                )
            results["n_words"].append(len(words))
            results["hit_words"].append(np.fromiter(hit_positions, np.int32))
            results["item_ids"].append(list(matched_ids - {None}))
        yield get_document_keys(batch) | results


def _find_benchmark_hits(
    texts: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return benchmark matches, with one row per text and benchmark block."""
    if not 1 <= window <= 255:
        raise ValueError("window must be from 1 to 255 words")
    block_hits = []
    for tables in _iter_block_tables(benchmark, window, block_bytes):
        broadcast_tables = texts.sparkSession.sparkContext.broadcast(tables)
        block_hits.append(
            materialize_and_clean_shuffles(
                map_batches(
                    texts,
                    partial(_search_batches, shipped=broadcast_tables),
                    _HITS_SCHEMA,
                ),
                "hits",
            )
        )
        broadcast_tables.destroy()
    return reduce(lambda acc, df: acc.union(df), block_hits)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 16 << 20
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, sorted ``hit_words`` positions and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A word is a hit if it is part of a match of
    ``window`` consecutive words of an item, or of all the words of a shorter item. Matching ignores
    punctuation and ASCII case. ``block_bytes`` limits how much benchmark text is broadcast at once
    and does not affect the result.

    Null and empty texts have no words in either input, and texts are never truncated. Items with
    the same id count as one; an item with a null id produces hits but is omitted from ``item_ids``.
    Duplicate documents and those with null or duplicate ids each get an output row. Extra columns
    are ignored. An empty corpus produces no rows, and an empty benchmark produces no hits.
    """
    texts = select_keyed_text(docs)
    array_aggs = (
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(col_name)))).alias(
            col_name
        )
        for col_name in ("hit_words", "item_ids")
    )
    hits = _find_benchmark_hits(texts, benchmark, window, block_bytes)
    hits_per_doc = hits.groupBy(*KEY_COLUMNS).agg(
        F.max("n_words").alias("n_words"), *array_aggs
    )
    return salted_join(texts.select(*KEY_COLUMNS), hits_per_doc, KEY_COLUMNS).drop(
        "text_hash"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 16 << 20
) -> DataFrame:
    """Return the rows with no :func:`find_contamination` hits, preserving all columns."""
    hits = _find_benchmark_hits(
        select_keyed_text(docs), benchmark, window, block_bytes
    ).filter(F.size("hit_words") > 0)
    return anti_join_stored(select_keyed_text(docs, row_as_struct()), hits).select(
        "row.*"
    )
