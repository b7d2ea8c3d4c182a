"""BPE encoding and decoding, with text shared between documents encoded only once.

Texts are split into content-defined chunks, which are counted by digest. Each chunk that occurs
more than once is encoded once, and its token IDs are joined back to every occurrence. The remaining
text is then encoded and the chunk boundaries are re-encoded, giving the IDs of the full text.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from crewload.llm.batches import (
    Batches,
    as_bytes,
    concat_texts,
    get_document_keys,
    map_batches,
    slice_batches,
)
from crewload.llm.bpe import WORD_BREAK, Codec
from crewload.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_text,
    materialize_and_clean_shuffles,
)
from crewload.llm.rolling_hash import MAX_WINDOW, find_chunk_bounds, slice_bytes
from crewload.llm.spans import with_span_bytes
from crewload.operators.skew import salted_join

MAX_TOKENIZER_BYTES = 64 << 20

# Below this size, encoding a chunk is cheaper than re-encoding its two boundaries.
_MIN_CHUNK_BYTES = 64
_DECODE_BATCH_ROWS = 200


def _broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    path = Path(tokenizer_file)
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


def _decode_utf8(data: bytes) -> str:
    return data.decode(errors="replace")


def _extract_reusable_chunks(batches: Batches, window: int) -> Iterator[dict]:
    """Yield the chunks that are long enough to reuse and contain a word break.

    Without a word break, re-encoding the boundaries would re-encode the entire chunk.
    """
    for batch in slice_batches(batches):
        data, offsets = concat_texts(batch["text"])
        row, start, end = find_chunk_bounds(data, offsets, window)
        chunks = slice_bytes(data, start, end)
        reusable_indices = np.flatnonzero(
            [
                len(c) >= _MIN_CHUNK_BYTES and bool(WORD_BREAK.search(_decode_utf8(c)))
                for c in chunks
            ]
        )
        yield get_document_keys(batch, row[reusable_indices]) | {
            "start": (start - offsets[row])[reusable_indices],
            "end": (end - offsets[row])[reusable_indices],
            "digest": [xxh3_128_digest(chunks[i]) for i in reusable_indices],
        }


def _encode_chunks(batches: Batches, definition: Broadcast) -> Iterator[dict]:
    codec, compress = None, zstandard.ZstdCompressor().compress
    for batch in slice_batches(batches, "bytes"):
        codec = codec or Codec(definition.value)
        ids = [
            compress(codec.encode(_decode_utf8(chunk)))
            for chunk in as_bytes(batch["bytes"])
        ]
        yield {"digest": batch["digest"], "ids": ids}


def _compress_texts(batches: Batches) -> Iterator[dict]:
    """Compress texts before their only shuffle, since the shuffle codec compresses prose poorly."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in slice_batches(batches):
        texts = as_bytes(batch["text"])
        yield get_document_keys(batch) | {
            "text": [*map(compress, texts)],
            "size": [*map(len, texts)],
        }


def _assemble_token_ids(
    codec: Codec, data: bytes, shared_chunks: list[tuple[int, int, bytes]]
) -> np.ndarray:
    """Encode a text, reusing chunks given as ``(start, end, ids)`` tuples sorted by byte offset."""
    parts, prev_end = [], 0
    for start, end, ids in shared_chunks:
        parts += [
            (_decode_utf8(data[prev_end:start]), None),
            (_decode_utf8(data[start:end]), ids),
        ]
        prev_end = end
    parts.append((_decode_utf8(data[prev_end:]), None))
    text = "".join(part for part, _ in parts)
    token_buffer = bytearray()
    char_offset = 0
    for part, ids in parts:
        if part:
            ids = codec.encode(part) if ids is None else ids
            if char_offset:
                codec.append(
                    token_buffer, ids, text, char_offset, char_offset + len(part)
                )
            else:
                token_buffer += ids
            char_offset += len(part)
    return np.frombuffer(token_buffer, np.int32)


def _encode_texts(
    batches: Batches, definition: Broadcast, decode: bool
) -> Iterator[dict]:
    codec = None
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in slice_batches(batches, "size"):
        codec = codec or Codec(definition.value)
        encoded_texts, reused_bytes = [], []
        for text, chunks in zip(
            as_bytes(batch["text"]), batch["shared"].to_pylist(), strict=True
        ):
            shared_chunks = sorted(
                {(c["start"], c["end"], decompress(c["ids"])) for c in chunks or ()}
            )
            encoded_texts.append(
                _assemble_token_ids(codec, decompress(text), shared_chunks)
            )
            reused_bytes.append(sum(end - start for start, end, _ in shared_chunks))
        ids = pa.array(encoded_texts, pa.list_(pa.int32()))
        columns = {"doc_id": batch["doc_id"], "ids": ids, "reused_bytes": reused_bytes}
        yield columns | ({"decoded": codec.decode(ids)} if decode else {})


def encode_documents(
    docs: DataFrame, tokenizer_file: str, window: int = 2048, decode: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids`` and the ``reused_bytes`` of shared chunks.

    ``tokenizer_file`` must be a ``tokenizers`` BPE model whose tokens do not cross word boundaries.
    No special tokens, truncation or padding are applied. The average chunk size is half of
    ``window``, which does not affect the token IDs. ``decode`` adds the ``decoded`` text in the
    same pass.

    Null or empty text produces no tokens, and texts of any length are encoded in full. Duplicate
    rows and rows with a null or non-unique ``doc_id`` each produce an output row. Extra columns are
    ignored, and empty input returns an empty DataFrame.
    """
    if not 32 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be from 32 to {MAX_WINDOW} bytes")
    texts = select_keyed_text(docs)
    definition = _broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    raw_chunks = map_batches(
        texts,
        partial(_extract_reusable_chunks, window=window),
        f"{KEY_SCHEMA}, start int, end int, digest binary",
    )
    chunks = materialize_and_clean_shuffles(raw_chunks.distinct(), "chunks")
    repeated_chunks = (
        chunks.groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*KEY_COLUMNS, "start", "end")).alias("place"),
        )
        .filter("copies > 1")
        .select("digest", "place.*")
    )
    encoded_chunks = map_batches(
        with_span_bytes(texts, repeated_chunks).select("digest", "bytes"),
        partial(_encode_chunks, definition=definition),
        "digest binary, ids binary",
    )
    join_key = F.struct(*KEY_COLUMNS).alias("key")
    shared_chunks_by_doc = (
        salted_join(
            chunks,
            materialize_and_clean_shuffles(encoded_chunks, "encoded-chunks"),
            ["digest"],
        )
        .groupBy(join_key)
        .agg(F.collect_list(F.struct("start", "end", "ids")).alias("shared"))
    )
    compressed_texts = map_batches(
        texts, _compress_texts, f"{KEY_SCHEMA}, text binary, size int"
    )
    joined = compressed_texts.select(join_key, "text", "size").join(
        shared_chunks_by_doc, "key", "left"
    )
    return map_batches(
        joined.select("key.doc_id", "text", "size", "shared"),
        partial(_encode_texts, definition=definition, decode=decode),
        "doc_id long, ids array<int>, reused_bytes long" + ", decoded string" * decode,
    )


def decode_documents(encoded_docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text`` (empty if ``ids`` is null)."""
    definition = _broadcast_tokenizer(encoded_docs.sparkSession, tokenizer_file)

    def decode_batches(batches: Batches) -> Iterator[dict]:
        codec = Codec(definition.value)
        for batch in batches:
            for offset in range(0, batch.num_rows, _DECODE_BATCH_ROWS):
                rows = batch.slice(offset, _DECODE_BATCH_ROWS)
                yield {"doc_id": rows["doc_id"], "text": codec.decode(rows["ids"])}

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    input_df = encoded_docs.select(F.col("doc_id").cast("long"), ids)
    return map_batches(input_df, decode_batches, "doc_id long, text string")
