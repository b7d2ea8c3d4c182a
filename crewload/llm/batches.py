"""Helpers for applying Python functions to a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from crewload.llm.documents import KEY_COLUMNS

Batches = Iterator[pa.RecordBatch]

# For ``bytes.translate``: lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

_SLICE_BYTES = 1 << 19
_SLICE_ROWS = 1000


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[dict]], ddl: str
) -> DataFrame:
    """Apply ``func``, which yields dictionaries of columns, to the batches of every partition."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Batches, column: str = "text", max_bytes: int = _SLICE_BYTES
) -> Batches:
    """Split batches into slices of at most ``max_bytes`` (capped at 512 KiB) plus one row.

    ``column`` holds either the text to measure or precomputed integer sizes.
    """
    for batch in batches:
        array = batch[column]
        lengths = np.asarray(
            array if pa.types.is_integer(array.type) else pc.binary_length(array)
        )
        slice_ids = (np.cumsum(lengths) - lengths) // min(max_bytes, _SLICE_BYTES)
        _, offsets, counts = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, offsets, counts)


def slice_batches_by_key(batches: Batches, key: str) -> Batches:
    """Yield small slices that end only at key boundaries. Input must be sorted by ``key``."""
    pending = []
    for batch in batches:
        for offset in range(0, batch.num_rows, _SLICE_ROWS):
            combined = pa.concat_batches([*pending, batch.slice(offset, _SLICE_ROWS)])
            keys = combined[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            if last_group_start:
                yield combined.slice(0, last_group_start)
            pending = [combined.slice(last_group_start)]
    yield from pending


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 texts, with each start offset and the final end offset."""
    parts = as_bytes(texts)
    return b"".join(parts), np.cumsum([0, *map(len, parts)])


def get_document_keys(
    batch: pa.RecordBatch, indices: np.ndarray | None = None
) -> dict[str, pa.Array]:
    """Return a batch's document key columns, optionally only for the rows at ``indices``."""
    return {
        name: batch[name] if indices is None else batch[name].take(indices)
        for name in KEY_COLUMNS
    }


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two arrays: each element's range index and its value."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )
