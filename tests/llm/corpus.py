"""Small synthetic test corpora and helpers for comparing results."""

import re
import string
from collections.abc import Iterable
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "text_hash",
        "row",
        "words",
        "spans",
        "start",
        "count",
        "host",
        "site",
        "secrets",
        "rules",
    ),
    *(
        "ids",
        "node",
        "size",
        "kept",
        "label",
        "part",
        "pieces",
        "verdict",
        "_key",
        "a.b",
    ),
    *(
        "term",
        "terms",
        "score",
        "query",
        "vector",
        "code",
        "error",
        "fingerprint",
        "mask",
        "_word",
    ),
)
COLUMNS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string()},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}

_SYLLABLES = "ba ke li mo nu ra se ti vo Zu an el é ñi Ök 語 ш".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, count: int) -> str:
    """Generate ``count`` synthetic words, deterministically for a given seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)
    )


def edited(text: str, seed, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    rng, words = Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"x{rng.randrange(10**6)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [new_word, words[index]], []]
        )
    return " ".join(words)


def with_edge_cases(texts: Iterable[str]) -> list[tuple]:
    """Assign IDs from 100 and prepend rows with nulls, ties, duplicates and extreme lengths."""
    return [
        (1, None),
        (2, ""),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (None, None),
        (None, generate_text("no id", 60)),
        (4, generate_text("repeated", 60)),
        (4, generate_text("repeated", 60)),
        (5, generate_text("tied", 40)),
        (5, generate_text("also tied", 40)),
        (-6, "\ufeffİ K ſ \x00 a\u00a0b\u2028c \x1c 😀😀 e\u0301 ΟΔΟΣ"),
        (7, generate_text("long", 30_000)),
        (8, "z" * 40_000),
        *enumerate(texts, 100),
    ]


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write ``tables`` to ``folder`` as Parquet and return its path.

    Short rows are padded with nulls, and ``CONFLICTING_COLUMNS`` are added to every table.
    """
    for name, rows in tables.items():
        columns = {
            column: pa.array(
                [row[index] if index < len(row) else None for row in rows], data_type
            )
            for index, (column, data_type) in enumerate(COLUMNS[name].items())
        }
        for column in CONFLICTING_COLUMNS:
            columns.setdefault(column, pa.array([column] * len(rows), pa.string()))
        table = pa.table(columns)
        (folder / f"{name}.parquet").mkdir(parents=True)
        for partition_id in range(3):
            partition = table.take(
                pa.array(range(partition_id, len(rows), 3), pa.int64())
            )
            pq.write_table(
                partition, folder / f"{name}.parquet" / f"{partition_id}.parquet"
            )
    return str(folder)


def make_corpus_df(
    spark: SparkSession, folder: Path, rows: list[tuple], name="documents"
) -> DataFrame:
    """Write one table with :func:`write_corpus` and read it back as a DataFrame."""
    return spark.read.parquet(f"{write_corpus(folder, **{name: rows})}/{name}.parquet")


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def sha256_hex(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sliding_windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]
