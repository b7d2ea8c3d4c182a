"""Product quantization of vectors to one byte per subspace, using exact integer arithmetic.

The nearest centroid is found by slicing (Nene and Nayar, 1997). Centroids are sorted along each
dimension, and each prefix of that order is stored as a 64-bit mask. An initial guess gives a search
radius, which defines a range in each dimension. Intersecting the masks of those ranges leaves only
the centroids that could be at least as close. Vectors are never shuffled: each training iteration
shuffles one partial sum per centroid and task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewload.llm.batches import Batches, as_bytes, map_batches
from crewload.llm.documents import materialize_and_clean_shuffles
from crewload.operators.skew import broadcast_if_small, salted_join

# Each centroid takes one bit of a 64-bit mask. Together, these limits bound the codebook size.
MAX_ENTRIES = 64
MAX_DIMENSIONS = 1 << 14

_MAX_BATCH_COMPONENTS = 1 << 19


class SubspaceCodebook:
    """The centroids of one subspace, indexed for nearest-neighbour search."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries.T, axis=1)
        self.coordinates = np.take_along_axis(entries.T, self.order, axis=1)
        bits = np.uint64(1) << self.order.astype(np.uint64)
        self.prefixes = np.pad(np.bitwise_or.accumulate(bits, axis=1), ((0, 0), (1, 0)))

    def _distances(self, points: np.ndarray, centroid_ids: np.ndarray) -> np.ndarray:
        diff = points - self.entries[centroid_ids]
        return np.einsum("ij,ij->i", diff, diff)

    def radius(self, points: np.ndarray) -> np.ndarray:
        """Bound each point's nearest-centroid distance using its neighbours in each dimension."""
        distances = (
            self._distances(
                points, order.take(np.searchsorted(coords, values) - side, mode="clip")
            )
            for values, order, coords in zip(
                points.T, self.order, self.coordinates, strict=True
            )
            for side in (0, 1)
        )
        return np.ceil(np.sqrt(np.min(list(distances), axis=0))).astype(np.int64)

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return a bitmask per point of the centroids within its radius in every dimension."""
        mask = ~np.zeros(len(points), np.uint64)
        for values, coords, prefixes in zip(
            points.T, self.coordinates, self.prefixes, strict=True
        ):
            below_mask = prefixes[np.searchsorted(coords, values - radius, "left")]
            mask &= (
                prefixes[np.searchsorted(coords, values + radius, "right")] ^ below_mask
            )
        return mask

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid (lowest index on ties) and squared distance."""
        best_ids = np.zeros(len(points), np.uint8)
        min_dist = np.full(len(points), np.iinfo(np.int64).max)
        active = np.arange(len(points))
        mask = self.candidates(points, self.radius(points))
        while len(active):
            centroid_ids = np.bitwise_count(~mask & (mask - np.uint64(1)))
            dist = self._distances(points[active], centroid_ids)
            closer = dist < min_dist[active]
            best_ids[active[closer]], min_dist[active[closer]] = (
                centroid_ids[closer],
                dist[closer],
            )
            mask &= mask - np.uint64(1)
            active, mask = active[mask != 0], mask[mask != 0]
        return best_ids, min_dist


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer ``entries`` of shape (subspace, centroid, component), scaled by ``scale``."""

    entries: np.ndarray
    dimensions: int
    scale: int

    def cut(self, vectors: np.ndarray) -> np.ndarray:
        """Split vectors into scaled integer subvectors of shape (subspace, vector, component)."""
        parts, _, width = self.entries.shape
        limit = isqrt(np.iinfo(np.int64).max // max(self.dimensions, 1)) // 2
        clipped = np.clip(vectors, -limit / self.scale, limit / self.scale)
        padded = np.zeros((len(vectors), parts * width), np.int64)
        padded[:, : self.dimensions] = np.floor(clipped * self.scale)
        return np.ascontiguousarray(
            padded.reshape(len(vectors), parts, width).swapaxes(0, 1)
        )


def _filter_finite_vectors(
    embeddings: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return embeddings.filter(is_finite).select(*extra_cols, vector.alias("vector"))


def _filter_valid_vectors(
    embeddings: DataFrame, dimensions: int, *extra_cols: Column | str
) -> DataFrame:
    return _filter_finite_vectors(embeddings, *extra_cols).filter(
        F.size("vector") == dimensions
    )


def _assign_centroids(batches: Batches, books: Codebooks) -> Iterator[tuple]:
    """Yield row chunks with their subvectors, nearest centroids and distances per subspace."""
    subspace_books = [SubspaceCodebook(entries) for entries in books.entries]
    chunk_size = _MAX_BATCH_COMPONENTS // max(books.dimensions, 1)
    for batch in batches:
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            vectors = (
                chunk["vector"]
                .flatten()
                .to_numpy()
                .reshape(len(chunk), books.dimensions)
            )
            subvectors = books.cut(vectors)
            matches = zip(
                *map(SubspaceCodebook.nearest, subspace_books, subvectors), strict=True
            )
            yield chunk, subvectors, *map(np.array, matches)


def _sum_by_centroid(batches: Batches, books: Codebooks) -> Iterator[dict]:
    """Yield a task's partial count and sum for each flat codebook index (``place``)."""
    sums = np.zeros_like(books.entries)
    counts = np.zeros_like(books.entries)
    for _, subvectors, assignments, _ in _assign_centroids(batches, books):
        for subspace, centroid_ids in enumerate(assignments):
            np.add.at(sums[subspace], centroid_ids, subvectors[subspace])
            counts[subspace] += np.bincount(centroid_ids, minlength=counts.shape[1])[
                :, None
            ]
    nonzero = np.flatnonzero(counts)
    yield {
        "place": nonzero,
        "count": counts.ravel()[nonzero],
        "total": sums.ravel()[nonzero],
    }


def train_codebooks(
    embeddings: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train one codebook per subspace by k-means, from the ``vec_id`` and ``embedding`` columns.

    Each component x is quantized to floor(``scale`` * x). Centroids are initialized from the
    vectors with the lowest ids. Each iteration sets a centroid to the floored mean of its assigned
    subvectors.

    A vector is dropped if it is null, has a null or non-finite component, or does not have the most
    common length (the longest on ties). Vectors are zero-padded to a multiple of ``parts``, and
    components are clipped so that distances cannot overflow 64 bits. Null ids sort last, duplicate
    ids are ordered by vector, and duplicate rows are all counted. With fewer vectors than
    ``entries`` the codebooks are smaller, and with none they are empty. Other columns are ignored.
    """
    if min(parts, scale) < 1 or not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(
            f"parts and scale must be positive, and entries from 1 to {MAX_ENTRIES}"
        )
    lengths = (
        _filter_finite_vectors(embeddings)
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    dimensions = (
        lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0] or 0
    )
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(f"vectors must not have more than {MAX_DIMENSIONS} components")
    vectors = _filter_valid_vectors(embeddings, dimensions, "vec_id")
    seeds = (
        vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    )
    empty_books = Codebooks(
        np.empty((parts, 0, max(-(-dimensions // parts), 1))), dimensions, scale
    )
    seed_vectors = np.array([row.vector for row in seeds]).reshape(
        len(seeds), dimensions
    )
    books = Codebooks(empty_books.cut(seed_vectors), dimensions, scale)
    for _ in range(rounds):
        sum_fn = partial(_sum_by_centroid, books=books)
        means = (
            map_batches(
                vectors.select("vector"), sum_fn, "place int, count long, total long"
            )
            .groupBy("place")
            .agg(
                F.expr("sum(count) AS count"),
                F.expr("sum(total::DECIMAL(28)) AS total"),
            )
            .selectExpr("place", "(total - pmod(total, count)) DIV count AS mean")
            .toArrow()
        )
        new_centroids = books.entries.copy()
        new_centroids.put(means["place"].to_numpy(), means["mean"].to_numpy())
        books = Codebooks(new_centroids, dimensions, scale)
    return books


def encode_vectors(
    embeddings: DataFrame, books: Codebooks, *extra_cols: str
) -> DataFrame:
    """Encode each vector, returning ``vec_id``, ``extra_cols``, ``code`` and squared ``error``.

    A code has one byte per subspace. Vectors are filtered, padded and clipped as in
    :func:`train_codebooks`. Duplicate rows and rows with null or duplicate ids are all encoded.
    """

    def encode(batches: Batches) -> Iterator[dict]:
        for chunk, _, assignments, distances in _assign_centroids(batches, books):
            codes = [code.tobytes() for code in assignments.T]
            yield {"row": chunk["row"], "code": codes, "error": distances.sum(axis=0)}

    vectors = _filter_valid_vectors(
        embeddings, books.dimensions, F.struct("vec_id", *extra_cols).alias("row")
    )
    ddl = (
        f"row {vectors.schema['row'].dataType.simpleString()}, code binary, error long"
    )
    return map_batches(vectors, encode, ddl).select("row.*", "code", "error")


def decode_vectors(codes: DataFrame, books: Codebooks) -> DataFrame:
    """Return ``vec_id`` and the approximate ``embedding`` for each row with a non-null ``code``."""
    subspaces = np.arange(len(books.entries))

    def decode(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            assignments = (
                np.frombuffer(code, np.uint8) for code in as_bytes(batch["code"])
            )
            scaled = (
                books.entries[subspaces, ids].ravel()[: books.dimensions]
                for ids in assignments
            )
            yield {
                "vec_id": batch["vec_id"],
                "embedding": [vec / books.scale for vec in scaled],
            }

    valid_codes = codes.select(F.col("vec_id").cast("long"), "code").dropna(
        subset="code"
    )
    return map_batches(valid_codes, decode, "vec_id long, embedding array<double>")


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add the total ``error`` per ``label``, null on 64-bit overflow. Null labels are one group."""
    materialized = materialize_and_clean_shuffles(codes, "codes")
    totals = materialize_and_clean_shuffles(
        materialized.groupBy("label").agg(F.try_sum("error").alias("label_error")),
        "errors",
    )
    return salted_join(materialized, broadcast_if_small(totals), ["label"])
