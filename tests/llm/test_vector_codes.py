"""Test product quantization against brute-force nearest-centroid search."""

from collections import Counter
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from crewload.llm import plans
from crewload.llm.vector_codes import (
    SubspaceCodebook,
    decode_vectors,
    encode_vectors,
    train_codebooks,
)
from tests.helpers import tuples
from tests.llm.corpus import sha256_hex, make_corpus_df, sort_rows, write_corpus


@pytest.mark.parametrize(
    "entries, width, spread", [(64, 4, 60), (64, 2, 2), (1, 3, 9), (37, 1, 5)]
)
def test_finds_nearest_centroid_and_breaks_ties_by_lowest_index(entries, width, spread):
    rng = np.random.default_rng(1)
    centroids = rng.integers(-spread, spread + 1, (entries, width))
    points = rng.integers(-2 * spread, 2 * spread + 1, (3000, width))
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    nearest, min_distances = SubspaceCodebook(centroids).nearest(points)
    assert (nearest == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()


def test_candidate_masks_prune_to_centroids_in_bounding_cube():
    centroids, points = np.split(
        np.random.default_rng(2).integers(-60, 60, (1064, 4)), [64]
    )
    codebook = SubspaceCodebook(centroids)
    radius = codebook.radius(points)
    in_cube = np.abs(points[:, None] - centroids).max(axis=2) <= radius[:, None]
    masks = codebook.candidates(points, radius)
    assert (masks[:, None] >> np.arange(64, dtype=np.uint64) & 1 == in_cube).all()
    assert in_cube.mean() < 0.25


def reference_quantize(rows: list[tuple]) -> list[tuple]:
    valid_rows = [
        r for r in rows if r[1] and all(x is not None and isfinite(x) for x in r[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    scaled_vectors = np.array([[floor(256 * x) for x in row[1]] for row in valid_rows])
    codebooks, codes, errors = [], [], 0
    for subvectors in np.split(scaled_vectors, 16, axis=1):
        centroids = subvectors[:64].copy()
        for is_last_iteration in (False, False, True):
            distances = ((subvectors[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            for cluster in () if is_last_iteration else set(assignments):
                centroids[cluster] = (
                    subvectors[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        codebooks += centroids.ravel().tolist()
        codes.append(assignments)
        errors += distances.min(axis=1)
    error_by_label = Counter()
    codebook_digest = sha256_hex(",".join(map(str, codebooks)))
    for (_, _, label), error in zip(valid_rows, errors.tolist(), strict=True):
        error_by_label[label] += error
    encoded_rows = zip(
        valid_rows, np.transpose(codes).tolist(), errors.tolist(), strict=True
    )
    return sort_rows(
        (vec_id, bytes(code).hex(), error, error_by_label[label], codebook_digest)
        for (vec_id, _, label), code, error in encoded_rows
    )


@pytest.mark.parametrize("count", [400, 10])
def test_codes_match_brute_force(spark, tmp_path, count):
    vectors = (
        np.random.default_rng(3)
        .normal(0, 0.05, (count, 32))
        .astype(np.float32)
        .tolist()
    )
    rows = [(3 * n - 20, vector, n % 4 or None) for n, vector in enumerate(vectors)]
    rows += [rows[5]] * (count // 10) + [(None, vectors[1], 1), (-20, vectors[-1], 2)]
    rows += [(-30, [invalid, *vectors[0][1:]], 1) for invalid in (None, nan, inf, -inf)]
    rows += [(-31, None, 1), (-32, [], 1)]
    actual = plans.vector_codes(spark, write_corpus(tmp_path, embeddings=rows))
    assert tuples(actual) == reference_quantize(rows)


def test_reported_error_matches_reconstruction_error(spark, tmp_path):
    vectors = np.random.default_rng(4).integers(-99, 99, (200, 10)) / 256
    rows = [*enumerate(vectors.tolist()), (200, [1.0] * 3)]
    embeddings = make_corpus_df(spark, tmp_path, rows, "embeddings")
    codebooks = train_codebooks(embeddings, parts=4, entries=16, rounds=1)
    codes = encode_vectors(embeddings, codebooks)
    decoded = np.array(
        [row.embedding for row in sorted(decode_vectors(codes, codebooks).collect())]
    )
    errors = [row.error for row in sorted(codes.collect())]
    assert ((256 * (decoded - vectors)) ** 2).sum(axis=1).tolist() == errors
    assert 0 < sum(errors) < ((256 * vectors) ** 2).sum() / 3


def test_huge_components_are_clipped_instead_of_overflowing(spark, tmp_path):
    rows = [(1, [3e38] * 16, 0), (2, [-3e38] * 16, 0)]
    embeddings = make_corpus_df(spark, tmp_path, rows, "embeddings")
    codes = encode_vectors(embeddings, train_codebooks(embeddings, entries=1, rounds=0))
    (_, centroid_error), (_, opposite_error) = tuples(codes, "vec_id", "error")
    assert centroid_error == 0 and opposite_error > 2**62


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_empty_or_null_input_returns_no_codes(spark, tmp_path, rows):
    assert plans.vector_codes(spark, write_corpus(tmp_path, embeddings=rows)).isEmpty()
