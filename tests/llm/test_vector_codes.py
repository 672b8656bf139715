import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from ringplan.llm.queries import vector_codes
from ringplan.llm.vector_codes import (
    SlicedCodebook,
    decode_vectors,
    encode_vectors,
    train_codebooks,
)
from tests.llm.corpora import collect_by_id, with_clashing_columns
from tests.support import (
    assert_rows_equal,
    data_dir,
    make_df,
    physical_plan,
    collect_rows,
    run_sql,
    settings,
)

SCHEMA = "vec_id long, embedding array<float>, label int"


def pairwise_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.sum((points[:, None] - centroids) ** 2, axis=2)


def brute_force_vector_codes(rows: list[tuple]) -> list[tuple]:
    """Compute the expected query rows by comparing every subvector with every centroid."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    quantized = np.array(
        [[math.floor(256 * x) for x in vector] for _, vector, _ in valid_rows]
    )
    codebooks, codes, errors = [], [], 0
    for subvectors in np.split(quantized, 16, axis=1):
        codebook = subvectors[:64].copy()
        for _ in range(2):
            nearest = pairwise_squared_distances(subvectors, codebook).argmin(axis=1)
            for cluster in set(nearest):
                codebook[cluster] = subvectors[nearest == cluster].sum(
                    axis=0
                ) // np.sum(nearest == cluster)
        codebooks += codebook.ravel().tolist()
        codes.append(
            pairwise_squared_distances(subvectors, codebook).argmin(axis=1).tolist()
        )
        errors += pairwise_squared_distances(subvectors, codebook).min(axis=1)
    label_errors = Counter()
    digest = sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    for (_, _, label), error in zip(valid_rows, errors.tolist()):
        label_errors[label] += error
    encoded = zip(valid_rows, zip(*codes), errors.tolist())
    return [
        (vec_id, bytes(code).hex(), error, label_errors[label], digest)
        for (vec_id, _, label), code, error in encoded
    ]


def run_query(spark, directory, rows):
    make_df(SCHEMA, rows).write.parquet(str(directory / "embeddings.parquet"))
    return vector_codes(spark, str(directory))


@pytest.mark.parametrize("n_entries", [1, 5, 64, 65, 256])
@pytest.mark.parametrize(("width", "spread"), [(1, 50), (4, 2), (4, 100), (9, 10**8)])
def test_sliced_codebook_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    n_entries, width, spread
):
    rng = np.random.default_rng(n_entries)
    centroids = rng.integers(-spread, spread, (n_entries, width))
    points = rng.integers(-3 * spread, 3 * spread, (500, width))
    nearest, errors = SlicedCodebook(centroids).nearest(points)
    distances = pairwise_squared_distances(points, centroids)
    assert (nearest == distances.argmin(axis=1)).all() and (
        errors == distances.min(axis=1)
    ).all()


def test_candidate_bitmasks_match_centroids_within_chebyshev_radius():
    rng = np.random.default_rng(1)
    centroids = rng.integers(0, 40, (100, 3))
    points = rng.integers(0, 40, (50, 3))
    radius = np.arange(50) // 3
    bits = np.unpackbits(
        SlicedCodebook(centroids).candidates(points, radius).view(np.uint8),
        axis=1,
        bitorder="little",
    )
    assert (
        bits[:, :100]
        == (np.abs(points[:, None] - centroids).max(axis=2) <= radius[:, None])
    ).all()


def test_query_matches_brute_force_on_sample_data(spark):
    rows = collect_rows(
        run_sql(data_dir("sf0.1"), "SELECT vec_id, embedding, label FROM embeddings")
    )
    assert_rows_equal(
        vector_codes(spark, data_dir("sf0.1")), brute_force_vector_codes(rows)
    )


@pytest.mark.parametrize("n_vectors", [3, 300])
def test_query_handles_invalid_vectors_duplicates_and_label_skew(
    spark, tmp_path, n_vectors
):
    vectors = (np.random.default_rng(2).integers(-3, 3, (n_vectors, 32)) / 512).tolist()
    rows = [
        (i - 5, vector, None if i % 2 else i % 7) for i, vector in enumerate(vectors)
    ]
    invalid_vectors = [
        None,
        *([value] + [0.0] * 31 for value in (None, math.nan, math.inf, -math.inf)),
    ]
    rows += [
        rows[0],
        (None, vectors[1], 1),
        *((-100, vector, 1) for vector in invalid_vectors),
    ]
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            run_query(spark, tmp_path, rows), brute_force_vector_codes(rows)
        )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_query_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    assert_rows_equal(run_query(spark, tmp_path, rows), [])


def test_round_trip_handles_variable_lengths_and_column_name_collisions():
    vectors = {1: [0.5, -0.25, 1.0], 2: [], 3: [0.125] * 20_001}
    df = with_clashing_columns(
        make_df("vec_id long, embedding array<double>", vectors.items())
    )
    df = df.selectExpr("*", "'mine' AS code", "'mine' AS encoded")
    codebooks = train_codebooks(df, n_parts=2)
    decoded_df = decode_vectors(encode_vectors(df, codebooks), codebooks)
    assert "Exchange" not in physical_plan(decoded_df)
    for vec_id, row in collect_by_id(decoded_df, "vec_id").items():
        assert (row["code"][0], row["error"], row["encoded"], row["a.b"]) == (
            vec_id - 1,
            0,
            "mine",
            "mine",
        )
        assert row["decoded"] == [
            x + 1 / 512 for x in vectors[vec_id] + [0] * (20_002 - len(vectors[vec_id]))
        ]
    invalid_codes_df = make_df("code binary", [[None], [b"\0"], [b"\0\3"]])
    assert_rows_equal(
        decode_vectors(invalid_codes_df, codebooks).select("decoded"), [[None]] * 3
    )


def test_large_components_are_clipped_to_avoid_distance_overflow():
    df = make_df(SCHEMA, [(1, [3e38] * 4, 0), (2, [-3e38] * 4, 0)])
    encoded = collect_by_id(
        encode_vectors(df, train_codebooks(df, n_parts=2, n_entries=1, rounds=0)),
        "vec_id",
    )
    assert encoded[1]["error"] == 0 and 2**62 < encoded[2]["error"] < 2**63
    with pytest.raises(ValueError, match="one byte"):
        train_codebooks(df, n_entries=257)
