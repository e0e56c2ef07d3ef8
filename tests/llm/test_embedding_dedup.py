import numpy as np
import pytest

from storefront.llm.binary_codes import Codec, bands_needed, unit_rows
from storefront.llm.corpus import read_table
from storefront.llm.embedding_dedup import (
    group_near_duplicate_vectors,
    run_embedding_groups,
)
from tests.llm.corpora import (
    find_connected_components,
    create_df,
    with_conflicting_columns,
)
from tests.tables import assert_same_rows, rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def reference_duplicate_groups(records: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*records))
    unit_vectors = unit_rows(vectors.astype(np.float32))
    adjacency = (np.einsum("ad,bd->ab", unit_vectors, unit_vectors) >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    groups = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = adjacency.sum(axis=1).tolist()
    return [
        (n, degree, groups[n], groups[n] == n)
        for n, degree in zip(ids.tolist(), degrees)
    ]


def generate_vector_pairs(
    cosine: float, count: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    left, orthogonal = map(
        unit_rows, np.random.default_rng(1).normal(size=(2, count, dimensions))
    )
    orthogonal = unit_rows(
        orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
    )
    return left, cosine * left + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("cosine", [0.0, 0.93])
def test_cosine_estimates_are_unbiased_with_expected_stddev(cosine):
    codec = Codec(48, seed=0)
    left, right = map(codec.encode, generate_vector_pairs(cosine, 4000, 48))
    estimates = (codec.decode(*left, 0) * codec.decode(*right, 1)).sum(axis=1)
    z_scores = (estimates - cosine) / codec.deviation(
        left[1][:, 0], right[1][:, 1], cosine
    )
    assert abs(z_scores.mean()) < 0.1 and 0.85 < z_scores.std() < 1.05


def test_lsh_bands_meet_target_recall():
    codec = Codec(48, seed=0)
    (left, _), (right, _) = map(codec.encode, generate_vector_pairs(0.93, 4000, 48))
    bands = range(bands_needed(12, 0.93, 0.01))
    collisions = [
        codec.buckets(left, band, 12) == codec.buckets(right, band, 12)
        for band in bands
    ]
    assert np.any(collisions, axis=0).mean() > 0.985
    assert bands_needed(0, 0.93, 1e-9) == 1


@pytest.mark.parametrize("bucket_rows", [40, 2048])
def test_groups_match_brute_force_near_threshold(spark, bucket_rows):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(60, 32))
    # A third of the rows cluster around one centroid, which skews its buckets.
    cluster_ids = np.where(rng.random(700) < 1 / 3, 0, rng.integers(60, size=700))
    noise = rng.normal(size=(700, 32)) * rng.choice([0, 0.2, 0.3], (700, 1))
    vectors = centroids[cluster_ids] + noise
    labels = (rng.random(700) < 0.2).astype(int)
    records = list(
        zip(rng.permutation(700).tolist(), vectors.tolist(), labels.tolist())
    )
    result_df = group_near_duplicate_vectors(
        create_df(spark, VECTORS_SCHEMA, records), bucket_rows=bucket_rows
    )
    assert_same_rows(result_df, reference_duplicate_groups(records))


def test_sample_data_matches_brute_force(spark, large_dir):
    records = rows(
        read_table(spark, large_dir, "embeddings"), "vec_id", "embedding", "label"
    )
    assert_same_rows(
        run_embedding_groups(spark, large_dir), reference_duplicate_groups(records)
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 10)]
    singletons += [(30, [1.0, 2.0], None), (31, [1.0, 2.0], None), (32, [1.0, 2.0], 2)]
    singletons += [
        (33, [1.0, 2.0, 0.0], 1),
        (34, [-1.0, -2.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    duplicates = [
        (1, [1.0, 2.0], 1),
        (2, [1.0, 2.0], 1),
        (3, [1e38, 2e38], 1),
        (4, [1e-40, 2e-40], 1),
    ]
    mixed_dimensions = [
        (5, [3.0], 1),
        (6, [0.5], 1),
        (7, [1.0] * 300, 1),
        (8, [2.0] * 299 + [0.0], 1),
    ]
    records = [*singletons, *duplicates, duplicates[0], (2, None, 1), *mixed_dimensions]
    assert_same_rows(
        group_near_duplicate_vectors(
            with_conflicting_columns(create_df(spark, VECTORS_SCHEMA, records))
        ),
        [
            *((n, 0, n, True) for n, *_ in singletons),
            *((n, 3, 1, n == 1) for n, *_ in duplicates),
            *[(5, 1, 5, True), (6, 1, 5, False), (7, 1, 7, True), (8, 1, 7, False)],
        ],
    )


def test_empty_input_produces_no_groups(spark):
    assert (
        rows(group_near_duplicate_vectors(create_df(spark, VECTORS_SCHEMA, []))) == []
    )
