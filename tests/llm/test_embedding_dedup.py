import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import INVALID_VECTORS, with_conflicting_columns
from tests.llm.graphs import find_connected_components
from tillstar.llm.batches import to_list_array
from tillstar.llm.binary_codes import BinaryCodes, bands_needed
from tillstar.llm.embedding_dedup import find_near_duplicate_vectors

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vector_with_similarity(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate near-threshold similarity chains, two near-duplicate clusters and one exact-duplicate cluster.

    Most rows share the same label.
    """
    rng, vectors = np.random.default_rng(1), []
    for base_vector in rng.standard_normal((60, 48)):
        vectors.append(base_vector)
        for cosine in rng.choice([0.9, 0.9299, 0.9301, 0.94], 3):
            vectors.append(
                make_vector_with_similarity(rng, vectors[-1], cosine)
                * rng.uniform(0.1, 9)
            )
    vectors += [
        make_vector_with_similarity(rng, vectors[0], rng.uniform(0.95, 0.999))
        for _ in range(130)
    ] + [vectors[7]] * 50
    vectors += [make_vector_with_similarity(rng, vectors[2], 0.995) for _ in range(70)]
    labels = [position // 4 % 5 // 4 for position in range(len(vectors))]
    return list(
        zip(
            rng.permutation(len(vectors)).tolist(), np.float32(vectors).tolist(), labels
        )
    )


@pytest.mark.parametrize("bucket_size", [24, 1024])
def test_link_counts_and_groups_match_brute_force(spark, settings, rows, bucket_size):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = find_connected_components(ids[np.argwhere(adjacency)].tolist())
    expected = [
        (vec_id, n_matches - 1, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n_matches in zip(ids, adjacency.sum(axis=1))
    ]
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = find_near_duplicate_vectors(
            spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), bucket_size=bucket_size
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize("cosine", [0.0, 0.93])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(cosine):
    rng = np.random.default_rng(2)
    pair = np.array(
        [np.eye(40)[0], make_vector_with_similarity(rng, np.eye(40)[0], cosine)]
    )
    codes = [
        BinaryCodes.unpack(pa.table(BinaryCodes.of(pair, seed).pack()))
        for seed in range(1000)
    ]
    errors = np.array([code.estimates(code)[0, 1] - cosine for code in codes])
    deviations = np.array([code.deviations(code, cosine)[0, 1] for code in codes])
    assert abs(errors.mean()) < 3 * errors.std() / math.sqrt(len(errors))
    assert (
        0.8 < (errors / deviations).std() < 1.07
        and np.abs(errors / deviations).max() < 4.4
    )


def test_lsh_false_negative_rate_is_near_target():
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((4000, 64))
    left = BinaryCodes.of(base_vectors)
    right = BinaryCodes.of(
        np.array(
            [make_vector_with_similarity(rng, vector, 0.93) for vector in base_vectors]
        )
    )
    n_bands = bands_needed(128, 12, 0.93, miss=0.02)
    collisions = [
        left.band_values(band, 12) == right.band_values(band, 12)
        for band in range(n_bands)
    ]
    assert 0.002 < 1 - np.any(collisions, axis=0).mean() < 0.025


def test_large_cluster_is_linked_without_pairwise_comparison(spark):
    rng = np.random.default_rng(4)
    vectors = np.vstack([1 + 0.05 * rng.standard_normal((60_000, 16)), -np.eye(16)])
    embeddings_df = spark.createDataFrame(
        pa.table(
            {"vec_id": np.arange(len(vectors)), "embedding": to_list_array(vectors)}
        )
    )
    result_df = find_near_duplicate_vectors(embeddings_df.selectExpr("*", "1 AS label"))
    assert sorted(
        map(tuple, result_df.groupBy("n_links", "kept").count().collect())
    ) == [*[(0, True, 16), (59_999, False, 59_999), (59_999, True, 1)]]


def test_handles_edge_case_rows(spark):
    base_vector = [1.0, 2.0]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2)]
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [1, 2, 3, 4, *(row[0] for row in rows)]
    ]
    rows += [
        (1, base_vector, None),
        (2, base_vector, None),
        (3, base_vector, 2),
        (4, [*base_vector, 0.0], 1),
        (None, [-1.0, 0.0], 1),
    ]
    rows += [
        (5, base_vector, 1),
        (5, base_vector, 1),
        (6, [1e30, 2e30], 1),
        (None, [1e-30, 2e-30], 1),
    ]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA),
        "node",
        "kept",
        "digest",
        "count",
    )
    expected_linked = [
        (5, 3, 5, True),
        (5, 3, 5, True),
        (6, 3, 5, False),
        (None, 3, 5, False),
        (None, 0, None, False),
    ]
    assert Counter(
        map(tuple, find_near_duplicate_vectors(embeddings_df).collect())
    ) == Counter(expected_singletons + expected_linked)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame([], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )
