import numpy as np
import pytest

from tests.llm.corpus import INVALID_VECTORS, with_conflicting_columns
from tillstar.llm.neighbours import Forest, build_index, search

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize(
    ("spread", "probes"),
    [(0, range(5, 17)), (30, range(1, 5))],
    ids=["shapeless", "clustered"],
)
def test_recall_and_exact_scores_across_regions_and_blocks(spark, spread, probes):
    rng = np.random.default_rng(1)
    vectors = np.float32(
        spread * rng.standard_normal((150, 24)).repeat(40, axis=0)
        + rng.standard_normal((6000, 24))
    )
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    index = build_index(
        embeddings_df, trees=8, leaf_size=16, shard_rows=400, sample_rows=1000
    )
    results = (
        search(index, embeddings_df.where("vec_id % 100 = 0"), block_rows=25)
        .toPandas()
        .sort_values(["query_id", "rank"])
    )
    shards = index.shards.collect()
    assert len({shard.region for shard in shards}) == 16 and index.probes in probes
    assert sum(len(Forest.from_bytes(shard.forest).ids) for shard in shards) == 6000
    assert min(shard.recall for shard in shards) >= 0.97

    hits = 0
    for query_id, neighbours in results.groupby("query_id"):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        assert (
            list(neighbours["rank"]) == list(range(1, 11))
            and neighbours.score.is_monotonic_increasing
        )
        assert list(neighbours.score) == pytest.approx(
            distances[neighbours.vec_id], rel=1e-12
        )
        hits += len(set(neighbours.vec_id) & set(np.argsort(distances)[1:11]))
    assert len(results) == 600 and hits >= 0.95 * 600


def test_clustered_vectors_need_far_fewer_leaf_visits_than_unclustered():
    rng = np.random.default_rng(2)
    unclustered = rng.standard_normal((4000, 32))
    clustered = 20 * rng.standard_normal((200, 32)).repeat(20, axis=0) + unclustered
    unclustered_visits, clustered_visits = (
        Forest.grow(np.arange(4000), vectors, 8, 32, rng).visits_needed(
            10, 0.97, 50, rng
        )[0]
        for vectors in (unclustered, clustered)
    )
    assert (
        clustered_visits * 32 < 0.1 * 4000 and unclustered_visits > 5 * clustered_visits
    )


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    rng = np.random.default_rng(3)
    rows = [
        (n, [1.0] * 8 if n % 3 == 0 else rng.standard_normal(8).tolist())
        for n in rng.permutation(900).tolist()
    ]
    embeddings_df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    result_df = search(
        build_index(embeddings_df, trees=4, leaf_size=4, shard_rows=400),
        embeddings_df.where("vec_id = 6"),
    ).orderBy("rank")
    assert [(row.vec_id, row.score) for row in result_df.collect()] == [
        (n, 0) for n in range(0, 33, 3) if n != 6
    ]


def test_handles_edge_case_rows_and_too_few_candidates(spark):
    rows = [(10 + n, vector) for n, vector in enumerate(INVALID_VECTORS)]
    rows += [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (3, [1.0, 2.0]), (2, [1.0, -2.0])]
    rows += [(4, [1.0, 0.0, 0.0]), (None, [1.0, 1.0])]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA),
        "shard",
        "rank",
        "score",
        "dimension",
    )
    assert sorted(
        map(tuple, search(build_index(embeddings_df), embeddings_df).collect())
    ) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0)],
        *[(2, 1, 1, 2.0), (2, 2, 3, 4.0)],
        *[(3, 1, 1, 2.0), (3, 2, 2, 4.0)],
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    assert search(build_index(empty_df), empty_df).collect() == []
