"""Tests that compare the distributed operators with brute-force results on skewed data."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import create_df
from tests.test_shuffles import traffic
from tillstar import SALES
from tillstar.operators import joins
from tillstar.operators.components import connected_components
from tillstar.operators.cooccurrence import count_cooccurrences, find_frequent_itemsets
from tillstar.operators.joins import (
    join_dimension,
    shuffle_join_with_key_counts,
    sum_by_dimension,
)
from tillstar.operators.ranking import running_totals
from tillstar.operators.screening import validate_feed
from tillstar.operators.similarity import (
    minhash_candidates,
    probably_similar_sets,
    similar_sets,
)

# Disable adaptive query execution and use one task per file, so reads preserve the written partitioning.
NO_AQE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.openCostInBytes": "1g",
}


@pytest.fixture(autouse=True)
def as_on_large_data(settings):
    """Disable auto-broadcast and partition coalescing so small inputs exercise the large-data code paths."""
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    ):
        yield


def memberships(spark, sets: list[set[int]]):
    return create_df(
        spark,
        [(g, item) for g, items in enumerate(sets) for item in items],
        "g int, member int",
    )


def test_running_totals_handle_groups_spanning_range_partitions(spark):
    rng = random.Random(1)
    groups = [None, None, "a", "b", "hot", "hot", "hot"]
    rows = [(rng.choice([*groups, str(n)]), n, rng.randint(-3, 9)) for n in range(300)]
    result_df = running_totals(
        create_df(spark, rows, "g string, n int, w int"), [F.desc("n")], ["w"], by=["g"]
    )
    assert {row.n: (row.w_before, row.w_total) for row in result_df.collect()} == {
        n: (
            sum(w for h, m, w in rows if h == g and m > n),
            sum(w for h, _, w in rows if h == g),
        )
        for g, n, _ in rows
    }


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_dimension_join_avoids_skew_from_hot_and_null_keys(spark, settings, how):
    fact_df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "id", "array(7L, NULL, id)[int(id % 3)] AS k"
    )
    dim_df = spark.range(20_000).selectExpr("id AS k", "-id AS label")
    with settings(NO_AQE_CONF):
        salted_df = join_dimension(fact_df, dim_df, "k", how)
        unsalted_df = fact_df.join(dim_df, "k", how)
        assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())
        assert (
            get_max_partition_fraction(salted_df)
            < 0.25
            < get_max_partition_fraction(unsalted_df)
        )


def test_hot_key_detection_does_not_fetch_top_keys_from_every_partition(
    spark, settings
):
    num_partitions = 20
    df = spark.range(0, 60_000, numPartitions=16).selectExpr(
        "id", "if(id % 2 = 0, 59999, id) AS k"
    )
    counts_df = spark.range(1, 60_000, 2, num_partitions).selectExpr(
        "id AS k", "if(id = 59999, 30001, 1) AS copies"
    )
    with settings(NO_AQE_CONF):
        with traffic(spark) as metrics:
            salted_df = shuffle_join_with_key_counts(df, counts_df, ["k"], "copies")
        unsalted_df = df.join(counts_df, "k")
        assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())
        assert (
            get_max_partition_fraction(salted_df)
            < 0.25
            < get_max_partition_fraction(unsalted_df)
        )
    assert 0 < metrics["fetched"] < num_partitions * joins.HOT_KEYS * 8


def test_validate_feed_avoids_skew_from_heavily_duplicated_row(spark, settings, tiny):
    feed_df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        *[
            "'2021-01-05' AS date_id",
            "'7' AS produit_id",
            "string(if(id % 3 = 0, 1, id + 9)) AS client_id",
        ],
        *["'S1' AS magasin_id", "'1' AS quantite", "'1' AS montant", "1 AS lot"],
    )
    with settings(NO_AQE_CONF):
        validated_df = validate_feed(feed_df, SALES, tiny.known_keys(SALES))
        assert dict(validated_df.groupBy("verdict").count().collect()) == {
            "duplicated": 10_000,
            "orphaned": 20_000,
        }
        assert get_max_partition_fraction(validated_df) < 0.25


def test_hot_keys_are_sampled_before_the_feed_is_cleaned(odd, monkeypatch):
    samples = []
    monkeypatch.setattr(
        joins, "_hot_keys", lambda sample, keys: samples.append(sample) or []
    )
    validate_feed(odd.feed(SALES), SALES, odd.known_keys(SALES))
    (plan,) = [
        sample._jdf.queryExecution().executedPlan().toString() for sample in samples
    ]
    downstream_plan, upstream_plan = plan.split("Sample")
    assert (
        "Generate" in downstream_plan
        and "Generate" not in upstream_plan
        and "montant" not in plan
    )


def test_sum_by_dimension_without_broadcast(spark):
    rows = [(1, "x", 2), (1, "x", 3), (2, "x", None), (3, "x", 7), (1, "y", 1)]
    fact_df = create_df(spark, rows, "k int, own string, v int")
    dim_df = create_df(spark, [(1, "a"), (2, None), (4, "b")], "k int, label string")
    totals_df = sum_by_dimension(fact_df, dim_df, "k", ["label", "own"], ["v"])
    assert set(map(tuple, totals_df.collect())) == {
        ("a", "x", 5),
        ("a", "y", 1),
        (None, "x", None),
    }


@pytest.mark.parametrize(
    ("min_count", "block_size"), [(1, 4), (3, 4), (3, 100), (9, 4)]
)
def test_cooccurrence_counts_are_exact_for_any_group_size(spark, min_count, block_size):
    rng = random.Random(2)
    sets = [set(rng.sample(range(12), rng.randint(1, 4))) for _ in range(120)]
    sets += [set(rng.sample(range(60), size)) for size in (60, 40, 40, 20, 5)]
    counts = Counter(pair for items in sets for pair in combinations(sorted(items), 2))
    result_df = count_cooccurrences(
        memberships(spark, sets), ["g"], "member", min_count, block_size
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= min_count
    )


def test_cooccurrences_prune_pairs_unique_to_one_large_group(spark):
    large_group_df = spark.range(300_000).selectExpr("-1 AS g", "int(id) AS member")
    df = memberships(spark, [{1, 2, 3}, {1, 2}]).unionByName(large_group_df)
    assert list(
        map(tuple, count_cooccurrences(df, ["g"], "member", min_count=3).collect())
    ) == [(1, 2, 3)]


def test_finds_frequent_itemsets_of_any_size(spark):
    rng = random.Random(3)
    sets = (
        [set(rng.sample(range(10), rng.randint(1, 5))) for _ in range(60)]
        + [set(range(5))] * 3
        + [set(range(10))]
    )
    counts = Counter(
        subset
        for items in sets
        for k in range(2, 11)
        for subset in combinations(sorted(items), k)
    )
    actual = find_frequent_itemsets(
        memberships(spark, sets), ["g"], "member", min_count=4
    ).collect()
    assert sorted((tuple(row["items"]), row.together) for row in actual) == sorted(
        (subset, n) for subset, n in counts.items() if n >= 4
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(4).sample(range(100, 164), 64)
    edges = [
        *zip(chain, chain[1:]),
        *[(n, 50) for n in range(10, 50)],
        (1, 2),
        (2, 3),
        (1, 3),
    ]
    nodes_by_component = defaultdict(list)
    for row in connected_components(
        create_df(spark, [tuple(sorted(edge)) for edge in edges], "a int, b int")
    ).collect():
        nodes_by_component[row.component].append(row.node)
    assert {
        component: sorted(nodes) for component, nodes in nodes_by_component.items()
    } == {
        1: [1, 2, 3],
        10: list(range(10, 51)),
        100: sorted(chain),
    }


@pytest.mark.parametrize(
    ("threshold", "min_size"),
    [(Fraction(1, 2), 8), (Fraction(3, 4), 1), (Fraction(1, 5), 2)],
)
def test_similarity_join_matches_brute_force(spark, threshold, min_size):
    rng = random.Random(5)
    item_pools = [rng.sample(range(3, 60), 16) for _ in range(5)]
    sets = [
        {0, *rng.sample(rng.choice(item_pools), rng.randint(0, 16))} for _ in range(150)
    ] + [set(range(60))]
    expected = [
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= min_size
        and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    result_df = similar_sets(
        memberships(spark, sets), "g", "member", threshold, min_size, bucket_size=8
    )
    assert expected and sorted(map(tuple, result_df.collect())) == expected


def test_minhash_has_high_recall_with_few_candidates_on_fixed_catalogue(spark):
    rng = random.Random(6)
    sets = [{0, *rng.sample(range(1, 500), 29)} for _ in range(1200)]
    sets += [
        {*sorted(items)[:20], *rng.sample(sorted(set(range(500)) - items), 10)}
        for items in sets[:200]
    ]
    df = memberships(spark, sets)
    threshold = Fraction(1, 2)
    candidates_df = minhash_candidates(
        df.selectExpr("g AS owner", "member AS item", "30 AS size"),
        threshold,
        0.01,
        5,
        2,
    )
    # There are about a million possible pairs, and every pair shares at least one product.
    assert candidates_df.count() < 600
    actual = set(
        map(tuple, probably_similar_sets(df, "g", "member", threshold).collect())
    )
    assert len(actual) >= 190 and actual <= {(n, n + 1200, 20, 40) for n in range(200)}


def test_minhash_prunes_pairs_sharing_only_popular_items(spark):
    sets = [{*range(8), *range(100 + 12 * n, 112 + 12 * n)} for n in range(300)]
    df = memberships(spark, [*sets, sets[0]]).selectExpr(
        "g AS owner", "member AS item", "20 AS size"
    )
    candidates = minhash_candidates(df, Fraction(1, 2), 0.01, 5).collect()
    assert (0, 300, 40) in candidates and len(candidates) < 10
