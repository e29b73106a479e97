import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.graphs import find_connected_components
from tillstar.llm import simhash
from tillstar.llm.links import linked_groups, compute_star_edges
from tillstar.sources.scratch import materialize


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(xxh64_intdigest(shingle.encode(), 42) for shingle in shingles)
    bit_counts = (
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(shingles)
    )


def find_pairs_within_distance(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    records = make_edge_case_rows()
    for _ in range(20):
        words = generate_text(rng, 300).split()
        for _ in range(rng.randint(1, 8)):
            words[rng.randrange(300)] = "changed"
            records.append((1000 - len(records), " ".join(words)))
    return records


def expected_groups(rows) -> list[tuple]:
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    roots = find_connected_components(find_pairs_within_distance(fingerprints, 3))
    doc_roots = [
        (doc_id, roots[value])
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    min_id_by_root = {root: doc_id for doc_id, root in sorted(doc_roots, reverse=True)}
    return [
        (doc_id, value, min_id_by_root.get(roots[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def test_groups_match_brute_force(spark, rows):
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "fingerprint",
        "component_id",
        "copies",
    )
    actual = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in simhash.find_near_duplicate_groups(docs).collect()
    ]
    assert Counter(actual) == Counter(expected_groups(rows))
    assert (
        len({value for _, value, _ in actual})
        > len({group for *_, group in actual}) + 10
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "identity", "row", "copy"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    # doc_id 5 has two unrelated texts, so two groups share that ID.
    expected_ids = [*{group for *_, group in expected_groups(rows)}, 5]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_ids
    )


@pytest.mark.parametrize(("distance", "block_size"), [(3, 8), (5, 8), (3, 512)])
def test_skewed_segments_preserve_connected_components(
    spark, settings, distance, block_size
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(20, 64), rng.randint(1, 7)))
        for _ in range(600)
    ]
    fingerprints = sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        edges = simhash.hamming_links(fingerprints_df, distance, block_size).collect()
    assert find_connected_components(
        [*edges, *zip(fingerprints, fingerprints)]
    ) == find_connected_components(find_pairs_within_distance(fingerprints, distance))


def test_finds_components_spanning_multiple_tasks(spark):
    nodes = random.Random(2).sample(range(-500, 500), 60)
    edges = [tuple(sorted(nodes[i : i + 2])) for i in range(59) if i % 20 != 19]
    components_df = linked_groups(
        spark.createDataFrame(edges, "a long, b long").repartition(3, "a"),
        links_per_task=10,
    )
    assert dict(components_df.collect()) == find_connected_components(edges)


def test_star_edges_preserve_connected_components():
    left, right = np.random.default_rng(3).integers(-300, 300, (2, 400))
    expected = {
        node: root
        for node, root in find_connected_components(list(zip(left, right))).items()
        if node != root
    }
    roots, nodes = compute_star_edges(left, right)
    assert dict(zip(nodes, roots)) == expected


def test_empty_input(spark):
    empty_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    assert (
        simhash.find_near_duplicate_groups(empty_df).collect()
        == simhash.drop_near_duplicates(empty_df).collect()
        == []
    )


@pytest.fixture
def search_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each `hamming_links` call."""
    plans = []
    original_hamming_links = simhash.hamming_links

    def hamming_links_spy(*args):
        edges_df = original_hamming_links(*args)
        plans.append(edges_df._jdf.queryExecution().executedPlan().toString())
        return edges_df

    monkeypatch.setattr(simhash, "hamming_links", hamming_links_spy)
    return plans


def test_deduplication_does_not_broadcast_probes_or_retained_ids(
    spark, rows, search_plans
):
    deduplicated_df = simhash.drop_near_duplicates(
        materialize(spark.createDataFrame(rows[-20:], DOCUMENTS_SCHEMA))
    )
    (search_plan,) = search_plans
    assert (
        "Broadcast"
        not in search_plan
        + deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


def test_grouping_shuffles_probes_even_when_index_is_below_broadcast_threshold(
    spark, rows, search_plans
):
    groups = simhash.find_near_duplicate_groups(
        spark.createDataFrame(rows[-20:], DOCUMENTS_SCHEMA)
    )
    (search_plan,) = search_plans
    assert groups.count() == 20 and "Broadcast" not in search_plan


def test_grouping_broadcasts_only_skewed_segment_values(spark, rows, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    groups = materialize(
        simhash.find_near_duplicate_groups(
            spark.createDataFrame(rows[-20:], DOCUMENTS_SCHEMA)
        )
    )
    assert groups.count() == 20
    assert re.findall(r"Broadcast\w+Join \[?(\w+)", "".join(plans)) == ["segment"]
