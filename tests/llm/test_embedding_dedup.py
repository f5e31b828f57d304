import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from skyledger.llm.crowded_lists import OUTER_RING, NUM_RINGS, assign_tiles
from skyledger.llm.embedding_dedup import IndexSettings, cluster_embeddings
from skyledger.llm.quantizer import Quantizer
from skyledger.llm.queries import embedding_duplicates
from tests.llm.corpus import (
    collect_multiset,
    by_id,
    create_dataframe,
    label_connected_components,
    read_rows,
    with_clashing_columns,
)

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_neighbours(vectors, cosines, rng):
    """Generate a neighbour of each unit vector with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def compute_expected_clusters(vectors, labels):
    unit_vectors = unit(np.array(vectors, float))
    labels = np.array(labels)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    components = label_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


def table(spark, vectors, labels):
    return create_dataframe(
        spark,
        zip(range(len(labels)), vectors.tolist(), labels.tolist()),
        EMBEDDING_SCHEMA,
    )


def test_query_matches_brute_force(spark, small_dir):
    rows = sorted(read_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"])
    expected = compute_expected_clusters(
        [row["embedding"] for row in rows], [row["label"] for row in rows]
    )
    assert collect_multiset(embedding_duplicates(spark, small_dir), "*") == Counter(
        expected
    )


def test_high_recall_and_no_false_positives_near_threshold_with_many_lists(spark):
    rng = np.random.default_rng(0)
    originals = unit(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            originals,
            generate_neighbours(originals, np.repeat([0.98001, 0.97999], 1000), rng),
        ]
    ).astype(np.float32)
    results = by_id(
        cluster_embeddings(
            table(spark, vectors, np.zeros(4000, int)),
            settings=IndexSettings(list_size=8),
        )
    )
    assert np.mean([results[vec_id]["n_links"] == 1 for vec_id in range(1000)]) > 0.99
    assert not any(results[vec_id]["n_links"] for vec_id in range(1000, 2000))


@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_exhaustive_probing_counts_each_edge_once_across_lists_and_tiles(
    spark, limit_broadcasts, limit
):
    limit_broadcasts(limit)
    rng = np.random.default_rng(1)
    centres = unit(rng.normal(size=(60, 20)))[
        np.repeat(np.arange(60), [200] + [4] * 59)
    ]
    vectors = generate_neighbours(centres, rng.uniform(0.985, 1, len(centres)), rng)
    vectors *= rng.uniform(0.1, 9, (len(centres), 1))
    vectors = np.vstack([vectors, vectors[[0] * 100 + [300] * 3]]).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    settings = IndexSettings(list_size=8, tile_size=40, probe_sigmas=math.inf)
    clusters_df = cluster_embeddings(table(spark, vectors, labels), settings=settings)
    assert collect_multiset(clusters_df, "*") == Counter(
        compute_expected_clusters(vectors, labels)
    )


def test_skewed_clusters_with_outliers_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = unit(rng.normal(size=(402, 8)))[
        np.repeat(np.arange(402), [900, 300] + [1] * 400)
    ]
    vectors = generate_neighbours(
        centres, np.cos(rng.exponential(0.06, len(centres))), rng
    )
    vectors = np.vstack([vectors, vectors[rng.integers(0, 1000, 200)]]).astype(
        np.float32
    )
    labels = np.zeros(len(vectors), int)
    settings = IndexSettings(list_size=64, tile_size=100, probe_sigmas=math.inf)
    clusters_df = cluster_embeddings(table(spark, vectors, labels), settings=settings)
    assert collect_multiset(clusters_df, "*") == Counter(
        compute_expected_clusters(vectors, labels)
    )


def build_tiles(spark, rings):
    rows = [(0, 8, 0, key, ring) for key, ring in enumerate(rings)]
    return assign_tiles(
        create_dataframe(
            spark, rows, "label int, length int, list bigint, key int, ring int"
        ),
        tile_size=50,
    )


def test_dense_cluster_is_shuffled_once_regardless_of_shard_count(spark):
    assert build_tiles(spark, [NUM_RINGS // 2] * 5000).isEmpty()
    assert (
        build_tiles(spark, [NUM_RINGS // 2] * 5000 + [OUTER_RING] * 10).count()
        == 5000 + 10 * 101
    )


def test_pairs_needing_comparison_are_colocated_in_their_shard_pair_tile(spark):
    rings = np.random.default_rng(4).integers(1, OUTER_RING + 1, 400).tolist()
    tiles = defaultdict(set)
    shards = {}
    for row in build_tiles(spark, rings).collect():
        tiles[row.low, row.high].add(row.key)
        shards[row.key] = row.shard
    for left, right in combinations(range(len(rings)), 2):
        if rings[left] + rings[right] > NUM_RINGS:
            assert {left, right} <= tiles[tuple(sorted([shards[left], shards[right]]))]


def test_quantized_distances_bound_exact_distances_and_prune_most_vectors():
    vectors = unit(np.random.default_rng(2).normal(size=(3000, 64)))
    quantizer = Quantizer.fit(vectors[:2000], 2, 8)
    list_ids = quantizer.lists(vectors)
    codes, errors = quantizer.encode(vectors, list_ids)
    approx_distances = np.sqrt(
        quantizer.squared_distances(vectors[:100], 3, codes[list_ids == 3])
    )
    exact_distances = np.linalg.norm(
        vectors[list_ids == 3, None] - vectors[:100], axis=2
    )
    assert (
        np.abs(approx_distances - exact_distances) <= errors[list_ids == 3, None] + 1e-4
    ).all()
    assert (approx_distances <= errors[list_ids == 3, None] + 0.2).mean() < 0.01


def test_invalid_vectors_stay_unmatched_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(12, [1.0, 0.0], None), (13, [1.0, 0.0], None)]
    duplicate_rows = [
        (20, [1.0, 0.0], 1),
        (20, [1.0, 0.0], 1),
        (21, [1e300, 1e298], 1),
        (None, [1e-310, 0.0], 1),
    ]
    high_dim_rows = [
        (vec_id, [1.0, *[0.0] * 4999, last], 1)
        for vec_id, last in ((30, 0.0), (31, 0.1), (32, -1.0))
    ]
    embeddings_df = create_dataframe(
        spark,
        rows + duplicate_rows + high_dim_rows,
        EMBEDDING_SCHEMA.replace("float", "double"),
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(14), 32)] + [
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id, _, _ in duplicate_rows]
    assert collect_multiset(
        cluster_embeddings(with_clashing_columns(embeddings_df)), "*"
    ) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [2.0], 1)]])
def test_handles_empty_and_single_row_tables(spark, rows):
    assert collect_multiset(
        cluster_embeddings(create_dataframe(spark, rows, EMBEDDING_SCHEMA)), "*"
    ) == Counter((1, 0, 1, True) for _ in rows)
