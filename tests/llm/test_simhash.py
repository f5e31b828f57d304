import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col, lit, shiftrightunsigned, size, xxhash64

from skyledger.llm.hamming_trie import (
    _plan_trie_layouts,
    build_node_pairs,
    find_spanning_edges,
    search_node_pairs,
)
from skyledger.llm.queries import text_duplicates
from skyledger.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from skyledger.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_multiset,
    documents,
    lower_ascii,
    get_executed_plan,
    generate_text,
    label_connected_components,
    read_rows,
)


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def find_pairs_within_hamming_distance(fingerprints, budget):
    bits = np.array(fingerprints, np.uint64)
    return {
        *zip(
            *map(
                np.ndarray.tolist,
                np.nonzero(
                    np.triu(np.bitwise_count(bits[:, None] ^ bits) <= budget, 1)
                ),
            )
        )
    }


def families(seed, num_clusters, cluster_size, num_bit_flips, among=64):
    """Generate clusters of distinct fingerprints within and just beyond the Hamming distance threshold of each other."""
    rng = np.random.default_rng(seed)
    flip_masks = np.uint64(1) << rng.integers(
        among, size=(num_bit_flips, num_clusters, cluster_size), dtype=np.uint64
    )
    return np.unique(
        rng.integers(2**64, size=(num_clusters, 1), dtype=np.uint64)
        ^ np.bitwise_or.reduce(flip_masks)
    )


def test_query_matches_brute_force(spark, medium_dir):
    fingerprints = {
        row["doc_id"]: plain_simhash(row["text"])
        for row in read_rows(medium_dir, "documents")
    }
    ids = list(fingerprints)
    components = label_connected_components(
        ids,
        [
            (ids[i], ids[j])
            for i, j in find_pairs_within_hamming_distance([*fingerprints.values()], 4)
        ],
    )
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in components.items()
    )
    expected = Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id, doc_id == component_id)
        for doc_id, component_id in components.items()
    )
    assert collect_multiset(text_duplicates(spark, medium_dir), "*") == expected


@pytest.mark.parametrize("budget", [0, 1, 4, 7])
def test_trie_search_finds_each_pair_within_hamming_distance_once(budget):
    paths = families(budget, 20, 100, 3)
    pairs = np.hstack(
        [
            np.array(batch)
            for batch in search_node_pairs(
                paths, np.array([[0], [len(paths)]] * 2), 0, budget
            )
        ]
    )
    assert sorted(zip(*pairs.tolist())) == sorted(
        find_pairs_within_hamming_distance(paths, budget)
    )


@pytest.mark.parametrize(
    ("budget", "capacity"), [(0, 1000), (3, 1000), (4, 1000), (4, 100)]
)
def test_connected_components_match_brute_force_including_oversized_nodes(
    spark, budget, capacity
):
    skewed_fingerprints = families(2, 60, 10, 3, among=24) << np.uint64(
        40
    ) >> np.uint64(12) | np.uint64(0xABC << 52)
    skewed_fingerprints ^= skewed_fingerprints >> np.uint64(24) & np.uint64(0x5555555)
    fingerprints = np.unique(
        np.concatenate([families(1, 30, 20, 3), skewed_fingerprints])
    )
    edges_df = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints.view(np.int64)})),
        budget,
        capacity,
    )
    index_by_fingerprint = {
        fingerprint: i
        for i, fingerprint in enumerate(fingerprints.view(np.int64).tolist())
    }
    components = label_connected_components(
        index_by_fingerprint.values(),
        [
            (index_by_fingerprint[a], index_by_fingerprint[b])
            for a, b in edges_df.collect()
        ],
    )
    assert components == label_connected_components(
        index_by_fingerprint.values(),
        find_pairs_within_hamming_distance(fingerprints, budget),
    )


def test_node_size_per_task_does_not_exceed_capacity(spark):
    paths_df = spark.range(600).select(
        lit(0).alias("trie"), shiftrightunsigned(xxhash64("id"), 12).alias("path")
    )
    pairs_df = build_node_pairs(
        paths_df.withColumn("fingerprint", col("path")), 12, 1, 80
    )
    sizes = pairs_df.select(size("ones"), size("others")).collect()
    assert max(map(max, sizes)) <= 80
    # Each of the 16 child nodes is paired with itself and with its four siblings at Hamming distance 1.
    assert len(sizes) == 16 + 16 * 4 // 2


def test_larger_corpus_uses_more_tries_with_longer_exact_match_prefixes():
    layouts = [
        _plan_trie_layouts(num_fingerprints, 4)
        for num_fingerprints in (10**5, 10**7, 10**9, 10**11)
    ]
    assert [(len(tries), depth) for tries, depth in layouts] == [
        (5, 12),
        (15, 20),
        (35, 27),
        (70, 32),
    ]
    for flipped_bits in np.random.default_rng(0).integers(64, size=(50, 4)):
        for tries, depth in layouts:
            permutations = [
                [bit for block in blocks for bit in range(*block)] for blocks in tries
            ]
            assert any(
                set(permutation[:depth]).isdisjoint(flipped_bits)
                and sorted(permutation) == [*range(64)]
                for permutation in permutations
            )


def test_fingerprints_edge_case_texts_in_full_and_keeps_one_row_per_cluster(spark):
    duplicate_text = generate_text(7, 50)
    texts = [
        *EDGE_CASE_TEXTS,
        VERY_LONG_TEXT + " more",
        duplicate_text,
        duplicate_text,
        duplicate_text.title(),
        "a b c",
        "a b c",
        "other words",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, 30, 30, None, None, None, 30]
    corpus_df = documents(spark, texts, ids)
    expected_component_ids = [0, 0, 0, 3, 4, 5, 6, 7, 7, 30, 30, 30, None, None, 30]
    rows = cluster_near_duplicates(corpus_df).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == Counter(
        zip(ids, map(plain_simhash, texts), expected_component_ids, strict=True)
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        (ids[i], texts[i]) for i in (0, 3, 4, 5, 6, 7, 9, 12, 14)
    )


def test_deduplication_shuffles_texts_once(spark, small_dir, limit_broadcasts):
    limit_broadcasts("-1")
    plan = get_executed_plan(
        drop_near_duplicates(read_table(spark, small_dir, "documents"))
    )
    # One exchange shuffles the texts; the other shuffles the keys of the retained rows.
    assert plan.count("Exchange") == 2, plan


def test_empty_table_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
