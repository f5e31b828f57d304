"""Link all 64-bit fingerprints within a given Hamming distance using self-joins on binary tries.

Nodes are traversed in pairs, accumulating the number of bits in which their paths differ. A pair is pruned as soon as
that count exceeds the distance budget. The bits are split into more blocks than the budget allows mismatches, so a
linked pair must match exactly in some blocks. There is one trie per combination of such blocks, with those blocks as
the prefix and no mismatch allowed in them.

Spark expands the top levels of the tries until no node holds more than ``node_capacity`` fingerprints, regardless of
the number of near-duplicates. Tasks search the remaining node pairs and return a spanning forest of their links rather
than all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
)

from skyledger.llm.arrays import slice_by_size, lengths_to_offsets, union_sets
from skyledger.operators.joins import semi_join, anti_join
from skyledger.sources.scratch import materialize

FINGERPRINT_BITS = 64
NODE_CAPACITY = 1 << 15

# Target subtree size. More exact-match blocks mean more tries, but smaller subtrees below the prefix.
_SUBTREE_SIZE = 64
_MAX_EXACT_BLOCKS = 4
# Trie levels descended per Spark iteration, and the maximum number of node pairs a task expands at once.
_STRIDE = 4
_MAX_FRONTIER_SIZE = 1 << 16

_NODE_KEYS = ["trie", "node"]


def _plan_trie_layouts(
    num_fingerprints: int, budget: int
) -> tuple[list[list[tuple[int, int]]], int]:
    """Return each trie's bit blocks in root-to-leaf order, and the depth of the exact-match prefix."""
    for num_exact in range(1, _MAX_EXACT_BLOCKS + 1):
        depth = num_exact * (FINGERPRINT_BITS // (budget + num_exact))
        if num_fingerprints <= _SUBTREE_SIZE << depth:
            break
    blocks = list(
        pairwise(
            FINGERPRINT_BITS * i // (budget + num_exact)
            for i in range(budget + num_exact + 1)
        )
    )
    return [
        [*prefix, *(block for block in blocks if block not in prefix)]
        for prefix in combinations(blocks, num_exact)
    ], depth


def _path(fingerprint: Column, blocks: list[tuple[int, int]]) -> Column:
    """Permute the fingerprint's bit blocks to match one trie's layout."""
    path = lit(0).cast("bigint")
    for start, end in blocks:
        block = shiftrightunsigned(
            shiftleft(fingerprint, start), FINGERPRINT_BITS - (end - start)
        )
        path = shiftleft(path, end - start).bitwiseOR(block)
    return path


def _node_at(depth: int) -> Column:
    prefix = shiftleft(
        shiftrightunsigned("path", FINGERPRINT_BITS - depth), FINGERPRINT_BITS - depth
    )
    return struct(prefix.alias("prefix"), lit(depth).alias("depth"))


def _expand_node_pairs(pairs: DataFrame, children: DataFrame, budget: int) -> DataFrame:
    """Replace each node with its ``children``, if any, and keep the pairs still within the distance budget."""
    for side in ("one", "other"):
        pairs = pairs.join(children.toDF("trie", side, "child"), ["trie", side], "left")
        pairs = pairs.withColumn(side, coalesce("child", side)).drop("child")
    distance = expr(
        f"bit_count(shiftrightunsigned(one.prefix ^ other.prefix, {FINGERPRINT_BITS} - least(one.depth, other.depth)))"
    )
    return pairs.filter(
        (col("one.prefix") <= col("other.prefix")) & (distance <= budget)
    )


def _collect_node_members(paths: DataFrame) -> DataFrame:
    return paths.groupBy(_NODE_KEYS).agg(
        sort_array(collect_list(struct("path", "fingerprint"))).alias("members")
    )


def build_node_pairs(
    paths: DataFrame, depth: int, budget: int, capacity: int
) -> DataFrame:
    """Return the node pairs to compare as member arrays ``ones`` and ``others``. Empty ``others`` means a self-pair."""

    def find_oversized_nodes(df: DataFrame) -> DataFrame:
        return materialize(
            df.groupBy(_NODE_KEYS)
            .count()
            .filter(col("count") > capacity)
            .select(_NODE_KEYS)
        )

    def build_self_pairs(leaves: DataFrame) -> DataFrame:
        multi_member_leaves = leaves.filter(size("members") > 1)
        return multi_member_leaves.select(
            col("members").alias("ones"), F.slice("members", 1, 0).alias("others")
        )

    paths = paths.withColumn("node", _node_at(depth))
    oversized_nodes = find_oversized_nodes(paths)
    if oversized_nodes.isEmpty():
        return build_self_pairs(_collect_node_members(paths))

    unsplit_pairs = build_self_pairs(
        _collect_node_members(anti_join(paths, oversized_nodes))
    )
    pairs = oversized_nodes.select(
        "trie", col("node").alias("one"), col("node").alias("other")
    )
    leaf_paths = []
    while not oversized_nodes.isEmpty():
        depth = min(depth + _STRIDE, FINGERPRINT_BITS)
        paths = materialize(
            semi_join(paths, oversized_nodes).withColumns(
                {"parent": col("node"), "node": _node_at(depth)}
            )
        )
        pairs = materialize(
            _expand_node_pairs(
                pairs, paths.select("trie", "parent", "node").distinct(), budget
            )
        )
        oversized_nodes = find_oversized_nodes(paths)
        leaf_paths.append(anti_join(paths, oversized_nodes))
    leaves = materialize(
        _collect_node_members(reduce(DataFrame.unionByName, leaf_paths))
    )
    cross_pairs = (
        pairs.filter(col("one") != col("other"))
        .join(leaves.toDF("trie", "one", "ones"), ["trie", "one"])
        .join(leaves.toDF("trie", "other", "others"), ["trie", "other"])
    )
    return unsplit_pairs.union(build_self_pairs(leaves)).union(
        cross_pairs.select("ones", "others")
    )


def search_node_pairs(
    paths: np.ndarray, pairs: np.ndarray, depth: int, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for the paths within Hamming distance ``budget`` under the given node pairs.

    A node is a range of distinct ``paths`` in ascending order. The four rows of ``pairs`` hold the start and end
    offsets of the left node and of the right node, which is either the same node or a later one. Both nodes share
    their first ``depth`` bits.
    """
    bit_prefix_sums = np.zeros((FINGERPRINT_BITS - depth, len(paths) + 1), np.int32)
    for bit in range(FINGERPRINT_BITS - depth):
        bit_prefix_sums[bit, 1:] = np.cumsum(paths >> np.uint64(bit) & np.uint64(1))

    stack = [
        (
            FINGERPRINT_BITS - depth - 1,
            np.vstack([pairs, np.zeros_like(pairs[0])]).astype(np.int32),
        )
    ]
    while stack:
        bit, frontier = stack.pop()
        if frontier.shape[1] > _MAX_FRONTIER_SIZE:
            stack += [(bit, half) for half in np.array_split(frontier, 2, axis=1)]
            continue
        is_singleton_pair = (frontier[1] - frontier[0] == 1) & (
            frontier[3] - frontier[2] == 1
        )
        left = frontier[0, is_singleton_pair]
        right = frontier[2, is_singleton_pair]
        is_match = (left != right) & (
            np.bitwise_count(paths[left] ^ paths[right]) <= budget
        )
        yield left[is_match], right[is_match]
        if is_singleton_pair.all():
            continue

        left_start, left_end, right_start, right_end, distances = frontier.compress(
            ~is_singleton_pair, axis=1
        )
        left_split = left_end - (
            bit_prefix_sums[bit, left_end] - bit_prefix_sums[bit, left_start]
        )
        right_split = right_end - (
            bit_prefix_sums[bit, right_end] - bit_prefix_sums[bit, right_start]
        )
        children = np.hstack(
            [
                (left_start, left_split, right_start, right_split, distances),
                (left_split, left_end, right_split, right_end, distances),
                (left_start, left_split, right_split, right_end, distances + 1),
                (left_split, left_end, right_start, right_split, distances + 1),
            ]
        )
        left_start, left_end, right_start, right_end, distances = children
        is_candidate = (
            (left_start < left_end)
            & (right_start < right_end)
            & (left_start <= right_start)
            & (distances <= budget)
        )
        stack.append((bit - 1, children.compress(is_candidate, axis=1)))


def _build_spanning_forest(
    left_members: pa.Array, right_members: pa.Array, depth: int, budget: int
) -> pa.RecordBatch:
    members = pa.concat_arrays([left_members.flatten(), right_members.flatten()])
    offsets = lengths_to_offsets(
        np.concatenate([left_members.value_lengths(), right_members.value_lengths()])
    )
    left_ranges, right_ranges = np.hsplit(np.vstack([offsets[:-1], offsets[1:]]), 2)
    pairs = np.vstack(
        [
            left_ranges,
            np.where(right_ranges[0] < right_ranges[1], right_ranges, left_ranges),
        ]
    )

    fingerprints, fingerprint_ids = np.unique(
        members.field("fingerprint").to_numpy(), return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    for left, right in search_node_pairs(
        members.field("path").to_numpy().view(np.uint64), pairs, depth, budget
    ):
        union_sets(roots, fingerprint_ids[left], fingerprint_ids[right])
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
    )


def _iter_spanning_forests(
    batches: Iterator[pa.RecordBatch], depth: int, budget: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left_members = batch["ones"]
        right_members = batch["others"]
        for chunk in slice_by_size(
            pc.add(
                left_members.value_lengths(), right_members.value_lengths()
            ).to_numpy(),
            NODE_CAPACITY,
        ):
            yield _build_spanning_forest(
                left_members[chunk], right_members[chunk], depth, budget
            )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, node_capacity: int = NODE_CAPACITY
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the graph of all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and have distinct, non-null values in the bigint column ``fingerprint``.
    """
    if not 0 <= max_distance <= FINGERPRINT_BITS // 4:
        raise ValueError(f"max_distance must be between 0 and {FINGERPRINT_BITS // 4}")
    layouts, depth = _plan_trie_layouts(fingerprints.count(), max_distance)
    trie_paths = array(*[_path(col("fingerprint"), blocks) for blocks in layouts])
    paths = fingerprints.select(
        "fingerprint", posexplode(trie_paths).alias("trie", "path")
    )
    pairs = build_node_pairs(paths, depth, max_distance, node_capacity)
    return pairs.mapInArrow(
        partial(_iter_spanning_forests, depth=depth, budget=max_distance),
        "a bigint, b bigint",
    )
