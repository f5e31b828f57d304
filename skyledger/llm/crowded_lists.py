"""Skew handling for inverted lists that are oversized because of a large cluster of near-duplicates.

Each oversized list gets a pivot at the centre of its largest cluster, and its entries are bucketed into rings by their
exact angle to the pivot. If two entries' angles sum to at most the threshold angle, the triangle inequality guarantees
a link, so those links are counted from per-ring totals. All other pairs are compared in tiles of bounded size. The
pivot only affects which of the two methods finds a link.

An entry has a ``key``, the :data:`LIST_KEYS` columns and a ``home`` flag, which is true if it is assigned to the list
and false if it only probes it. A pair belongs to a list if at least one of the two is a home entry.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.samples import uniform
from skyledger.llm.vectors import rescale_vectors, unit_vectors
from skyledger.operators.joins import skew_safe_left_join
from skyledger.sources.scratch import materialize

LIST_KEYS = ["label", "length", "list"]

# Rings spanning the threshold angle. The outer ring holds entries beyond it and all entries of non-oversized lists.
NUM_RINGS = 128
OUTER_RING = NUM_RINGS + 1

_PIVOT_SAMPLE_SIZE = 256
# Tolerance in radians for arccos rounding error near 1.
_EPSILON = 1e-6


def find_oversized_lists(entries: DataFrame, tile_size: int) -> DataFrame:
    """Return the lists with more than ``tile_size`` entries, along with their entry ``count``."""
    return materialize(
        entries.groupBy(LIST_KEYS).count().filter(col("count") > tile_size)
    )


def _compute_pivot(sample: pa.Table, min_cosine: float) -> pa.Table:
    """Compute the mean direction of the highest-degree vector and its neighbours."""
    directions = unit_vectors(
        sample.sort_by("key")["vector"].combine_chunks(), sample["length"][0].as_py()
    )
    adjacency = (directions @ directions.T >= min_cosine) | np.eye(
        len(sample), dtype=bool
    )
    vector_sum = directions[adjacency[adjacency.sum(axis=1).argmax()]].sum(axis=0)
    pivot = (
        vector_sum / np.linalg.norm(vector_sum) if vector_sum.any() else directions[0]
    )
    return sample.select(LIST_KEYS)[:1].append_column("pivot", pa.array([pivot]))


def _compute_rings(
    vectors: pa.ListArray, pivots: pa.ListArray, min_cosine: float
) -> pa.Array:
    (values, norms), starts = (
        rescale_vectors(vectors),
        lengths_to_offsets(vectors.value_lengths().to_numpy())[:-1],
    )
    cosines = np.add.reduceat(values * pivots.flatten().to_numpy(), starts) / norms
    ring_edges = np.linspace(0, math.acos(min_cosine), NUM_RINGS + 1)
    return pa.array(
        np.searchsorted(ring_edges, np.arccos(cosines.clip(-1, 1)) + _EPSILON),
        pa.int32(),
    )


def assign_rings(
    entries: DataFrame, oversized_lists: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the entries of ``oversized_lists`` with a ``ring`` column computed from each ``vector``."""
    members = skew_safe_left_join(entries, oversized_lists, *LIST_KEYS)
    sample = members.filter(
        uniform("key", seed=3) * col("count") <= _PIVOT_SAMPLE_SIZE
    ).select(*LIST_KEYS, "key", "vector")
    schema = f"{oversized_lists.select(LIST_KEYS).schema.toDDL()}, pivot array<double>"
    pivots = materialize(
        sample.groupBy(LIST_KEYS).applyInArrow(
            lambda rows: _compute_pivot(rows, min_cosine), schema
        )
    )
    ring = arrow_udf(
        lambda vectors, centroids: _compute_rings(vectors, centroids, min_cosine), "int"
    )("vector", "pivot")
    return (
        skew_safe_left_join(entries, pivots, *LIST_KEYS)
        .dropna(subset="pivot")
        .withColumn("ring", ring)
        .drop("pivot")
    )


def _with_near_rings(ring_totals: DataFrame) -> DataFrame:
    """Add a ``near`` array with the totals of all rings whose entries are guaranteed to link with this ring's."""
    all_rings = collect_list(struct(*ring_totals.drop(*LIST_KEYS).columns)).over(
        Window.partitionBy(LIST_KEYS)
    )
    near_rings = F.filter(
        "near", lambda other: other["ring"] + col("ring") <= NUM_RINGS
    )
    return ring_totals.withColumn("near", all_rings).withColumn("near", near_rings)


def _sum_near_rings(field: str) -> Column:
    return aggregate(
        "near", lit(0).cast("bigint"), lambda acc, ring: acc + zeroifnull(ring[field])
    )


def find_guaranteed_links(entries: DataFrame) -> DataFrame:
    """Return ``key``, the link count and one neighbour as ``root`` for each entry whose ``ring`` guarantees links.

    An entry represents ``copies`` rows. Using its innermost neighbour as the root preserves the connected components.
    """
    is_home = col("home")
    copies = col("copies")
    sort_key = struct("ring", "key")
    ring_totals = entries.groupBy(*LIST_KEYS, "ring").agg(
        F.sum(copies).alias("rows"),
        F.sum(when(is_home, copies)).alias("home_rows"),
        F.min(sort_key).alias("first"),
        F.min(when(is_home, sort_key)).alias("home_first"),
    )
    neighbours = _with_near_rings(ring_totals).select(
        *LIST_KEYS,
        "ring",
        *[_sum_near_rings(field).alias(field) for field in ("rows", "home_rows")],
        *[
            array_min(f"near.{field}")["key"].alias(field)
            for field in ("first", "home_first")
        ],
    )
    self_links = when(2 * col("ring") <= NUM_RINGS, copies).otherwise(0)
    link_count = when(is_home, col("rows") - self_links).otherwise(col("home_rows"))
    root = when(is_home, col("first")).otherwise(col("home_first"))
    joined = skew_safe_left_join(
        entries.select(*LIST_KEYS, "ring", "key", is_home, copies),
        materialize(neighbours),
        *LIST_KEYS,
        "ring",
    )
    return joined.select("key", link_count.alias("links"), root.alias("root")).filter(
        col("links") > 0
    )


def assign_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Assign each entry a ``shard`` and replicate it to each tile (``low``, ``high``) where it has pairs to compare.

    Lists are split into shards of about ``tile_size`` entries in ring order, so an entry can skip shards that hold
    only guaranteed neighbours. An entry guaranteed to link with its entire list is assigned to no tile.
    """
    size = col("size")
    list_window = Window.partitionBy(LIST_KEYS)
    ring_layout = (
        _with_near_rings(
            entries.groupBy(*LIST_KEYS, "ring").agg(count("*").alias("size"))
        )
        .select(
            *LIST_KEYS,
            "ring",
            size,
            (F.sum(size).over(list_window.orderBy("ring")) - size).alias("inside"),
            _sum_near_rings("size").alias("certain"),
            F.sum(size).over(list_window).alias("total"),
        )
        .filter(col("total") > tile_size)
    )

    def get_shard_id(position: Column) -> Column:
        return zeroifnull(floor(position / tile_size))

    return (
        skew_safe_left_join(entries, materialize(ring_layout), *LIST_KEYS, "ring")
        .filter(isnull("total") | (col("certain") < col("total")))
        .withColumn("shard", get_shard_id(col("inside") + pmod(xxhash64("key"), size)))
        .withColumn(
            "partner",
            explode(
                sequence(get_shard_id(col("certain")), get_shard_id(col("total") - 1))
            ),
        )
        .withColumns(
            {"low": least("shard", "partner"), "high": greatest("shard", "partner")}
        )
        .select(*entries.columns, "shard", "low", "high")
    )
