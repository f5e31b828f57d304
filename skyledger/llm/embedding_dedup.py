"""Near-duplicate embeddings through an inverted file of product-quantised vectors.

Equal vectors are merged first. Each of the others goes whole to its own list, and as a code of a few bytes to the lists
whose borders are near. Table lookups give the distance from every whole vector of a list to every code in it, and a
pair is dropped only if the triangle inequality rules it out. The few vectors that are left in a pair are fetched for
the exact cosine. The number of lists grows with the data, and :mod:`skyledger.llm.crowded_lists` cuts a long one into
tiles of bounded size. A tile returns vectors, counts or a spanning forest, never pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    desc,
    greatest,
    inline,
    lit,
    lpad,
    size,
    unhex,
    when,
    xxhash64,
)

from skyledger.llm.arrays import lengths_to_offsets, union_sets
from skyledger.llm.crowded_lists import (
    LIST_KEYS,
    OUTER_RING,
    NUM_RINGS,
    find_guaranteed_links,
    find_oversized_lists,
    assign_rings,
    assign_tiles,
)
from skyledger.llm.quantizer import NUM_CODEWORDS, Quantizer
from skyledger.llm.samples import sample_rows
from skyledger.llm.vectors import rescale_vectors, unit_vectors
from skyledger.operators.components import connected_components
from skyledger.operators.joins import broadcast_if_small, skew_safe_left_join, anti_join
from skyledger.sources.scratch import materialize

MIN_COSINE = 0.98

_LINKS_SCHEMA = "key binary, links bigint, root binary"
_VECTOR_BATCH_SIZE = 512
_POINTS_PER_CENTROID = 16
# Codes are compared in single precision; this much squared distance covers its rounding.
_EPSILON = 1e-4


@dataclass(frozen=True)
class IndexSettings:
    """How the index is laid out. Only ``probe_sigmas`` has a say in which links are found.

    The quantizer is fitted to a sample of at most ``max_sample_values`` components. A neighbour lies across a border
    only if its offset points that way; probes reach ``probe_sigmas`` standard deviations of a threshold neighbour's
    offset along one direction. With infinity they reach as far as any neighbour can lie, and no link is missed.
    """

    max_sample_values: int = 1 << 23
    list_size: int = 256
    tile_size: int = 2048
    subspaces: int = 8
    probe_sigmas: float = 4.0


def _batch_slices(count: int) -> Iterator[slice]:
    return (
        slice(first, first + _VECTOR_BATCH_SIZE)
        for first in range(0, count, _VECTOR_BATCH_SIZE)
    )


def _train_quantizer(distinct: DataFrame, settings: IndexSettings) -> Quantizer:
    """A quantizer sized for the largest group of vectors that are compared with each other."""
    largest = (
        distinct.groupBy("label", "length")
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    step = math.lcm(2, settings.subspaces)
    width = math.ceil(largest.length / step) * step
    max_rows = max(settings.max_sample_values // width, 1)
    centroids = math.ceil(
        min(
            math.sqrt(largest["count"] / settings.list_size),
            max_rows / _POINTS_PER_CENTROID,
        )
    )
    rows = min(max(centroids, NUM_CODEWORDS) * _POINTS_PER_CENTROID, max_rows)
    sample = sample_rows(
        distinct.filter(col("length") == largest.length).select("key", "vector"),
        "key",
        rows,
    ).toArrow()
    return Quantizer.fit(
        unit_vectors(sample["vector"].combine_chunks(), width),
        centroids,
        settings.subspaces,
    )


def _assign_to_lists(
    rows: pa.RecordBatch, quantizer: Quantizer, reach: float
) -> pa.RecordBatch:
    """Add each row's ``entries``: its code in its own list, which is its ``home``, and in the later ones it probes."""
    directions = unit_vectors(rows["vector"], quantizer.width)
    homes, (numbers, lists) = quantizer.lists(directions), quantizer.probes(
        directions, reach
    )
    # A pair from two lists is looked for in the later one only, so that it is counted once.
    numbers, lists = numbers[lists >= homes[numbers]], lists[lists >= homes[numbers]]
    parts = [
        quantizer.encode(directions[numbers[part]], lists[part])
        for part in _batch_slices(len(numbers))
    ]
    codes, errors = map(np.concatenate, zip(*parts, strict=True))
    codes = pa.array(
        np.ascontiguousarray(codes).view(f"V{codes.shape[1]}").ravel().tolist(),
        pa.binary(),
    )
    entries = pa.record_batch(
        {"list": lists, "home": lists == homes[numbers], "code": codes, "error": errors}
    )
    by_row = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(numbers)), entries.to_struct_array()
    )
    return rows.append_column("entries", by_row)


def _group_by_tile(entries: DataFrame, tile_size: int | None) -> GroupedData:
    """The entries by tile. Without a ``tile_size``, every list is known to fit one."""
    if tile_size is None:
        return entries.withColumns(
            dict.fromkeys(("shard", "low", "high"), lit(0))
        ).groupBy(LIST_KEYS)
    return assign_tiles(entries, tile_size).groupBy(*LIST_KEYS, "low", "high")


def _iter_candidates(
    tile: pa.Table, quantizer: Quantizer, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Some of the rows that are at home, and which rows their codes leave as candidates of each, a part at a time.

    A pair comes up once in all, provided that the tile is sorted by key, unless its rings make it a certain link.
    """
    is_home = tile["home"].to_numpy()
    shards = tile["shard"].to_numpy()
    rows = np.arange(len(tile))[:, None]
    homes = np.flatnonzero(is_home)
    in_list = tile["list"][0].as_py()
    rings = tile["ring"].to_numpy()
    codes = np.frombuffer(b"".join(tile["code"].to_numpy()), np.uint8).reshape(
        len(tile), -1
    )
    limits = (
        math.sqrt(2 - 2 * min_cosine) + tile["error"].to_numpy()[rows]
    ) ** 2 + _EPSILON
    for queries in (homes[part] for part in _batch_slices(len(homes))):
        directions = unit_vectors(
            tile["vector"].take(queries).combine_chunks(), quantizer.width
        )
        near = quantizer.squared_distances(directions, in_list, codes) <= limits
        near &= (rows > queries) | ~is_home[rows]
        near &= rings[rows] > NUM_RINGS - rings[queries]
        if tile["low"][0] != tile["high"][0]:
            near &= shards[rows] != shards[queries]
        yield queries, near


def _shortlist(tile: pa.Table, quantizer: Quantizer, min_cosine: float) -> pa.Table:
    """The entries that are in some candidate pair."""
    tile, listed = tile.sort_by("key"), np.zeros(len(tile), bool)
    for queries, near in _iter_candidates(tile, quantizer, min_cosine):
        listed |= near.any(axis=1)
        listed[queries] |= near.any(axis=0)
    return tile.filter(listed)


def _rerank(tile: pa.Table, quantizer: Quantizer, min_cosine: float) -> pa.Table:
    """The links among the candidates of a tile whose entries all have their whole vectors."""
    tile = tile.sort_by("key")
    values, norms = rescale_vectors(tile["vector"].combine_chunks())
    exact = values.reshape(len(tile), -1)
    copies = tile["copies"].to_numpy()
    links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for queries, near in _iter_candidates(tile, quantizer, min_cosine):
        rows = np.flatnonzero(near.any(axis=1))
        cosines = exact[rows] @ exact[queries].T / np.outer(norms[rows], norms[queries])
        row, column = np.nonzero(near[rows] & (cosines >= min_cosine))
        one, other = rows[row], queries[column]
        np.add.at(links, one, copies[other])
        np.add.at(links, other, copies[one])
        union_sets(roots, one, other)
    found = pa.table(
        {"key": tile["key"], "links": links, "root": tile["key"].take(roots)}
    )
    return found.filter(pc.field("links") > 0)


def _keep_home_vectors(entries: DataFrame) -> DataFrame:
    return entries.withColumn("vector", when(col("home"), col("vector")))


def _search(
    entries: DataFrame,
    distinct: DataFrame,
    quantizer: Quantizer,
    min_cosine: float,
    tile_size: int | None,
) -> DataFrame:
    """Shortlist the entries by their codes, fetch the vectors of those that are left, and rerank them."""
    entries = _keep_home_vectors(entries).drop("copies")
    coded = entries.drop("vector").schema

    def shortlist(tile: pa.Table) -> pa.Table:
        return _shortlist(tile, quantizer, min_cosine).select(coded.names)

    listed = materialize(
        _group_by_tile(entries, tile_size).applyInArrow(shortlist, coded).distinct()
    )
    tiles = _group_by_tile(
        materialize(
            distinct.join(broadcast_if_small(listed), ["key", "label", "length"])
        ),
        tile_size,
    )
    return materialize(
        tiles.applyInArrow(
            lambda tile: _rerank(tile, quantizer, min_cosine), _LINKS_SCHEMA
        )
    )


def _find_links(
    distinct: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """For each tile or ring in which a ``key`` has links, their number and a ``root`` that it is connected with."""
    if distinct.isEmpty():
        return distinct.sparkSession.createDataFrame([], _LINKS_SCHEMA)
    quantizer = _train_quantizer(distinct, settings)
    reach = (
        math.sqrt(2 - 2 * min_cosine)
        * min(1, settings.probe_sigmas / math.sqrt(quantizer.spread))
        + 1e-9
    )

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _assign_to_lists(batch[part], quantizer, reach)
            for batch in batches
            for part in _batch_slices(len(batch))
        )

    entry = "struct<list: bigint, home: boolean, code: binary, error: float>"
    index = materialize(
        distinct.mapInArrow(file, f"{distinct.schema.toDDL()}, entries array<{entry}>")
    )
    entries = index.select(*distinct.columns, inline("entries")).withColumn(
        "ring", lit(OUTER_RING)
    )
    crowded = find_oversized_lists(entries, settings.tile_size)
    if crowded.isEmpty():
        return _search(entries, distinct, quantizer, min_cosine, tile_size=None)
    ringed = materialize(_keep_home_vectors(assign_rings(entries, crowded, min_cosine)))
    entries = anti_join(entries, crowded.select(LIST_KEYS)).unionByName(ringed)
    compared = _search(entries, distinct, quantizer, min_cosine, settings.tile_size)
    return compared.unionByName(find_guaranteed_links(ringed))


def _is_comparable(label: Column, vector: Column) -> Column:
    # NaN counts as greater than infinity, and the search for an absent value gives null if a component is null.
    peak = greatest(array_max(vector), -array_min(vector))
    return (
        label.isNotNull()
        & (peak > 0)
        & (peak < math.inf)
        & array_contains(vector, math.inf).isNotNull()
    )


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link the rows with equal ``label`` whose ``embedding``s have at least ``min_cosine``, in double precision.

    Returns for every row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest
    ``vec_id`` that links reach) and ``kept`` (the two are equal). A row links with nothing if its label is null, or
    its vector is null, empty or zero or holds a null, NaN or infinity. Vectors of different lengths never link.
    Repeated rows link with each other and are each returned; other columns are ignored; an empty table gives no rows.

    Every link is counted. A large group of near copies takes linear work as far as it lies within half the link angle
    of its centre; pairs that the centre can't vouch for are compared, spread over tiles.
    """
    label, vector = col("label"), col("embedding")
    # Two independent hashes name a vector with its label: 128 bits don't collide in any corpus.
    halves = [
        lpad(F.hex(xxhash64(lit(seed), label, vector)), 16, "0") for seed in (1, 2)
    ]
    key = when(_is_comparable(label, vector), unhex(concat(*halves)))
    rows = embeddings.select(
        "vec_id", key.alias("key"), "label", vector.alias("vector")
    )
    distinct = materialize(
        rows.dropna(subset="key")
        .groupBy("key", "label", size("vector").alias("length"))
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )

    found = _find_links(distinct.drop("first_id"), min_cosine, settings)
    components = connected_components(
        found.filter(col("key") != col("root")).select("key", "root")
    )
    linked = materialize(
        distinct.select("key", "first_id", "copies")
        .join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .join(components.toDF("key", "component"), "key", "left")
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .filter(col("n_links") > 0)
        .select(
            "key",
            "first_id",
            "n_links",
            coalesce("component", "key").alias("component"),
        )
    )
    heads = materialize(
        linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    classes = materialize(
        skew_safe_left_join(linked, heads, "component").select(
            "key", "n_links", "component_id"
        )
    )
    component_id = coalesce("component_id", "vec_id")
    return skew_safe_left_join(rows.select("vec_id", "key"), classes, "key").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
