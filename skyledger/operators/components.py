"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each step assigns every node to the lowest-ranked node among itself and its neighbours, then contracts each group to a
single node. A ranking is reused for a few steps, which resolves stars and other shallow graphs, and is then
re-randomised, which makes the expected number of steps logarithmic even for a long chain. The edge count never grows,
edges of high-degree nodes are salted across many tasks, and no component is ever collected in one place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from skyledger.operators.joins import skew_safe_left_join
from skyledger.sources.scratch import materialize

STEPS_PER_RANKING = 4
NUM_SALT_BUCKETS = 1024


def _salt(neighbour_col: str) -> Column:
    return pmod(F.hash(neighbour_col), lit(NUM_SALT_BUCKETS))


def _assign_node_groups(edges: DataFrame, step: int) -> DataFrame:
    ranking_seed = step // STEPS_PER_RANKING

    def rank(node_col: str) -> Column:
        return xxhash64(lit(ranking_seed), node_col) if ranking_seed else col(node_col)

    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    ]
    return (
        edges.select(inline(array(*directed_edges)))
        .groupBy("node")
        .agg(
            min_by("other", rank("other")).alias("best"),
            collect_set(_salt("other")).alias("salts"),
        )
        .withColumn(
            "component",
            when(rank("best") < rank("node"), col("best")).otherwise(col("node")),
        )
        .drop("best")
    )


def _contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    salted_groups = groups.select("node", explode("salts"), "component")
    return (
        edges.withColumns({"salt_a": _salt("b"), "salt_b": _salt("a")})
        .join(salted_groups.toDF("a", "salt_a", "group_a"), ["a", "salt_a"])
        .join(salted_groups.toDF("b", "salt_b", "group_b"), ["b", "salt_b"])
        .filter(col("group_a") != col("group_b"))
        .select(
            least("group_a", "group_b").alias("a"),
            greatest("group_a", "group_b").alias("b"),
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (two id columns) with its ``component``'s representative node."""
    edges = materialize(edges.toDF("a", "b"))
    groups_by_step = []
    while not edges.isEmpty():
        groups = materialize(_assign_node_groups(edges, len(groups_by_step)))
        groups_by_step.append(groups.select("node", "component"))
        edges = materialize(_contract_edges(edges, groups))

    labels = groups_by_step.pop() if groups_by_step else edges.toDF("node", "component")
    for groups in reversed(groups_by_step):
        labelled_groups = skew_safe_left_join(
            groups, labels.toDF("component", "final"), "component"
        )
        labels = materialize(
            labelled_groups.select(
                "node", coalesce("final", "component").alias("component")
            )
        )
    return labels
