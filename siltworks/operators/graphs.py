"""Hierarchy traversal and connected components. Each algorithm takes a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from siltworks.operators.frames import coalesce_for_rows, union_all
from siltworks.operators.joins import lookup_join
from siltworks.scratch import pin_as_table


def resolve_paths(
    tree: DataFrame, node_col: str, parent_col: str, separator: str = " > "
) -> DataFrame:
    """Follow parent links to any depth; return `node_col`, `status`, `root`, `depth` and `path`.

    `status` is `rooted` if the links end at a node with no parent, `orphan` if they end at a parent
    missing from `tree`, and `cycle` if they never end. `root`, `depth` and `path` are null unless rooted.

    Uses pointer jumping: each node stores its partial path and the next ancestor, `above`. Each
    iteration prepends that ancestor's partial path, doubling the distance covered. Once an iteration
    resolves no new nodes, the remaining ones are in a cycle or descend from one.
    """
    paths = tree.select(
        col(node_col).alias("node"),
        col(parent_col).alias("above"),
        when(col(parent_col).isNull(), col(node_col)).alias("root"),
        lit(1).alias("nodes"),
        col(node_col).alias("path"),
    )
    unresolved_count = None
    while True:
        ancestors = paths.select(
            col("node").alias("above"),
            struct("above", "root", "nodes", "path").alias("next"),
        )
        extended_paths = lookup_join(paths, ancestors, ["above"]).select(
            "node",
            col("next.above").alias("above"),
            coalesce("root", "next.root").alias("root"),
            (col("nodes") + coalesce("next.nodes", lit(0))).alias("nodes"),
            concat_ws(separator, "next.path", "path").alias("path"),
        )
        previous_count = unresolved_count
        paths, unresolved_count = pin_as_table(
            extended_paths, counting=col("above").isNotNull()
        )
        if unresolved_count in (0, previous_count):
            break
    is_rooted = col("root").isNotNull()
    return paths.select(
        col("node").alias(node_col),
        when(is_rooted, "rooted")
        .when(col("above").isNull(), "orphan")
        .otherwise("cycle")
        .alias("status"),
        "root",
        when(is_rooted, col("nodes") - 1).alias("depth"),
        when(is_rooted, col("path")).alias("path"),
    )


def transitive_closure(tree: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return all distinct `descendant` and `ancestor` pairs, including each node paired with itself.

    Cycles are traversed. A parent missing from `tree` still appears as an ancestor. Each iteration
    joins only the frontier (the most distant ancestors found so far) to its own known ancestors,
    which doubles the distance covered without generating the same pair many times.
    """
    links = array(
        struct(col(node_col).alias("ancestor"), lit(0).alias("distance")),
        struct(col(parent_col).alias("ancestor"), lit(1).alias("distance")),
    )
    pairs = tree.select(col(node_col).alias("descendant"), inline(links)).dropna(
        subset=["ancestor"]
    )
    max_distance, has_frontier = 1, True
    while has_frontier:
        frontier = pairs.filter(col("distance") == max_distance).select(
            "descendant", col("ancestor").alias("via")
        )
        extended = lookup_join(
            frontier, pairs.withColumnRenamed("descendant", "via"), ["via"], "inner"
        ).select(
            "descendant", "ancestor", (col("distance") + max_distance).alias("distance")
        )
        shortest = (
            union_all([pairs, extended])
            .groupBy("descendant", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        max_distance *= 2
        pairs, has_frontier = pin_as_table(
            shortest, counting=col("distance") == max_distance
        )
    return pairs.select("descendant", "ancestor")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component`, identified by a representative node.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each node maps to the lowest-hashing node among itself and its neighbours, and
    the resulting self-loops are dropped. The graph shrinks by a constant factor per iteration, even
    for long chains, and a high-degree node's neighbours are aggregated, never collected into a list.
    """
    edges, edge_count = pin_as_table(
        _canonicalize_edges(edges.toDF("a", "b"), keep_loops=True)
    )
    mappings: list[DataFrame] = []
    while edge_count or not mappings:
        seed = lit(len(mappings))
        min_endpoint = least(
            *(struct(xxhash64(seed, side), col(side).alias("node")) for side in "ab")
        )
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("lowest")
        )
        representatives = endpoints.groupBy("node").agg(
            F.min("lowest")["node"].alias("component")
        )
        mapping = pin_as_table(coalesce_for_rows(representatives, edge_count)).rows
        mappings.append(mapping)
        for side in "ab":
            edges = _relabel_nodes(edges, side, mapping)
        edges, edge_count = pin_as_table(
            coalesce_for_rows(_canonicalize_edges(edges), edge_count)
        )
    labels = mappings.pop()
    while mappings:
        labels = _relabel_nodes(mappings.pop(), "component", labels)
    return labels


def _canonicalize_edges(edges: DataFrame, keep_loops: bool = False) -> DataFrame:
    filtered_edges = edges if keep_loops else edges.filter(col("a") != col("b"))
    return filtered_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    return (
        lookup_join(df, label_lookup, [column])
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )
