"""Graph algorithms that handle paths of any length in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from foliolake.sources.scratch import Scratch


def find_roots(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` in a forest given as ``node`` and ``parent`` edges.

    Uses pointer doubling: each iteration points a node at its ancestor's ancestor, doubling the distance covered.
    """
    pointers_df = scratch.table(
        edges_df.select("node", col("parent").alias("root"), lit(1).alias("depth"))
    )
    pointers_df = pointers_df.withColumn("done", lit(False))
    while not pointers_df.filter(~col("done")).isEmpty():
        ancestors_df = pointers_df.toDF("root", "next_root", "next_depth", "next_done")
        updated_df = (
            pointers_df.filter(~col("done"))
            .join(ancestors_df, "root", "left")
            .select(
                "node",
                coalesce("next_root", "root").alias("root"),
                (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
                coalesce("next_done", lit(True)).alias("done"),
            )
        )
        pointers_df = scratch.table(
            pointers_df.filter("done").unionByName(updated_df).hint("rebalance")
        )
    return pointers_df.drop("done")


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return a ``component`` label for each ``node`` of a graph given as edges between ``a`` and ``b``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour
    with the smallest hash, so the graph shrinks by a constant factor regardless of its topology. The first
    iteration uses the smallest node ID instead, which contracts a star centred on its smallest node in one step.
    """
    mappings: list[DataFrame] = []
    edges_df = scratch.table(_normalize_edges(edges_df))
    while not edges_df.isEmpty():
        mapping_df = scratch.table(_select_min_neighbours(edges_df, len(mappings)))
        mappings.append(mapping_df)
        contracted_df = edges_df.join(mapping_df.toDF("a", "new_a"), "a").join(
            mapping_df.toDF("b", "new_b"), "b"
        )
        edges_df = scratch.table(
            _normalize_edges(contracted_df.select("new_a", "new_b"))
        )

    # Later iterations have fewer nodes, so it is cheapest to propagate the labels in reverse order.
    labels_df = edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        target_labels_df = labels_df.toDF("target", "component")
        labels_df = mapping_df.join(target_labels_df, "target", "left").select(
            "node", coalesce("component", "target").alias("component")
        )
    return labels_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    a, b = edges_df.columns
    return (
        edges_df.filter(col(a) != col(b))
        .select(least(a, b).alias("a"), greatest(a, b).alias("b"))
        .distinct()
    )


def _select_min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` with the smallest sort key among itself and its neighbours."""

    def sort_key(node_col: str) -> Column:
        return struct(
            (xxhash64(node_col, lit(seed)) if seed else lit(0)).alias("rank"),
            col(node_col).alias("node"),
        )

    endpoints_df = edges_df.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("first"),
    )
    return endpoints_df.groupBy("node").agg(F.min("first")["node"].alias("target"))
