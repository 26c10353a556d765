"""Graph algorithms that use a logarithmic number of joins, checkpointed to the shared scratch directory."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    posexplode,
    struct,
    when,
)

from wardcast.scratch import RollingCheckpoint, coalesce_if_small, materialise


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to ``root``, the smallest node in its component.

    Roots themselves are omitted. Alternates the large-star and small-star steps of Kiveris et al.
    (2014). Adjacency lists are never collected, so components can be of any size.
    """
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    return _iterate_until_converged(
        edges.filter("node <> root").distinct(), _contract_edges, _is_star_forest
    )


def chain_positions(nodes: DataFrame, max_nodes: int | None = None) -> DataFrame:
    """Compute each ``node``'s ``head`` and ``position`` in its chain from its nullable ``previous`` pointer.

    Pointer jumping doubles the distance covered per iteration. No two nodes may share a predecessor.
    If given, ``max_nodes`` is an upper bound on the node count, used to limit the files written per iteration.
    """
    pointers = nodes.select(
        "node",
        coalesce("previous", "node").alias("head"),
        isnotnull("previous").cast("long").alias("position"),
        isnull("previous").alias("is_final"),
    )
    resolved_df = _iterate_until_converged(
        coalesce_if_small(pointers, max_nodes),
        lambda df: coalesce_if_small(_jump_pointers(df), max_nodes),
        lambda df: df.filter("NOT is_final").count() == 0,
    )
    return resolved_df.drop("is_final")


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce edges within a task to a minimal star forest linking each node to its component's minimum."""
    node_ids, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(node_ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.stack([node_ids, node_ids[root]])[
        :, root != np.arange(len(node_ids))
    ].copy()


def _iterate_until_converged(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[DataFrame], bool],
) -> DataFrame:
    checkpoint = RollingCheckpoint(df.sparkSession)
    df = checkpoint.advance(lambda: df)
    while not has_converged(df):
        df = checkpoint.advance(step, df)
    return df


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star/small-star round. Edges point from ``node`` to a smaller neighbour, ``root``."""
    root_parents = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    edges = edges.join(root_parents, "root", "left").selectExpr(
        "node", "nvl(smallest, root) AS root"
    )
    edges = materialise(edges.distinct())
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined_df = edges.join(_smallest_neighbours(edges), "node")
    return joined_df.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    # Materialise, because Spark cannot split a skewed key in a join that reads directly from an aggregation.
    return materialise(edges.groupBy("node").agg(F.min("root").alias("smallest")))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter("side = 0 AND degree > 1").count() == 0


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    targets = pointers.select(col("node").alias("head"), struct("*").alias("target"))
    updated_pointers = (
        pointers.filter("NOT is_final")
        .join(targets, "head")
        .selectExpr(
            "node", "target.head", "position + target.position", "target.is_final"
        )
    )
    return pointers.filter("is_final").union(updated_pointers)
