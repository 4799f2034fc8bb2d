"""Connected components for a graph of stocks or any other orderable nodes.

Each task first contracts its local edges, so a dense subgraph produces one row per stock instead of one
per pair. Large-star and small-star steps (Kiveris et al., 2014) then merge the partial components. The
number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from factorloom.sources.scratch import materialize

PARTIAL_COMPONENT_SCHEMA = "ts_code string, root string, links bigint"


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum node ID in each node's component, given edges as zero-based IDs in ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def collapse(pairs: pd.DataFrame) -> pd.DataFrame:
    """Return each stock's component root (minimum code) and degree within a batch of pairs."""
    node_ids, codes = pd.factorize(
        pd.concat([pairs["code_a"], pairs["code_b"]]), sort=True
    )
    roots = find_component_roots(
        node_ids[: len(pairs)], node_ids[len(pairs) :], len(codes)
    )
    return pd.DataFrame(
        {"ts_code": codes, "root": codes[roots], "links": np.bincount(node_ids)}
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract ``node`` -> ``lower`` edges until each non-root node has a single edge, to its component's minimum."""
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def find_connected_components(
    stocks: DataFrame, partial_components: DataFrame
) -> DataFrame:
    """Return each stock's component ID (minimum code), component size and degree.

    ``partial_components`` is the output of ``collapse`` over batches that together contain each edge exactly once.
    """
    partial_components = materialize(partial_components)
    degrees = partial_components.groupBy("ts_code").agg(expr("sum(links) AS links"))
    edges = contract_to_stars(
        partial_components.where("root != ts_code")
        .selectExpr("ts_code AS node", "root AS lower")
        .distinct()
    )
    roots = edges.selectExpr("node AS ts_code", "lower AS root")
    sizes = materialize(
        edges.groupBy(expr("lower AS cluster_code")).agg(
            expr("count(*) + 1 AS cluster_size")
        )
    )
    return (
        stocks.join(degrees, "ts_code", "left")
        .join(roots, "ts_code", "left")
        .selectExpr("ts_code", "coalesce(root, ts_code) AS cluster_code", "links")
        .join(sizes, "cluster_code", "left")
        .selectExpr(
            "ts_code",
            "cluster_code",
            "coalesce(cluster_size, 1) AS cluster_size",
            "coalesce(links, 0) AS links",
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, lower, lower, node) AS (node, other)"
    )
    nodes = symmetric_edges.groupBy("node").agg(
        expr("count(*) > 1 AND min(other) < node AS is_inner")
    )
    return nodes.where("is_inner").isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    # Materialize because Spark cannot split a skewed key in a join that reuses an aggregate's partitioning.
    return materialize(edges.groupBy("node").agg(expr("min(lower) AS lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "lower")
    return edges.join(min_neighbours, "lower", "left").selectExpr(
        "node", "coalesce(lowest, lower) AS lower"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    joined = edges.join(_find_min_neighbours(edges), "node")
    return joined.selectExpr(
        "IF(lower = lowest, node, lower) AS node", "lowest AS lower"
    ).distinct()
