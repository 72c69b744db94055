"""Compute link counts and connected components from similarity matrix tiles without materialising all links.

Similarity joins first deduplicate equivalent rows into one weighted *node*. Each task then compares two blocks of
nodes and emits, for every linked node, the number of rows it links to and the smallest node reachable within the
tile. A group of mutually similar rows therefore produces one row per node and tile instead of one per pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.llm.tables import Store, salted_left_join

# A node is keyed by the minimum id of its rows, plus their fingerprint in case ids are not unique.
NODE_SCHEMA = "struct<first_id: long, fingerprint: binary>"
TILE_SUMMARY_SCHEMA = f"node {NODE_SCHEMA}, n_links long, reaches {NODE_SCHEMA}"


def node_aggregates(id_col: str) -> list[Column]:
    """Return the ``node`` and ``weight`` aggregate expressions for rows grouped by ``fingerprint``."""
    return [
        F.struct(F.min(id_col).alias("first_id"), "fingerprint").alias("node"),
        F.count("*").alias("weight"),
    ]


def summarise_tile(
    left: pa.StructArray, right: pa.StructArray | None, adjacency: np.ndarray
) -> pa.RecordBatch:
    """Summarise the boolean adjacency matrix between two blocks as a ``TILE_SUMMARY_SCHEMA`` batch.

    Block members must have ``node`` and ``weight`` fields. If ``right`` is None, the matrix compares ``left`` with
    itself, and its diagonal indicates whether rows of the same node link to each other.
    """
    nodes = left.field("node")
    weights = left.field("weight").to_numpy()
    src, dst = np.nonzero(adjacency)
    if right is None:
        n_links = np.bincount(src, weights[dst] - (src == dst), len(nodes))
    else:
        dst = dst + len(nodes)
        nodes = pa.concat_arrays([nodes, right.field("node")])
        weights = np.concatenate([weights, right.field("weight").to_numpy()])
        n_links = np.bincount(src, weights[dst], len(nodes)) + np.bincount(
            dst, weights[src], len(nodes)
        )
    id_order = np.argsort(nodes.field("first_id").to_numpy())
    ranks = np.argsort(id_order)
    linked_indices = np.flatnonzero(n_links)
    root_indices = id_order[
        _find_component_roots(len(nodes), ranks[src], ranks[dst])[ranks[linked_indices]]
    ]
    columns = [
        nodes.take(linked_indices),
        n_links[linked_indices].astype(np.int64),
        nodes.take(root_indices),
    ]
    return pa.record_batch(columns, ["node", "n_links", "reaches"])


def with_components(
    df: DataFrame, id_col: str, summaries: DataFrame, store: Store
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` from the materialised summaries of all tiles, joining on ``fingerprint``.

    Rows with a null fingerprint form singleton components.
    """
    components = connected_components(summaries.select("node", "reaches"), store)
    nodes = (
        summaries.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node", "left")
    )
    component_id = F.coalesce("component", "node")["first_id"]
    lookup_df = nodes.select(
        "node.fingerprint", "n_links", component_id.alias("component_id")
    )
    joined_df = salted_left_join(
        df.where("fingerprint IS NOT NULL"), lookup_df, "fingerprint", id_col
    )
    combined_df = joined_df.unionByName(
        df.where("fingerprint IS NULL"), allowMissingColumns=True
    )
    filled_cols = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": F.coalesce("component_id", id_col),
    }
    return combined_df.withColumns(filled_cols).drop("fingerprint")


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return ``(node, component)`` for each non-root node, where ``component`` is the smallest reachable node.

    In each iteration a node takes its smallest neighbour as parent, its parent edge is redirected to the grandparent,
    and every other edge is redirected to the parents of its endpoints (Liu and Tarjan, 2019). The iteration count is
    logarithmic in component size. All edges of a component converge on one node, so that join key is salted.
    """
    src, dst = map(F.col, edges.columns)
    edges = _orient_edges(edges, src, dst, F.lit(True))
    while True:
        parents = edges.groupBy("node").agg(F.min("lower").alias("parent"))
        edges_with_parents = salted_left_join(
            edges, parents.toDF("lower", "above"), "lower", "node"
        ).join(parents, "node")
        is_parent_edge = F.col("lower") == F.col("parent")
        new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        updated_edges = _orient_edges(
            edges_with_parents,
            new_src,
            F.coalesce("above", "lower"),
            ~is_parent_edge | F.isnotnull("above"),
        )
        edges = store(
            updated_edges.groupBy("node", "lower").agg(F.max("moved").alias("moved"))
        )
        if edges.where("moved").isEmpty():
            return edges.select("node", F.col("lower").alias("component"))


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, has_changed: Column
) -> DataFrame:
    """Orient each edge from the larger node to the smaller, dropping self-loops."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    return df.where(src != dst).select(*endpoints, has_changed.alias("moved"))


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots_differ := src != dst).any():
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots
