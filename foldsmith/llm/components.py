"""Distributed and task-local connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.workspace import Workspace, join_lookup

# Per-task edge summary: each linked node, the minimum id in its local component, and its weighted degree.
LINK_SUMMARY_SCHEMA = "id long, root long, links long"


def connected_components(links_df: DataFrame, ws: Workspace) -> DataFrame:
    """Return ``(id, component)`` for each node in ``links_df(id, root)``, except the minimum id of each component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star centred on its
    minimum id. Each step is an aggregation and a join, so no node's adjacency list is ever materialised.
    """
    edges_df = ws.store(
        _distinct_edges(links_df, F.greatest("id", "root"), F.least("id", "root"))
    )
    while True:
        symmetric_df = edges_df.unionByName(
            edges_df.select(F.col("other").alias("id"), F.col("id").alias("other"))
        )
        nodes_df = symmetric_df.groupBy("id").agg(
            F.least("id", F.min("other")).alias("least"), F.count("*").alias("degree")
        )
        nodes_df = ws.store(nodes_df)
        if nodes_df.where("least < id AND degree > 1").isEmpty():
            return edges_df.withColumnRenamed("other", "component")

        edges_df = ws.store(
            _distinct_edges(
                join_lookup(symmetric_df.where("other > id"), nodes_df, "id"),
                F.col("other"),
                F.col("least"),
            )
        )
        nodes_df = ws.store(edges_df.groupBy("id").agg(F.min("other").alias("least")))
        source_id = F.when(F.col("other") == F.col("least"), F.col("id")).otherwise(
            F.col("other")
        )
        edges_df = ws.store(
            _distinct_edges(
                join_lookup(edges_df, nodes_df, "id"), source_id, F.col("least")
            )
        )


def _distinct_edges(df: DataFrame, larger_id: Column, smaller_id: Column) -> DataFrame:
    return (
        df.select(larger_id.alias("id"), smaller_id.alias("other"))
        .where("id > other")
        .distinct()
    )


def summarise_links(
    ids: np.ndarray, copy_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Aggregate edges between row indices ``left`` and ``right`` into one row per linked id.

    ``ids`` must be sorted ascending. Each edge is weighted by the ``copy_counts`` entry of its opposite endpoint.
    """
    degrees = np.bincount(left, copy_counts[right], len(ids)) + np.bincount(
        right, copy_counts[left], len(ids)
    )
    roots = np.arange(len(ids))
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_linked = degrees > 0
    return pa.table(
        {
            "id": ids[is_linked],
            "root": ids[roots[is_linked]],
            "links": degrees[is_linked].astype(np.int64),
        }
    )
