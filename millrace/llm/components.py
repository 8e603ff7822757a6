"""Connected components over a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least

from millrace.scratch import Workspace


def find_roots(workspace: Workspace, forest_df: DataFrame) -> DataFrame:
    """Resolve each node's ``root`` in a forest of (node, parent) rows using pointer jumping."""
    parents_df = workspace.store(forest_df.toDF("node", "root"))
    while True:
        ancestors_df = parents_df.select(
            col("node").alias("root"), col("root").alias("above")
        )
        if parents_df.join(ancestors_df, "root", "semi").isEmpty():
            return parents_df
        joined_df = parents_df.join(ancestors_df, "root", "left")
        parents_df = workspace.store(
            joined_df.select("node", coalesce("above", "root").alias("root"))
        )


def relabel(
    df: DataFrame, column: str, roots: DataFrame, output: str | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its root, or write the root to ``output`` if given.

    Nodes missing from ``roots`` map to themselves.
    """
    lookup_df = roots.select(col("node").alias(column), col("root").alias("new_root"))
    joined_df = df.join(lookup_df, column, "left")
    reordered_df = joined_df.select(*df.columns, "new_root")
    return reordered_df.withColumn(output or column, coalesce("new_root", column)).drop(
        "new_root"
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    columns = edges_df.columns
    normalized_df = edges_df.select(
        least(*columns).alias("low"), greatest(*columns).alias("high")
    )
    return normalized_df.filter("low < high").distinct()


def connected_components(
    workspace: Workspace, edges_df: DataFrame, roots: DataFrame | None = None
) -> DataFrame:
    """Map each non-root node to its ``root``, the smallest node in its connected component.

    ``edges_df`` has two node columns. When extending existing ``roots``, the edges must connect
    those roots. Each iteration contracts nodes into trees and keeps only edges between trees, so
    the number of iterations and of pointer jumps per iteration are both logarithmic. High-degree
    nodes are only used as keys in a min aggregation or in a join that Spark can split when skewed.
    """
    if roots is None:
        roots = edges_df.limit(0).toDF("node", "root")
    edges_df = workspace.store(_normalize_edges(edges_df))
    while not edges_df.isEmpty():
        new_roots = find_roots(workspace, edges_df.groupBy("high").min("low"))
        roots = workspace.store(
            relabel(roots, "root", new_roots).unionByName(new_roots)
        )
        edges_df = workspace.store(
            _normalize_edges(
                relabel(relabel(edges_df, "low", new_roots), "high", new_roots)
            )
        )
    return roots
