"""Connected components and chain resolution, both in a logarithmic number of iterations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from mastline.primitives import union_all
from mastline.runtime import materialize, materialize_with_metrics, release


def connected_components(
    edges: DataFrame,
    small_graph_solver: Callable[[DataFrame], DataFrame] | None = None,
    max_solver_edges: int = 0,
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative node as its ``component``.

    Each iteration merges every node into its minimum neighbour under a new random ordering, which shrinks
    the graph by a constant factor regardless of topology (randomised contraction, Boegeholz et al., 2020).
    Iterations use only joins and aggregates with map-side combining, so the neighbours of a high-degree
    node are never collected in one task.

    Pass ``small_graph_solver`` to switch to a faster algorithm once at most ``max_solver_edges`` edges
    remain. It receives the remaining edges and returns a component for each of their nodes.
    """
    label_mappings = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count > max_solver_edges:
        label_mappings.append(
            materialize(_find_min_neighbours(edges, len(label_mappings)))
        )
        previous_edges = edges
        edges, edge_count = _deduplicate_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", label_mappings[-1]), "b", label_mappings[-1]
            )
        )
        release(previous_edges)
    if edge_count:
        label_mappings.append(materialize(small_graph_solver(edges)))
    if not label_mappings:
        return edges.toDF("node", "component")

    components = label_mappings[-1]
    if len(label_mappings) > 1:
        for label_mapping in reversed(label_mappings[:-1]):
            components = _relabel_nodes(label_mapping, "into", components)
        components = materialize(components)
        release(*label_mappings)
    release(edges)
    return components.toDF("node", "component")


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow the directed edges ``(node, target)``, one per node, to a terminal node with no outgoing edge.

    Returns ``node``, the terminal node ``final`` and the number of ``hops``; the last two are null if the
    path enters a cycle. Each iteration doubles the length of the unresolved paths (pointer jumping). If an
    iteration resolves none, they all lead into cycles, since the shortest finite path would have resolved.
    """
    open_paths = edges.withColumns({"hops": lit(1).cast("long"), "ended": lit(False)})
    resolved_dfs, stale_dfs = [], []
    while True:
        successors = union_all([open_paths, *resolved_dfs]).select(
            col("node").alias("target"),
            struct("target", "hops", "ended").alias("onward"),
        )
        extended_paths = open_paths.join(successors, "target", "left").select(
            "node",
            coalesce("onward.target", "target").alias("target"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.ended", lit(True)).alias("ended"),
        )
        extended_paths, metrics = materialize_with_metrics(
            extended_paths, ended=count_if("ended"), walks=count("*")
        )
        release(*stale_dfs)
        open_paths = extended_paths.where("NOT ended")
        if metrics["ended"] in (0, metrics["walks"]):
            break
        resolved_dfs.append(materialize(extended_paths.where("ended")))
        stale_dfs = [extended_paths]
    resolved_paths = union_all([*resolved_dfs, extended_paths.where("ended")]).select(
        "node", col("target").alias("final"), "hops"
    )
    return union_all([resolved_paths, open_paths.select("node")])


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate undirected edges, and return the materialized edges with their count."""
    canonical_edges = (
        edges.where(col("a") != col("b"))
        .select(least("a", "b"), greatest("a", "b"))
        .toDF("a", "b")
    )
    edges, metrics = materialize_with_metrics(
        canonical_edges.distinct(), edges=count("*")
    )
    return edges, metrics["edges"]


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    The first iteration orders by node id, which collapses a star centred on its lowest node in one step.
    """

    def build_sort_key(node_col: str) -> Column:
        rank = xxhash64(node_col, lit(iteration)) if iteration else lit(0)
        return struct(rank.alias("rank"), col(node_col).alias("node"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(build_sort_key("a"), build_sort_key("b")).alias("to"),
    )
    return candidates.groupBy("node").agg(F.min("to")["node"].alias("into"))


def _relabel_nodes(df: DataFrame, node_col: str, label_mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its label from ``label_mapping``, leaving unmapped nodes unchanged."""
    joined = df.join(label_mapping.toDF(node_col, "_name"), node_col, "left")
    return joined.withColumn(node_col, coalesce("_name", node_col)).select(*df.columns)
