"""Chain resolution and connected components, in a number of passes logarithmic in chain or component size.

Each pass is checkpointed to shared storage, which truncates lineage and limits recomputation after
an executor failure to one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from shelfline.operators.frames import union_all
from shelfline.operators.joins import attach
from shelfline.sources.scratch import ScratchSpace

# Pointer jumps in a pass share one shuffle of the edges and one write. Three jumps quadruple the path length.
JUMPS_PER_PASS = 3


def resolve_chains(edges_df: DataFrame, until: ScratchSpace | None = None) -> DataFrame:
    """Follow ``node -> target`` edges, one per node, to the first target with no outgoing edge.

    Returns ``node``, the terminal ``target``, the number of ``hops``, and ``looped``. Paths that reach a
    cycle have null ``target`` and ``hops``. Pointer jumping multiplies the path length on every pass.
    The result is readable for the lifetime of ``until``, or indefinitely if it is ``None``.
    """
    with ScratchSpace(edges_df.sparkSession) as scratch:
        paths_df, n_unresolved = (
            scratch.table(
                edges_df.selectExpr("node", "target", "1L AS hops", "false AS ended")
            ),
            None,
        )
        while True:
            paths_df = scratch.table(_extend_paths(paths_df))
            prev_n_unresolved, n_unresolved = (
                n_unresolved,
                paths_df.filter("NOT ended").count(),
            )
            # An unresolved chain has a node at every distance from its end, so each pass resolves at least
            # one of its paths. If a pass resolves none, only cycles and paths leading into them remain.
            if n_unresolved in (0, prev_n_unresolved):
                break
        return scratch.keep(paths_df, until).selectExpr(
            "node",
            "IF(ended, target, NULL) AS target",
            "IF(ended, hops, NULL) AS hops",
            "NOT ended AS looped",
        )


def _extend_paths(paths_df: DataFrame) -> DataFrame:
    next_hop_df = paths_df.selectExpr(
        "node AS target",
        "target AS next_target",
        "hops AS next_hops",
        "ended AS next_ended",
    )
    extended_df = paths_df.filter("NOT ended")
    for _ in range(JUMPS_PER_PASS):
        extended_df = extended_df.join(next_hop_df, "target", "left").selectExpr(
            "node",
            "coalesce(next_target, target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_ended, true) AS ended",
        )
    return paths_df.filter("ended").unionByName(extended_df)


def connected_components(
    edges_df: DataFrame, until: ScratchSpace | None = None
) -> DataFrame:
    """Map each ``node`` of an undirected, two-column edge list to the minimum node in its component.

    That node is the ``root``; roots themselves and isolated nodes are omitted. This alternates
    the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Both need only the minimum of a neighbourhood, never a full adjacency list.
    The result is readable for the lifetime of ``until``, or indefinitely if it is ``None``.
    """
    src_column, dst_column = edges_df.columns
    oriented_df = edges_df.select(
        greatest(src_column, dst_column).alias("node"),
        least(src_column, dst_column).alias("root"),
    )
    with ScratchSpace(edges_df.sparkSession) as scratch:
        components_df = scratch.table(oriented_df.filter("node <> root").distinct())
        while not _is_star_forest(components_df):
            components_df = scratch.table(_small_star(_large_star(components_df)))
        return scratch.keep(components_df, until)


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    return attach(edges_df, min_neighbours_df, ["root"]).select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    joined_df = attach(edges_df, _min_neighbours(edges_df), ["node"], "inner")
    return joined_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has exactly one and is not also a root."""
    endpoints_df = union_all(
        [
            edges_df.selectExpr("node", "1 AS links"),
            edges_df.selectExpr("root AS node", "0 AS links"),
        ]
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("links").alias("linked"), count("*").alias("mentions")
    )
    return degrees_df.filter("linked = 1 AND mentions > 1").isEmpty()
