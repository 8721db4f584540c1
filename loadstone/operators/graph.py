"""Graph traversal in a number of iterations that is logarithmic in the longest path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.operators.joins import union_by_name
from loadstone.operators.skew import lookup_join
from loadstone.workspace import truncate_lineage


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each unique ``node`` by following ``parent`` until it is null or matches no row.

    Returns ``node``, its ``root``, its ``depth`` below the root and the root's ``label``. The last
    three are null for a node whose path leads into a cycle.

    Uses pointer jumping: each iteration advances every unresolved node to its ancestor's ancestor.
    If an iteration resolves no node, only cycles remain, because depths are contiguous and the
    shallowest remaining node would otherwise have been resolved.
    """
    roots = nodes.where(F.col("parent").isNull())
    roots = roots.select(
        "node", F.col("node").alias("ancestor"), F.lit(0).alias("depth"), "label"
    )
    ancestors = truncate_lineage(_init_ancestors(nodes))
    resolved_dfs = [ancestors.where("done")]
    unresolved_df = ancestors.where(~F.col("done"))
    previous_count = None
    while (count := unresolved_df.count()) not in (0, previous_count):
        ancestors = truncate_lineage(
            _jump_pointers(unresolved_df, union_by_name([unresolved_df, *resolved_dfs]))
        )
        resolved_dfs.append(ancestors.where("done"))
        unresolved_df = ancestors.where(~F.col("done"))
        previous_count = count
    result_df = union_by_name([roots, *resolved_dfs, unresolved_df.select("node")])
    return result_df.select("node", F.col("ancestor").alias("root"), "depth", "label")


def _init_ancestors(nodes: DataFrame) -> DataFrame:
    parents = nodes.select(
        F.col("node").alias("parent"),
        F.col("parent").isNull().alias("at_top"),
        F.col("label").alias("parent_label"),
    )
    joined_df = lookup_join(
        nodes.where(F.col("parent").isNotNull()), parents, ["parent"]
    )
    is_orphan = F.col("at_top").isNull()
    return joined_df.select(
        "node",
        F.when(is_orphan, F.col("node")).otherwise(F.col("parent")).alias("ancestor"),
        F.when(is_orphan, 0).otherwise(1).cast("bigint").alias("depth"),
        F.when(is_orphan, F.col("label"))
        .otherwise(F.col("parent_label"))
        .alias("label"),
        (is_orphan | F.col("at_top")).alias("done"),
    )


def _jump_pointers(unresolved_df: DataFrame, ancestors: DataFrame) -> DataFrame:
    lookup_df = ancestors.select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "depth", "label", "done").alias("on"),
    )
    return lookup_join(unresolved_df, lookup_df, ["ancestor"]).select(
        "node",
        "on.ancestor",
        (F.col("depth") + F.col("on.depth")).alias("depth"),
        "on.label",
        "on.done",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (its minimum connected node) for both endpoints of two-column ``edges``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never add edges, until each component is a star.
    """
    src, dst = edges.columns
    oriented_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lesser")
    )
    current_edges = truncate_lineage(
        oriented_edges.where(F.col("node") != F.col("lesser")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = truncate_lineage(_small_star(_large_star(current_edges)))
    centres = current_edges.select(F.col("lesser").alias("node"), "lesser").distinct()
    return current_edges.union(centres).toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select("node", F.lit(True).alias("has_lesser")).union(
        edges.select("lesser", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("has_lesser").alias("has_lesser")
    )
    return degrees.where(F.col("has_lesser") & (F.col("degree") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("lesser")).toDF("lesser", "least")
    joined_df = lookup_join(edges, min_neighbours, ["lesser"])
    return joined_df.select("node", F.coalesce("least", "lesser").alias("lesser"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("lesser").alias("least"))
    new_src = F.when(F.col("lesser") == F.col("least"), F.col("node")).otherwise(
        F.col("lesser")
    )
    joined_df = lookup_join(edges, min_neighbours, ["node"])
    return joined_df.select(
        new_src.alias("node"), F.col("least").alias("lesser")
    ).distinct()
