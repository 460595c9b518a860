"""4-cycle detection in a bipartite graph: find pairs of groups that share two members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inventally.joins import find_hot_keys, lookup_join, materialize_with_size
from inventally.sources.scratch import materialize

_PATH_COLUMNS = ("start", "middle", "end", "via_member")
# Paths from a start node are bucketed into one slice per this many of its edges.
_EDGES_PER_SLICE = 1000
# Two nodes that both exceed this degree may have too many paths between them for a single task.
HUB_DEGREE = 100_000


def wedges(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Return the memberships on a 4-cycle, each with a ``wedge`` holding the endpoints of its two-edge path.

    A member's memberships in two groups have a wedge in common if and only if those groups share at least
    two members. Both columns must be hashes of the same type.

    Only paths from a cycle's highest-degree node are needed (Chiba and Nishizeki, 1985), so no path visits a
    node of higher degree than its start. The cost of a huge group or a very common member is therefore linear
    in its degree, not quadratic. Most paths close no cycle, so they are shuffled once and not materialized.
    """
    degree_edges = materialize(
        _with_degrees(memberships.select(member, group), member, group), "steps"
    )
    is_hub_edge = F.greatest(f"{member}_degree", f"{group}_degree") > HUB_DEGREE
    paths = _build_wedges(degree_edges, member, group)

    closed = _find_closed_wedges_local(paths.filter(F.col("end_degree") <= HUB_DEGREE))
    if not degree_edges.filter(is_hub_edge).isEmpty():
        closed = closed.unionByName(
            _find_closed_wedges_skewed(paths.filter(F.col("end_degree") > HUB_DEGREE))
        )
    return closed.withColumn("outer_node", F.explode(F.array("start", "end"))).select(
        F.expr("if(via_member, middle, outer_node)").alias(member),
        F.expr("if(via_member, outer_node, middle)").alias(group),
        F.struct("start", "end").alias("wedge"),
    )


def _with_degrees(edges: DataFrame, member: str, group: str) -> DataFrame:
    """Return distinct edges with their node degrees, where both exceed 1. Uses windows unless there are hot keys."""
    if not any(find_hot_keys(edges, side) for side in (member, group)):
        degree_edges = edges.repartition(member).distinct()
        for side in (member, group):
            degree_edges = degree_edges.withColumn(
                f"{side}_degree", F.count(side).over(Window.partitionBy(side))
            )
        return degree_edges.filter(F.least(f"{member}_degree", f"{group}_degree") > 1)

    degree_edges = edges = materialize(edges.distinct(), "memberships")
    for side in (member, group):
        degrees = edges.groupBy(side).count().filter("count > 1")
        degree_lookup, n_bytes = materialize_with_size(
            degrees.withColumnRenamed("count", f"{side}_degree"), "degrees"
        )
        degree_edges = lookup_join(degree_edges, degree_lookup, [side], n_bytes=n_bytes)
    return degree_edges


def _build_wedges(edges: DataFrame, member: str, group: str) -> DataFrame:
    """Build the (``start``, ``middle``, ``end``) paths in which ``start`` has the highest degree."""
    endpoints = [
        F.struct(F.col(f"{side}_degree").alias("degree"), F.col(side).alias("node"))
        for side in (member, group)
    ]
    both_directions = F.stack(
        F.lit(2), F.lit(True), *endpoints, F.lit(False), *reversed(endpoints)
    )
    directed_edges = edges.select(both_directions.alias("via_member", "near", "far"))
    first_hops = directed_edges.filter("far > near").selectExpr(
        "near.node AS middle",
        "far.node AS start",
        "far.degree AS start_degree",
        "via_member",
    )
    second_hops = directed_edges.selectExpr(
        "near.node AS middle", "far.node AS end", "far.degree AS end_degree"
    )
    return first_hops.join(second_hops, "middle").filter(
        "end_degree < start_degree OR (end_degree = start_degree AND end < start)"
    )


def _find_closed_wedges_local(paths: DataFrame) -> DataFrame:
    """Find paths that share both endpoints with another. Co-locating them by start improves shuffle compression."""
    sliced = paths.select(
        *_PATH_COLUMNS,
        F.pmod("end", F.ceil(F.col("start_degree") / _EDGES_PER_SLICE)).alias("slice"),
    )
    n_paths = F.count("*").over(Window.partitionBy("start", "slice", "end"))
    return (
        sliced.repartition("start", "slice")
        .withColumn("n_alike", n_paths)
        .filter("n_alike > 1")
        .select(*_PATH_COLUMNS)
    )


def _find_closed_wedges_skewed(paths: DataFrame) -> DataFrame:
    """Find paths that share both endpoints with another, without shuffling a hot endpoint pair to a single task."""
    paths = materialize(paths.select(*_PATH_COLUMNS), "paths")
    closed, n_bytes = materialize_with_size(
        paths.groupBy("start", "end").count().filter("count > 1"), "wedges"
    )
    return lookup_join(paths, closed, ["start", "end"], "left_semi", n_bytes)
