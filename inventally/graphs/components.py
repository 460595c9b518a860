"""Compute connected components by contracting the graph until it fits in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inventally.graphs.blocks import EDGES_PER_BLOCK, label_blocks
from inventally.joins import SALT_COLUMN, find_hot_keys, salt_rows, skew_join
from inventally.session import estimate_partitions
from inventally.sources.scratch import Workspace, materialize

# Up to this many edges, finishing in a single task is faster than starting another contraction level.
LAST_LEVEL_EDGES = EDGES_PER_BLOCK // 10


def build_star_edges(
    memberships: DataFrame,
    node: str,
    key_col: str,
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Connect nodes that share a ``key_col`` value as a star around the smallest node, avoiding all-pairs edges."""
    centers = (
        memberships.groupBy(key_col)
        .agg(F.min(node).alias("target"), F.max(node).alias("last"))
        .filter("target < last")
        .drop("last")
    )
    members = memberships.select(F.col(node).alias("source"), key_col)
    return skew_join(members, centers, [key_col], hot_keys=hot_keys).drop(key_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with a ``component``, identified by one of its members.

    At each level, every task computes the components of its own partition. Nodes shared between tasks
    link these local components, and those links become the next level's edges. Nodes merge at least as
    fast as in randomized contraction (Bögeholz, Brand and Todor, 2020), so even a path graph takes a
    logarithmic number of levels, and the edge count never grows.
    """
    with Workspace(edges.sparkSession, "components") as workspace:
        levels = []
        for level in count():
            edges, n_edges = assign_random_edge_order(edges, level, workspace)
            if n_edges <= LAST_LEVEL_EDGES:
                break
            levels.append(
                workspace.save(_find_local_components(partition_edges(edges, n_edges)))
            )
            edges = levels[-1].selectExpr(
                "component AS source", "explode(ties) AS target"
            )

        components = materialize(
            _label(edges.coalesce(1)).toDF("node", "component"), "components"
        )
        for level_df in reversed(levels):
            joined_df = skew_join(
                level_df.drop("ties"),
                components.toDF("component", "root"),
                ["component"],
                "left",
            )
            components = joined_df.selectExpr(
                "node", "coalesce(root, component) AS component"
            )
        return materialize(components, "components") if levels else components


def assign_random_edge_order(
    edges: DataFrame, level: int, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Deduplicate, save and count the edges, giving each endpoint a pseudo-random sort key seeded by ``level``."""
    edges, metrics = workspace.save_measured(
        edges.filter("source != target")
        .select("source", "target")
        .distinct()
        .withColumns(
            {
                f"{endpoint}_order": F.xxhash64(F.lit(level), endpoint)
                for endpoint in ("source", "target")
            }
        )
        .withColumn("later_end", F.greatest("source_order", "target_order")),
        n_edges=F.count("*"),
    )
    return edges, metrics["n_edges"]


def partition_edges(edges: DataFrame, n_edges: int) -> DataFrame:
    """Repartition edges by the endpoint with the higher sort key, salting hot keys to limit skew.

    Any partitioning gives correct components; this one co-locates a node with all its lower-ordered neighbors.
    Sorting within partitions keeps block boundaries deterministic across task retries.
    """
    return (
        salt_rows(edges, ["later_end"], find_hot_keys(edges, "later_end"))
        .repartition(
            estimate_partitions(edges.sparkSession, n_edges), "later_end", SALT_COLUMN
        )
        .sortWithinPartitions("later_end", "source", "target")
    )


def _label(edges: DataFrame) -> DataFrame:
    node_type = edges.schema["source"].dataType
    return edges.mapInArrow(
        label_blocks, StructType().add("node", node_type).add("root", node_type)
    )


def _find_local_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its smallest root as ``component`` and its roots from other blocks as ``ties``."""
    return (
        _label(edges)
        .groupBy("node")
        .agg(F.collect_set("root").alias("roots"))
        .selectExpr(
            "node",
            "array_min(roots) AS component",
            "array_remove(roots, array_min(roots)) AS ties",
        )
    )
