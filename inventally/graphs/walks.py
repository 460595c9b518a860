"""PageRank and shortest paths, implemented by iterative message passing along edges."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventally.joins import SALT_COLUMN, find_hot_keys, salt_lookup, salt_rows
from inventally.session import (
    ITERATION_SETTINGS,
    estimate_iteration_partitions,
    create_isolated_session,
)
from inventally.sources.scratch import Workspace, materialize

_STEPS_PER_CHECKPOINT = 5
_CHECKPOINTS_PER_COMPACTION = 16


class _TraversalWorkspace(Workspace):
    """A workspace that caches the edges partitioned by source, so each step shuffles only its messages."""

    def __init__(self, edges: DataFrame, label: str):
        session = create_isolated_session(edges.sparkSession, ITERATION_SETTINGS)
        super().__init__(session, label)
        saved_edges, metrics = self.save_measured(
            edges.select("source", "target"), n_edges=F.count("*")
        )
        session.conf.set(
            "spark.sql.shuffle.partitions",
            estimate_iteration_partitions(session, metrics["n_edges"]),
        )

        self._hubs = find_hot_keys(saved_edges, "source")
        self._on = ["source", SALT_COLUMN] if self._hubs else ["source"]
        salted_edges = (
            salt_rows(saved_edges, ["source"], self._hubs)
            if self._hubs
            else saved_edges
        )
        self.edges = self._meet(
            salted_edges,
            saved_edges.groupBy("source").agg(F.count("*").alias("out_degree")),
        ).cache()

    def __exit__(self, *exc_info: object) -> None:
        self.edges.unpersist()
        super().__exit__(*exc_info)

    def walk(
        self, frontier: DataFrame | None, agg_expr: Column, steps: range
    ) -> DataFrame:
        """Return the (``node``, ``value``) rows after each ``step``, aggregating incoming messages with ``agg_expr``.

        If ``frontier`` is None, every node starts with the value 1.
        """
        step_results = []
        for step in steps:
            if frontier is None:
                messages = self.edges.withColumn("value", F.lit(1.0))
            else:
                messages = self._meet(
                    self.edges, frontier.selectExpr("node AS source", "value")
                )
            frontier = messages.groupBy("target").agg(agg_expr).toDF("node", "value")
            step_results.append(frontier.withColumn("step", F.lit(step)))
        return reduce(DataFrame.union, step_results)

    def _meet(self, edges: DataFrame, sources: DataFrame) -> DataFrame:
        return edges.join(
            (
                salt_lookup(sources, edges, ["source"], self._hubs)
                if self._hubs
                else sources
            ),
            self._on,
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add ``in_degree`` and the PageRank ``score`` to each ``node``, running a fixed number of iterations from 1.

    A dangling node distributes its score evenly across all nodes. Together with teleportation, this gives
    every node the same base score in an iteration, so the final score is a weighted sum of unit scores
    propagated for 1, 2, ... steps. Each step involves only the nodes still being reached, and the weights
    are derived from the per-step totals, so no iteration blocks on a global aggregation.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    contribution_sum = F.sum(F.col("value") * damping / F.col("out_degree"))
    with _TraversalWorkspace(edges, "page-rank") as workspace:
        checkpoints, totals, frontier = [], [], None
        for n_completed in range(0, iterations, _STEPS_PER_CHECKPOINT):
            steps = range(
                n_completed + 1,
                min(n_completed + _STEPS_PER_CHECKPOINT, iterations) + 1,
            )
            step_sums = F.array(
                *(
                    F.expr(f"coalesce(sum(if(step = {step}, value, 0)), 0)")
                    for step in steps
                )
            )
            checkpoint, metrics = workspace.save_measured(
                workspace.walk(frontier, contribution_sum, steps), totals=step_sums
            )
            checkpoints.append(checkpoint)
            totals.extend(metrics["totals"])
            frontier = checkpoint.filter(f"step = {steps[-1]}")

        weights = _compute_base_scores(totals, nodes.count())[::-1]
        contributions = reduce(DataFrame.union, checkpoints).withColumn(
            "value", F.col("value") * F.get(F.lit(weights), "step")
        )
        node_stats = materialize(
            contributions.unionByName(
                workspace.edges.selectExpr("target AS node", "source"),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(F.sum("value").alias("score"), F.count("source").alias("in_degree")),
            "page-rank",
            nodes.sparkSession,
        )
    scored = nodes.join(node_stats, "node", "left").fillna(0, ["score", "in_degree"])
    return scored.withColumn("score", F.col("score") + weights[0])


def _compute_base_scores(totals: list[float], n_nodes: int) -> list[float]:
    """Compute each iteration's uniform base score (teleport and dangling mass), which keeps the mean score at 1."""
    base_scores = [1.0]
    for _ in totals:
        propagated_mass = sum(
            base * total for base, total in zip(reversed(base_scores), totals)
        )
        base_scores.append(1 - propagated_mass / max(n_nodes, 1))
    return base_scores


def find_nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search with no depth limit.

    ``origins`` has a ``node`` and its name, ``origin``. Returns each reachable ``node`` with its shortest
    distance in ``hops`` and the smallest ``origin`` at that distance.
    """
    with _TraversalWorkspace(edges, "search") as workspace:
        visited = frontier = workspace.save(
            origins.selectExpr("node", "origin AS value", "0 AS step")
        )
        for n_checkpoints in count(1):
            depth = n_checkpoints * _STEPS_PER_CHECKPOINT
            discovered, metrics = workspace.save_measured(
                workspace.walk(
                    frontier,
                    F.min("value"),
                    range(depth - _STEPS_PER_CHECKPOINT + 1, depth + 1),
                )
                .groupBy("node")
                .agg(
                    F.min_by("value", "step").alias("value"),
                    F.min("step").alias("step"),
                )
                .join(visited, "node", "left_anti"),
                deepest=F.max("step"),
            )
            visited, frontier = visited.union(discovered), discovered.filter(
                f"step = {depth}"
            )
            if metrics["deepest"] != depth:
                return materialize(
                    visited.toDF("node", "origin", "hops"),
                    "search",
                    origins.sparkSession,
                )
            if n_checkpoints % _CHECKPOINTS_PER_COMPACTION == 0:
                visited = workspace.save(visited)
