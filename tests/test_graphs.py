"""Test graph algorithms against brute-force implementations on chains, cycles and hubs."""

from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inventally import session
from inventally.graphs import components
from inventally.graphs.blocks import label_blocks
from inventally.graphs.components import (
    connected_components,
    assign_random_edge_order,
    partition_edges,
)
from inventally.graphs.cycles import wedges
from inventally.graphs.walks import _TraversalWorkspace, find_nearest_origins, page_rank
from inventally.sources.scratch import Workspace
from tests import brute_force
from tests.building import frame
from tests.comparing import assert_same_rows
from tests.settings import session_settings

EDGES_SCHEMA = "source bigint, target bigint"
N_NODES = 30_000


def make_skewed_graph():
    """Build enough edges for several tasks, with a third leaving node 0 and a third entering node 1."""
    rng = Random(3)
    edges = {(rng.randrange(N_NODES), rng.randrange(N_NODES)) for _ in range(20_000)}
    edges |= {(0, node) for node in range(20_000)} | {
        (node, 1) for node in range(10_000, N_NODES)
    }
    return sorted(edges)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1),
    st.integers(1, 50),
)
def test_label_blocks_preserves_connectivity(edges, block_size):
    sources, targets = zip(*edges)
    order_columns = {
        "source_order": [-node for node in sources],
        "target_order": [-node for node in targets],
    }
    batches = pa.table(
        {"source": sources, "target": targets, **order_columns}
    ).to_batches(max_chunksize=3)
    labels = [
        (row["node"], row["root"])
        for block in label_blocks(batches, block_size)
        for row in block.to_pylist()
    ]
    assert brute_force.components(sources, labels) == brute_force.components(
        sources, edges
    )
    assert all(root >= node for node, root in labels)


@pytest.mark.parametrize("last_level_edges", [0, 1000])
def test_connected_components_of_long_chain_and_star_across_partitions(
    spark, monkeypatch, last_level_edges
):
    monkeypatch.setattr(components, "LAST_LEVEL_EDGES", last_level_edges)
    chain = Random(1).sample(range(3000), 3000)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(5001, 6500)),
        (7000, 7001),
        (7001, 7000),
        (7002, 7002),
    ]
    monkeypatch.setattr(session, "ROWS_PER_TASK", (20, 1000))
    labels = (
        connected_components(frame(spark, EDGES_SCHEMA, edges))
        .select("component", "node")
        .collect()
    )
    groups = brute_force.group_by_key(labels)
    assert set(map(frozenset, groups.values())) == brute_force.components(
        [0, 5000, 7000], edges
    )
    assert len(labels) == 4502 and all(
        component_id in members for component_id, members in groups.items()
    )


@pytest.mark.parametrize("level", range(3))
def test_partition_edges_balances_hub_regardless_of_node_order(spark, level):
    star = spark.range(1, 160_001).selectExpr("0L AS source", "id AS target")
    with Workspace(spark, "test") as workspace:
        partition_sizes = (
            partition_edges(*assign_random_edge_order(star, level, workspace))
            .groupBy(F.spark_partition_id())
            .count()
        )
        largest, total = partition_sizes.agg(F.max("count"), F.sum("count")).first()
    assert total == 160_000 and largest < total / 3


def test_connected_components_of_empty_graph(spark):
    assert connected_components(frame(spark, EDGES_SCHEMA, [])).collect() == []


def test_wedges_link_exactly_the_groups_sharing_multiple_members(spark):
    rng = Random(2)
    teams = {1000 + n: set(rng.sample(range(300), 4)) for n in range(200)} | {
        2000: set(range(0, 300, 2))
    }
    memberships = [
        (member, team) for team, members in teams.items() for member in members
    ]
    wedge_rows = wedges(
        frame(spark, "member bigint, team bigint", memberships), "member", "team"
    ).collect()
    by_wedge = brute_force.group_by_key(
        ((row.member, row.wedge), row.team) for row in wedge_rows
    )
    links = {
        (member, *pair)
        for (member, _), team_ids in by_wedge.items()
        for pair in combinations(sorted(team_ids), 2)
    }
    shared = {pair: teams[pair[0]] & teams[pair[1]] for pair in combinations(teams, 2)}
    assert links == {
        (member, *pair)
        for pair, members in shared.items()
        if len(members) > 1
        for member in members
    }
    assert len(wedge_rows) < 6 * len(memberships)


def test_page_rank_with_hubs_and_dangling_nodes(spark):
    edges = make_skewed_graph()
    settings_before = spark.conf.getAll
    scores = page_rank(
        spark.range(N_NODES).toDF("node"),
        frame(spark, EDGES_SCHEMA, edges),
        iterations=7,
    )
    assert_same_rows(
        scores.select("node", "score"),
        brute_force.page_rank(list(range(N_NODES)), edges, 7).items(),
    )
    assert spark.conf.getAll == settings_before


@pytest.mark.parametrize(
    ("edges_per_core", "tasks_per_core"), [(100, 1), (900, 1), (3000, 3)]
)
def test_traversal_uses_one_task_per_core_up_to_row_limit(
    spark, monkeypatch, edges_per_core, tasks_per_core
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", (10, 1000))
    cores = spark.sparkContext.defaultParallelism
    chain = spark.range(1, cores * edges_per_core).selectExpr(
        "id AS source", "id + 1 AS target"
    )
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": str(20 * cores)}
    ), _TraversalWorkspace(chain, "test") as workspace:
        assert (
            workspace.walk(None, F.min("value"), range(1, 2)).rdd.getNumPartitions()
            == tasks_per_core * cores
        )


def test_nearest_origins_traverses_long_cycle_and_breaks_ties_by_smallest_origin(spark):
    edges = [
        *pairwise(range(2, 90)),
        (89, 2),
        (1, 2),
        (0, 2),
        (1, 0),
        (100, 0),
        (100, 101),
    ]
    origins = frame(spark, "node bigint, origin bigint", [(0, 0), (1, 1)])
    expected = [
        (node, *nearest)
        for node, nearest in brute_force.nearest_origins([0, 1], edges).items()
    ]
    assert_same_rows(
        find_nearest_origins(origins, frame(spark, EDGES_SCHEMA, edges)).select(
            "node", "hops", "origin"
        ),
        expected,
    )
