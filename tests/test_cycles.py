"""Test 4-cycle detection (groups sharing two members): materialized row counts, and high- and low-degree nodes."""

from itertools import combinations
from random import Random

import pytest

from inventally.graphs import cycles
from tests.brute_force import group_by_key
from tests.building import frame

MEMBERSHIPS_SCHEMA = "member bigint, team bigint"


def test_open_wedges_are_not_materialized(spark, scratch_rows):
    # Teams are lines in a finite affine plane, so any two share at most one member.
    residues = range(17)
    memberships = [
        (17 * x + (a * x + b) % 17, 1000 + 17 * a + b)
        for a in residues
        for b in residues
        for x in residues
    ]
    assert (
        cycles.wedges(
            frame(spark, MEMBERSHIPS_SCHEMA, memberships), "member", "team"
        ).collect()
        == []
    )
    assert 0 < sum(scratch_rows) <= 3 * len(memberships)


@pytest.mark.parametrize("hub_degree", [3, 1000])
def test_finds_all_cycles_with_edge_slicing_and_hubs(spark, monkeypatch, hub_degree):
    monkeypatch.setattr(cycles, "HUB_DEGREE", hub_degree)
    monkeypatch.setattr(cycles, "_EDGES_PER_SLICE", 2)
    rng = Random(4)
    teams = {
        1000 + n: set(rng.sample(range(120), rng.randint(1, 7))) for n in range(150)
    }
    memberships = [
        (member, team) for team, members in teams.items() for member in members
    ]
    wedge_rows = cycles.wedges(
        frame(spark, MEMBERSHIPS_SCHEMA, memberships * 2), "member", "team"
    ).collect()
    teams_by_wedge = group_by_key(
        ((row.member, row.wedge), row.team) for row in wedge_rows
    )
    actual = {
        (member, *pair)
        for (member, _), wedge_teams in teams_by_wedge.items()
        for pair in combinations(sorted(wedge_teams), 2)
    }
    shared_members = {
        pair: teams[pair[0]] & teams[pair[1]] for pair in combinations(teams, 2)
    }
    assert actual == {
        (member, *pair)
        for pair, members in shared_members.items()
        if len(members) > 1
        for member in members
    }
