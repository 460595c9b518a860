"""Brute-force reference implementations of the iterative algorithms, written directly from their definitions."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from statistics import fmean


def group_by_key(pairs: Iterable[tuple]) -> dict[object, set]:
    """Group (key, value) pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components that contain at least one of ``nodes``."""
    neighbours = group_by_key(
        pair
        for source, target in edges
        for pair in ((source, target), (target, source))
    )
    result, visited = set(), set()
    for node in nodes:
        if node not in visited:
            members = frontier = {node}
            while (
                frontier := {
                    neighbour for member in frontier for neighbour in neighbours[member]
                }
                - members
            ):
                members |= frontier
            visited |= members
            result.add(frozenset(members))
    return result


def find_connected_components(nodes: set, memberships: Iterable[tuple]) -> list[set]:
    """Group ``nodes`` into components connected by shared tokens, given (node, token) pairs."""
    edges = [(node, ("token", token)) for node, token in memberships if node in nodes]
    return [set(component & nodes) for component in components(nodes, edges)]


def page_rank(nodes: list, edges: Iterable[tuple], iterations: int = 20) -> dict:
    """Compute each node's PageRank. Dangling nodes distribute their score evenly across all nodes."""
    targets, scores = group_by_key(edges), dict.fromkeys(nodes, 1.0)
    for _ in range(iterations if nodes else 0):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes if not targets[node]) / len(nodes)
        )
        for node in nodes:
            for target in targets[node]:
                contributions[target] += scores[node] / len(targets[node])
        scores = {
            node: 0.15 + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores


def nearest_origins(origins: Iterable, edges: list[tuple]) -> dict:
    """Return the minimum (hop count, origin) pair for every node reachable from ``origins``."""
    nearest = {origin: (0, origin) for origin in origins}
    changed = True
    while changed:
        changed = False
        for source, target in edges:
            if source in nearest:
                candidate = nearest[source][0] + 1, nearest[source][1]
                if target not in nearest or candidate < nearest[target]:
                    nearest[target], changed = candidate, True
    return nearest


def compute_region_fitness(
    patent_counts: dict[tuple, int], iterations: int = 20
) -> list[tuple]:
    """Compute (region, speciality count, fitness) rows from patent counts per region and subclass."""
    region_totals = Counter()
    subclass_totals = Counter()
    total = sum(patent_counts.values())
    for (region, subclass), n in patent_counts.items():
        region_totals[region] += n
        subclass_totals[subclass] += n
    specialities = [
        pair
        for pair, n in patent_counts.items()
        if n * total >= region_totals[pair[0]] * subclass_totals[pair[1]]
    ]
    subclasses_by_region = group_by_key(specialities)
    regions_by_subclass = group_by_key(pair[::-1] for pair in specialities)
    fitness, complexity = dict.fromkeys(subclasses_by_region, 1.0), dict.fromkeys(
        regions_by_subclass, 1.0
    )
    for _ in range(iterations if patent_counts else 0):
        fitness, complexity = (
            _normalize_by_mean(
                {
                    region: sum(map(complexity.get, subclasses))
                    for region, subclasses in subclasses_by_region.items()
                }
            ),
            _normalize_by_mean(
                {
                    subclass: 1 / sum(1 / fitness[region] for region in regions)
                    for subclass, regions in regions_by_subclass.items()
                }
            ),
        )
    return [
        (region, len(subclasses_by_region[region]), value)
        for region, value in fitness.items()
    ]


def _normalize_by_mean(values: dict) -> dict:
    mean = fmean(values.values())
    return {key: value / mean for key, value in values.items()}
