"""Brute-force reference implementations of the distributed algorithms."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable


def group_by_label(assignments: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Group (member, label) pairs by label and return the member sets, discarding the labels."""
    groups = defaultdict(set)
    for member, label in assignments:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def page_rank(
    nodes: list, edge_weights: dict[tuple, int], iterations: int = 20
) -> dict:
    out_weights = defaultdict(int)
    for (source, _), weight in edge_weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in edge_weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores


def haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def within_one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    shorter, longer = sorted((a, b), key=len)
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )
