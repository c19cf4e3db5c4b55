"""Pure-Python geometry and graph search for brute-force comparisons."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable
from math import asin, cos, radians, sin, sqrt


def haversine_km(point_a: tuple[float, float], point_b: tuple[float, float]) -> float:
    (lat1, lon1), (lat2, lon2) = map(radians, point_a), map(radians, point_b)
    haversine = (
        sin((lat2 - lat1) / 2) ** 2
        + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * asin(min(1.0, sqrt(haversine)))


def find_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = set(), set(nodes)
    while unvisited:
        members = frontier = {unvisited.pop()}
        while frontier:
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - members
            members = members | frontier
        components.add(frozenset(members))
        unvisited -= members
    return components
