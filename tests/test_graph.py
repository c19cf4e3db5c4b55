"""Test connected components and chain resolution against brute-force implementations."""

import random

from pyspark.sql.functions import collect_list

from mastline.primitives.graph import connected_components, resolve_chains
from mastline.runtime import create_small_df
from tests.geometry import find_components
from tests.support import assert_same_rows, rows


def test_connected_components_of_paths_stars_and_random_edges(spark):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *((n, n + 1) for n in range(300)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2500, leaf) for leaf in range(2400, 2600)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)),
    ]
    components_df = connected_components(
        create_small_df(spark, edges + edges[:50], "a bigint, b bigint")
    )
    components = [
        members
        for label, members in components_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    ]
    nodes = {node for a, b in edges if a != b for node in (a, b)}
    assert set(map(frozenset, components)) == find_components(nodes, edges)
    assert sum(map(len, components)) == len(nodes)


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    rng = random.Random(2)
    successors = {n: n + 1 for n in range(100)} | {
        n: rng.randrange(200, 320) for n in range(200, 300)
    }
    successors |= {500: 500, 501: 500} | {
        600 + n: 600 + (n + 1) % 37 for n in range(37)
    }

    def follow_chain(node):
        for hops in range(len(successors) + 1):
            if node not in successors:
                return node, hops
            node = successors[node]
        return None, None

    resolved_df = resolve_chains(
        create_small_df(spark, list(successors.items()), "node bigint, target bigint")
    )
    assert_same_rows(
        rows(resolved_df, "node", "final", "hops"),
        [(node, *follow_chain(node)) for node in successors],
    )
