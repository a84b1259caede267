"""Tests for connected components and pointer chain resolution."""

import random
from itertools import pairwise

from namesieve.operators.graph import connected_components, resolve_pointers
from tests.support import to_multiset, session_settings, texts


def test_connected_components_of_path_star_and_random_graphs(spark, either_plan):
    rng = random.Random(3)
    nodes = [f"n{node_id}" for node_id in rng.sample(range(1000), 400)]
    edges = list(pairwise(nodes[:60]))
    edges += [(nodes[60], leaf) for leaf in nodes[60:200]]
    edges += [tuple(rng.choices(nodes[200:], k=2)) for _ in range(120)] * 2

    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual_df = connected_components(
            texts(spark, "node", nodes),
            spark.createDataFrame(edges, "a string, b string"),
        )
    assert to_multiset(actual_df) == to_multiset(
        (node, min(components[node])) for node in nodes
    )


def test_resolves_chains_and_detects_cycles_and_dangling_pointers(spark, either_plan):
    chain = [f"step{i}" for i in range(21)]
    pointers = [*pairwise(chain), (chain[-1], None)]
    pointers += [
        ("self", "self"),
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("into_loop", "a"),
    ]
    pointers += [("far", "near"), ("near", "missing")]

    rows = resolve_pointers(
        spark.createDataFrame(pointers, "node string, target string")
    ).collect()

    assert {row.node: row.outcome for row in rows} == {
        **dict.fromkeys(chain, "resolved"),
        **dict.fromkeys(["self", "a", "b", "c", "into_loop"], "cycle"),
        **dict.fromkeys(["far", "near"], "dangling"),
    }
    assert {(row.node, row.target, row.hops) for row in rows if row.node in chain} == {
        (node, chain[-1], hops) for hops, node in enumerate(reversed(chain))
    }
