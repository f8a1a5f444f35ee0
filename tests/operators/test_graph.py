import random
from unittest.mock import Mock

from lodgemart.operators import graph
from lodgemart.operators.graph import find_component_roots, find_nearest_sources
from tests.support.compare import assert_rows


def make_chain(name, length):
    """Build a path graph as (node, hub) pairs, shuffling node IDs to avoid bias toward either end."""
    nodes = random.Random(length).sample(
        [f"{name}{n:03}" for n in range(length)], length
    )
    return [
        (node, f"{name} link {n + side}")
        for n, node in enumerate(nodes)
        for side in (0, 1)
    ]


def make_random_graph(seed):
    rng = random.Random(seed)
    memberships = [
        (f"n{rng.randrange(150)}", f"hub {rng.randrange(110)}") for _ in range(130)
    ]
    return (
        memberships + memberships[:20] + [(f"n{n}", "crowd") for n in range(130, 200)]
    )


def compute_distances(memberships, source):
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        hubs = {hub for node, hub in memberships if node in frontier}
        frontier = {node for node, hub in memberships if hub in hubs} - distances.keys()
        hops += 1
    return distances


def nearest_by_brute_force(memberships, sources):
    candidates_by_node = {}
    for source in sources:
        for node, hops in compute_distances(memberships, source).items():
            candidates_by_node.setdefault(node, []).append((hops, source))
    return [(node, *min(candidates)) for node, candidates in candidates_by_node.items()]


def make_graph_dfs(spark, memberships, sources=()):
    return (
        spark.createDataFrame(memberships, "node string, hub string"),
        spark.createDataFrame([(node,) for node in sources], "node string"),
    )


def test_connected_components_of_random_graph_and_long_chain(spark, no_broadcast):
    memberships = make_random_graph(1) + make_chain("c", 100)
    roots = {}
    for node, _ in sorted(memberships):
        if node not in roots:
            roots |= dict.fromkeys(compute_distances(memberships, node), node)
    result_df = find_component_roots(make_graph_dfs(spark, memberships)[0])
    assert_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_nearest_sources_in_random_graph(spark):
    memberships = make_random_graph(2)
    sources = ["n3", "n3", "n40", "n77", "n150", "n151", "loner"]
    result_df = find_nearest_sources(*make_graph_dfs(spark, memberships, sources))
    assert_rows(result_df, nearest_by_brute_force(memberships, sources))


def test_nearest_sources_fully_traverses_chains_cycles_and_branches(spark):
    one_source_chain = make_chain("c", 40)
    two_source_chain = make_chain("d", 7)
    cycle = make_chain("e", 6)
    memberships = (
        one_source_chain
        + two_source_chain
        + cycle
        + make_chain("lost", 3)
        + make_chain("loop", 4)
    )
    memberships += [
        (cycle[0][0], cycle[-1][1]),
        ("loop000", "loop link 0"),
        ("loop000", "loop link 4"),
    ]
    memberships += [(f"leaf {n}", f"c link {n}") for n in range(40)]
    memberships += [
        (node, "second link") for node, hub in one_source_chain if hub == "c link 9"
    ]
    sources = [
        one_source_chain[0][0],
        two_source_chain[0][0],
        two_source_chain[-1][0],
        cycle[4][0],
    ]
    result_df = find_nearest_sources(*make_graph_dfs(spark, memberships, sources))
    assert_rows(result_df, nearest_by_brute_force(memberships, sources))


def test_long_chain_converges_in_logarithmic_steps(spark, monkeypatch):
    materialize_spy = Mock(wraps=graph.materialize_counting)
    monkeypatch.setattr(graph, "materialize_counting", materialize_spy)
    memberships = make_chain("c", 5000)
    nodes = [node for node, _ in memberships[::2]]
    result_df = find_nearest_sources(
        *make_graph_dfs(spark, memberships, [nodes[0], nodes[-1]])
    )
    expected = [
        (node, *min((n, nodes[0]), (4999 - n, nodes[-1])))
        for n, node in enumerate(nodes)
    ]
    assert_rows(result_df, expected)
    assert materialize_spy.call_count <= 18
