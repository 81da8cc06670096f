"""Tests comparing the single-task and distributed graph algorithms with brute-force results."""

import random
from collections import Counter
from itertools import count, pairwise

import pytest

from codecensus.graphs.chains import compute_shortest_paths
from codecensus.graphs.components import connected_components
from codecensus.graphs.cycles import find_strongly_connected_components
from codecensus.graphs.reach import find_nearest_seeds
from codecensus.queries import graphs as queries
from codecensus.scaling.measures import stored_and_measured
from tests.support import assert_same_rows, create_df, read_rows, run_sql

EDGES_SCHEMA = "src STRING, dst STRING"


def make_path_graph(prefix, length):
    return list(pairwise(f"{prefix}{i:03}" for i in range(length)))


def make_cycle_graph(prefix, length):
    return [
        *make_path_graph(prefix, length),
        (f"{prefix}{length - 1:03}", f"{prefix}000"),
    ]


def make_random_graph(seed, num_nodes, max_edges):
    rng = random.Random(seed)
    nodes = [f"t{i}" for i in range(num_nodes)]
    return sorted({tuple(rng.sample(nodes, 2)) for _ in range(max_edges)})


def compute_shortest_path_lengths(edges):
    """Return ``{source: {node: hops}}`` for every node, using breadth-first search."""
    distances = {node: {node: 0} for edge in edges for node in edge}
    for visited in distances.values():
        for hops in count(1):
            frontier = {
                dst: hops for src, dst in edges if src in visited and dst not in visited
            }
            if not frontier:
                break
            visited |= frontier
    return distances


def create_repo_edges_df(spark, graphs):
    rows = [(repo, *edge) for repo, edges in graphs.items() for edge in edges]
    return create_df(spark, rows, f"repo_key STRING, {EDGES_SCHEMA}")


def test_connected_components_of_path_star_and_random_graphs(spark):
    edges = (
        make_path_graph("c", 60)
        + [("hub", f"a{leaf}") for leaf in range(30)]
        + make_random_graph(1, 40, 25)
    )
    distances = compute_shortest_path_lengths(edges + [edge[::-1] for edge in edges])
    result_df = connected_components(
        create_df(spark, [*edges, edges[0], ("loop", "loop")], EDGES_SCHEMA)
    )
    assert_same_rows(
        result_df, [(node, min(reachable)) for node, reachable in distances.items()]
    )


@pytest.mark.parametrize(
    "edges",
    [
        make_cycle_graph("r", 70) + [("r005", "r030"), ("r001", "r001")],
        make_random_graph(2, 25, 50) + make_path_graph("c", 12),
    ],
    ids=["thin", "dense"],
)
def test_shortest_paths(spark, edges):
    distances = compute_shortest_path_lengths(edges)
    expected = [
        (src, dst, hops)
        for src in distances
        for dst, hops in distances[src].items()
        if hops
    ]
    assert_same_rows(
        compute_shortest_paths(create_df(spark, edges, EDGES_SCHEMA)), expected
    )


@pytest.mark.parametrize("max_task_links", [1000, 20], ids=["in-task", "mixed"])
def test_strongly_connected_components(spark, max_task_links):
    graphs = {
        "rings": make_cycle_graph("a", 30)
        + make_cycle_graph("b", 2)
        + [("a003", "bridge"), ("bridge", "b000")],
        "tangle": make_random_graph(3, 30, 45),
        "small": make_cycle_graph("a", 3) + make_path_graph("c", 3),
    }
    expected = []
    for repo, edges in graphs.items():
        distances = compute_shortest_path_lengths(edges)
        components = {
            node: [other for other in distances[node] if node in distances[other]]
            for node in distances
        }
        expected += [
            (repo, node, min(scc), len(scc))
            for node, scc in components.items()
            if len(scc) > 1
        ]
    assert_same_rows(
        find_strongly_connected_components(
            create_repo_edges_df(spark, graphs), max_task_links
        ),
        expected,
    )


@pytest.mark.parametrize("max_task_links", [1000, 20], ids=["in-task", "mixed"])
def test_nearest_seeds_break_ties_by_name(spark, max_task_links):
    graphs = {
        "tangle": make_random_graph(4, 30, 60),
        "tie": [("t2", "m"), ("t1", "n"), ("m", "end"), ("n", "end")],
        "seedless": make_path_graph("c", 3),
    }
    seeds = [
        (repo, node)
        for repo in ("tangle", "tie")
        for node in ("t1", "t2", "t10", "alone")
    ]
    nearest = {}
    for repo, seed in seeds:
        for node, hops in (
            compute_shortest_path_lengths(graphs[repo]).get(seed, {seed: 0}).items()
        ):
            nearest[repo, node] = min(
                nearest.get((repo, node), (hops, seed)), (hops, seed)
            )

    seeds_df = create_df(spark, seeds, "repo_key STRING, node STRING")
    result_df = find_nearest_seeds(
        create_repo_edges_df(spark, graphs), seeds_df, max_task_links
    )
    assert_same_rows(result_df, [(*node, *best) for node, best in nearest.items()])


def test_distributed_matches_single_task_on_long_cycle_with_hub(spark, monkeypatch):
    monkeypatch.setattr("codecensus.graphs.reach._STEPS_PER_STRIDE", 2)
    monkeypatch.setattr("codecensus.graphs.cycles._STEPS_BEFORE_JUMPS", 2)
    hub_in_edges = [(f"m{i:03}", "hub") for i in range(40)]
    hub_out_edges = [("hub", f"leaf{i}") for i in range(300)]
    edges_df = create_repo_edges_df(
        spark,
        {
            "r": [
                *make_cycle_graph("m", 40),
                *hub_in_edges,
                *hub_out_edges,
                ("leaf7", "hub"),
            ]
        },
    )
    seeds_df = create_df(
        spark, [("r", "m000"), ("r", "m010")], "repo_key STRING, node STRING"
    )

    assert_same_rows(
        find_nearest_seeds(edges_df, seeds_df, 0),
        find_nearest_seeds(edges_df, seeds_df).collect(),
    )
    assert_same_rows(
        find_strongly_connected_components(edges_df, 10),
        find_strongly_connected_components(edges_df).collect(),
    )


def test_distributed_search_traverses_long_path_in_few_steps(spark, monkeypatch):
    step_counter = count()

    def counting_spy(*args):
        next(step_counter)
        return stored_and_measured(*args)

    monkeypatch.setattr("codecensus.graphs.reach._STEPS_PER_STRIDE", 1)
    monkeypatch.setattr("codecensus.graphs.reach.stored_and_measured", counting_spy)
    seeds_df = create_df(spark, [("r", "m000")], "repo_key STRING, node STRING")

    result_df = find_nearest_seeds(
        create_repo_edges_df(spark, {"r": make_path_graph("m", 100)}), seeds_df, 0
    )

    assert_same_rows(
        result_df, [("r", f"m{hops:03}", hops, "m000") for hops in range(100)]
    )
    assert next(step_counter) < 25


def test_distributed_algorithms_handle_disabled_broadcast_and_empty_seeds(
    spark, monkeypatch
):
    monkeypatch.setattr("codecensus.scaling.joins.MAX_BROADCAST_BYTES", 0)
    edges_df = create_repo_edges_df(spark, {"r": make_cycle_graph("m", 3)})
    seeds_df = create_df(spark, [("r", "m000")], "repo_key STRING, node STRING")

    result_df = find_nearest_seeds(edges_df, seeds_df, 0)
    assert_same_rows(
        result_df, [("r", f"m{hops:03}", hops, "m000") for hops in range(3)]
    )
    assert_same_rows(
        find_strongly_connected_components(edges_df, 0),
        [("r", f"m{i:03}", "m000", 3) for i in range(3)],
    )
    assert find_nearest_seeds(edges_df, seeds_df.limit(0), 0).collect() == []


def test_long_import_cycle_does_not_hit_recursion_limit(spark):
    result_df = find_strongly_connected_components(
        create_repo_edges_df(spark, {"r": make_cycle_graph("m", 5000)})
    )
    assert_same_rows(
        result_df.groupBy("first_node", "size").count(), [("m000", 5000, 5000)]
    )


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_dependency_rank_matches_reference_page_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    nodes = {row[0] for row in read_rows(data_dir, "source_files")}
    edges = [row[:2] for row in run_sql(queries.REPO_DEPENDENCY_EDGES_SQL, data_dir)[1]]
    out_degrees, in_degrees = (Counter(endpoints) for endpoints in zip(*edges))

    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_degrees
        )
        contributions = Counter()
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degrees[src]
        base_score = (0.15 + 0.85 * dangling_mass) / len(nodes)
        scores = {node: base_score + 0.85 * contributions[node] for node in nodes}

    expected = [(node, score, in_degrees[node]) for node, score in scores.items()]
    assert_same_rows(queries.repo_dependency_rank(spark, data_dir), expected)
