"""Test the graph queries against brute-force reference implementations."""

import heapq
import itertools
from collections import Counter, defaultdict
from statistics import median_low

import numpy as np
import pytest

from farelake.geo import network
from farelake.operators import graph
from farelake.sources.records import create_dataframe
from tests.builders import make_df, trip
from tests.comparison import to_multiset, get_xy_pairs, running
from tests.stages import measured_stages

QUERIES = (
    network.run_block_flow_rank,
    network.run_pickup_hotspots,
    network.run_fastest_travel_times,
    network.run_travel_communities,
)


@pytest.fixture(scope="module")
def result_of(spark, city):
    with running(spark, QUERIES, city.folder) as get_result:
        yield lambda query: get_result(query).to_pandas()


def test_block_scores_match_reference_pagerank(city, result_of):
    result = result_of(network.run_block_flow_rank)
    node_ids = {block: n for n, block in enumerate(get_xy_pairs(result, "block"))}
    assert len(node_ids) == len(result)
    assert set(node_ids) == {*city.blocks("pickup"), *city.blocks("dropoff")}
    source, target = (
        [node_ids[b] for b in city.blocks(end)] for end in ("pickup", "dropoff")
    )
    pickups = np.bincount(source, minlength=len(node_ids))
    scores = np.full(len(node_ids), 1 / len(node_ids))
    for _ in range(300):
        contributions = 0.85 * np.bincount(
            target, scores[source] / pickups[source], len(node_ids)
        )
        scores = contributions + (1 - contributions.sum()) / len(node_ids)
    assert list(result.pickups) == list(pickups)
    assert list(result.dropoffs) == list(np.bincount(target, minlength=len(node_ids)))
    np.testing.assert_allclose(result.score, scores, rtol=1e-6)


def test_hotspots_match_flood_fill(city, result_of):
    counts = Counter(city.blocks("pickup"))
    busy_blocks = {
        block for block, n in counts.items() if n >= 2 and n * 20_000 >= len(city.trips)
    }
    expected = []
    while busy_blocks:
        component = [min(busy_blocks)]
        busy_blocks.remove(component[0])
        for x, y in component:
            adjacent = busy_blocks & set(
                itertools.product((x - 1, x, x + 1), (y - 1, y, y + 1))
            )
            component += adjacent
            busy_blocks -= adjacent
        pickups = sum(counts[block] for block in component)
        expected += [
            (*b, counts[b], *component[0], len(component), pickups) for b in component
        ]
    result = result_of(network.run_pickup_hotspots)
    assert sorted(result.itertuples(index=False)) == sorted(expected)


def test_travel_times_match_dijkstra(city, result_of):
    durations = defaultdict(lambda: defaultdict(list))
    edges = zip(
        city.cells("pickup"), city.cells("dropoff"), city.trips.seconds, strict=True
    )
    for start, end, seconds in edges:
        durations[start][end].append(seconds)
    pickups = Counter(city.cells("pickup"))
    queue = [(0, 0, min(pickups, key=lambda cell: (-pickups[cell], cell)))]
    costs = {}
    while queue:
        seconds, hops, cell = heapq.heappop(queue)
        if cell not in costs:
            costs[cell] = (seconds, hops)
            for end, edge_durations in durations[cell].items():
                heapq.heappush(
                    queue, (seconds + median_low(edge_durations), hops + 1, end)
                )
    result = result_of(network.run_fastest_travel_times)
    assert sorted(result.itertuples(index=False)) == sorted(
        (*c, *cost) for c, cost in costs.items()
    )


def test_no_single_move_or_merge_improves_community_modularity(city, result_of):
    result = result_of(network.run_travel_communities)
    cells = get_xy_pairs(result, "cell")
    labels = get_xy_pairs(result, "community")
    node_ids = {cell: n for n, cell in enumerate(cells)}
    weights = np.zeros((len(cells), len(cells)))
    for start, end in zip(city.cells("pickup"), city.cells("dropoff"), strict=True):
        if start != end:
            weights[node_ids[start], node_ids[end]] += 1
    weights = weights + weights.T
    degrees = weights.sum(axis=0)
    assert list(result.link_trips) == list(degrees) and degrees.all()
    for label in set(labels):
        assert label == min(cell for cell in cells if labels[node_ids[cell]] == label)

    def one_hot_encode(values: list) -> np.ndarray:
        return np.array(
            [[value == label for label in set(values)] for value in values], float
        )

    modularity_matrix = (
        weights - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()
    membership = one_hot_encode(labels)
    districts = one_hot_encode([(x // 10, y // 10) for x, y in cells])
    community_matrix = membership.T @ modularity_matrix @ membership
    assert (
        np.trace(community_matrix)
        >= np.trace(districts.T @ modularity_matrix @ districts) - 1e-12
    )
    assert 2 * np.triu(community_matrix, 1).max() <= 0.005
    affinity = (modularity_matrix - np.diag(np.diag(modularity_matrix))) @ membership
    assert (
        2 * (affinity.max(axis=1) - (affinity * membership).sum(axis=1)).max() <= 0.005
    )


def test_long_chain_of_adjacent_blocks_forms_one_hotspot(spark):
    lower_row = [(x, 0) for x in range(40)]
    upper_row = [(x, 2) for x in range(40)]
    trips = [
        trip(start=(f"{-74.2 + x / 1000:.3f}", f"{40.6 + y / 1000:.3f}"))
        for x, y in (*lower_row, (40, 1), *upper_row)
    ]
    result = network.pickup_hotspots(make_df(spark, trips * 2))
    hotspots_df = result.select(
        "hotspot_x", "hotspot_y", "hotspot_blocks", "hotspot_pickups"
    )
    assert to_multiset(hotspots_df) == {(-74200, 40600, 81, 162): 81}


def test_graph_queries_handle_single_node(spark):
    trips_df = make_df(spark, [trip(start=(-74, 40.7), end=(-74, 40.7))])
    assert to_multiset(network.block_flow_rank(trips_df)) == {
        (-74000, 40700, 1, 1, 1.0): 1
    }
    assert to_multiset(network.fastest_travel_times(trips_df)) == {
        (-7400, 4070, 0, 0): 1
    }
    assert network.pickup_hotspots(trips_df).isEmpty()
    assert network.travel_communities(trips_df).isEmpty()


def test_every_node_resolves_to_its_chain_head(spark):
    edges = [(node, node - 1) for node in (*range(1, 12), 21)]
    heads_df = graph.find_chain_heads(
        create_dataframe(spark, edges, "node bigint, parent bigint")
    )
    assert dict(heads_df.collect()) == dict.fromkeys(range(1, 12), 0) | {21: 20}


def test_long_chains_resolve_without_full_shuffle_per_iteration(spark, monkeypatch):
    monkeypatch.setattr("farelake.operators.ordering.STRETCH_ROWS", 10_000)
    edges_df = spark.range(7, 50_000).selectExpr("id as node", "id - 7 as parent")
    with measured_stages(spark) as stages:
        heads = graph.find_chain_heads(edges_df).collect()
    assert sorted(heads) == [(node, node % 7) for node in range(7, 50_000)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 4 * len(heads)
