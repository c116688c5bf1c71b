"""Tests that the graph jobs match reference implementations of standard algorithms."""

import heapq
import math
import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from skyledger.operators import components
from skyledger.operators.pagerank import pagerank
from skyledger.plans import network
from skyledger.plans.companions import travel_parties
from skyledger.plans.identity import passenger_identities
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, read_table_rows


def read_edges(data_dir: str) -> list[tuple]:
    flights = read_table_rows(data_dir, "flights")
    return [
        (a, b, airline)
        for _, a, b, airline, *_ in flights
        if None not in (a, b) and a != b
    ]


def exact_pagerank(edges: list[tuple]) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, *_ in edges:
        transitions[index[target], index[source]] += 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def dijkstra(adjacency: dict, source: str) -> dict:
    distances, queue = {}, [(0, source)]
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for target, weight in adjacency.get(node, []):
                heapq.heappush(queue, (distance + weight, target))
    return distances


def test_airport_pagerank_matches_exact_solution(spark, data_dir):
    edges = read_edges(data_dir)
    ranks = collect_rows(network.airport_pagerank(spark, data_dir))
    scores = {code: score for code, score, _ in ranks}
    assert scores == pytest.approx(exact_pagerank(edges), rel=1e-6)
    assert Counter({code: count for code, _, count in ranks}) == Counter(
        edge[0] for edge in edges
    )


def test_pagerank_converges_on_long_directed_cycle(spark):
    edges = [(i, (i + 1) % 40, 1) for i in range(40)] + [
        (100 + i, 0, 1) for i in range(30)
    ]
    ranks_df = pagerank(
        spark.createDataFrame(edges, "source int, target int, weight bigint")
    )
    scores = dict(collect_rows(ranks_df.select("node", "score")))
    assert scores == pytest.approx(exact_pagerank(edges), rel=1e-6)


def test_fewest_legs_between_all_airports(spark, data_dir):
    adjacency = brute_force.group_by_key(
        {(a, (b, 1)) for a, b, _ in read_edges(data_dir)}
    )
    expected = [
        (source, target, legs)
        for source in adjacency
        for target, legs in dijkstra(adjacency, source).items()
        if target != source
    ]
    assert_same_rows(network.fewest_legs(spark, data_dir), expected)


def test_shortest_distances_from_each_hub(spark, data_dir):
    latest_coords = {
        row[1]: row[5:] for row in sorted(read_table_rows(data_dir, "airports"))
    }
    coords = {
        code: point
        for code, point in latest_coords.items()
        if None not in point and math.isfinite(sum(point))
    }
    valid_edges = [
        edge for edge in read_edges(data_dir) if edge[0] in coords and edge[1] in coords
    ]
    expected = []
    for airline, edges in brute_force.group_by_key(
        (carrier, (a, b)) for a, b, carrier in valid_edges
    ).items():
        departures = Counter(a for a, _ in edges)
        hub = min(departures, key=lambda code: (-departures[code], code))
        adjacency = brute_force.group_by_key(
            (a, (b, math.dist(coords[a], coords[b]))) for a, b in edges
        )
        expected += [
            (airline, target, hub, float(distance))
            for target, distance in dijkstra(adjacency, hub).items()
        ]
    expected = [row for row in expected if row[0] is not None]
    assert_same_rows(network.shortest_route_distances(spark, data_dir), expected)


def test_travel_parties_are_connected_components_of_joint_bookings(spark, data_dir):
    tickets = [
        ticket
        for ticket in read_table_rows(data_dir, "tickets")
        if ticket[2] is not None
    ]
    passengers_by_booking = brute_force.group_by_key(
        (
            seq if None in (flight_number, issued_at) else (flight_number, issued_at),
            passenger_id,
        )
        for seq, flight_number, passenger_id, _, _, issued_at in tickets
    )
    parties = {
        min(party): party
        for party in brute_force.connected_components(passengers_by_booking.values())
    }
    expected = [
        (member, party_id, len(party))
        for party_id, party in parties.items()
        for member in party
    ]
    assert_same_rows(travel_parties(spark, data_dir), expected)


def test_identities_are_connected_components_of_shared_match_keys(spark, data_dir):
    id_by_seq, match_keys = {}, []
    for seq, passenger_id, first_name, last_name, birth_date in read_table_rows(
        data_dir, "passengers"
    ):
        id_by_seq[seq] = passenger_id
        person_key = (
            brute_force.birth_date(birth_date),
            brute_force.normalize_name(first_name),
            brute_force.normalize_name(last_name),
        )
        match_keys.append((seq if passenger_id is None else passenger_id, seq))
        match_keys.append((person_key if all(person_key) else seq, seq))
    expected = []
    for seqs in brute_force.connected_components(
        brute_force.group_by_key(match_keys).values()
    ):
        summary = min(seqs), len(seqs), len({id_by_seq[seq] for seq in seqs} - {None})
        expected += [(seq, *summary) for seq in seqs]
    assert_same_rows(passenger_identities(spark, data_dir), expected)


def test_skewed_star_graph_converges_in_one_pass(spark, monkeypatch):
    leaders_spy = Mock(wraps=components._leaders)
    monkeypatch.setattr(components, "_leaders", leaders_spy)
    edges_df = spark.range(50_000).selectExpr("id AS a", "777L AS b")
    labelled_df = components.with_component(spark.range(50_000), "id", edges_df)
    assert_same_rows(labelled_df.groupBy("component").count(), [(0, 50_000)])
    assert leaders_spy.call_count == 1


def test_long_path_graph_forms_single_component(spark):
    path_nodes = random.Random(3).sample(range(5, 2005), 2000)
    edges_df = spark.createDataFrame(
        list(zip(path_nodes, path_nodes[1:])), "a bigint, b bigint"
    )
    labelled_df = components.with_component(spark.range(2005), "id", edges_df)
    assert_same_rows(labelled_df, [(node, min(node, 5)) for node in range(2005)])
