"""Tests for route network reports and graph algorithms against brute-force references."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gatewind.operators.graphs import connected_components, page_rank
from gatewind.plans.schemas import FACT_DEPARTURE
from gatewind.reports import network, queries
from tests.building import at, make_departure, make_df, read_input_rows
from tests.comparing import rows_of

ORIGIN = "airport_origin_dk"
DESTINATION = "airport_destination_dk"


@pytest.fixture(scope="module")
def flown(odd_dir):
    return [
        row
        for row in read_input_rows(odd_dir, "mart_departures")
        if row["cancelled"] == 0
    ]


@pytest.fixture(scope="module")
def hub(odd_dir):
    return {
        row["src_iata_id"]: row["dwh_dk"]
        for row in read_input_rows(odd_dir, "airports")
    }["JFK"]


def make_route_departure(origin, destination, **overrides):
    return make_departure(
        airport_origin_dk=origin, airport_destination_dk=destination, **overrides
    )


def shortest_distances(edges, source):
    distances, previous = {source: 0}, None
    while distances != previous:
        previous = dict(distances)
        for origin, destination, length in edges:
            if origin in distances:
                distances[destination] = min(
                    distances.get(destination, math.inf), distances[origin] + length
                )
    return distances


def solve_pagerank(edges):
    nodes = sorted(
        {node for origin, destination, _ in edges for node in (origin, destination)}
    )
    adjacency = np.zeros((len(nodes), len(nodes)))
    for origin, destination, weight in edges:
        adjacency[nodes.index(destination), nodes.index(origin)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))))
    )


def test_shortest_routes(spark, odd_dir, flown, hub):
    routes = [
        (row[ORIGIN], row[DESTINATION], row["distance"])
        for row in flown
        if row[ORIGIN] != row[DESTINATION] and 0 < (row["distance"] or 0) < math.inf
    ]
    miles = shortest_distances(routes, hub)
    legs = shortest_distances([(*route[:2], 1) for route in routes], hub)
    airports = sorted({airport for route in routes for airport in route[:2]})
    expected = [
        (airport, legs.get(airport), miles.get(airport)) for airport in airports
    ]
    assert rows_of(queries.shortest_routes_from_hub(spark, odd_dir)) == expected


def test_shortest_routes_minimise_miles_and_legs_independently():
    hops = [
        make_route_departure(airport, airport + 1, distance=1.0)
        for airport in range(12)
    ]
    fact_df = make_df(
        FACT_DEPARTURE,
        [
            *hops,
            make_route_departure(0, 12, distance=99.0),
            make_route_departure(13, 0),
        ],
    )
    assert rows_of(network.find_shortest_routes(fact_df, lit(0)))[-2:] == [
        (12, 1, 12),
        (13, None, None),
    ]
    assert set(rows_of(network.find_shortest_routes(fact_df, lit(77)), "min_legs")) == {
        (None,)
    }


def test_earliest_arrivals(spark, odd_dir, flown, hub):
    flights_by_day = defaultdict(list)
    for row in flown:
        if (departure_ts := row["flight_actual_time"]) and (row["air_time"] or 0) > 0:
            arrival_ts = departure_ts + timedelta(minutes=row["air_time"])
            flights_by_day[departure_ts.date()].append(
                (departure_ts, arrival_ts, row[ORIGIN], row[DESTINATION])
            )
    journeys = defaultdict(list)
    for day, flights in flights_by_day.items():
        for departure_ts, arrival_ts, origin, destination in sorted(flights):
            cutoff_ts = departure_ts - timedelta(minutes=45)
            inbound_legs = [
                legs
                for inbound_ts, legs in journeys.get((day, origin), [])
                if inbound_ts <= cutoff_ts
            ]
            if destination != hub and (origin == hub or inbound_legs):
                journeys[day, destination].append(
                    (arrival_ts, 1 if origin == hub else min(inbound_legs) + 1)
                )
    expected = sorted(
        (*key, *map(min, zip(*itineraries))) for key, itineraries in journeys.items()
    )
    assert rows_of(queries.earliest_arrival_from_hub(spark, odd_dir)) == expected


def test_connection_requires_45_minute_layover_on_same_day():
    timetable = [
        (0, 1, "08:00"),
        (1, 2, "09:45"),
        (1, 3, "09:44"),
        (0, 2, "20:00"),
        (2, 4, "12:00"),
        (4, 5, "2024-01-06 08:00"),
    ]
    rows = [
        make_route_departure(*route, flight_actual_time=at(time), air_time=60)
        for *route, time in timetable
    ]
    arrivals = network.find_earliest_arrivals(make_df(FACT_DEPARTURE, rows), lit(0))
    assert rows_of(arrivals.drop("travel_date")) == [
        (1, at("09:00"), 1),
        (2, at("10:45"), 1),
        (4, at("13:00"), 3),
    ]


def test_centrality(spark, odd_dir, flown):
    edges = [
        (row[ORIGIN], row[DESTINATION], 1)
        for row in flown
        if row[ORIGIN] != row[DESTINATION]
    ]
    origins, destinations, _ = zip(*edges)
    ranks = {
        node: pytest.approx(rank, abs=1e-10)
        for node, rank in solve_pagerank(edges).items()
    }
    assert rows_of(queries.airport_centrality(spark, odd_dir)) == [
        (node, origins.count(node), destinations.count(node), rank)
        for node, rank in ranks.items()
    ]


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2, 1)],
        [(1, 2, 3), (2, 1, 5)],
        [(0, 1, 1), *((node, node % 12 + 1, 1) for node in range(1, 13))],
    ],
    ids=["dead end", "shuttle", "long cycle"],
)
def test_page_rank_converges_to_exact_solution(edges):
    ranks = page_rank(make_df("src bigint, dst bigint, weight bigint", edges))
    assert dict(rows_of(ranks)) == pytest.approx(solve_pagerank(edges), abs=1e-10)


def test_airline_components(spark, odd_dir, flown):
    networks = defaultdict(set)
    for row in flown:
        edges = networks[row["airline"], f"{row['flight_scheduled_ts']:%Y-%m}"]
        edges |= {
            (row[ORIGIN], row[DESTINATION], 0),
            (row[DESTINATION], row[ORIGIN], 0),
        }
    expected = []
    for airline_month, edges in networks.items():
        for airport in {edge[0] for edge in edges}:
            reachable = shortest_distances(edges, airport)
            expected.append((*airline_month, airport, min(reachable), len(reachable)))
    assert rows_of(queries.airline_network_components(spark, odd_dir)) == sorted(
        expected
    )


@pytest.mark.usefixtures("each_join_strategy")
def test_connected_components_of_long_path_large_star_and_self_loop():
    path = [(node + 1, node) for node in range(299)]
    star = [(999, node) for node in range(500, 999)]
    components = connected_components(
        make_df("src bigint, dst bigint", [*path, *star, (-1, -1)])
    )
    assert rows_of(components) == [
        (-1, -1, 1),
        *((node, 0, 300) for node in range(300)),
        *((node, 500, 500) for node in range(500, 1000)),
    ]
