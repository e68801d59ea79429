"""Tests for connected components, journeys and stop order on networks with known results."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from tests.support.frames import make_df, values
from transitlake import schemas
from transitlake.analytics import journeys, network
from transitlake.analytics.stop_order import route_stop_order
from transitlake.operators import components, joins
from transitlake.sources.inputs import read_table

EDGE_SCHEMA = "one string, other string"


def make_updates_df(spark, route_stops: list[tuple[str, list]]):
    """Build trip updates from (route, stops), where a stop is an id or (id, arrival time)."""
    rows = []
    for seq, (route, stops) in enumerate(route_stops):
        stop_times = [
            stop if isinstance(stop, tuple) else (stop, None) for stop in stops
        ]
        rows.append(
            (
                seq,
                0,
                f"T{seq}",
                route,
                1,
                [(stop, 0, time) for stop, time in stop_times],
            )
        )
    return make_df(spark, schemas.TRIP_UPDATE, rows)


def test_connected_components_merge_across_tasks_and_iterations(strained, monkeypatch):
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 1)
    nodes = [f"n{index}" for index in Random(3).sample(range(900), 900)]
    chain = nodes[:500]
    star = nodes[500:897]
    pair = nodes[897:899]
    isolated = nodes[899:]
    star_edges = [(star[0], leaf) for leaf in star]
    edges = make_df(
        strained,
        EDGE_SCHEMA,
        [*zip(chain, chain[1:]), *star_edges, pair, isolated * 2] * 2,
    )
    nodes_by_component: dict[str, set[str]] = {}
    for node, component in components.connected_components(edges).collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(isolated),
        set(pair),
        set(star),
        set(chain),
    ]
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_missing_stop_id_does_not_connect_its_neighbors(spark):
    updates = make_updates_df(
        spark, [("R", ["b", "a", "", "c"]), ("R", ["d", None, "e", "c"])]
    )
    stop_components = network.find_stop_components(updates)
    assert values(stop_components, "stop_id", "component_id", "component_size") == [
        ("a", "a", 2),
        ("b", "a", 2),
        ("c", "c", 2),
        ("d", "d", 1),
        ("e", "c", 2),
    ]


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_shortest_paths_use_median_times_and_prefer_fewer_hops(
    strained, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    local = [("a", 100), ("b", 110), ("c", 120), ("d", 130), ("x", 130), ("y", 140)]
    express = [[("a", 100), ("c", 100 + seconds)] for seconds in (1, 20, 20, 900)]
    branch = [("z", 50), ("d", 100), ("e", 105)]
    updates = make_updates_df(
        strained, [("R", stops) for stops in [local, *express, branch]]
    )
    result = journeys.compute_shortest_travel_times(
        updates, make_df(strained, "stop_id string", [("a",)])
    )
    assert values(result, "stop_id", "travel_seconds", "links") == [
        ("a", 0, 0),
        ("b", 10, 1),
        ("c", 20, 1),
        ("d", 30, 2),
        ("e", 35, 3),
    ]


def test_earliest_arrival_uses_transfers_when_faster_than_direct_trip(spark):
    trips = {
        "gone": [("a", 99), ("d", 101)],
        "direct": [("a", 100), ("d", 900)],
        "first": [("a", 110), ("b", 120), ("level", 110)],
        "second": [("b", 120), ("c", 130)],
        "third": [("behind", 135), ("c", 140), ("d", 150)],
    }
    rows = [
        (trip, "R", None, stop, 0, time)
        for trip, stops in trips.items()
        for stop, time in stops
    ]
    origin = make_df(spark, "stop_id string", [("a",)])
    result = journeys.compute_earliest_arrivals(
        make_df(spark, schemas.STOP_ROW, rows), origin, start=100
    )
    assert dict(values(result, "stop_id", "travel_seconds")) == {
        "a": 0,
        "b": 20,
        "c": 30,
        "d": 50,
    }


def test_stop_order_is_inferred_from_partial_and_noisy_lists(spark):
    outbound, inbound = list("qbzdaf"), list("fxzyq")
    stop_lists = [outbound[start:] for start in range(6)] * 30
    stop_lists += [inbound[start:] for start in range(5)] * 20
    skip_stop = list("qbaf")
    short_turn = list("qbz")
    diverted = list("mn")
    stop_lists += [skip_stop] * 8 + [short_turn] * 40 + [diverted] * 3
    stop_lists += [list("kqbzdaqbzdaf"), [], [None]]
    result = route_stop_order(
        make_updates_df(spark, [("R", stops) for stops in stop_lists])
    )
    assert set("kmn") <= set(values(result.where("is_rare"), "stop_id"))
    assert values(
        result.where("NOT is_rare"), "direction_no", "stop_no", "stop_id"
    ) == [
        (direction, stop_no, stop)
        for direction, stops in enumerate([outbound, inbound])
        for stop_no, stop in enumerate(stops, 1)
    ]


def test_terminal_also_visited_mid_route_is_ordered_last(spark):
    result = route_stop_order(make_updates_df(spark, [("R", list("abcb"))]))
    assert values(result, "stop_no", "stop_id") == [(1, "a"), (2, "c"), (3, "b")]


def test_stop_order_distinguishes_branches_from_diversions(spark):
    route_trips = (
        [("R", list("abc"))] * 16 + [("R", list("abd"))] * 2 + [("R", list("xyz"))] * 2
    )
    result = route_stop_order(
        make_updates_df(spark, route_trips + [("Q", list("xyz"))] * 20)
    )
    assert set(values(result, "route_id", "terminal_stop", "is_diversion")) == {
        ("R", "c", False),
        ("R", "d", False),
        ("R", "z", True),
        ("Q", "z", False),
    }


def test_stop_order_is_complete_for_long_merging_branching_and_circular_routes(spark):
    patterns = {
        "long": [[f"s{index}" for index in range(120)]],
        "merging": [list("abxyz")] * 13 + [list("cdxyz")] * 12,
        "fanning": [["hub", "trunk", f"end{index}"] for index in range(21)],
        "circle": [list("ABCDEA"), list("AEDCBA")],
        "shuttle": [list("pq"), list("qp")],
        "single": [["only"]],
    }
    runs = [
        (route, stops) for route, variants in patterns.items() for stops in variants
    ]
    route_stops = [
        (route, stops[start:]) for route, stops in runs for start in range(len(stops))
    ]
    route_stops += [
        ("short lists", list("mnopqrs")[start : start + 3]) for start in range(7)
    ]
    directions = defaultdict(list)
    for row in (
        route_stop_order(make_updates_df(spark, route_stops))
        .orderBy("stop_no")
        .collect()
    ):
        directions[row.route_id, row.direction_no].append(row.stop_id)
    expected = {(route, *stops[route == "circle" :]) for route, stops in runs}
    assert {(route, *stops) for (route, _), stops in directions.items()} == expected | {
        ("short lists", *"mnopqrs")
    }


def test_path_filter_keeps_only_paths_serving_given_stops(spark):
    rows = [(1, 0, "a"), (1, 0, "b"), (1, 1, "c"), (2, 0, "d")]
    paths = make_df(spark, "seq long, stretch int, from_stop string", rows)
    result = journeys._filter_paths_by_stops(
        paths, make_df(spark, "stop_id string", [("b",)])
    )
    assert values(result, "from_stop") == ["a", "b"]


def test_inferred_stop_order_generalizes_to_later_batches(spark, sample_dir):
    updates = read_table(spark, sample_dir, "trip_updates").where("route_id != ''")
    inferred_order = route_stop_order(updates.where("batch_no < 8")).where(
        "NOT is_rare"
    )
    stops = values(inferred_order, "route_id", "direction_no", "stop_no", "stop_id")
    edges = {
        (src[0], src[3], dst[3]) for src, dst in pairwise(stops) if src[:2] == dst[:2]
    }
    holdout = (
        updates.where("batch_no >= 8")
        .select("route_id", "stop_time_updates.stop_id")
        .collect()
    )
    hits = [
        (route, *pair) in edges
        for route, ids in holdout
        for pair in pairwise(ids or [])
    ]
    assert sum(hits) / len(hits) > 0.95
