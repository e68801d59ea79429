"""Infer each route's directions and stop order from messages, since no timetable is loaded.

Spark aggregates the stop lists into counts of (previous, current, next) stop triples, so the data
per route scales with its graph rather than its message count. Directions are built by starting at
the most frequent edges and following the most frequent triples. Including the previous stop
distinguishes the two directions of a loop. Every stop with an ID is returned; low support is
flagged, never filtered out.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema

from transitlake.functions.ids import named
from transitlake.operators.joins import join_lookup
from transitlake.schemas import BOOLEAN, INT, LONG, STRING, struct_of
from transitlake.sources.storage import checkpoint

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A stop is flagged as rare below this share of the stop list count expected for its position.
_RARE_SHARE = 0.05
# A direction is flagged as a diversion if its support is below this share of the route's busiest
# direction and its terminal is mainly served by another route.
_DIVERSION_SHARE = 0.25

_PLACE = struct_of(
    route_id=STRING,
    direction_no=INT,
    stop_no=INT,
    stop_id=STRING,
    terminal_stop=STRING,
    lists=LONG,
    direction_lists=LONG,
    is_rare=BOOLEAN,
    busiest_lists=LONG,
)

# Two consecutive stops. None marks the start or end of a stop list.
_Edge = tuple[str | None, str | None]


def route_stop_order(updates: DataFrame) -> DataFrame:
    """Return each route's directions, numbered busiest first, with their stops in travel order.

    Each branch is a separate direction. `direction_lists` counts the stop lists containing the
    direction's most frequent distinguishing edge, and `lists` those supporting a stop's position.
    `is_rare` flags stops with low support, and `is_diversion` trips diverted onto another route.
    """

    def infer_route(triples: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_infer_stop_positions(triples)), to_arrow_schema(_PLACE)
        )

    positions = checkpoint(
        _count_stop_triples(updates)
        .groupBy("route_id")
        .applyInArrow(infer_route, _PLACE)
    )
    terminal_support = positions.groupBy("terminal_stop").agg(
        expr("max(direction_lists) AS most")
    )
    is_minor = f"direction_lists < {_DIVERSION_SHARE} * busiest_lists"
    return join_lookup(positions, terminal_support, ["terminal_stop"]).selectExpr(
        "* EXCEPT (busiest_lists, most)",
        f"{is_minor} AND 2 * direction_lists < most AS is_diversion",
    )


def _count_stop_triples(updates: DataFrame) -> DataFrame:
    """Count (previous, current, next) stop triples per route. A missing stop ID splits a list."""
    return (
        updates.where(named("route_id"))
        .selectExpr("route_id", "stop_time_updates.stop_id AS ids")
        .selectExpr("*", "posexplode(ids) AS (stop_pos, stop_id)")
        .where(named("stop_id"))
        .groupBy(
            "route_id",
            expr("nullif(get(ids, stop_pos - 1), '') AS from_stop"),
            "stop_id",
            expr("nullif(get(ids, stop_pos + 1), '') AS to_stop"),
        )
        .agg(expr("count(*) AS lists"))
    )


class _RouteGraph:
    """A route's weighted edges, with forward and backward transition counts for each."""

    def __init__(self, triples: Iterable[dict]):
        self.lists: Counter[_Edge] = Counter()
        self._forwards = defaultdict(Counter)
        self._backwards = defaultdict(Counter)
        for triple in triples:
            from_stop = triple["from_stop"]
            stop = triple["stop_id"]
            to_stop = triple["to_stop"]
            self.lists[stop, to_stop] += triple["lists"]
            self._forwards[from_stop, stop][to_stop] += triple["lists"]
            self._backwards[to_stop, stop][from_stop] += triple["lists"]

    def directions(self) -> Iterator[tuple[int, list[_Edge]]]:
        """Yield the support and edges of each direction, with one outgoing edge per stop.

        An edge seeds a new direction unless an earlier direction has both stops in that order
        (e.g. skipped stops). A single back edge to a known stop (e.g. a stop listed twice) does
        not seed one either.
        """
        stop_positions: dict[str, dict[int, int]] = defaultdict(dict)

        def is_new(edge: _Edge) -> bool:
            src_positions = stop_positions[edge[0]]
            dst_positions = stop_positions[edge[1] or edge[0]]
            return not any(
                dst_positions.get(direction, -1) >= pos
                for direction, pos in src_positions.items()
            )

        edges_by_support = sorted(
            self.lists, key=lambda x: (x[1] is None, -self.lists[x], str(x))
        )
        for direction, seed in enumerate(edges_by_support):
            if not is_new(seed):
                continue
            edges = list(pairwise([*self._line_through(seed), None]))
            all_known = all(stop_positions[stop] for stop, _ in edges)
            if all_known and len(edges) > 2 and sum(map(is_new, edges)) == 1:
                continue
            last_positions = list(
                {stop: pos for pos, (stop, _) in enumerate(edges)}.values()
            )
            edges = [edges[pos] for pos in sorted(last_positions)]
            for pos, (stop, _) in enumerate(edges):
                stop_positions[stop][direction] = pos
            yield self.lists[seed], edges

    def _line_through(self, seed: _Edge) -> list[str]:
        if seed[1] is None:
            return [seed[0]]
        forward_path = list(seed)
        backward_path = list(reversed(seed))
        visited = {seed}
        # Stop lists can start anywhere, so starts are down-weighted. An end marks the terminal.
        while (stop := _most_likely_next_stop(self._forwards, forward_path, 1)) and (
            forward_path[-1],
            stop,
        ) not in visited:
            visited.add((forward_path[-1], stop))
            forward_path.append(stop)
        while (
            stop := _most_likely_next_stop(self._backwards, backward_path, _RARE_SHARE)
        ) and ((stop, backward_path[-1]) not in visited):
            visited.add((stop, backward_path[-1]))
            backward_path.append(stop)
        return [*reversed(backward_path), *forward_path[2:]]


def _most_likely_next_stop(
    transitions: dict[_Edge, Counter], path: list[str], end_weight: float
) -> str | None:
    """Return the most frequent next stop, or None if the weighted count of path ends is higher."""
    counts = transitions[path[-2], path[-1]]
    return max(
        counts,
        key=lambda stop: (counts[stop] * (1 if stop else end_weight), stop or ""),
    )


def _infer_stop_positions(triples: pa.Table) -> Iterator[dict]:
    route_id = triples["route_id"][0].as_py()
    graph = _RouteGraph(triples.to_pylist())
    directions = sorted(graph.directions(), key=lambda direction: -direction[0])
    max_support = directions[0][0]
    for direction_no, (support, edges) in enumerate(directions):
        for stop_no, edge in enumerate(edges, 1):
            # Lists contain only the remaining stops, so early stops appear in fewer of them.
            expected = support * stop_no / len(edges)
            is_rare = (
                min(graph.lists[edge] / expected, support / max_support) < _RARE_SHARE
            )
            position = (
                route_id,
                direction_no,
                stop_no,
                edge[0],
                edges[-1][0],
                graph.lists[edge],
            )
            yield dict(zip(_PLACE.names, (*position, support, is_rare, max_support)))
