"""DuckDB SQL equivalents of the network jobs, iterating one edge at a time to a fixed point."""

from transitlake.plans.shared_sql import (
    CALLS,
    MAX_PROCESSING_TIME,
    entries,
    nearest_rank,
)

# Label each node with the minimum node ID in its connected component.
# Requires `nodes(node)` and `links(a, b)`, with every edge listed in both directions.
_COMPONENT_LABELS_CTE = """labels(node, label) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT b, min(changed.label)
    FROM labels AS changed JOIN links ON a = changed.node
    JOIN recurring.labels AS known ON known.node = b
    WHERE changed.label < known.label GROUP BY b
)"""

_ADJACENT_STOPS = f"""(
    SELECT e AS here, lead(e) OVER (PARTITION BY seq ORDER BY stop_pos) AS there
    FROM {entries("(SELECT DISTINCT * FROM trip_updates)")})"""

STOP_NETWORK_COMPONENTS = f"""
WITH RECURSIVE pairs AS (SELECT DISTINCT here.stop_id AS a, there.stop_id AS b FROM {_ADJACENT_STOPS}),
nodes AS (SELECT DISTINCT a AS node FROM pairs WHERE a <> ''),
links AS (SELECT unnest([a, b]) AS a, unnest([b, a]) AS b FROM pairs WHERE a <> '' AND b <> ''),
{_COMPONENT_LABELS_CTE}
SELECT node AS stop_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
FROM labels
"""

DELAY_INCIDENTS = f"""
WITH RECURSIVE nodes AS (
    SELECT *, row_number() OVER (ORDER BY stop_arrival_time, route_id, trip_id, stop_id) AS node
    FROM {CALLS} WHERE arrival_delay > 300
), links AS (
    SELECT x.node AS a, y.node AS b FROM nodes AS x JOIN nodes AS y USING (stop_id)
    WHERE abs(x.stop_arrival_time - y.stop_arrival_time) <= 600
    UNION
    SELECT x.node, y.node FROM nodes AS x JOIN nodes AS y USING (route_id, trip_id)
    WHERE abs(x.stop_arrival_time - y.stop_arrival_time) <= 600
), {_COMPONENT_LABELS_CTE}
SELECT arg_min(route_id, node) AS first_route, arg_min(trip_id, node) AS first_trip,
       arg_min(stop_id, node) AS first_stop, min(stop_arrival_time) AS started_at,
       max(stop_arrival_time) AS ended_at, count(*) AS late_arrivals,
       count(DISTINCT (route_id, trip_id)) AS trips, count(DISTINCT stop_id) AS stops,
       count(DISTINCT route_id) AS routes, max(arrival_delay) AS max_delay
FROM nodes JOIN labels USING (node) GROUP BY label
"""

SHORTEST_TRAVEL_TIMES = f"""
WITH RECURSIVE adjacent AS {_ADJACENT_STOPS},
hops AS (
    SELECT here.stop_id AS a, there.stop_id AS b, there.arrival_time - here.arrival_time AS duration
    FROM adjacent
    WHERE a <> '' AND b <> '' AND a <> b AND here.arrival_time >= 1
      AND there.arrival_time > here.arrival_time AND there.arrival_time <= 9999999999
), edges AS (
    SELECT a, b, {nearest_rank("duration", "0.5")} AS length FROM hops GROUP BY a, b
), origin AS (
    SELECT here.stop_id FROM adjacent WHERE here.stop_id <> ''
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), best(stop_id, cost) USING KEY (stop_id) AS (
    SELECT stop_id, CAST([0, 0] AS BIGINT[]) FROM origin
    UNION ALL
    SELECT b, min([changed.cost[1] + length, changed.cost[2] + 1]) AS offer
    FROM best AS changed JOIN edges ON a = changed.stop_id
    LEFT JOIN recurring.best AS known ON known.stop_id = b
    GROUP BY b, known.cost HAVING known.cost IS NULL OR offer < known.cost
)
SELECT (FROM origin) AS origin_stop, stop_id, cost[1] AS travel_seconds,
       CAST(cost[2] AS INT) AS links
FROM best
"""

EARLIEST_ARRIVALS = f"""
WITH RECURSIVE c AS {CALLS},
origins AS (SELECT stop_id FROM c GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5),
best(origin_stop, stop_id, earliest_arrival) USING KEY (origin_stop, stop_id) AS (
    SELECT stop_id, stop_id, {MAX_PROCESSING_TIME} - 3600 FROM origins
    UNION ALL
    SELECT changed.origin_stop, alight.stop_id, min(alight.stop_arrival_time)
    FROM best AS changed
    JOIN c AS board
      ON board.stop_id = changed.stop_id AND board.stop_arrival_time >= changed.earliest_arrival
    JOIN c AS alight ON alight.route_id = board.route_id AND alight.trip_id = board.trip_id
     AND alight.stop_arrival_time > board.stop_arrival_time
    LEFT JOIN recurring.best AS known
      ON known.origin_stop = changed.origin_stop AND known.stop_id = alight.stop_id
    WHERE known.stop_id IS NULL OR alight.stop_arrival_time < known.earliest_arrival
    GROUP BY 1, 2
)
SELECT *, earliest_arrival - ({MAX_PROCESSING_TIME} - 3600) AS travel_seconds FROM best
"""
