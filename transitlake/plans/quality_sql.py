"""DuckDB SQL equivalents of the data quality jobs."""

from transitlake.plans.shared_sql import (
    DATED_UPDATES,
    PREDICTION_SELECT_LIST,
    entries,
    latest,
)

LATE_MESSAGE_REPORT = f"""
WITH marked AS (
    SELECT *, max(trip_timestamp) OVER (PARTITION BY route_id, trip_id ORDER BY seq
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM {DATED_UPDATES}
)
SELECT route_id, count(*) AS messages,
       count(*) FILTER (trip_timestamp < mark) AS late_messages,
       count(*) FILTER (trip_timestamp = mark) AS tied_messages,
       count(DISTINCT trip_id) FILTER (trip_timestamp < mark) AS late_trips,
       max(mark - trip_timestamp) FILTER (trip_timestamp < mark) AS max_lateness
FROM marked GROUP BY route_id
"""

MESSAGE_QUALITY_BY_ROUTE = f"""
WITH m AS (SELECT DISTINCT * FROM trip_updates),
timed AS (
    SELECT seq, stop_pos, e, nullif(e.stop_id, '') AS name,
           CASE WHEN e.arrival_time BETWEEN 1 AND 9999999999 THEN e.arrival_time END AS good
    FROM {entries("m")}
), lists AS (
    SELECT seq, bool_or(name IS NULL) AS unnamed, count(name) > count(DISTINCT name) AS repeated,
           count(e.arrival_time) > count(good) AS bad, bool_or(good < highest) AS backward
    FROM (SELECT *, max(good) OVER (PARTITION BY seq ORDER BY stop_pos) AS highest FROM timed)
    GROUP BY seq
)
SELECT nullif(route_id, '') AS route_id, count(*) AS messages,
       count(*) FILTER (trip_id IS NULL OR trip_id = '') AS no_trip,
       count(*) - count(*) FILTER (trip_timestamp BETWEEN 1 AND 9999999999) AS bad_timestamp,
       count(*) FILTER (lists.seq IS NULL) AS no_stops,
       count(*) FILTER (unnamed) AS unnamed_stop, count(*) FILTER (repeated) AS repeated_stop,
       count(*) FILTER (bad) AS bad_arrival, count(*) FILTER (backward) AS backward_times
FROM m LEFT JOIN lists ON m.seq = lists.seq GROUP BY 1
"""

REROUTED_TRIPS = f"""
SELECT seq, trip_id, trip_timestamp AS changed_at, lag(route_id) OVER w AS from_route,
       route_id AS to_route
FROM {DATED_UPDATES} WHERE route_id IS NOT NULL
WINDOW w AS (PARTITION BY trip_id ORDER BY trip_timestamp, seq)
QUALIFY from_route <> to_route AND trip_timestamp - lag(trip_timestamp) OVER w <= 10800
"""

SKIPPED_STOPS = f"""
WITH m AS (SELECT * FROM {DATED_UPDATES} WHERE len(stop_time_updates) > 0),
pairs AS (
    SELECT seq, trip_id, route_id, trip_timestamp, lag(seq) OVER w AS previous_seq FROM m
    WINDOW w AS (PARTITION BY trip_id ORDER BY trip_timestamp, seq)
    QUALIFY trip_timestamp - lag(trip_timestamp) OVER w <= 10800
), listed AS (
    SELECT seq, stop_pos, e.stop_id, e.arrival_time FROM {entries("m")} WHERE e.stop_id <> ''
    QUALIFY row_number() OVER (PARTITION BY seq, e.stop_id ORDER BY stop_pos) = 1
)
SELECT pairs.seq, was.stop_id, trip_id, route_id, trip_timestamp AS noticed_at,
       was.arrival_time AS last_prediction
FROM pairs JOIN listed AS was ON was.seq = previous_seq
LEFT JOIN listed AS still ON still.seq = pairs.seq AND still.stop_id = was.stop_id
QUALIFY still.seq IS NULL
    AND count(still.seq) OVER (PARTITION BY pairs.seq ORDER BY was.stop_pos) > 0
"""

BRONZE_SILVER_RECONCILE = f"""
WITH x AS (
    SELECT {PREDICTION_SELECT_LIST}
    FROM {latest(entries("stored_trips"), "route_id, trip_id, e.stop_id", "stop_pos")}
)
SELECT x.route_id, x.trip_id, x.stop_id,
       CASE WHEN s.trip_id IS NULL THEN 'missing'
            WHEN x.event_time IS DISTINCT FROM s.event_time THEN 'version_differs'
            WHEN x.arrival_delay IS DISTINCT FROM s.arrival_delay
              OR x.stop_arrival_time IS DISTINCT FROM s.stop_arrival_time THEN 'values_differ'
       END AS finding,
       x.event_time AS expected_event_time, s.event_time AS stored_event_time
FROM x LEFT JOIN stored_stops AS s
  ON x.trip_id = s.trip_id AND x.route_id IS NOT DISTINCT FROM s.route_id
 AND x.stop_id IS NOT DISTINCT FROM s.stop_id
WHERE finding IS NOT NULL
UNION ALL
SELECT route_id, trip_id, stop_id, 'orphan', NULL, event_time
FROM stored_stops AS s ANTI JOIN stored_trips AS t
  ON t.trip_id = s.trip_id AND t.route_id IS NOT DISTINCT FROM s.route_id
"""
