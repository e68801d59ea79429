"""DuckDB SQL equivalents of the service reports."""

from transitlake.plans.shared_sql import (
    CALLS,
    DATED_UPDATES,
    ENTITIES,
    MAX_PROCESSING_TIME,
    entries,
    latest,
    nearest_rank,
)

_VISIT_ENTRIES = f"""(
    WITH stepped AS (
        SELECT trip_id, route_id, trip_timestamp, e.stop_id, e.arrival_time, e.arrival_delay,
               row_number() OVER w AS n, trip_timestamp - lag(trip_timestamp) OVER w AS pause,
               e.arrival_time <> lag(e.arrival_time) OVER w AS revised
        FROM {entries(DATED_UPDATES)}
        WHERE e.stop_id <> '' AND e.arrival_time BETWEEN 1 AND 9999999999
        WINDOW w AS (PARTITION BY trip_id, e.stop_id ORDER BY trip_timestamp, seq, stop_pos)
    )
    SELECT *, count(*) FILTER (pause > 10800) OVER w AS visit
    FROM stepped WINDOW w AS (PARTITION BY trip_id, stop_id ORDER BY n))"""

OBSERVED_ARRIVALS = f"""
SELECT trip_id, stop_id, max(trip_timestamp) AS last_seen, last(route_id ORDER BY n) AS route_id,
       last(arrival_time ORDER BY n) AS arrival_time,
       last(arrival_delay ORDER BY n) AS arrival_delay,
       count(*) AS predictions, min(trip_timestamp) AS first_seen,
       first(arrival_time ORDER BY n) AS first_prediction,
       CAST(len(list_filter(list(revised ORDER BY n)[2:], lambda x: x)) AS BIGINT) AS revisions
FROM {_VISIT_ENTRIES} GROUP BY trip_id, stop_id, visit
"""

ON_TIME_ROLLUP = f"""
WITH dated AS (
    SELECT route_id, arrival_delay,
           CAST(timezone('America/New_York', to_timestamp(arrival_time)) AS DATE) AS service_date
    FROM ({OBSERVED_ARRIVALS}) WHERE route_id IS NOT NULL AND arrival_delay IS NOT NULL
)
SELECT ['route_day', 'route', 'day', 'all'][grouping(route_id, service_date) + 1] AS grain,
       route_id, service_date, count(*) AS arrivals,
       count(*) FILTER (arrival_delay < -60) AS early,
       count(*) FILTER (arrival_delay BETWEEN -60 AND 300) AS on_time,
       count(*) FILTER (arrival_delay > 300) AS late, on_time / arrivals AS on_time_share
FROM dated GROUP BY CUBE (route_id, service_date) HAVING count(*) > 0
"""

PREDICTION_ERROR_BY_HORIZON = f"""
WITH judged AS (
    SELECT route_id, arrival_time - trip_timestamp AS horizon,
           first(arrival_time) OVER w - arrival_time AS miss
    FROM {_VISIT_ENTRIES} WINDOW w AS (PARTITION BY trip_id, stop_id, visit ORDER BY n DESC)
    QUALIFY row_number() OVER w > 1
)
SELECT route_id,
       list_max(list_filter([0, 5, 10, 20, 40], lambda x: x * 60 <= horizon)) AS horizon_minutes,
       count(*) AS predictions, avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
       avg(CAST(abs(miss) <= 60 AS INT)) AS within_minute_share
FROM judged WHERE horizon >= 0 GROUP BY 1, 2
"""

_FEED_STOP_LISTS = f"(SELECT *, item.trip_update.stop_time_update AS stop_time_updates FROM {ENTITIES})"

STOP_DWELL_TIMES = f"""
WITH timed AS (
    SELECT polled_at, poll_id, entity_pos, stop_pos, item.trip_update.trip.trip_id AS trip_id,
           e.stop_id, e.arrival.time // 86400 AS day, e.departure.time - e.arrival.time AS stay,
           CASE WHEN stay >= 0 THEN stay END AS dwell
    FROM {entries(_FEED_STOP_LISTS)}
    WHERE trip_id <> '' AND e.stop_id <> '' AND e.arrival.time BETWEEN 1 AND 9999999999
      AND e.departure.time BETWEEN 1 AND 9999999999
)
SELECT stop_id, count(*) AS visits, count(*) FILTER (stay < 0) AS negative_dwells,
       avg(dwell) AS mean_dwell, {nearest_rank("dwell", "0.5")} AS median_dwell,
       max(dwell) AS max_dwell
FROM {latest("timed", "trip_id, stop_id, day", "polled_at, poll_id, entity_pos, stop_pos")}
GROUP BY stop_id
"""

ROUTE_HOURLY_DELAY = f"""
SELECT route_id, stop_arrival_time // 3600 * 3600 AS hour_start, count(*) AS arrivals,
       count(DISTINCT trip_id) AS trips, avg(arrival_delay) AS mean_delay,
       {nearest_rank("arrival_delay", "0.5")} AS median_delay,
       {nearest_rank("arrival_delay", "0.9")} AS p90_delay, max(arrival_delay) AS max_delay
FROM {CALLS} WHERE arrival_delay IS NOT NULL GROUP BY 1, 2
"""

WORST_STOPS_PER_ROUTE = f"""
WITH per_stop AS (
    SELECT route_id, stop_id, count(*) AS arrivals,
           count(*) FILTER (arrival_delay > 300) AS late_arrivals, avg(arrival_delay) AS mean_delay
    FROM {CALLS} WHERE arrival_delay IS NOT NULL GROUP BY ALL
)
SELECT route_id, CAST(row_number() OVER w AS INT) AS place, * EXCLUDE (route_id) FROM per_stop
WINDOW w AS (PARTITION BY route_id ORDER BY mean_delay DESC, arrivals DESC, stop_id)
QUALIFY place <= 5
"""

ARRIVAL_BOARD = f"""
SELECT stop_id, CAST(row_number() OVER w AS INT) AS place, route_id, trip_id, stop_arrival_time,
       arrival_delay, stop_arrival_time - {MAX_PROCESSING_TIME} AS wait_seconds
FROM {CALLS} WHERE stop_arrival_time >= {MAX_PROCESSING_TIME}
WINDOW w AS (PARTITION BY stop_id ORDER BY stop_arrival_time, route_id, trip_id)
QUALIFY place <= 3
"""

_HEADWAYS = f"""(
    SELECT *, lag(trip_id) OVER w AS leader_trip,
           stop_arrival_time - lag(stop_arrival_time) OVER w AS headway
    FROM {CALLS} WINDOW w AS (PARTITION BY route_id, stop_id ORDER BY stop_arrival_time, trip_id)
    QUALIFY headway <= 3600)"""

STOP_HEADWAYS = f"""
SELECT route_id, stop_id, count(*) AS headways, avg(headway) AS mean_headway,
       max(headway) AS max_headway,
       sum(headway * headway) / nullif(2 * sum(headway), 0) AS expected_wait
FROM {_HEADWAYS} GROUP BY ALL
"""

BUNCHED_TRIPS = f"""
WITH usual AS (
    SELECT route_id, stop_id, {nearest_rank("headway", "0.5")} AS typical
    FROM {_HEADWAYS} GROUP BY 1, 2
)
SELECT route_id, leader_trip, trip_id AS follower_trip, count(DISTINCT stop_id) AS bunched_stops,
       min(headway) AS min_headway, min(stop_arrival_time) AS first_bunched_at
FROM {_HEADWAYS} JOIN usual USING (route_id, stop_id) WHERE 4 * headway < typical GROUP BY ALL
"""

SEGMENT_TRAVEL_TIMES = f"""
WITH moves AS (
    SELECT route_id, lag(stop_id) OVER w AS from_stop, stop_id AS to_stop,
           stop_arrival_time - lag(stop_arrival_time) OVER w AS duration,
           CAST(arrival_delay AS BIGINT) - lag(arrival_delay) OVER w AS gain
    FROM {CALLS} WINDOW w AS (PARTITION BY route_id, trip_id ORDER BY stop_arrival_time, stop_id)
)
SELECT route_id, from_stop, to_stop, count(*) AS traversals,
       {nearest_rank("duration", "0.5")} AS median_seconds,
       {nearest_rank("duration", "0.9")} AS p90_seconds, avg(gain) AS mean_delay_gain
FROM moves WHERE duration BETWEEN 1 AND 3600 GROUP BY 1, 2, 3
"""

PEAK_TRIPS_IN_SERVICE = f"""
WITH spans AS (
    SELECT route_id, min(stop_arrival_time) AS since, max(stop_arrival_time) AS till
    FROM {CALLS} GROUP BY route_id, trip_id
), steps AS (
    SELECT grain, route_id, unnest([since, till + 1]) AS second, unnest([1, -1]) AS step
    FROM (SELECT 'route' AS grain, * FROM spans
          UNION ALL SELECT 'all', NULL, since, till FROM spans)
), levels AS (
    SELECT *, CAST(sum(step) OVER w AS BIGINT) AS running
    FROM steps WINDOW w AS (PARTITION BY grain, route_id ORDER BY second)
)
SELECT grain, route_id, count(*) // 2 AS trips, max(running) AS peak_trips,
       first(second ORDER BY running DESC, second) AS peak_at
FROM levels GROUP BY grain, route_id
"""

TRANSFER_WAITS = f"""
WITH c AS {CALLS},
waits AS (
    SELECT stop_id, route_id, (
        SELECT min(onward.stop_arrival_time) FROM c AS onward
        WHERE onward.stop_id = c.stop_id AND onward.route_id <> c.route_id
          AND onward.stop_arrival_time - c.stop_arrival_time BETWEEN 60 AND 1800
    ) - stop_arrival_time AS wait
    FROM c WHERE stop_id IN (SELECT stop_id FROM c GROUP BY 1 HAVING count(DISTINCT route_id) >= 2)
)
SELECT stop_id, route_id, count(*) AS arrivals, count(wait) AS connected, avg(wait) AS mean_wait,
       max(wait) AS max_wait
FROM waits GROUP BY ALL
"""

INFER_PLANNED_TIMETABLE = f"""
WITH planned AS MATERIALIZED (
    SELECT trip_id, e.stop_id AS stop_id, try(e.arrival_time - e.arrival_delay) AS planned
    FROM {entries("(SELECT DISTINCT * FROM trip_updates)")}
    WHERE trip_id <> '' AND e.stop_id <> ''
      AND e.arrival_time BETWEEN 1 AND 9999999999 AND planned BETWEEN 1 AND 9999999999
), likeliest AS (
    SELECT trip_id, stop_id, CAST(planned % 86400 AS INT) AS planned_second, count(*) AS agreeing
    FROM planned GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY trip_id, stop_id
                               ORDER BY agreeing DESC, planned_second) = 1
)
SELECT trip_id, stop_id, planned_second, count(*) AS predictions, agreeing,
       count(DISTINCT planned // 86400) AS service_days
FROM planned JOIN likeliest USING (trip_id, stop_id) GROUP BY ALL
"""
