"""DuckDB SQL equivalents of the streaming monitoring jobs' final output."""

from transitlake.plans.shared_sql import (
    DATED_UPDATES,
    IS_DATED,
    KEYED_UPDATES,
    TOPIC_TIMETABLES,
    TOPIC_TRIPS,
    latest,
    nearest_rank,
)

# Deduplication may keep any record for a given value, so partition and offset are omitted.
STREAM_DEDUP_MESSAGES = """
SELECT DISTINCT sha256(msg_value) AS value_sha256,
                CAST(octet_length(msg_value) AS INT) AS byte_count
FROM trip_topic WHERE msg_value IS NOT NULL
"""

STREAM_ROUTE_DELAY_WINDOWS = f"""
WITH delays AS (
    SELECT route_id, stop_time_updates[1].arrival_delay AS delay,
           trip_timestamp // 300 * 300 - unnest([0, 300, 600]) AS window_start
    FROM {TOPIC_TRIPS} WHERE {IS_DATED} AND route_id IS NOT NULL AND delay IS NOT NULL
)
SELECT route_id, window_start, count(*) AS messages, count(*) FILTER (delay > 300) AS late_messages,
       avg(delay) AS mean_delay, max(delay) AS max_delay
FROM delays GROUP BY ALL
"""

STREAM_ROUTE_STATUS = f"""
WITH newest AS (
    SELECT *, stop_time_updates[1].arrival_delay AS delay
    FROM {latest(KEYED_UPDATES, "route_id, trip_id", "trip_timestamp, seq")}
)
SELECT route_id, count(*) AS trips, count(*) FILTER (delay > 300) AS late_trips,
       CAST(sum(coalesce(len(stop_time_updates), 0)) AS BIGINT) AS stops_ahead,
       avg(delay) AS mean_delay, max(delay) AS max_delay
FROM newest GROUP BY route_id
"""

RUN_MESSAGES = """(
    SELECT *, count(*) FILTER (pause > 10800) OVER (PARTITION BY trip_id ORDER BY n) AS run
    FROM (SELECT *, row_number() OVER w AS n, trip_timestamp - lag(trip_timestamp) OVER w AS pause
          FROM used WINDOW w AS (PARTITION BY trip_id ORDER BY trip_timestamp, seq)))"""

STREAM_TRIP_RUNS = f"""
WITH used AS {DATED_UPDATES}
SELECT trip_id, min(trip_timestamp) AS run_start, max(trip_timestamp) AS run_end,
       count(*) AS messages, last(route_id ORDER BY n) AS route_id,
       CAST(last(coalesce(len(stop_time_updates), 0) ORDER BY n) AS INT) AS stops_left
FROM {RUN_MESSAGES} GROUP BY trip_id, run
"""

STREAM_DELAY_ALERTS = f"""
WITH fresh AS (
    SELECT seq, trip_id, route_id, trip_timestamp, stop_time_updates[1].arrival_delay AS delay
    FROM {DATED_UPDATES} WHERE delay IS NOT NULL
    QUALIFY trip_timestamp = max(trip_timestamp) OVER (PARTITION BY trip_id ORDER BY seq)
)
SELECT *, CASE WHEN delay > 300 THEN 'raised' ELSE 'cleared' END AS alert
FROM fresh WHERE delay > 300 OR delay <= 120
QUALIFY (delay > 300) <> lag(delay > 300, 1, false) OVER (PARTITION BY trip_id ORDER BY seq)
"""

STREAM_TRIP_TIMETABLE_JOIN = f"""
SELECT a.msg_partition AS trip_partition, a.msg_offset AS trip_offset,
       b.msg_partition AS timetable_partition, b.msg_offset AS timetable_offset, trip_id,
       b.trip_timestamp - a.trip_timestamp AS gap_seconds,
       a.stop_time_updates[1].stop_id AS next_stop_id,
       a.stop_time_updates[1].arrival_delay AS next_delay,
       b.stop_time_updates[1].departure_time AS next_departure
FROM (FROM {TOPIC_TRIPS} WHERE {IS_DATED}) AS a
JOIN (FROM {TOPIC_TIMETABLES} WHERE {IS_DATED}) AS b USING (trip_id)
WHERE abs(gap_seconds) <= 60
"""

STREAM_UNUSUAL_DELAYS = f"""
WITH baselines AS (
    SELECT route_id, stop_id, {nearest_rank("arrival_delay", "0.95")} AS baseline_delay,
           count(*) AS baseline_rows
    FROM stored_stops WHERE route_id <> '' AND stop_id <> '' AND arrival_delay IS NOT NULL
    GROUP BY 1, 2
), live AS (
    SELECT seq, trip_id, route_id, stop_time_updates[1].stop_id AS stop_id,
           stop_time_updates[1].arrival_delay AS arrival_delay
    FROM {KEYED_UPDATES} WHERE trip_id <> ''
)
SELECT * FROM live JOIN baselines USING (route_id, stop_id) WHERE arrival_delay > baseline_delay
"""
