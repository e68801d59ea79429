"""DuckDB SQL equivalents of the topic jobs."""

from transitlake.plans.shared_sql import (
    IS_FUTURE_DATED,
    TOPIC_TRIPS,
    TRIP_RECORDS,
    documents,
    entries,
    nearest_rank,
)

TOPIC_PARSE_MESSAGES = f"""
WITH m AS (SELECT * FROM {TRIP_RECORDS} WHERE NOT corrupt AND trip_id IS NOT NULL)
SELECT msg_partition, msg_offset, stop_pos, m.trip_id, m.route_id, m.trip_timestamp,
       e.stop_id, e.arrival_delay, e.arrival_time
FROM m LEFT JOIN {entries("m")} USING (msg_partition, msg_offset)
"""

TOPIC_REJECTS = f"""
SELECT msg_partition, msg_offset, msg_time,
       CASE WHEN corrupt THEN 'corrupt' ELSE 'null_key' END AS reason,
       CAST(octet_length(msg_value) AS INT) AS byte_count
FROM {TRIP_RECORDS} WHERE corrupt OR trip_id IS NULL
"""

TOPIC_OFFSET_AUDIT = """
WITH landed AS (
    SELECT 'trip_topic' AS source, msg_partition, msg_offset FROM trip_topic
    UNION ALL
    SELECT 'timetable_topic', msg_partition, msg_offset FROM timetable_topic
), steps AS (
    SELECT *, greatest(msg_offset - 1 - lag(msg_offset) OVER w, 0) AS gap
    FROM landed WINDOW w AS (PARTITION BY source, msg_partition ORDER BY msg_offset)
)
SELECT source, msg_partition, count(*) AS row_count, count(DISTINCT msg_offset) AS records,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gaps, CAST(sum(gap) AS BIGINT) AS missing_offsets,
       max(gap) AS longest_gap
FROM steps GROUP BY ALL
"""

TOPIC_SCHEMA_DRIFT = f"""
WITH records AS (
    SELECT msg_partition, msg_offset, msg_time, doc FROM {documents("trip_topic")}
), objects AS (
    SELECT *, '' AS prefix FROM records
    UNION ALL
    SELECT * REPLACE (unnest(doc -> '$.stop_time_updates[*]') AS doc), 'stop_time_updates[].'
    FROM records
), members AS (
    SELECT *, unnest(json_keys(doc)) AS name, unnest(json_type(doc, '$.*')) AS kind
    FROM objects WHERE json_type(doc) = 'OBJECT'
)
SELECT prefix || name AS field_path,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       field_path IN ('trip_id', 'route_id', 'timestamp', 'stop_time_updates',
                      'stop_time_updates[].stop_id', 'stop_time_updates[].arrival_delay',
                      'stop_time_updates[].arrival_time') AS declared,
       count(DISTINCT (msg_partition, msg_offset)) AS records,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM members GROUP BY ALL
"""

INGEST_LAG_BY_HOUR = f"""
WITH lags AS (
    SELECT CAST(floor(epoch(msg_time)) AS BIGINT) AS second, second - trip_timestamp AS lag
    FROM {TRIP_RECORDS}
    WHERE NOT corrupt AND trip_id IS NOT NULL AND trip_timestamp BETWEEN 1 AND 9999999999
)
SELECT CAST(floor(second / 3600) AS BIGINT) * 3600 AS hour_start, count(*) AS records,
       {nearest_rank("lag", "0.5")} AS median_lag, {nearest_rank("lag", "0.95")} AS p95_lag,
       max(lag) AS max_lag
FROM lags GROUP BY 1
"""

TOPIC_KEY_AUDIT = f"""
WITH m AS {TOPIC_TRIPS},
split AS (SELECT trip_id FROM m GROUP BY 1 HAVING count(DISTINCT msg_partition) > 1)
SELECT msg_partition, count(*) AS messages, count(*) - count(msg_key) AS unkeyed,
       count(*) FILTER (msg_key <> encode(trip_id)) AS miskeyed, count(DISTINCT trip_id) AS trips,
       count(DISTINCT trip_id) FILTER (trip_id IN (FROM split)) AS split_trips
FROM m GROUP BY msg_partition
"""

FROZEN_TRIP_KEYS = f"""
WITH judged AS (
    SELECT *, first(trip_timestamp) OVER w AS frozen_version, first(is_ahead) OVER w AS is_frozen,
           min(msg_time) FILTER (is_ahead) OVER (PARTITION BY route_id, trip_id) AS frozen_at
    FROM (SELECT *, {IS_FUTURE_DATED} AS is_ahead FROM {TOPIC_TRIPS})
    WINDOW w AS (PARTITION BY route_id, trip_id
                 ORDER BY trip_timestamp DESC NULLS LAST, msg_offset DESC, msg_partition DESC)
)
SELECT route_id, trip_id, frozen_version, frozen_at,
       count(*) FILTER (msg_time > frozen_at AND NOT is_ahead) AS blocked_messages
FROM judged WHERE is_frozen GROUP BY ALL
"""
