"""DuckDB reference queries for the feed jobs, except those that decode protobuf."""

from transitlake.plans.shared_sql import ENTITIES, entries

FEED_FIELD_PRESENCE = f"""
WITH fields(field_name, field_type) AS (
    VALUES ('id', 'string'), ('trip_update', 'struct'), ('vehicle', 'struct'), ('alert', 'struct'),
           ('trip_update.trip', 'struct'), ('trip_update.stop_time_update', 'array'),
           ('trip_update.timestamp', 'long')
), counts AS (
    SELECT feed_name, count(entity_pos) AS entities, count(item.trip_update) AS updates,
           count(item.id) AS id, count(item.trip_update) AS trip_update,
           count(item.vehicle) AS vehicle, count(item.alert) AS alert,
           count(item.trip_update.trip) AS "trip_update.trip",
           count(*) FILTER (len(item.trip_update.stop_time_update) > 0)
               AS "trip_update.stop_time_update",
           count(item.trip_update.timestamp) AS "trip_update.timestamp"
    FROM (SELECT DISTINCT feed_name FROM decoded_feeds) LEFT JOIN {ENTITIES} USING (feed_name)
    GROUP BY feed_name
)
SELECT feed_name, field_name, field_type, set_count,
       CASE WHEN field_name LIKE '%.%' THEN updates ELSE entities END AS parent_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (feed_name, entities, updates))
      INTO NAME field_name VALUE set_count)
JOIN fields USING (field_name)
"""

FEED_ARCHIVE_BACKFILL = f"""
WITH messages AS (
    SELECT poll_id, entity_pos,
           coalesce(item.trip_update.trip.trip_id, '') AS trip_id,
           coalesce(item.trip_update.trip.route_id, '') AS route_id,
           coalesce(item.trip_update.timestamp, 0) AS trip_timestamp,
           list_transform(coalesce(item.trip_update.stop_time_update, []), lambda x: {{
               'stop_id': coalesce(x.stop_id, ''),
               'arrival_delay': coalesce(x.arrival.delay, 0),
               'arrival_time': CASE WHEN x.arrival IS NOT NULL THEN coalesce(x.arrival.time, 0) END
           }}) AS stop_time_updates
    FROM {ENTITIES} WHERE item.trip_update IS NOT NULL
), kept AS (
    SELECT *, count(*) OVER same AS copies FROM messages
    WINDOW same AS (PARTITION BY trip_id, route_id, trip_timestamp, stop_time_updates)
    QUALIFY row_number() OVER (same ORDER BY poll_id, entity_pos) = 1
)
SELECT poll_id, entity_pos, stop_pos, kept.trip_id, kept.route_id, kept.trip_timestamp,
       e.stop_id, e.arrival_delay, e.arrival_time, kept.copies
FROM kept LEFT JOIN {entries("kept")} USING (poll_id, entity_pos)
"""

FEED_OUTAGES = """
WITH polls AS (
    SELECT *, http_status IS NULL OR http_status >= 400 OR content IS NULL AS failed
    FROM feed_snapshots
), placed AS (
    SELECT *, lead(polled_at) OVER feed AS next_at, row_number() OVER feed AS n,
           row_number() OVER (PARTITION BY feed_name, failed ORDER BY polled_at, poll_id) AS alike
    FROM polls WINDOW feed AS (PARTITION BY feed_name ORDER BY polled_at, poll_id)
)
SELECT feed_name, first(poll_id ORDER BY n) AS first_poll_id, min(polled_at) AS started_at,
       last(next_at ORDER BY n) AS recovered_at, count(*) AS failed_polls,
       count(*) - count(http_status) AS timeouts
FROM placed WHERE failed GROUP BY feed_name, n - alike
"""

FEED_FRESHNESS = """
WITH polls AS (
    SELECT feed_name, poll_id, polled_at, CAST(floor(epoch(polled_at)) AS BIGINT) AS second,
           CASE WHEN header.timestamp BETWEEN 1 AND 9999999999 THEN header.timestamp END AS made
    FROM decoded_feeds
), compared AS (
    SELECT *, lag(made) OVER w AS prior FROM polls
    WINDOW w AS (PARTITION BY feed_name, made IS NULL ORDER BY polled_at, poll_id)
)
SELECT feed_name, CAST(floor(second / 3600) AS BIGINT) * 3600 AS hour_start, count(*) AS polls,
       count(*) - count(made) AS undated_polls, count(*) FILTER (made = prior) AS frozen_polls,
       avg(second - made) AS mean_age, max(second - made) AS max_age
FROM compared GROUP BY ALL
"""

FEED_SNAPSHOT_DIFF = f"""
WITH pairs AS (
    SELECT feed_name, poll_id, lag(poll_id) OVER w AS previous_poll_id FROM decoded_feeds
    WINDOW w AS (PARTITION BY feed_name ORDER BY polled_at, poll_id)
    QUALIFY previous_poll_id IS NOT NULL
), trips AS (
    SELECT poll_id AS seen_in, item.trip_update.trip.trip_id AS trip_id FROM {ENTITIES}
    WHERE trip_id <> ''
), present AS (
    SELECT poll_id, trip_id, feed_name, previous_poll_id FROM pairs JOIN trips ON seen_in = poll_id
), past AS (
    SELECT poll_id, trip_id, feed_name, previous_poll_id
    FROM pairs JOIN trips ON seen_in = previous_poll_id
)
SELECT *, 'appeared' AS change_kind FROM (FROM present EXCEPT FROM past)
UNION ALL
SELECT *, 'vanished' FROM (FROM past EXCEPT FROM present)
"""

FIRST_ENTITY_LOSS = f"""
WITH seen AS (
    SELECT nullif(item.trip_update.trip.route_id, '') AS route_id,
           nullif(item.trip_update.trip.trip_id, '') AS trip_id, entity_pos = 0 AS published
    FROM {ENTITIES} WHERE item.trip_update IS NOT NULL
)
SELECT route_id, count(*) AS updates, count(*) FILTER (published) AS published_updates,
       count(DISTINCT trip_id) AS trips,
       trips - count(DISTINCT trip_id) FILTER (published) AS missed_trips,
       missed_trips / nullif(trips, 0) AS missed_share
FROM seen GROUP BY route_id
"""
