"""DuckDB SQL equivalents of the repair jobs."""

from transitlake.plans.shared_sql import (
    IS_FUTURE_DATED,
    STOP_COUNT,
    TOPIC_TRIPS,
    TRIP_RECORDS,
    documents,
    entries,
    latest,
    topic_trips,
)

_TRIP = "route_id, trip_id"
_VERSION = "trip_timestamp, msg_offset, msg_partition"
_RECORD_KEY = "msg_partition, msg_offset"

QUARANTINE_REPLAY = f"""
WITH quarantined AS MATERIALIZED (
    SELECT {_RECORD_KEY}, msg_time, msg_key, msg_value
    FROM {TRIP_RECORDS} WHERE corrupt OR trip_id IS NULL
), unwrapped AS (
    SELECT * REPLACE (IF(json_array_length(doc) = 1, json_extract(doc, '$[0]'), doc) AS doc)
    FROM {documents("quarantined")}
), fields AS (
    SELECT {_RECORD_KEY}, msg_time, msg_key, field.value, field.type,
           translate(field.key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM unwrapped, json_each(doc) AS field WHERE json_type(doc) = 'OBJECT'
), mended AS MATERIALIZED (
    SELECT {_RECORD_KEY}, msg_time, msg_key, encode(CAST(json_group_object(name, IF(
        name = 'timestamp' AND type = 'DOUBLE',
        coalesce(to_json(TRY_CAST(floor(TRY_CAST(value AS DOUBLE)) AS BIGINT)), value), value
    )) AS VARCHAR)) AS msg_value
    FROM fields GROUP BY ALL
), saved AS MATERIALIZED {topic_trips("mended")},
held AS {latest(f"(FROM saved UNION ALL FROM {TOPIC_TRIPS})", _TRIP, _VERSION)}
SELECT {_RECORD_KEY},
       coalesce(outcome, IF(trip_id IS NULL, 'rejected', 'superseded')) AS outcome,
       {_TRIP}, trip_timestamp, {STOP_COUNT}
FROM quarantined LEFT JOIN saved USING ({_RECORD_KEY})
LEFT JOIN (SELECT {_RECORD_KEY}, 'current' AS outcome FROM held) USING ({_RECORD_KEY})
"""

FUTURE_VERSION_REPAIR = f"""
WITH messages AS MATERIALIZED (SELECT *, {IS_FUTURE_DATED} AS unsound FROM {TOPIC_TRIPS}),
final AS MATERIALIZED {latest("(FROM messages WHERE NOT unsound)", _TRIP, _VERSION)},
stops AS (
    SELECT {_RECORD_KEY}, count(*) AS stop_rows, CAST(sum(e.arrival_delay) AS BIGINT) AS delay_sum
    FROM {latest(entries("final"), f"{_TRIP}, e.stop_id", "stop_pos")} GROUP BY ALL
)
SELECT old.route_id, old.trip_id,
       IF(old.unsound, IF(new.trip_id IS NULL, 'deleted', 'restored'), 'kept') AS action,
       old.trip_timestamp AS old_timestamp, new.trip_timestamp, new.msg_partition, new.msg_offset,
       coalesce(stop_rows, 0) AS stop_rows, delay_sum
FROM {latest("messages", _TRIP, _VERSION)} AS old
LEFT JOIN (FROM final LEFT JOIN stops USING ({_RECORD_KEY})) AS new
    ON new.trip_id = old.trip_id AND new.route_id IS NOT DISTINCT FROM old.route_id
"""
