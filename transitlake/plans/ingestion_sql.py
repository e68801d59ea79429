"""DuckDB reference queries for the ingestion jobs' output, excluding processing timestamps."""

from transitlake.plans.shared_sql import (
    DELAY_SUM,
    KEYED_UPDATES,
    PREDICTION_SELECT_LIST,
    STOP_COUNT,
    TOPIC_TIMETABLES,
    TOPIC_TRIPS,
    entries,
    event_time,
    latest,
)

_STOP_KEY = "route_id, trip_id, e.stop_id"
_BRONZE_TRIPS = latest(
    TOPIC_TRIPS, "route_id, trip_id", "trip_timestamp, msg_offset, msg_partition"
)

BRONZE_TRIP_INGEST = f"""
SELECT route_id, trip_id, trip_timestamp, msg_partition, msg_offset, {STOP_COUNT}, {DELAY_SUM}
FROM {_BRONZE_TRIPS}
"""

SILVER_STOP_INGEST = f"""
SELECT {PREDICTION_SELECT_LIST}
FROM {latest(entries(KEYED_UPDATES), _STOP_KEY, "trip_timestamp, seq, stop_pos")}
"""

SILVER_TRIP_INGEST = f"""
SELECT trip_id, route_id, trip_timestamp, {event_time("trip_timestamp")} AS event_time,
       {STOP_COUNT}, {DELAY_SUM}
FROM {latest(KEYED_UPDATES, "route_id, trip_id", "trip_timestamp, seq")}
"""

_TIMETABLE_VERSION = "trip_timestamp, msg_time, msg_offset, msg_partition, stop_pos"

TIMETABLE_INGEST = f"""
SELECT route_id, trip_id, e.stop_sequence, entity_id, trip_timestamp AS header_timestamp,
       e.arrival_time, e.departure_time
FROM {latest(entries(TOPIC_TIMETABLES), "route_id, trip_id, e.stop_sequence", _TIMETABLE_VERSION)}
"""

TOPIC_TO_SILVER_CHAIN = f"""
SELECT {PREDICTION_SELECT_LIST} FROM {latest(entries(_BRONZE_TRIPS), _STOP_KEY, "stop_pos")}
"""
