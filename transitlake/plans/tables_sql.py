"""DuckDB SQL equivalents of the table jobs."""

from transitlake.plans.shared_sql import (
    DELAY_SUM,
    KEYED_UPDATES,
    PREDICTION_SELECT_LIST,
    STOP_COUNT,
    entries,
    event_time,
    latest,
)

_TRIP = "route_id, trip_id"
_VERSION = "trip_timestamp, seq"
_LATEST_TRIPS = latest(KEYED_UPDATES, _TRIP, _VERSION)
_STORED_AND_INCOMING = f"(FROM {KEYED_UPDATES} UNION ALL BY NAME FROM stored_trips)"
_MERGE_ACTION = """CASE WHEN incoming = candidates THEN 'insert' WHEN incoming = 0 THEN 'untouched'
                  WHEN seq IS NULL THEN 'stale' ELSE 'update' END AS action"""
_CHANGES = f"""(
    WITH u AS {KEYED_UPDATES}
    SELECT * FROM u WHERE NOT EXISTS (
        FROM u AS rival
        WHERE rival.trip_id = u.trip_id AND rival.route_id IS NOT DISTINCT FROM u.route_id
          AND rival.batch_no <= u.batch_no
          AND (rival.trip_timestamp > u.trip_timestamp
               OR rival.trip_timestamp IS NOT NULL AND u.trip_timestamp IS NULL
               OR rival.trip_timestamp IS NOT DISTINCT FROM u.trip_timestamp AND rival.seq > u.seq)
    ))"""

CURRENT_STOP_PREDICTIONS = f"""
SELECT {PREDICTION_SELECT_LIST} FROM {latest(entries(_LATEST_TRIPS), f"{_TRIP}, e.stop_id", "stop_pos")}
"""

TRIPS_LATEST_GLOBAL = f"""
WITH counted AS (
    SELECT *, count(DISTINCT coalesce(route_id, '')) OVER (PARTITION BY trip_id) AS route_count
    FROM {KEYED_UPDATES}
)
SELECT trip_id, route_id, trip_timestamp, seq, {STOP_COUNT}, route_count
FROM {latest("counted", "trip_id", _VERSION)}
"""

TRIP_UPSERT_MERGE = f"""
WITH counted AS (
    SELECT *, count(*) OVER same AS candidates, count(seq) OVER same AS incoming
    FROM {_STORED_AND_INCOMING} WINDOW same AS (PARTITION BY {_TRIP})
)
SELECT {_TRIP}, {_MERGE_ACTION}, {_VERSION}, {STOP_COUNT}, {DELAY_SUM}
FROM {latest("counted", _TRIP, _VERSION)}
"""

TRIP_UPSERT_COMMIT_ORDER = f"""
WITH candidates AS (
    SELECT *, max(trip_timestamp) OVER (PARTITION BY {_TRIP}) AS newest FROM {_STORED_AND_INCOMING}
)
SELECT {_TRIP}, trip_timestamp, batch_no, seq, {STOP_COUNT},
       coalesce(newest > trip_timestamp, newest IS NOT NULL) AS lost_newer
FROM {latest("candidates", _TRIP, f"batch_no, {_VERSION}")}
"""

STOP_UPSERT_MERGE = f"""
WITH counted AS (
    SELECT *, count(*) OVER same AS candidates, count(seq) OVER same AS incoming
    FROM (SELECT {PREDICTION_SELECT_LIST}, seq, stop_pos FROM {entries(KEYED_UPDATES)}
          UNION ALL BY NAME FROM stored_stops)
    WINDOW same AS (PARTITION BY {_TRIP}, stop_id)
)
SELECT {_TRIP}, stop_id, event_time, arrival_delay, stop_arrival_time, {_MERGE_ACTION}
FROM {latest("counted", f"{_TRIP}, stop_id", "event_time, seq, stop_pos")}
"""

TRIP_CHANGE_LOG = f"""
SELECT batch_no, {_TRIP},
       CASE WHEN row_number() OVER w = 1 THEN 'insert' ELSE 'update' END AS action,
       seq, trip_timestamp, {STOP_COUNT}, lag(seq) OVER w AS previous_seq
FROM {_CHANGES} WINDOW w AS (PARTITION BY {_TRIP} ORDER BY batch_no)
"""

TRIP_INCREMENTAL_READ = f"""
SELECT {_TRIP}, batch_no, seq, trip_timestamp, {STOP_COUNT}, {DELAY_SUM}
FROM {_LATEST_TRIPS} WHERE batch_no > 7
"""

TRIP_TABLE_AS_OF = f"""
WITH known AS (
    SELECT * FROM (SELECT *, unnest([3, 7, 11]) AS as_of_batch FROM {KEYED_UPDATES})
    WHERE batch_no <= as_of_batch
)
SELECT as_of_batch, {_TRIP}, batch_no, seq, trip_timestamp, {STOP_COUNT}
FROM {latest("known", f"as_of_batch, {_TRIP}", _VERSION)}
"""

SILVER_REBUILD_FROM_CHANGES = f"""
SELECT {PREDICTION_SELECT_LIST}, batch_no
FROM {latest(entries(_CHANGES), f"{_TRIP}, e.stop_id", "batch_no, stop_pos")}
"""

TRIP_VERSION_HISTORY = f"""
SELECT {_TRIP}, trip_timestamp AS valid_from, lead(trip_timestamp) OVER w AS valid_to,
       row_number() OVER w AS version_no, seq, {STOP_COUNT}
FROM {latest(KEYED_UPDATES, f"{_TRIP}, trip_timestamp", "seq")} WHERE trip_timestamp IS NOT NULL
WINDOW w AS (PARTITION BY {_TRIP} ORDER BY trip_timestamp)
"""

STOP_HISTORY_BY_ROUTE = f"""
SELECT route_id, CAST(left({event_time("trip_timestamp")}, 10) AS DATE) AS event_date,
       count(*) AS stop_rows, count(DISTINCT seq) AS messages, count(DISTINCT trip_id) AS trips,
       count(DISTINCT e.stop_id) AS stops, CAST(sum(e.arrival_delay) AS BIGINT) AS delay_sum
FROM {entries(KEYED_UPDATES)} GROUP BY ALL
"""

STOP_TABLE_EXPIRY = f"""
WITH judged AS (
    SELECT *, max(epoch_us(processing_timestamp)) OVER (PARTITION BY {_TRIP})
              < max(epoch_us(processing_timestamp)) OVER () - 86400000000 AS expired
    FROM stored_stops
)
SELECT route_id,
       count(DISTINCT trip_id) FILTER (NOT expired) AS kept_trips,
       count(*) FILTER (NOT expired) AS kept_rows,
       count(DISTINCT trip_id) FILTER (expired) AS archived_trips,
       count(*) FILTER (expired) AS archived_rows
FROM judged GROUP BY route_id
"""
