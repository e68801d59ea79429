"""DuckDB reference queries for the estimation jobs' exact columns and ground truth values."""

from transitlake.plans.live_sql import RUN_MESSAGES
from transitlake.plans.shared_sql import CALLS, DATED_UPDATES, entries

ROUTE_DELAYS = f"""
SELECT nullif(route_id, '') AS route_id, list(e.arrival_delay ORDER BY e.arrival_delay) AS delays
FROM {entries("trip_updates")} WHERE e.arrival_delay IS NOT NULL GROUP BY 1
"""

DISTINCT_TRIPS = f"""
SELECT e.stop_id AS stop_id, DATE '1970-01-01' + CAST(trip_timestamp // 86400 AS INT) AS event_date,
       count(DISTINCT trip_id) AS trips
FROM {entries(DATED_UPDATES)} WHERE e.stop_id <> '' GROUP BY GROUPING SETS ((1, 2), (1))
"""

APPROX_FREQUENT_LATE_STOPS = f"""
SELECT e.stop_id, count(*) AS approx_late, CAST(sum(count(*)) OVER () AS BIGINT) AS total_late
FROM {entries("trip_updates")} WHERE e.stop_id <> '' AND e.arrival_delay > 300 GROUP BY 1
QUALIFY approx_late >= 0.001 * total_late
"""

_HOLDOUT_RUNS = f"""(
    WITH used AS (
        SELECT *, stop_time_updates[-1].arrival_delay AS stated_delay FROM {DATED_UPDATES}
        WHERE stop_time_updates[-1].arrival_time BETWEEN 1 AND 9999999999
          AND stated_delay BETWEEN -7200 AND 7200
    )
    SELECT *, arg_max(stated_delay, n) OVER whole AS final_delay, n = min(n) OVER whole AS is_first
    FROM {RUN_MESSAGES} WINDOW whole AS (PARTITION BY trip_id, run)
    QUALIFY n < max(n) OVER whole AND max(trip_timestamp) OVER whole >= 1762088400)"""

LEARN_ARRIVAL_CORRECTION = (
    f"SELECT seq, trip_id, stated_delay, final_delay FROM {_HOLDOUT_RUNS}"
)

LEARN_LATE_TRIP_RISK = f"""
SELECT trip_id, trip_timestamp AS run_start, final_delay > 300 AS ended_late
FROM {_HOLDOUT_RUNS} WHERE is_first
"""

LEARN_ROUTE_DELAY_GROWTH = f"""
WITH points AS (
    SELECT route_id, arrival_delay, stop_arrival_time - arrival_delay AS planned,
           (planned - min(planned) OVER (PARTITION BY route_id, trip_id)) / 60 AS x
    FROM {CALLS} WHERE arrival_delay BETWEEN -7200 AND 7200
), slopes AS (
    SELECT route_id, count(*) AS samples, avg(x) AS mean_x, avg(arrival_delay) AS mean_y,
           covar_pop(arrival_delay, x) / nullif(var_pop(x), 0) AS delay_per_minute
    FROM points GROUP BY route_id
)
SELECT route_id, samples, mean_y - delay_per_minute * mean_x AS start_delay, delay_per_minute
FROM slopes
"""

CLUSTER_STOP_RELIABILITY = f"""
SELECT stop_id, count(*) AS arrivals, avg(arrival_delay) AS mean_delay,
       stddev_pop(arrival_delay) AS delay_spread
FROM {CALLS} WHERE arrival_delay BETWEEN -7200 AND 7200 GROUP BY stop_id
"""
