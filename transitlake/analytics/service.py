"""Service reports from the silver stop table: delays, headways, running times and transfers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lag, struct, when

from transitlake.functions.times import DAY, HOUR
from transitlake.operators.joins import join_lookup
from transitlake.operators.latest import top_n_per_key
from transitlake.operators.ordered import KeyOrder, previous
from transitlake.operators.quantiles import nearest_rank, value_counts, weighted_mean
from transitlake.operators.stop_table import (
    filter_valid_calls,
    max_processing_time_seconds,
)
from transitlake.operators.trips import TRIP_KEY
from transitlake.thresholds import LATE_THRESHOLD_SECONDS

_ROUTE_STOP_KEY = ("route_id", "stop_id")

# Arrivals further apart than this belong to different service periods.
_SERVICE_BREAK = HOUR


def summarize_hourly_delays(stops: DataFrame) -> DataFrame:
    """Compute arrival and trip counts and delay statistics per route and UTC arrival hour."""
    group_cols = ["route_id", "hour_start"]
    delays = (
        filter_valid_calls(stops)
        .where("arrival_delay IS NOT NULL")
        .selectExpr("*", f"stop_arrival_time div {HOUR} * {HOUR} AS hour_start")
    )
    counts = delays.groupBy(*group_cols).agg(
        expr("count(*) AS arrivals"), expr("count(DISTINCT trip_id) AS trips")
    )
    delay_stats = value_counts(delays, group_cols, "arrival_delay").agg(
        weighted_mean("arrival_delay").alias("mean_delay"),
        nearest_rank("arrival_delay", 50).alias("median_delay"),
        nearest_rank("arrival_delay", 90).alias("p90_delay"),
        F.max("arrival_delay").alias("max_delay"),
    )
    return counts.join(delay_stats, group_cols)


def find_most_delayed_stops(stops: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` stops by mean delay for each route."""
    stop_stats = (
        filter_valid_calls(stops)
        .where("arrival_delay IS NOT NULL")
        .groupBy(*_ROUTE_STOP_KEY)
        .agg(
            expr("count(*) AS arrivals"),
            expr(
                f"count_if(arrival_delay > {LATE_THRESHOLD_SECONDS}) AS late_arrivals"
            ),
            expr("avg(arrival_delay) AS mean_delay"),
        )
    )
    order_by = [desc("mean_delay"), desc("arrivals"), "stop_id"]
    return top_n_per_key(stop_stats, ["route_id"], order_by, limit).select(
        "route_id", "place", "stop_id", "arrivals", "late_arrivals", "mean_delay"
    )


def arrival_board(stops: DataFrame, limit: int, now: int | None = None) -> DataFrame:
    """Return each stop's next `limit` arrivals from `now` (default: the latest processing time)."""
    now = max_processing_time_seconds(stops) if now is None else now
    upcoming = filter_valid_calls(stops).where(f"stop_arrival_time >= {now}")
    order_by = ["stop_arrival_time", "route_id", "trip_id"]
    return top_n_per_key(upcoming, ["stop_id"], order_by, limit).selectExpr(
        "stop_id",
        "place",
        "route_id",
        "trip_id",
        "stop_arrival_time",
        "arrival_delay",
        f"stop_arrival_time - {now} AS wait_seconds",
    )


def _compute_headways(stops: DataFrame) -> DataFrame:
    """Add the previous arrival for the same route and stop (`leader`) and the headway in seconds."""
    arrivals = filter_valid_calls(stops)
    return (
        KeyOrder.of(arrivals, ["stop_id", "route_id"], ["stop_arrival_time", "trip_id"])
        .scan(arrivals, leader=previous("stop_arrival_time", "trip_id"))
        .selectExpr("*", "stop_arrival_time - leader.stop_arrival_time AS headway")
        .where(f"headway <= {_SERVICE_BREAK}")
    )


def summarize_headways(stops: DataFrame) -> DataFrame:
    """Summarize headways and the expected wait of a randomly arriving rider per route and stop."""
    return (
        _compute_headways(stops)
        .groupBy(*_ROUTE_STOP_KEY)
        .agg(
            expr("count(*) AS headways"),
            expr("avg(headway) AS mean_headway"),
            expr("max(headway) AS max_headway"),
            expr(
                "try_divide(sum(headway * headway), 2 * sum(headway)) AS expected_wait"
            ),
        )
    )


def bunched_trips(stops: DataFrame, factor: int = 4) -> DataFrame:
    """Return trip pairs whose headway is below 1/`factor` of the median for the route and stop."""
    headways = _compute_headways(stops)
    median_headways = value_counts(
        headways, _ROUTE_STOP_KEY, "headway", narrow=True
    ).agg(nearest_rank("headway", 50).alias("usual"))
    return (
        join_lookup(
            headways.where(f"headway * {factor} < {_SERVICE_BREAK}"),
            median_headways,
            _ROUTE_STOP_KEY,
        )
        .where(f"headway * {factor} < usual")
        .selectExpr("*", "leader.trip_id AS leader_trip", "trip_id AS follower_trip")
        .groupBy("route_id", "leader_trip", "follower_trip")
        .agg(
            expr("count(*) AS bunched_stops"),
            expr("min(headway) AS min_headway"),
            expr("min(stop_arrival_time) AS first_bunched_at"),
        )
    )


def compute_segment_times(stops: DataFrame) -> DataFrame:
    """Compute running times and mean delay gain per route and pair of consecutive stops."""
    arrivals = filter_valid_calls(stops)
    traversals = (
        KeyOrder.of(arrivals, TRIP_KEY, ["stop_arrival_time", "stop_id"])
        .scan(
            arrivals, before=previous("stop_id", "stop_arrival_time", "arrival_delay")
        )
        .selectExpr(
            "route_id",
            "before.stop_id AS from_stop",
            "stop_id AS to_stop",
            "stop_arrival_time - before.stop_arrival_time AS seconds",
            "bigint(arrival_delay) - before.arrival_delay AS gain",
        )
        .where(f"seconds >= 1 AND seconds <= {_SERVICE_BREAK}")
    )
    delay_gain_aggs = expr("sum(gain) AS gained"), expr("count(gain) AS gains")
    segment_key = ["route_id", "from_stop", "to_stop"]
    return value_counts(
        traversals, segment_key, "seconds", *delay_gain_aggs, narrow=True
    ).agg(
        F.sum("weight").alias("traversals"),
        nearest_rank("seconds", 50).alias("median_seconds"),
        nearest_rank("seconds", 90).alias("p90_seconds"),
        expr("try_divide(sum(gained), sum(gains)) AS mean_delay_gain"),
    )


def peak_trips(stops: DataFrame) -> DataFrame:
    """Return the peak concurrent trip count and when it first occurs, per route and overall.

    Uses a two-level prefix sum: per-second deltas (starts minus ends) are accumulated within each
    hour, then across hours. A window partition therefore holds at most one hour's worth of
    seconds, or one row per hour.
    """
    group_cols = ["grain", "route_id"]
    deltas = (
        filter_valid_calls(stops)
        .groupBy(*TRIP_KEY)
        .agg(
            expr("min(stop_arrival_time) AS first"),
            expr("max(stop_arrival_time) AS last"),
        )
        .selectExpr(
            "route_id AS route", "stack(2, first, 1, last + 1, -1) AS (second, step)"
        )
        .selectExpr("*", "stack(2, 'route', route, 'all', NULL) AS (grain, route_id)")
        .groupBy(*group_cols, expr(f"second div {HOUR} AS hour"), "second")
        .agg(expr("sum(step) AS net"), expr("count_if(step = 1) AS starts"))
    )
    hour_window = Window.partitionBy(*group_cols, "hour").orderBy("second")
    hourly_stats = (
        deltas.withColumn("rise", F.sum("net").over(hour_window))
        .groupBy(*group_cols, "hour")
        .agg(
            expr("sum(net) AS net"),
            expr("sum(starts) AS starts"),
            expr("max(rise) AS rise"),
            expr("max_by(second, struct(rise, -second)) AS second"),
        )
    )
    active_at_hour_start = F.sum("net").over(
        Window.partitionBy(*group_cols).orderBy("hour")
    ) - col("net")
    return (
        hourly_stats.withColumn("peak", active_at_hour_start + col("rise"))
        .groupBy(*group_cols)
        .agg(
            expr("sum(starts) AS trips"),
            expr("max(peak) AS peak_trips"),
            expr("max_by(second, struct(peak, -second)) AS peak_at"),
        )
    )


def transfer_waits(
    stops: DataFrame, min_wait: int = 60, max_wait: int = 1800
) -> DataFrame:
    """Summarize waits for a transfer to another route, per shared stop and route.

    Only connections between `min_wait` and `max_wait` seconds after an arrival are counted.
    """
    arrivals = filter_valid_calls(stops).selectExpr(
        "stop_id", "route_id", "stop_arrival_time AS second"
    )
    wait_expr = (
        "IF(next.sole_route <=> route_id, next.other_route_at, next.second) - second"
    )
    return (
        join_lookup(
            arrivals,
            _find_next_arrivals(arrivals, min_wait, max_wait),
            ["stop_id", "second"],
        )
        .selectExpr(
            "stop_id",
            "route_id",
            f"IF({wait_expr} <= {max_wait}, {wait_expr}, NULL) AS wait",
        )
        .groupBy("stop_id", "route_id")
        .agg(
            expr("count(*) AS arrivals"),
            expr("count(wait) AS connected"),
            expr("avg(wait) AS mean_wait"),
            expr("max(wait) AS max_wait"),
        )
        .withColumn("routes", count("*").over(Window.partitionBy("stop_id")))
        .where("routes >= 2")
        .drop("routes")
    )


def _find_next_arrivals(arrivals: DataFrame, min_wait: int, max_wait: int) -> DataFrame:
    """For each stop and arrival time, find the `next` arrival at least `min_wait` seconds later.

    If only one route arrives then, `next` also holds the next arrival time of a different route,
    so each transfer needs a single lookup instead of a pairwise self-join. Windows are partitioned
    by stop and day; each day's first `max_wait` seconds are replicated into the previous day's
    partition to cover transfers across midnight.
    """
    days_expr = f"sequence((second - {max_wait}) div {DAY}, second div {DAY})"
    arrival_times = (
        arrivals.groupBy("stop_id", "second")
        .agg(
            expr("IF(min(route_id) = max(route_id), min(route_id), NULL) AS sole_route")
        )
        .selectExpr("*", f"explode({days_expr}) AS day")
    )
    day_window_desc = Window.partitionBy("stop_id", "day").orderBy(desc("second"))
    is_same_route = (
        lag("sole_route").over(day_window_desc).eqNullSafe(col("sole_route"))
    )
    arrival_struct = struct("second", "sole_route", "other_route_at")
    transfer_window = day_window_desc.rangeBetween(Window.unboundedPreceding, -min_wait)
    return (
        arrival_times.withColumn(
            "change_at", when(~is_same_route, lag("second").over(day_window_desc))
        )
        .withColumn("other_route_at", F.min("change_at").over(day_window_desc))
        .withColumn("next", F.min(arrival_struct).over(transfer_window))
        .where(f"day = second div {DAY}")
        .select("stop_id", "second", "next")
    )
