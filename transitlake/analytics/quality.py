"""Data quality checks for issues that upserts hide.

Covers late and malformed messages, reroutes, skipped stops and inconsistencies between tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from transitlake.functions.ids import null_if_empty
from transitlake.functions.times import MAX_EPOCH, is_epoch
from transitlake.operators.joins import join_lookup
from transitlake.operators.ordered import KeyOrder, max_before, previous
from transitlake.operators.trips import (
    LOG_VERSION,
    STOP_KEY,
    TRIP_KEY,
    with_silver_columns,
    to_stop_rows,
    filter_dated_trips,
    explode_distinct_stops,
)
from transitlake.thresholds import RUN_GAP_SECONDS

_SAME_RUN = f"trip_timestamp - before.trip_timestamp <= {RUN_GAP_SECONDS}"


def late_messages(updates: DataFrame) -> DataFrame:
    """Count messages delivered after a newer or equal version of their trip, per route."""
    messages = filter_dated_trips(updates).select(*TRIP_KEY, *LOG_VERSION)
    delivery_order = KeyOrder.of(messages, TRIP_KEY, ["seq"])
    return (
        delivery_order.scan(
            delivery_order.distinct(messages), mark=max_before(col("trip_timestamp"))
        )
        .selectExpr(*TRIP_KEY, "mark - trip_timestamp AS behind")
        .groupBy(*TRIP_KEY)
        .agg(
            expr("count(*) AS messages"),
            expr("count_if(behind > 0) AS late"),
            expr("count_if(behind = 0) AS tied"),
            expr("max(IF(behind > 0, behind, NULL)) AS lateness"),
        )
        .groupBy("route_id")
        .agg(
            expr("sum(messages) AS messages"),
            expr("sum(late) AS late_messages"),
            expr("sum(tied) AS tied_messages"),
            expr("count(lateness) AS late_trips"),
            expr("max(lateness) AS max_lateness"),
        )
    )


def count_quality_issues(updates: DataFrame) -> DataFrame:
    """Count messages with each type of missing or implausible data, per route."""
    with_valid_values = updates.selectExpr(
        "*",
        "filter(stop_time_updates.stop_id, id -> id != '') AS names",
        f"filter(stop_time_updates.arrival_time, t -> t >= 1 AND t <= {MAX_EPOCH}) AS times",
    )
    issue_conditions = {
        "no_trip": expr("coalesce(trip_id, '') = ''"),
        "bad_timestamp": ~is_epoch("coalesce(trip_timestamp, 0)"),
        "no_stops": expr("coalesce(array_size(stop_time_updates), 0) = 0"),
        "unnamed_stop": expr("size(names) < size(stop_time_updates)"),
        "repeated_stop": expr("size(array_distinct(names)) < size(names)"),
        "bad_arrival": expr(
            "size(times) < size(array_compact(stop_time_updates.arrival_time))"
        ),
        "backward_times": expr("times != sort_array(times)"),
    }
    # Deduplicate after the checks so the shuffle carries flags instead of stop lists.
    flagged = with_valid_values.select(
        "seq",
        null_if_empty("route_id").alias("route_id"),
        *[condition.alias(name) for name, condition in issue_conditions.items()],
    ).distinct()
    issue_counts = [expr(f"count_if({name}) AS {name}") for name in issue_conditions]
    return flagged.groupBy("route_id").agg(expr("count(*) AS messages"), *issue_counts)


def find_reroutes(updates: DataFrame) -> DataFrame:
    """Return the messages where a trip changes route within a run."""
    messages = (
        filter_dated_trips(updates)
        .where("route_id IS NOT NULL")
        .select(*TRIP_KEY, *LOG_VERSION)
    )
    version_order = KeyOrder.of(messages, ["trip_id"], LOG_VERSION)
    return (
        version_order.scan(
            version_order.thinned(messages),
            before=previous("route_id", "trip_timestamp"),
        )
        .where(f"route_id != before.route_id AND {_SAME_RUN}")
        .selectExpr(
            "seq",
            "trip_id",
            "trip_timestamp AS changed_at",
            "before.route_id AS from_route",
            "route_id AS to_route",
        )
    )


def skipped_stops(updates: DataFrame) -> DataFrame:
    """Return stops removed from a trip's stop list while an earlier stop was still listed."""
    messages = (
        filter_dated_trips(updates)
        .where("array_size(stop_time_updates.stop_id) > 0")
        .selectExpr(
            *TRIP_KEY,
            *LOG_VERSION,
            "stop_time_updates.stop_id AS stops",
            "stop_time_updates.arrival_time AS times",
        )
    )
    first_retained_pos = (
        "int(array_position(listed, get(array_intersect(listed, stops), 0)))"
    )
    upcoming_stops = f"slice(listed, {first_retained_pos}, size(listed))"
    version_order = KeyOrder.of(filter_dated_trips(updates), ["trip_id"], LOG_VERSION)
    previous_message = previous("trip_timestamp", "stops", "times")
    return (
        version_order.scan(version_order.thinned(messages), before=previous_message)
        .where(_SAME_RUN)
        .selectExpr("*", "array_except(before.stops, array('', NULL)) AS listed")
        .selectExpr("*", f"explode(array_except({upcoming_stops}, stops)) AS stop_id")
        .selectExpr(
            "seq",
            "stop_id",
            *TRIP_KEY,
            "trip_timestamp AS noticed_at",
            "before.times[array_position(before.stops, stop_id) - 1] AS last_prediction",
        )
    )


def reconcile_tables(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Return stop rows that are missing, differ from their trip's stop list, or have no trip.

    A row for a stop that its trip no longer lists is expected, because upserts never delete.
    """
    prediction_expr = "struct(event_time, arrival_delay, stop_arrival_time)"
    listed_stops = to_stop_rows(explode_distinct_stops(with_silver_columns(trips)))
    expected = listed_stops.selectExpr(*STOP_KEY, f"{prediction_expr} AS expected")
    stored = stops.selectExpr(*STOP_KEY, f"{prediction_expr} AS stored")
    key_cols = ("route_id", "trip_id", "stop_id")
    compared = join_lookup(expected, stored, STOP_KEY, "left").selectExpr(
        *key_cols,
        """CASE WHEN stored IS NULL THEN 'missing'
                WHEN NOT expected.event_time <=> stored.event_time THEN 'version_differs'
                WHEN NOT expected <=> stored THEN 'values_differ' END AS finding""",
        "expected.event_time AS expected_event_time",
        "stored.event_time AS stored_event_time",
    )
    orphans = join_lookup(stops, trips.select(*TRIP_KEY), TRIP_KEY, "left_anti")
    return compared.where("finding IS NOT NULL").union(
        orphans.selectExpr(*key_cols, "'orphan'", "NULL", "event_time")
    )
