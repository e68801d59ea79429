"""Transformations from trip messages to trip and stop table rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, current_timestamp, expr, lit

from transitlake.functions.ids import named, null_if_empty
from transitlake.functions.times import HOUR, is_epoch, format_utc_timestamp
from transitlake.operators.latest import (
    latest_per_key,
    latest_with_aggregates,
    require_columns,
)
from transitlake.operators.ordered import KeyOrder, lead_struct

# The most selective column comes first, because sorts compare the first column fastest.
TRIP_KEY = ("trip_id", "route_id")
STOP_KEY = (*TRIP_KEY, "stop_id")
LOG_VERSION = ("trip_timestamp", "seq")
PREDICTION_COLUMNS = (
    "route_id",
    "trip_id",
    "stop_id",
    "event_time",
    "arrival_delay",
    "stop_arrival_time",
)

# A linear search per stop is only cheaper up to this array size. Above it, all stops are sorted.
_SHORT_LIST_THRESHOLD = 200


def keyed_trips(messages: DataFrame) -> DataFrame:
    """Drop messages with a null trip ID and null out empty route IDs. Empty trip IDs are kept."""
    require_columns(messages, TRIP_KEY)
    return messages.where("trip_id IS NOT NULL").withColumn(
        "route_id", null_if_empty("route_id")
    )


def filter_dated_trips(messages: DataFrame) -> DataFrame:
    """Return messages with the non-empty trip ID and valid timestamp needed for trip history."""
    return keyed_trips(messages.where(named("trip_id") & is_epoch("trip_timestamp")))


def is_future_dated(max_lead_seconds: int = HOUR) -> Column:
    """Check whether `trip_timestamp` is over `max_lead_seconds` after the topic's `msg_time`."""
    return expr(
        f"coalesce(trip_timestamp > unix_seconds(msg_time) + {max_lead_seconds}, false)"
    )


def explode_stop_entries(messages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode stop updates into rows with `stop_pos`; `keep_empty` retains trips with no stops."""
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    entries_df = messages.selectExpr(
        "*", f"{explode_fn}(stop_time_updates) AS (stop_pos, entry)"
    )
    return entries_df.selectExpr("* EXCEPT (stop_time_updates, entry)", "entry.*")


def explode_distinct_stops(messages: DataFrame) -> DataFrame:
    """Explode each message's stop updates, keeping the last entry per stop. Needs no shuffle."""
    sort_expr = """sort_array(transform(stop_time_updates, (entry, i) -> struct(
        entry.stop_id, i AS stop_pos, entry.arrival_delay, entry.arrival_time))) AS _by_stop"""
    dedup_expr = """filter(_by_stop, (entry, i) ->
        get(_by_stop, i + 1) IS NULL OR NOT get(_by_stop, i + 1).stop_id <=> entry.stop_id)"""
    sorted_stops_df = messages.selectExpr("* EXCEPT (stop_time_updates)", sort_expr)
    return sorted_stops_df.selectExpr("* EXCEPT (_by_stop)", f"inline({dedup_expr})")


def with_silver_columns(
    trips: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Add the silver columns `event_time` and `processing_timestamp` (default: current time)."""
    processing_ts = lit(processed_at) if processed_at else current_timestamp()
    return trips.withColumns(
        {
            "event_time": format_utc_timestamp("trip_timestamp"),
            "processing_timestamp": processing_ts,
        }
    )


def to_stop_rows(entries_df: DataFrame) -> DataFrame:
    """Rename `arrival_time` to match the stop table schema."""
    return entries_df.withColumnRenamed("arrival_time", "stop_arrival_time")


def stop_history(trips: DataFrame) -> DataFrame:
    """Return all stop rows, clustered by trip within partitions to make files 25% smaller."""
    return to_stop_rows(
        explode_stop_entries(trips.sortWithinPartitions("route_id", "trip_id", "seq"))
    )


def get_candidate_stop_rows(trips: DataFrame, version: Sequence[str]) -> DataFrame:
    """Return stop rows, pruning those whose stop also appears in the trip's next message.

    Superseded rows can never be a stop's latest prediction and make up most entries. Finding them
    shuffles and sorts whole messages, which is far cheaper than doing so after exploding.
    """
    silver_df = with_silver_columns(trips)
    key_order = KeyOrder.of(silver_df, TRIP_KEY, version)
    with_next_df = key_order.scan_slices(
        key_order.thinned(silver_df), _next=lead_struct("stop_time_updates")
    )
    next_ids = "_next.stop_time_updates.stop_id"
    with_next_ids_df = with_next_df.withColumn(
        "_next",
        expr(f"IF(size({next_ids}) <= {_SHORT_LIST_THRESHOLD}, {next_ids}, NULL)"),
    )
    entries_df = explode_stop_entries(with_next_ids_df).where(
        "NOT coalesce(array_contains(_next, stop_id), false)"
    )
    return to_stop_rows(entries_df.drop("_next", key_order.slice_column))


def current_stops(
    messages: DataFrame, version: Sequence[str] = LOG_VERSION
) -> DataFrame:
    """Return the prediction for each stop in each trip's latest message, using one shuffle."""
    latest_df = latest_per_key(keyed_trips(messages), TRIP_KEY, version)
    return to_stop_rows(explode_distinct_stops(with_silver_columns(latest_df)))


def latest_across_routes(
    trips: DataFrame, version: Sequence[str] = LOG_VERSION
) -> DataFrame:
    """Return each trip's latest message across all routes, with the trip's `route_count`."""
    per_route_df = latest_per_key(trips, TRIP_KEY, version)
    return latest_with_aggregates(
        per_route_df, ["trip_id"], version, count("*").alias("route_count")
    )
