"""Streaming gold tables for per-route sliding-window delay metrics and current status."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, timestamp_seconds, unix_seconds, window
from pyspark.sql.streaming import StreamingQuery

from transitlake import schemas
from transitlake.functions.ids import named
from transitlake.functions.stop_lists import next_stop, stops_ahead
from transitlake.operators.json_messages import TRIP_FORMAT, filter_valid_messages
from transitlake.operators.trips import (
    LOG_VERSION,
    TRIP_KEY,
    filter_dated_trips,
    keyed_trips,
)
from transitlake.schemas import DOUBLE, INT, LONG, STRING, struct_of
from transitlake.sources.keyed_tables import TableSpec, MergeOnReadTable
from transitlake.streaming.dedup import deduplicate_stream
from transitlake.streaming.runner import Run
from transitlake.thresholds import LATE_THRESHOLD_SECONDS

# A window's message count only increases, so it serves as the version column.
DELAY_WINDOWS_SPEC = TableSpec(
    struct_of(
        route_id=STRING,
        window_start=LONG,
        messages=LONG,
        late_messages=LONG,
        mean_delay=DOUBLE,
        max_delay=INT,
    ),
    key=("window_start", "route_id"),
    version=("messages",),
    by_route=False,
)
TRIP_STATUS_SPEC = TableSpec(
    struct_of(schemas.TRIP, trip_timestamp=LONG, seq=LONG, delay=INT, stops_ahead=INT),
    key=TRIP_KEY,
    version=LOG_VERSION,
)
ROUTE_STATUS_SPEC = TableSpec(
    struct_of(
        route_id=STRING,
        trips=LONG,
        late_trips=LONG,
        stops_ahead=LONG,
        mean_delay=DOUBLE,
        max_delay=INT,
    ),
    key=("route_id",),
    version=("commit_no",),
    by_route=False,
)


def start_delay_windows(
    records: DataFrame,
    windows_table: MergeOnReadTable,
    run: Run,
    window_seconds: int = 900,
    slide_seconds: int = 300,
    horizon: str | None = None,
) -> StreamingQuery:
    """Aggregate each route's next-stop delay over sliding event-time windows.

    Records are deduplicated by topic position, and late-arriving records update their windows.
    """
    dedup_keys = schemas.TOPIC_POSITION.names
    delays = (
        filter_dated_trips(filter_valid_messages(TRIP_FORMAT.parse(records)))
        .select(
            *dedup_keys,
            "route_id",
            "trip_timestamp",
            next_stop("arrival_delay").alias("delay"),
        )
        .where(named("route_id") & col("delay").isNotNull())
    )
    event_time = timestamp_seconds("trip_timestamp")
    window_stats = (
        deduplicate_stream(delays, dedup_keys, horizon)
        .groupBy(
            window(event_time, f"{window_seconds} seconds", f"{slide_seconds} seconds"),
            "route_id",
        )
        .agg(
            expr("count(*) AS messages"),
            expr(f"count_if(delay > {LATE_THRESHOLD_SECONDS}) AS late_messages"),
            expr("avg(delay) AS mean_delay"),
            expr("max(delay) AS max_delay"),
        )
        .withColumn("window_start", unix_seconds("window.start"))
    )
    return run.each_batch(
        window_stats, lambda batch_df, _: windows_table.append(batch_df), "update"
    )


def start_route_status(
    updates: DataFrame,
    trips_table: MergeOnReadTable,
    routes_table: MergeOnReadTable,
    run: Run,
) -> StreamingQuery:
    """Maintain one status row per route, aggregated from each trip's latest message.

    `trips_table` stores each trip's status, partitioned by route. A maximum cannot be retracted
    incrementally, so the routes in each batch are recomputed from their partitions.
    """
    trip_statuses = keyed_trips(updates).select(
        *TRIP_KEY,
        *LOG_VERSION,
        next_stop("arrival_delay").alias("delay"),
        stops_ahead().alias("stops_ahead"),
    )

    def refresh_route_status(batch_df: DataFrame, _: str) -> None:
        trips_table.upsert(batch_df)
        routes_table.append(
            _aggregate_route_status(trips_table.read_routes_of(batch_df))
        )

    return run.each_batch(trip_statuses, refresh_route_status)


def _aggregate_route_status(trips: DataFrame) -> DataFrame:
    return trips.groupBy("route_id").agg(
        expr("count(*) AS trips"),
        expr(f"count_if(delay > {LATE_THRESHOLD_SECONDS}) AS late_trips"),
        expr("sum(stops_ahead) AS stops_ahead"),
        expr("avg(delay) AS mean_delay"),
        expr("max(delay) AS max_delay"),
    )
