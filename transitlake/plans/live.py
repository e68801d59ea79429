"""Streaming monitoring jobs.

By default, each job processes the available input and returns its accumulated output. If `every`
is set to a trigger interval, such as `"30 seconds"`, the job runs until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from transitlake import schemas
from transitlake.sources.inputs import read_table, stream_table
from transitlake.sources.keyed_tables import MergeOnReadTable
from transitlake.sources.storage import BatchFolder, read_parquet_dir, resolve_work_dir
from transitlake.streaming import alerts, dedup, route_monitors, topic_join, trip_runs
from transitlake.streaming.runner import Run


def stream_dedup_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the trip topic by message value."""
    base_dir, run = _prepare_stream_run(spark, work_dir, every)
    records = stream_table(spark, data_dir, "trip_topic")
    output_dir = f"{base_dir}/topic"
    dedup.start_message_dedup(records, output_dir, run).awaitTermination()
    deduplicated = spark.read.schema(schemas.TOPIC_RECORD).parquet(output_dir)
    return deduplicated.selectExpr(
        "sha2(msg_value, 256) AS value_sha256",
        "length(msg_value) AS byte_count",
        "msg_partition",
        "msg_offset",
    )


def stream_route_delay_windows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate next-stop delays per route over 15-minute sliding windows."""
    base_dir, run = _prepare_stream_run(spark, work_dir, every)
    records = stream_table(spark, data_dir, "trip_topic")
    windows = MergeOnReadTable(
        spark, f"{base_dir}/delay_windows", route_monitors.DELAY_WINDOWS_SPEC
    )
    route_monitors.start_delay_windows(records, windows, run).awaitTermination()
    return windows.read().drop("commit_no")


def stream_route_status(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a live status row per route from each trip's latest message."""
    base_dir, run = _prepare_stream_run(spark, work_dir, every)
    updates = stream_table(spark, data_dir, "trip_updates")
    trips = MergeOnReadTable(
        spark, f"{base_dir}/trip_status", route_monitors.TRIP_STATUS_SPEC
    )
    routes = MergeOnReadTable(
        spark, f"{base_dir}/route_status", route_monitors.ROUTE_STATUS_SPEC
    )
    route_monitors.start_route_status(updates, trips, routes, run).awaitTermination()
    return routes.read().drop("commit_no")


def stream_trip_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize messages with reused trip IDs into runs and count each run's remaining stops."""
    base_dir, run = _prepare_stream_run(spark, work_dir, every)
    updates = stream_table(spark, data_dir, "trip_updates")
    slots = MergeOnReadTable(spark, f"{base_dir}/run_slots", trip_runs.RUN_SLOTS_SPEC)
    trip_runs.start_trip_runs(updates, slots, run).awaitTermination()
    return trip_runs.read_trip_runs(slots)


def stream_delay_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Raise an alert when a trip exceeds the delay threshold and clear it on recovery."""
    base_dir, run = _prepare_stream_run(spark, work_dir, every)
    updates = stream_table(spark, data_dir, "trip_updates", split_backlog=False)
    alert_sink = BatchFolder(spark, f"{base_dir}/alerts")
    state = MergeOnReadTable(spark, f"{base_dir}/alert_state", alerts.ALERT_STATE_SPEC)
    quarantine = BatchFolder(spark, f"{base_dir}/quarantine")
    alerts.start_delay_alerts(
        updates, alert_sink, state, quarantine, run
    ).awaitTermination()
    return alert_sink.read(alerts.DELAY_ALERT_SCHEMA)


def stream_trip_timetable_join(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join the trip and timetable topics on trip ID within an event-time interval."""
    base_dir, run = _prepare_stream_run(spark, work_dir, every)
    trips = stream_table(spark, data_dir, "trip_topic")
    timetables = stream_table(spark, data_dir, "timetable_topic")
    topic_join.start_topic_join(
        trips, timetables, f"{base_dir}/pairs", run
    ).awaitTermination()
    return spark.read.schema(topic_join.MESSAGE_PAIR_SCHEMA).parquet(
        f"{base_dir}/pairs"
    )


def stream_unusual_delays(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag messages whose next-stop delay exceeds the route/stop baseline from the stop table."""
    base_dir, run = _prepare_stream_run(spark, work_dir, every)
    updates = stream_table(spark, data_dir, "trip_updates")
    stops = read_table(spark, data_dir, "stored_stops")
    alerts.start_unusual_delays(
        updates, stops, f"{base_dir}/unusual_delays", run
    ).awaitTermination()
    return read_parquet_dir(
        spark, f"{base_dir}/unusual_delays", alerts.UNUSUAL_DELAY_SCHEMA
    )


def _prepare_stream_run(
    spark: SparkSession, work_dir: str | None, every: str | None
) -> tuple[str, Run]:
    base_dir = resolve_work_dir(spark, work_dir)
    return base_dir, Run(f"{base_dir}/checkpoint", every)
