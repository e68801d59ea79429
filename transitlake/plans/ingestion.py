"""Jobs that stream their input into keyed tables and return the resulting table contents."""

from pyspark.sql import DataFrame, SparkSession

from transitlake import schemas
from transitlake.functions.stop_lists import delay_sum, stop_count
from transitlake.operators.trips import PREDICTION_COLUMNS
from transitlake.sources import layouts
from transitlake.sources.inputs import stream_table, table_path
from transitlake.sources.keyed_tables import CopyOnWriteTable, MergeOnReadTable
from transitlake.sources.storage import BatchFolder, resolve_work_dir
from transitlake.streaming import ingest
from transitlake.streaming.flow import TRIP_GRAIN, StreamingPipeline, Locations
from transitlake.streaming.runner import Run


def bronze_trip_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the trip topic into a table of each trip's latest message."""
    base_dir = resolve_work_dir(spark, work_dir)
    table = MergeOnReadTable(spark, f"{base_dir}/bronze", layouts.bronze_trips_spec())
    records_df = stream_table(spark, data_dir, "trip_topic")
    quarantine = BatchFolder(spark, f"{base_dir}/quarantine")
    ingest.start_bronze(
        records_df, table, quarantine, Run(f"{base_dir}/checkpoint")
    ).awaitTermination()
    message_columns = (
        "route_id",
        "trip_id",
        "trip_timestamp",
        "msg_partition",
        "msg_offset",
    )
    return table.read().select(*message_columns, stop_count(), delay_sum())


def silver_stop_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream trip changes into a table of the latest prediction per trip and stop."""
    base_dir = resolve_work_dir(spark, work_dir)
    table = CopyOnWriteTable(
        spark,
        f"{base_dir}/silver",
        layouts.silver_stops(layouts.LATEST_BY_LOG_POSITION),
    )
    changes_df = stream_table(spark, data_dir, "trip_updates")
    ingest.start_silver_stops(
        changes_df, table, Run(f"{base_dir}/checkpoint")
    ).awaitTermination()
    return table.read().select(*schemas.STOP_ROW.names)


def silver_trip_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream trip changes into a table of cleaned trips, keeping stop updates as nested arrays."""
    base_dir = resolve_work_dir(spark, work_dir)
    table = CopyOnWriteTable(
        spark,
        f"{base_dir}/silver",
        layouts.silver_trips(layouts.LATEST_BY_LOG_POSITION),
    )
    changes_df = stream_table(spark, data_dir, "trip_updates")
    ingest.start_silver_trips(
        changes_df, table, Run(f"{base_dir}/checkpoint")
    ).awaitTermination()
    message_columns = ("trip_id", "route_id", "trip_timestamp", "event_time")
    return table.read().select(
        *message_columns, stop_count(), delay_sum(), "processing_timestamp"
    )


def timetable_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the timetable topic into a table of the latest times per trip and stop sequence."""
    base_dir = resolve_work_dir(spark, work_dir)
    table = CopyOnWriteTable(spark, f"{base_dir}/timetable", layouts.TIMETABLE_SPEC)
    records_df = stream_table(spark, data_dir, "timetable_topic")
    quarantine = BatchFolder(spark, f"{base_dir}/quarantine")
    ingest.start_timetable(
        records_df, table, quarantine, Run(f"{base_dir}/checkpoint")
    ).awaitTermination()
    key = ("route_id", "trip_id", "stop_sequence")
    time_columns = ("arrival_time", "departure_time")
    return table.read().select(*key, "entity_id", "header_timestamp", *time_columns)


def topic_to_silver_chain(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run bronze and silver as chained streams, from topic records to current stop predictions."""
    base_dir = resolve_work_dir(spark, work_dir)
    pipeline = StreamingPipeline(
        spark, Locations.under(base_dir, topic=table_path(data_dir, "trip_topic"))
    )
    pipeline.run(Run(f"{base_dir}/checkpoint"))
    return pipeline.current_stops().select(*PREDICTION_COLUMNS)


def feed_to_silver_end_to_end(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline, from binary polls through topic and trip table to stop predictions."""
    base_dir = resolve_work_dir(spark, work_dir)
    pipeline = StreamingPipeline(
        spark,
        Locations.under(base_dir),
        stream_table(spark, data_dir, "feed_snapshots"),
    )
    pipeline.run(Run(f"{base_dir}/checkpoint"))
    return pipeline.current_stops().select(*PREDICTION_COLUMNS)


def feed_to_silver_as_wired(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the pipeline at trip grain on each snapshot's first entity; the latest poll wins."""
    base_dir = resolve_work_dir(spark, work_dir)
    polls_df = stream_table(spark, data_dir, "feed_snapshots")
    options = {"policy": layouts.last_poll_wins, "shape": TRIP_GRAIN, "max_entities": 1}
    pipeline = StreamingPipeline(spark, Locations.under(base_dir), polls_df, **options)
    pipeline.run(Run(f"{base_dir}/checkpoint"))
    message_columns = ("route_id", "trip_id", "trip_timestamp", "event_time")
    return pipeline.silver.read().select(
        *message_columns, stop_count(), delay_sum(), "processing_timestamp"
    )
