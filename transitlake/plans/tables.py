"""Batch jobs for the trip and stop tables: upserts, change logs, time travel and maintenance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from transitlake.analytics import inventory
from transitlake.functions.stop_lists import delay_sum, stop_count
from transitlake.functions.times import DAY, MICROS_PER_SECOND
from transitlake.operators import history
from transitlake.operators.joins import join_lookup
from transitlake.operators.latest import latest_per_key, merge, merge_by_commit
from transitlake.operators.stop_table import max_processing_time_micros, split_expired
from transitlake.operators.trips import (
    LOG_VERSION,
    PREDICTION_COLUMNS,
    STOP_KEY,
    TRIP_KEY,
    with_silver_columns,
    to_stop_rows,
    current_stops,
    keyed_trips,
    latest_across_routes,
    get_candidate_stop_rows,
    explode_stop_entries,
    stop_history,
)
from transitlake.schemas import INT
from transitlake.sources import layouts
from transitlake.sources.change_log import ChangeLog, trip_changes
from transitlake.sources.inputs import read_validated_table, read_table
from transitlake.sources.keyed_tables import CopyOnWriteTable
from transitlake.sources.route_table import RouteTable
from transitlake.sources.storage import (
    append_missing,
    has_rows,
    read_parquet_dir,
    resolve_work_dir,
)

_TRIP = ("route_id", "trip_id")


def current_stop_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted arrival at each stop in each trip's latest update."""
    return current_stops(read_table(spark, data_dir, "trip_updates")).select(
        *PREDICTION_COLUMNS
    )


def trips_latest_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per trip across all routes, so a rerouted trip appears once."""
    trips = _read_trip_updates(spark, data_dir).select(
        *TRIP_KEY, *LOG_VERSION, stop_count()
    )
    return latest_across_routes(trips).select(*trips.columns, "route_count")


def trip_upsert_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert messages into the stored trips by latest version and report each key's action."""
    stored, incoming = _read_merge_inputs(spark, data_dir, "stored_trips")
    merged = merge(stored, incoming, TRIP_KEY, LOG_VERSION)
    table = RouteTable.save(merged, f"{resolve_work_dir(spark, work_dir)}/trips")
    return table.read().select(
        *_TRIP, "action", *LOG_VERSION, stop_count(), delay_sum()
    )


def trip_upsert_commit_order(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert trips in commit order and flag keys where a newer version was overwritten."""
    stored, incoming = _read_merge_inputs(spark, data_dir, "stored_trips")
    merged = merge_by_commit(stored, incoming, TRIP_KEY, LOG_VERSION, "batch_no")
    table = RouteTable.save(merged, f"{resolve_work_dir(spark, work_dir)}/trips")
    return table.read().select(
        *_TRIP, "trip_timestamp", "batch_no", "seq", stop_count(), "lost_newer"
    )


def stop_upsert_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert predictions into a copy of the stored stops and report each key's action."""
    layout = layouts.STOPS_BY_EVENT_TIME_SPEC
    table = CopyOnWriteTable(
        spark, f"{resolve_work_dir(spark, work_dir)}/stops", layout
    )
    stored, incoming = _read_merge_inputs(spark, data_dir, "stored_stops")
    table.replace(stored.withColumn("action", lit("untouched")))
    table.upsert(get_candidate_stop_rows(incoming, ["event_time", "seq"]))
    return table.read().select(*PREDICTION_COLUMNS, "action")


def trip_change_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return the trip table's change log of inserts and updates per commit."""
    changes = _write_change_log(spark, data_dir, work_dir).read()
    change_columns = ("batch_no", *_TRIP, "action", "seq", "trip_timestamp")
    return changes.select(*change_columns, stop_count(), "previous_seq")


def trip_incremental_read(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, consumed: int = 7
) -> DataFrame:
    """Return the latest row for each trip that changed after the last `consumed` commit."""
    new_changes = _write_change_log(spark, data_dir, work_dir).read(after=consumed)
    return latest_per_key(new_changes, TRIP_KEY, ["batch_no"]).select(
        *_TRIP, "batch_no", "seq", "trip_timestamp", stop_count(), delay_sum()
    )


def trip_table_as_of(
    spark: SparkSession, data_dir: str, commits: Sequence[int] = (3, 7, 11)
) -> DataFrame:
    """Return a snapshot of the trip table as of each of the given commits."""
    trips = _read_trip_updates(spark, data_dir).select(
        *_TRIP, "batch_no", "seq", "trip_timestamp", stop_count()
    )
    snapshots = history.snapshots_as_of(
        trips, TRIP_KEY, LOG_VERSION, "batch_no", commits
    )
    return snapshots.selectExpr("as_of AS as_of_batch", *trips.columns)


def silver_rebuild_from_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver stop table from the trip table's changes, overwriting existing data."""
    entries = explode_stop_entries(
        with_silver_columns(trip_changes(_read_trip_updates(spark, data_dir)))
    )
    stops = to_stop_rows(latest_per_key(entries, STOP_KEY, ["batch_no", "stop_pos"]))
    layout = layouts.silver_stops(layouts.LATEST_BY_LOG_POSITION, batch_no=INT)
    table = CopyOnWriteTable(
        spark, f"{resolve_work_dir(spark, work_dir)}/silver", layout
    )
    table.replace(stops)
    return table.read().select(*PREDICTION_COLUMNS, "batch_no")


def trip_version_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write every version of each trip with its validity interval (SCD Type 2)."""
    trips = _read_trip_updates(spark, data_dir)
    versions = history.build_version_history(trips, TRIP_KEY, "trip_timestamp", ["seq"])
    table = RouteTable.save(
        versions, f"{resolve_work_dir(spark, work_dir)}/trip_versions"
    )
    return table.read().select(
        *_TRIP, "valid_from", "valid_to", "version_no", "seq", stop_count()
    )


def stop_history_by_route(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all stop predictions partitioned by route and return daily counts per route."""
    messages = with_silver_columns(
        _read_trip_updates(spark, data_dir).drop("batch_no").distinct()
    )
    path = f"{resolve_work_dir(spark, work_dir)}/stop_history"
    return inventory.summarize_daily_history(
        RouteTable.save(messages, path, expand=stop_history).read()
    )


def stop_table_expiry(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_idle_seconds: int = DAY,
) -> DataFrame:
    """Split the stop table into active and expired trips and count both by route.

    The archive directory is named after the cutoff, so earlier archives are preserved. A rerun
    appends only the missing expired rows and counts only those present in the current input.
    """
    output_dir = resolve_work_dir(spark, work_dir)
    stops = read_table(spark, data_dir, "stored_stops")
    cutoff_micros = (
        max_processing_time_micros(stops) - max_idle_seconds * MICROS_PER_SECOND
    )
    active, expired = split_expired(stops, cutoff_micros)
    archive_path = f"{output_dir}/archive/cut_off={cutoff_micros}"
    is_rerun = has_rows(spark, archive_path)
    append_missing(expired, archive_path, expired.columns)
    archived = read_parquet_dir(spark, archive_path, expired.schema)
    if is_rerun:
        archived = join_lookup(archived, expired, expired.columns, "left_semi")
    return inventory.count_retained_and_archived(
        RouteTable.save(active, f"{output_dir}/stops").read(), archived
    )


def _read_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_trips(read_table(spark, data_dir, "trip_updates"))


def _read_merge_inputs(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    incoming = keyed_trips(read_validated_table(spark, data_dir, "trip_updates"))
    return read_validated_table(spark, data_dir, table), incoming


def _write_change_log(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> ChangeLog:
    change_log = ChangeLog(spark, f"{resolve_work_dir(spark, work_dir)}/trip_changes")
    change_log.catch_up(_read_trip_updates(spark, data_dir))
    return change_log
