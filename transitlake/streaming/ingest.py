"""Streaming ingestion into the trip, stop and timetable tables.

Late and duplicate records are not dropped: every row reaches the upsert, which resolves conflicts
by version. Replaying a batch after a restart is therefore idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from transitlake import schemas
from transitlake.operators import json_messages
from transitlake.operators.json_messages import (
    TIMETABLE_FORMAT,
    TRIP_FORMAT,
    MessageFormat,
)
from transitlake.operators.latest import latest_per_key
from transitlake.operators.trips import (
    with_silver_columns,
    to_stop_rows,
    keyed_trips,
    get_candidate_stop_rows,
    explode_stop_entries,
)
from transitlake.sources.keyed_tables import (
    CopyOnWriteTable,
    KeyedTable,
    TableSpec,
    MergeOnReadTable,
)
from transitlake.sources.storage import BatchFolder, cached
from transitlake.streaming.runner import Run


def start_bronze(
    records: DataFrame, table: MergeOnReadTable, quarantine: BatchFolder, run: Run
) -> StreamingQuery:
    """Parse a stream of trip topic records and upsert the latest message per route and trip."""
    table.create()
    conformed_df = records.to(schemas.struct_of(records.schema, schemas.FEED_POSITION))
    return _start_topic_ingest(
        conformed_df, TRIP_FORMAT, keyed_trips, table, quarantine, run
    )


def start_timetable(
    records: DataFrame, table: KeyedTable, quarantine: BatchFolder, run: Run
) -> StreamingQuery:
    """Parse a stream of timetable records and upsert the latest times by trip and stop sequence."""

    def to_timetable_rows(messages: DataFrame) -> DataFrame:
        return explode_stop_entries(keyed_trips(messages))

    return _start_topic_ingest(
        records, TIMETABLE_FORMAT, to_timetable_rows, table, quarantine, run
    )


def start_silver_stops(
    changes: DataFrame, table: KeyedTable, run: Run
) -> StreamingQuery:
    """Explode a stream of trip changes into stops and upsert the latest prediction for each.

    A stop that is no longer in its trip's stop list retains its last row.
    """
    trips = keyed_trips(changes)
    table.require_columns(
        to_stop_rows(explode_stop_entries(with_silver_columns(trips)))
    )
    return run.each_batch(
        trips, lambda batch_df, _: table.upsert(_to_stop_rows(batch_df, table.layout))
    )


def start_silver_trips(
    changes: DataFrame, table: KeyedTable, run: Run
) -> StreamingQuery:
    """Upsert a stream of trip changes at trip grain, adding event and processing time."""
    trips = with_silver_columns(keyed_trips(changes))
    table.require_columns(trips)
    return run.each_batch(trips, lambda batch_df, _: table.upsert(batch_df))


def rebuild_silver_stops(bronze: MergeOnReadTable, table: CopyOnWriteTable) -> None:
    """Rebuild a stop table from all retained bronze commits, overwriting any existing data.

    The current bronze rows are included in case the commits that wrote them have expired.
    """
    if bronze.last_commit() is None:
        raise ValueError(
            f"{bronze.path} has no commits, so {table.path} is left as it is"
        )
    spec = table.layout
    stops = _to_stop_rows(bronze.retained_changes().unionByName(bronze.read()), spec)
    table.replace(latest_per_key(stops, spec.key, spec.version))


def _to_stop_rows(trips: DataFrame, spec: TableSpec) -> DataFrame:
    return get_candidate_stop_rows(
        trips, [name for name in spec.version if name != "stop_pos"]
    )


def _start_topic_ingest(
    records: DataFrame,
    message_format: MessageFormat,
    transform: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    quarantine: BatchFolder,
    run: Run,
) -> StreamingQuery:
    # Only rejected records need their raw value, so null it out for valid ones before caching.
    parsed_df = message_format.parse(records).withColumn(
        "msg_value", expr("IF(reason IS NULL, NULL, msg_value)")
    )
    table.require_columns(transform(json_messages.filter_valid_messages(parsed_df)))

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            quarantine.append(json_messages.rejected(batch_df), batch_id)
            table.upsert(transform(json_messages.filter_valid_messages(batch_df)))

    return run.each_batch(parsed_df, process_batch)
