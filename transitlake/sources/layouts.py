"""Table specs for the trip, stop and timetable tables, and their conflict resolution policies."""

from pyspark.sql.types import DataType, StructType

from transitlake import schemas
from transitlake.operators.trips import STOP_KEY, TRIP_KEY
from transitlake.schemas import INT, LONG, STRING, TIMESTAMP, struct_of
from transitlake.sources.keyed_tables import TableSpec


def newest_wins(position: StructType) -> StructType:
    """Return a version schema that orders by message timestamp, then by delivery position."""
    return struct_of(struct_of(trip_timestamp=LONG), position)


def last_commit_wins(position: StructType) -> StructType:
    """Return a version schema that orders by commit number, then as in `newest_wins`."""
    return struct_of(struct_of(commit_no=LONG), newest_wins(position))


def last_poll_wins(position: StructType) -> StructType:
    """Like `last_commit_wins`, but order by poll so the result is independent of batching."""
    return struct_of(struct_of(msg_time=TIMESTAMP, poll_id=LONG), newest_wins(position))


LATEST_BY_TOPIC_POSITION = newest_wins(schemas.RECORD_POSITION)
LATEST_BY_LOG_POSITION = newest_wins(schemas.LOG_POSITION)


def bronze_trips_spec(version: StructType = LATEST_BY_TOPIC_POSITION) -> TableSpec:
    """Return the bronze spec: one message per route and trip, with a change feed for silver."""
    schema = struct_of(schemas.TRIP_ROW, version)
    return TableSpec(schema, TRIP_KEY, tuple(version.names), feeds_changes=True)


def silver_trips(version: StructType = LATEST_BY_TOPIC_POSITION) -> TableSpec:
    """Return the silver trips spec: bronze columns plus event time (string) and processing time."""
    schema = struct_of(
        schemas.TRIP_ROW, version, event_time=STRING, processing_timestamp=TIMESTAMP
    )
    return TableSpec(schema, TRIP_KEY, tuple(version.names))


def silver_stops(
    version: StructType = LATEST_BY_TOPIC_POSITION, **extra: DataType
) -> TableSpec:
    """Return the silver stops spec: one prediction per route, trip and stop.

    If a message lists a stop more than once, the last entry takes precedence.
    """
    schema = struct_of(schemas.STOP_ROW, version, stop_pos=INT, **extra)
    return TableSpec(schema, STOP_KEY, (*version.names, "stop_pos"))


# For a pre-existing stop table versioned only by `event_time`. Its original rows have no `seq`,
# so incoming rows take precedence on ties.
STOPS_BY_EVENT_TIME_SPEC = TableSpec(
    struct_of(schemas.STOP_ROW, seq=LONG, stop_pos=INT, action=STRING),
    STOP_KEY,
    ("event_time", "seq", "stop_pos"),
)

# An unkeyed topic spreads a trip across partitions, so order by arrival time before offset.
_TIMETABLE_VERSION_SCHEMA = struct_of(
    struct_of(header_timestamp=LONG, msg_time=TIMESTAMP),
    schemas.TOPIC_POSITION,
    stop_pos=INT,
)
TIMETABLE_SPEC = TableSpec(
    struct_of(
        schemas.TRIP,
        _TIMETABLE_VERSION_SCHEMA,
        stop_sequence=LONG,
        entity_id=STRING,
        arrival_time=LONG,
        departure_time=LONG,
    ),
    (*TRIP_KEY, "stop_sequence"),
    tuple(_TIMETABLE_VERSION_SCHEMA.names),
)
