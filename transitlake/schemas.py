"""Explicit schemas. Types are never inferred, so route ID `07` is never read as the integer 7."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_of(*structs: StructType, **fields: DataType) -> StructType:
    """Build a struct from `structs` followed by `fields`, all nullable and deduplicated by name."""
    field_types = {
        field.name: field.dataType for struct in structs for field in struct
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def list_of(**fields: DataType) -> ArrayType:
    """Build an array-of-structs type with the given fields."""
    return ArrayType(struct_of(**fields))


POLL = struct_of(poll_id=LONG, feed_name=STRING, polled_at=TIMESTAMP)
FEED_SNAPSHOT = struct_of(POLL, http_status=INT, content_type=STRING, content=BINARY)

FEED_HEADER = struct_of(gtfs_realtime_version=STRING, timestamp=LONG)
TRIP = struct_of(trip_id=STRING, route_id=STRING)
STOP_TIME_EVENT = struct_of(delay=INT, time=LONG)
FEED_TRIP_UPDATE = struct_of(
    trip=TRIP,
    stop_time_update=list_of(
        stop_sequence=LONG,
        arrival=STOP_TIME_EVENT,
        departure=STOP_TIME_EVENT,
        stop_id=STRING,
    ),
    timestamp=LONG,
)
FEED = struct_of(
    header=FEED_HEADER, entity=list_of(id=STRING, trip_update=FEED_TRIP_UPDATE)
)
FEED_OUTLINE = struct_of(header=FEED_HEADER, entity=list_of(id=STRING))
FEED_TRIPS = struct_of(entity=list_of(trip_update=struct_of(trip=TRIP)))
ARCHIVED_FEED = struct_of(
    POLL,
    header=FEED_HEADER,
    entity=list_of(
        id=STRING,
        trip_update=FEED_TRIP_UPDATE,
        vehicle=struct_of(current_stop_sequence=LONG, timestamp=LONG),
        alert=struct_of(header_text=struct_of(translation=list_of(text=STRING))),
    ),
)

TOPIC_RECORD = struct_of(
    msg_offset=LONG,
    msg_partition=INT,
    topic=STRING,
    msg_time=TIMESTAMP,
    msg_key=BINARY,
    msg_value=BINARY,
)

# Three ways to identify a message. Sorting by the columns as listed gives delivery order.
FEED_POSITION = struct_of(poll_id=LONG, entity_pos=INT)
TOPIC_POSITION = struct_of(msg_offset=LONG, msg_partition=INT)
LOG_POSITION = struct_of(seq=LONG)

# Records with a poll ID are ordered by it, even if the polls were published out of order.
# On other topics the poll ID is null and ordering falls back to the offset.
RECORD_POSITION = struct_of(FEED_POSITION, TOPIC_POSITION)

STOP_LIST = list_of(stop_id=STRING, arrival_delay=INT, arrival_time=LONG)
TRIP_MESSAGE = struct_of(TRIP, timestamp=LONG, stop_time_updates=STOP_LIST)
TIMETABLE_MESSAGE = struct_of(
    entity_id=STRING,
    trip_id=STRING,
    route_id=STRING,
    timestamp=LONG,
    stop_time_updates=list_of(
        stop_sequence=LONG, arrival_time=LONG, departure_time=LONG
    ),
)

TRIP_ROW = struct_of(TRIP, trip_timestamp=LONG, stop_time_updates=STOP_LIST)
FLAT_TRIP_ROW = struct_of(
    struct_of(stop_pos=INT), TRIP, struct_of(trip_timestamp=LONG), STOP_LIST.elementType
)
TRIP_UPDATE = struct_of(LOG_POSITION, struct_of(batch_no=INT), TRIP_ROW)
STOP_ROW = struct_of(
    TRIP,
    event_time=STRING,
    stop_id=STRING,
    arrival_delay=INT,
    stop_arrival_time=LONG,
    processing_timestamp=TIMESTAMP,
)
