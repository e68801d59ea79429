"""Convert decoded feeds into message rows.

Unset fields take their protobuf defaults: `''` for strings and 0 for numbers. The exception is an
arrival or departure time, which is null when the entire event is missing.
"""

from pyspark.sql import DataFrame

from transitlake.schemas import LONG, STOP_TIME_EVENT, STRING, TRIP, list_of, struct_of

# The feed fields required by each message type.
TRIP_MESSAGE_FIELDS = struct_of(
    entity=list_of(
        trip_update=struct_of(
            trip=TRIP,
            stop_time_update=list_of(arrival=STOP_TIME_EVENT, stop_id=STRING),
            timestamp=LONG,
        )
    )
)
TIMETABLE_MESSAGE_FIELDS = struct_of(
    header=struct_of(timestamp=LONG),
    entity=list_of(
        id=STRING,
        trip_update=struct_of(
            trip=TRIP,
            stop_time_update=list_of(
                stop_sequence=LONG,
                arrival=struct_of(time=LONG),
                departure=struct_of(time=LONG),
            ),
        ),
    ),
)

_SOURCE_AND_TRIP_EXPRS = (
    "poll_id",
    "entity_pos",
    "polled_at AS msg_time",
    "coalesce(item.trip_update.trip.trip_id, '') AS trip_id",
    "coalesce(item.trip_update.trip.route_id, '') AS route_id",
)


def _stop_event_time_sql(event_col: str) -> str:
    return f"IF({event_col} IS NULL, NULL, coalesce({event_col}.time, 0))"


def explode_trip_updates(feeds: DataFrame) -> DataFrame:
    """Return one row per trip update entity (`item`), with its `entity_pos` among all entities."""
    entities = feeds.selectExpr("*", "posexplode(entity) AS (entity_pos, item)").drop(
        "entity"
    )
    return entities.where("item.trip_update IS NOT NULL")


def trip_messages(feeds: DataFrame) -> DataFrame:
    """Build messages with the trip timestamp and the predicted delay and arrival per stop ID."""
    return explode_trip_updates(feeds).selectExpr(
        *_SOURCE_AND_TRIP_EXPRS,
        "coalesce(item.trip_update.timestamp, 0) AS trip_timestamp",
        f"""transform(coalesce(item.trip_update.stop_time_update, array()), stop -> struct(
                coalesce(stop.stop_id, '') AS stop_id,
                coalesce(stop.arrival.delay, 0) AS arrival_delay,
                {_stop_event_time_sql("stop.arrival")} AS arrival_time)) AS stop_time_updates""",
    )


def timetable_messages(feeds: DataFrame) -> DataFrame:
    """Build messages with the snapshot timestamp and the arrival and departure per stop sequence."""
    return explode_trip_updates(feeds).selectExpr(
        *_SOURCE_AND_TRIP_EXPRS,
        "coalesce(item.id, '') AS entity_id",
        "coalesce(header.timestamp, 0) AS header_timestamp",
        f"""transform(coalesce(item.trip_update.stop_time_update, array()), stop -> struct(
                coalesce(stop.stop_sequence, 0) AS stop_sequence,
                {_stop_event_time_sql("stop.arrival")} AS arrival_time,
                {_stop_event_time_sql("stop.departure")} AS departure_time)) AS stop_time_updates""",
    )


def stop_time_updates(feeds: DataFrame) -> DataFrame:
    """Flatten trip updates to one row per stop. Unlike in messages, unset fields stay null."""
    trip_stops = explode_trip_updates(feeds).selectExpr(
        "polled_at",
        "poll_id",
        "entity_pos",
        "posexplode(item.trip_update.stop_time_update) AS (stop_pos, stop)",
        "item.id AS entity_id",
        "item.trip_update.trip.trip_id",
        "item.trip_update.trip.route_id",
        "item.trip_update.timestamp AS trip_timestamp",
    )
    return trip_stops.selectExpr(
        "* EXCEPT (stop)",
        "stop.stop_sequence",
        "stop.stop_id",
        "stop.arrival.delay AS arrival_delay",
        "stop.arrival.time AS arrival_time",
        "stop.departure.delay AS departure_delay",
        "stop.departure.time AS departure_time",
    )
