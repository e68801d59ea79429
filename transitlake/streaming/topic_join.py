"""Stream-stream join of the trip and timetable topics, pairing delays with next departures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from transitlake import schemas
from transitlake.functions.ids import named
from transitlake.functions.stop_lists import next_stop
from transitlake.functions.times import is_epoch
from transitlake.operators.json_messages import (
    TIMETABLE_FORMAT,
    TRIP_FORMAT,
    MessageFormat,
    filter_valid_messages,
)
from transitlake.schemas import INT, LONG, STRING, struct_of
from transitlake.streaming.dedup import deduplicate_stream
from transitlake.streaming.runner import Run

MESSAGE_PAIR_SCHEMA = struct_of(
    trip_partition=INT,
    trip_offset=LONG,
    timetable_partition=INT,
    timetable_offset=LONG,
    trip_id=STRING,
    gap_seconds=LONG,
    next_stop_id=STRING,
    next_delay=INT,
    next_departure=LONG,
)


def start_topic_join(
    trip_records: DataFrame,
    timetable_records: DataFrame,
    output_path: str,
    run: Run,
    tolerance: int = 60,
    horizon: str | None = None,
) -> StreamingQuery:
    """Join the topics on trip ID and append record pairs at most `tolerance` seconds apart.

    The join key includes a time slot, which limits comparisons to records close in time and spreads
    hot keys across tasks. Records match regardless of how late either side arrives, unless
    `horizon` limits state retention.
    """
    slot_width = 2 * tolerance + 1
    trips = _prepare_join_side(
        trip_records,
        TRIP_FORMAT,
        "trip",
        horizon,
        next_stop("stop_id").alias("next_stop_id"),
        next_stop("arrival_delay").alias("next_delay"),
    ).selectExpr("*", f"trip_timestamp div {slot_width} AS slot")
    timetables = _prepare_join_side(
        timetable_records,
        TIMETABLE_FORMAT,
        "timetable",
        horizon,
        next_stop("departure_time").alias("next_departure"),
    ).selectExpr(
        "*",
        f"""explode(sequence((header_timestamp - {tolerance}) div {slot_width},
                             (header_timestamp + {tolerance}) div {slot_width})) AS slot""",
    )
    pairs = (
        trips.join(timetables, ["trip_id", "slot"])
        .withColumn("gap_seconds", expr("header_timestamp - trip_timestamp"))
        .where(f"abs(gap_seconds) <= {tolerance}")
    )
    if horizon:
        horizon_interval = f"INTERVAL '{horizon}'"
        pairs = pairs.where(f"trip_seen >= timetable_seen - {horizon_interval}")
        pairs = pairs.where(f"trip_seen <= timetable_seen + {horizon_interval}")
    return run.append_to(pairs.select(*MESSAGE_PAIR_SCHEMA.names), output_path)


def _prepare_join_side(
    records: DataFrame,
    message_format: MessageFormat,
    prefix: str,
    horizon: str | None,
    *value_cols: Column,
) -> DataFrame:
    """Return valid, deduplicated records with only the columns needed in the join state."""
    dedup_keys = schemas.TOPIC_POSITION.names
    time_col = message_format.time_column
    valid_df = filter_valid_messages(message_format.parse(records)).where(
        named("trip_id") & is_epoch(time_col)
    )
    projected_df = valid_df.select(*dedup_keys, "trip_id", time_col, *value_cols)
    return deduplicate_stream(projected_df, dedup_keys, horizon).withColumnsRenamed(
        {
            "msg_partition": f"{prefix}_partition",
            "msg_offset": f"{prefix}_offset",
            "seen_at": f"{prefix}_seen",
        }
    )
