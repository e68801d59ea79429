"""Sessionize the messages of a reused trip ID into individual runs.

The stream maintains one summary per trip and time slot, and runs are derived at read time. A late
message updates one summary but can extend a run or merge two, unlike with a closed session window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct
from pyspark.sql.streaming import StreamingQuery

from transitlake.functions.stop_lists import stops_ahead
from transitlake.operators.sessions import Sessions
from transitlake.operators.trips import LOG_VERSION, filter_dated_trips
from transitlake.schemas import INT, LONG, STRING, struct_of
from transitlake.sources.keyed_tables import TableSpec, MergeOnReadTable
from transitlake.streaming.dedup import deduplicate_stream
from transitlake.streaming.runner import Run
from transitlake.thresholds import RUN_GAP_SECONDS

_RUN_SESSIONS = Sessions(["trip_id"], "trip_timestamp", RUN_GAP_SECONDS)
_LAST_MESSAGE_SCHEMA = struct_of(
    trip_timestamp=LONG, seq=LONG, route_id=STRING, stops_left=INT
)

# A slot's message count only increases, so it serves as the version column.
RUN_SLOTS_SPEC = TableSpec(
    struct_of(
        trip_id=STRING,
        slot=LONG,
        first_time=LONG,
        last_time=LONG,
        messages=LONG,
        last=_LAST_MESSAGE_SCHEMA,
    ),
    key=("trip_id", "slot"),
    version=("messages",),
    by_route=False,
)


def start_trip_runs(
    updates: DataFrame,
    slots_table: MergeOnReadTable,
    run: Run,
    horizon: str | None = None,
) -> StreamingQuery:
    """Maintain each trip's time slot summaries, deduplicating messages by `seq`."""
    messages = filter_dated_trips(updates).select(
        "trip_id", "route_id", *LOG_VERSION, stops_ahead().alias("stops_left")
    )
    summaries = _RUN_SESSIONS.slots(
        deduplicate_stream(messages, ["seq"], horizon),
        count("*").alias("messages"),
        F.max(struct(*_LAST_MESSAGE_SCHEMA.names)).alias("last"),
    )
    return run.each_batch(
        summaries, lambda batch_df, _: slots_table.append(batch_df), "update"
    )


def read_trip_runs(slots_table: MergeOnReadTable) -> DataFrame:
    """Return one row per run, including runs in progress.

    A run that ended with `stops_left` above zero stopped reporting early.
    """
    return (
        _RUN_SESSIONS.link(slots_table.read())
        .groupBy("trip_id", col("session_start").alias("run_start"))
        .agg(
            expr("max(last_time) AS run_end"),
            expr("sum(messages) AS messages"),
            expr("max(last).route_id AS route_id"),
            expr("max(last).stops_left AS stops_left"),
        )
    )
