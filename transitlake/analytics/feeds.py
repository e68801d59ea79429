"""Feed content profiling and availability reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import ArrayType

from transitlake import schemas
from transitlake.functions.ids import null_if_empty
from transitlake.functions.times import hour_start, is_epoch
from transitlake.operators.feed_decoding import POLL_FAILED, decode_polls
from transitlake.operators.feed_messages import trip_messages
from transitlake.operators.ordered import (
    KeyOrder,
    count_before,
    lead_struct,
    max_before,
    previous,
)

_POLL_ORDER = ["polled_at", "poll_id"]
_ENTITY_FIELDS = ["id", "trip_update", "vehicle", "alert"]
_TRIP_UPDATE_FIELDS = ["trip", "stop_time_update", "timestamp"]


def summarize_snapshots(polls: DataFrame, preview_bytes: int = 100) -> DataFrame:
    """Return each poll's outcome, header, entity count, first entity ID and hex payload preview."""
    with_preview = polls.selectExpr(
        "poll_id",
        "feed_name",
        "http_status",
        "content",
        "length(content) AS byte_count",
        f"hex(substring(content, 1, {preview_bytes})) AS preview",
    )
    return decode_polls(with_preview, schemas.FEED_OUTLINE).selectExpr(
        "poll_id",
        "feed_name",
        "outcome",
        "header.gtfs_realtime_version AS feed_version",
        "header.timestamp AS header_timestamp",
        "array_size(entity) AS entity_count",
        "get(entity.id, 0) AS first_entity_id",
        "byte_count",
        "preview",
    )


def count_field_presence(feeds: DataFrame) -> DataFrame:
    """Count populated values and parent records (entities or trip updates) per feed and field."""
    entity_schema = feeds.schema["entity"].dataType.elementType
    trip_update_schema = entity_schema["trip_update"].dataType
    fields = [
        (name, entity_schema[name].dataType, "entity_pos") for name in _ENTITY_FIELDS
    ] + [
        (f"trip_update.{name}", trip_update_schema[name].dataType, "item.trip_update")
        for name in _TRIP_UPDATE_FIELDS
    ]
    profile_exprs = []
    for path, data_type, parent in fields:
        is_array = isinstance(data_type, ArrayType)
        is_set = (
            f"array_size(item.{path}) > 0" if is_array else f"item.{path} IS NOT NULL"
        )
        profile_exprs.append(
            f"""struct('{path}' AS field_name, '{data_type.typeName()}' AS field_type,
                       count_if({is_set}) AS set_count, count({parent}) AS parent_count)"""
        )
    return (
        feeds.selectExpr("feed_name", "posexplode_outer(entity) AS (entity_pos, item)")
        .groupBy("feed_name")
        .agg(expr(f"array({', '.join(profile_exprs)}) AS profiles"))
        .selectExpr("feed_name", "inline(profiles)")
    )


def deduplicate_messages(feeds: DataFrame) -> DataFrame:
    """Keep the first occurrence of each trip message, with its occurrence count in `copies`."""
    return (
        trip_messages(feeds)
        .groupBy(*schemas.TRIP_ROW.names)
        .agg(
            expr("min(struct(poll_id, entity_pos)) AS first"),
            expr("count(*) AS copies"),
        )
        .select("first.*", *schemas.TRIP_ROW.names, "copies")
    )


def find_outages(polls: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failed polls of a feed, with its recovery time."""
    statuses = polls.selectExpr(
        "feed_name",
        *_POLL_ORDER,
        "http_status IS NULL AS timed_out",
        f"{POLL_FAILED} AS failed",
    )
    # Gaps and islands: polls in the same outage share a count of preceding successful polls.
    windowed = KeyOrder.of(statuses, ["feed_name"], _POLL_ORDER).scan(
        statuses,
        successes=count_before("NOT failed"),
        next=lead_struct("polled_at", "failed"),
    )
    return (
        windowed.where("failed")
        .groupBy("feed_name", "successes")
        .agg(
            expr("min(struct(polled_at, poll_id)).poll_id AS first_poll_id"),
            expr("min(polled_at) AS started_at"),
            expr("max(IF(next.failed, NULL, next.polled_at)) AS recovered_at"),
            expr("count(*) AS failed_polls"),
            expr("count_if(timed_out) AS timeouts"),
        )
        .drop("successes")
    )


def compute_freshness(feeds: DataFrame) -> DataFrame:
    """Compute snapshot age and count unchanged header timestamps per feed and hour."""
    header_time = when(is_epoch("header.timestamp"), col("header.timestamp"))
    polls = feeds.select("feed_name", *_POLL_ORDER, header_time.alias("made_at"))
    timestamped_poll = expr(
        "IF(made_at IS NULL, NULL, struct(polled_at, poll_id, made_at))"
    )
    return (
        KeyOrder.of(polls, ["feed_name"], _POLL_ORDER)
        .scan(polls, last_dated=max_before(timestamped_poll))
        .groupBy("feed_name", hour_start("polled_at").alias("hour_start"))
        .agg(
            expr("count(*) AS polls"),
            expr("count_if(made_at IS NULL) AS undated_polls"),
            expr("count_if(made_at = last_dated.made_at) AS frozen_polls"),
            expr("avg(unix_seconds(polled_at) - made_at) AS mean_age"),
            expr("max(unix_seconds(polled_at) - made_at) AS max_age"),
        )
    )


def diff_snapshots(feeds: DataFrame) -> DataFrame:
    """Return the trips that `appeared` or `vanished` between consecutive polls of each feed."""
    trips_expr = "filter(coalesce(entity.trip_update.trip.trip_id, array()), id -> id != '') AS trips"
    polls = feeds.selectExpr("feed_name", *_POLL_ORDER, trips_expr)
    with_previous = KeyOrder.of(polls, ["feed_name"], _POLL_ORDER).scan(
        polls, before=previous("poll_id", "trips")
    )
    return with_previous.selectExpr(
        "poll_id",
        "feed_name",
        "before.poll_id AS previous_poll_id",
        """inline(concat(
               transform(array_except(trips, before.trips), id -> struct(id, 'appeared')),
               transform(array_except(before.trips, trips), id -> struct(id, 'vanished'))
           )) AS (trip_id, change_kind)""",
    ).select("poll_id", "trip_id", "feed_name", "previous_poll_id", "change_kind")


def first_entity_loss(feeds: DataFrame) -> DataFrame:
    """Measure updates and trips lost per route by publishing only each snapshot's first entity."""
    return (
        feeds.selectExpr("posexplode(entity.trip_update) AS (entity_pos, update)")
        .where("update IS NOT NULL")
        .groupBy(
            null_if_empty("update.trip.route_id").alias("route_id"),
            null_if_empty("update.trip.trip_id").alias("trip_id"),
        )
        .agg(expr("count(*) AS seen"), expr("count_if(entity_pos = 0) AS published"))
        .groupBy("route_id")
        .agg(
            expr("sum(seen) AS updates"),
            expr("sum(published) AS published_updates"),
            expr("count(trip_id) AS trips"),
            expr("count_if(trip_id IS NOT NULL AND published = 0) AS missed_trips"),
        )
        .selectExpr("*", "try_divide(missed_trips, trips) AS missed_share")
    )
