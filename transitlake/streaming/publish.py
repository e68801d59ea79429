"""Streaming producer that decodes feed polls and publishes them as JSON messages."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from transitlake import schemas
from transitlake.operators import feed_messages
from transitlake.operators.feed_decoding import decode_polls, get_undecodable_polls
from transitlake.operators.json_messages import (
    TIMETABLE_FORMAT,
    TRIP_FORMAT,
    MessageFormat,
)
from transitlake.sources.storage import BatchFolder, cached
from transitlake.sources.topics import Topic
from transitlake.streaming.runner import Run


@dataclass(frozen=True)
class MessageType:
    """The required feed fields, extraction function and serialization format of a message type."""

    fields: StructType
    from_feeds: Callable[[DataFrame], DataFrame]
    format: MessageFormat


TRIPS = MessageType(
    feed_messages.TRIP_MESSAGE_FIELDS, feed_messages.trip_messages, TRIP_FORMAT
)
TIMETABLES = MessageType(
    feed_messages.TIMETABLE_MESSAGE_FIELDS,
    feed_messages.timetable_messages,
    TIMETABLE_FORMAT,
)

POLL_LOG_SCHEMA = schemas.struct_of(
    feed_name=schemas.STRING,
    outcome=schemas.STRING,
    polls=schemas.LONG,
    messages=schemas.LONG,
    first_polled_at=schemas.TIMESTAMP,
    last_polled_at=schemas.TIMESTAMP,
)

_LOGGER = logging.getLogger(__name__)


def start_publisher(
    polls: DataFrame,
    topic: Topic,
    quarantine: BatchFolder,
    run: Run,
    message_type: MessageType = TRIPS,
    max_entities: int | None = None,
) -> StreamingQuery:
    """Publish a message for each trip update in a stream of polls.

    Failed polls and empty feeds produce no messages, and undecodable snapshots are quarantined.
    Every poll is counted in the `poll_log`, and batch totals are also sent to the Python logger.
    `max_entities` limits each snapshot to its first N entities, regardless of entity type.
    """
    log_sink = poll_log(polls.sparkSession, run)

    def publish_batch(batch_df: DataFrame, batch_key: str) -> None:
        with cached(decode_polls(batch_df, message_type.fields, max_entities)) as feeds:
            counts = (
                log_sink.append(_summarize_poll_outcomes(feeds), batch_key)
                .groupBy("outcome")
                .sum("polls")
            )
            outcomes = dict(sorted(counts.collect()))
            if "undecodable" in outcomes:
                quarantine.append(get_undecodable_polls(feeds), batch_key)
            if "published" in outcomes:
                messages = message_type.format.encode(message_type.from_feeds(feeds))
                topic.publish(messages, schemas.FEED_POSITION.names, batch_key)
        level = (
            logging.WARNING
            if outcomes.keys() & {"failed", "undecodable"}
            else logging.INFO
        )
        _LOGGER.log(level, "polls of batch %s: %s", batch_key, outcomes)

    topic.create()
    return run.each_batch(polls, publish_batch)


def poll_log(spark: SparkSession, run: Run) -> BatchFolder:
    """Return the publisher's log sink, with one `POLL_LOG_SCHEMA` row per batch, feed and outcome."""
    return BatchFolder(spark, f"{run.checkpoint}/poll_log")


def aggregate_poll_log(log_df: DataFrame) -> DataFrame:
    """Aggregate `POLL_LOG_SCHEMA` rows by feed and outcome."""
    return log_df.groupBy("feed_name", "outcome").agg(
        expr("sum(polls) AS polls"),
        expr("sum(messages) AS messages"),
        expr("min(first_polled_at) AS first_polled_at"),
        expr("max(last_polled_at) AS last_polled_at"),
    )


def republish(updates: DataFrame, topic: Topic) -> None:
    """Backfill a topic from parsed trip rows in `seq` order, for a replay or a new consumer."""
    keyed_updates = updates.where("trip_id IS NOT NULL").withColumn(
        "msg_time", current_timestamp()
    )
    topic.republish(TRIP_FORMAT.encode(keyed_updates), "seq")


def _summarize_poll_outcomes(feeds: DataFrame) -> DataFrame:
    update_count_sql = (
        "array_size(filter(entity, item -> item.trip_update IS NOT NULL))"
    )
    polls = feeds.selectExpr(
        "*", f"coalesce({update_count_sql}, 0) AS messages"
    ).selectExpr(
        "feed_name",
        "IF(outcome != 'ok', outcome, IF(messages > 0, 'published', 'no_trip_update')) AS outcome",
        "1 AS polls",
        "messages",
        "polled_at AS first_polled_at",
        "polled_at AS last_polled_at",
    )
    return aggregate_poll_log(polls)
