"""Jobs that publish messages to a file-backed topic. Each returns its persisted output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json

from transitlake import schemas
from transitlake.operators.json_messages import TRIP_FORMAT, MessageFormat
from transitlake.sources.inputs import read_table, stream_table
from transitlake.sources.storage import BatchFolder, resolve_work_dir
from transitlake.sources.topics import FolderTopic
from transitlake.streaming import publish
from transitlake.streaming.publish import TIMETABLES, TRIPS, MessageType
from transitlake.streaming.runner import Run

_TRIP_COLUMNS = ("msg_key", "route_id", "trip_timestamp", "stop_count", "payload")


def publish_first_trip_message(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish each poll's first entity, if it is a trip update, keyed by its trip."""
    published = _publish(spark, data_dir, work_dir, TRIPS, max_entities=1)
    return published.select("poll_id", *_TRIP_COLUMNS)


def publish_all_trip_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish every trip update of every poll, keyed by its trip."""
    published = _publish(spark, data_dir, work_dir, TRIPS, max_entities=None)
    return published.select("poll_id", "entity_pos", *_TRIP_COLUMNS)


def publish_timetable_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_entities: int | None = None,
) -> DataFrame:
    """Publish trip updates as unkeyed timetable messages with stop sequences and departures."""
    return _publish(spark, data_dir, work_dir, TIMETABLES, max_entities).select(
        *schemas.FEED_POSITION.names,
        "entity_id",
        *schemas.TRIP.names,
        "header_timestamp",
        "stop_count",
        "payload",
    )


def publisher_poll_outcomes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish all trip updates and report poll outcomes to distinguish failed from idle feeds."""
    base_dir = resolve_work_dir(spark, work_dir)
    publish_all_trip_messages(spark, data_dir, base_dir)
    poll_log = publish.poll_log(spark, Run(f"{base_dir}/checkpoint"))
    return publish.aggregate_poll_log(poll_log.read(publish.POLL_LOG_SCHEMA))


def trip_republish(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill a topic from parsed trip rows, partitioned by trip and in delivery order."""
    topic = FolderTopic(
        spark, f"{resolve_work_dir(spark, work_dir)}/topic", schemas.LOG_POSITION
    )
    publish.republish(read_table(spark, data_dir, "trip_updates"), topic)
    return _consume(topic, TRIP_FORMAT).select(
        "seq", "msg_key", "stop_count", "payload"
    )


def _publish(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    kind: MessageType,
    max_entities: int | None,
) -> DataFrame:
    base_dir = resolve_work_dir(spark, work_dir)
    polls = stream_table(spark, data_dir, "feed_snapshots")
    topic = FolderTopic(spark, f"{base_dir}/topic", schemas.FEED_POSITION)
    quarantine = BatchFolder(spark, f"{base_dir}/quarantine")
    run = Run(f"{base_dir}/checkpoint")
    publish.start_publisher(
        polls, topic, quarantine, run, kind, max_entities
    ).awaitTermination()
    return _consume(topic, kind.format)


def _consume(topic: FolderTopic, message_format: MessageFormat) -> DataFrame:
    """Read topic records as strings, adding the top-level payload fields and stop count."""
    pruned_schema = schemas.struct_of(
        message_format.payload, stop_time_updates=schemas.list_of()
    )
    return (
        topic.read()
        .withColumns(
            {"msg_key": expr("string(msg_key)"), "payload": expr("string(msg_value)")}
        )
        .withColumn("parsed", from_json("payload", pruned_schema))
        .selectExpr(
            "*", "parsed.*", "array_size(parsed.stop_time_updates) AS stop_count"
        )
        .withColumnRenamed("timestamp", message_format.time_column)
    )
