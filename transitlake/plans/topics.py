"""Batch jobs that read all retained records of a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from transitlake import schemas
from transitlake.analytics import topics
from transitlake.operators.trips import explode_stop_entries
from transitlake.sources.inputs import read_table
from transitlake.sources.storage import overwrite_table, resolve_work_dir


def topic_parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trip topic into a flat history of stop predictions."""
    messages = topics.extract_trip_messages(read_table(spark, data_dir, "trip_topic"))
    return explode_stop_entries(messages, keep_empty=True).select(
        "msg_partition", "msg_offset", *schemas.FLAT_TRIP_ROW.names
    )


def topic_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine trip topic records that cannot be upserted and return their rejection reasons."""
    rejects = topics.find_rejected_records(read_table(spark, data_dir, "trip_topic"))
    return overwrite_table(
        rejects, f"{resolve_work_dir(spark, work_dir)}/quarantine"
    ).selectExpr(
        "msg_partition",
        "msg_offset",
        "msg_time",
        "reason",
        "length(msg_value) AS byte_count",
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every partition of both topics for missing and duplicate offsets."""
    trips, timetables = (
        read_table(spark, data_dir, name).withColumn("source", lit(name))
        for name in ("trip_topic", "timetable_topic")
    )
    return topics.audit_offsets(trips.union(timetables))


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trip topic's JSON fields and types to show what the schema drops or rejects."""
    return topics.detect_schema_drift(read_table(spark, data_dir, "trip_topic"))


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly message volume and ingestion lag for the trip topic."""
    return topics.compute_ingest_lag(read_table(spark, data_dir, "trip_topic"))


def topic_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that records are keyed by trip ID and that each trip maps to a single partition."""
    return topics.audit_keys(read_table(spark, data_dir, "trip_topic"))


def frozen_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose updates are blocked by a message with a far-future timestamp."""
    return topics.find_future_dated_keys(read_table(spark, data_dir, "trip_topic"))
