"""Jobs that analyze raw feed snapshots and the decoded feed archive."""

from pyspark.sql import DataFrame, SparkSession

from transitlake import schemas
from transitlake.analytics import feeds
from transitlake.operators.feed_decoding import decode_polls, get_undecodable_polls
from transitlake.operators.feed_messages import TRIP_MESSAGE_FIELDS, stop_time_updates
from transitlake.operators.trips import explode_stop_entries
from transitlake.sources.inputs import read_feed_archive, read_table
from transitlake.sources.storage import overwrite, resolve_work_dir


def feed_snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each poll: outcome, header, entity count, first entity and leading bytes."""
    return feeds.summarize_snapshots(read_table(spark, data_dir, "feed_snapshots"))


def feed_decode_stop_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode snapshots into flat stop rows, and quarantine snapshots that fail to decode."""
    polls_df = read_table(spark, data_dir, "feed_snapshots")
    # Validation is much cheaper than full conversion, so find invalid snapshots in a separate pass.
    validated_df = decode_polls(polls_df, schemas.FEED_OUTLINE, max_entities=0)
    overwrite(
        get_undecodable_polls(validated_df),
        f"{resolve_work_dir(spark, work_dir)}/quarantine",
    )
    return stop_time_updates(decode_polls(polls_df)).drop("polled_at")


def feed_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each entity and trip update field is populated, per feed."""
    return feeds.count_field_presence(read_table(spark, data_dir, "decoded_feeds"))


def feed_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived trip messages and explode them into stop rows for a backfill."""
    messages_df = feeds.deduplicate_messages(
        read_feed_archive(spark, data_dir, TRIP_MESSAGE_FIELDS)
    )
    return explode_stop_entries(messages_df, keep_empty=True).select(
        *schemas.FEED_POSITION.names, *schemas.FLAT_TRIP_ROW.names, "copies"
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each feed's consecutive failed polls into outage periods."""
    return feeds.find_outages(read_table(spark, data_dir, "feed_snapshots"))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshot age and the count of unchanged header timestamps per feed and hour."""
    return feeds.compute_freshness(read_table(spark, data_dir, "decoded_feeds"))


def feed_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive snapshots to find when trips are added to or removed from a feed."""
    return feeds.diff_snapshots(read_table(spark, data_dir, "decoded_feeds"))


def first_entity_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data loss per route from publishing only each snapshot's first entity."""
    return feeds.first_entity_loss(
        read_feed_archive(spark, data_dir, schemas.FEED_TRIPS)
    )
