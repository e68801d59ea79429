"""Data quality jobs for message validation and table reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from transitlake.analytics import quality
from transitlake.sources.inputs import read_table


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per route that arrive after a newer or equal version of the same trip."""
    return quality.late_messages(read_table(spark, data_dir, "trip_updates"))


def message_quality_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per route that parse but have missing or invalid values."""
    return quality.count_quality_issues(read_table(spark, data_dir, "trip_updates"))


def rerouted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when an active trip changes route."""
    return quality.find_reroutes(read_table(spark, data_dir, "trip_updates"))


def skipped_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops removed from a trip's stop list before the trip reached them."""
    return quality.skipped_stops(read_table(spark, data_dir, "trip_updates"))


def bronze_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the silver stop table against the bronze trip table and return mismatches."""
    return quality.reconcile_tables(
        read_table(spark, data_dir, "stored_trips"),
        read_table(spark, data_dir, "stored_stops"),
    )
