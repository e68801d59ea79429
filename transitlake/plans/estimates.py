"""Jobs that produce estimates, using sketches over the full history or fitted models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from transitlake.analytics import models, sketches
from transitlake.sources.inputs import read_table
from transitlake.sources.storage import overwrite_table, resolve_work_dir

TRAIN_BEFORE = int(datetime(2025, 11, 2, 13, tzinfo=UTC).timestamp())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of all predicted delays per route."""
    return sketches.estimate_delay_quantiles(
        read_table(spark, data_dir, "trip_updates")
    )


def approx_distinct_trips(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write daily trip sketches per stop, and estimate daily and overall distinct trip counts."""
    sketches_df = sketches.build_daily_trip_sketches(
        read_table(spark, data_dir, "trip_updates")
    )
    stored_df = overwrite_table(
        sketches_df, f"{resolve_work_dir(spark, work_dir)}/trip_sketches"
    )
    return sketches.estimate_distinct_trips(stored_df)


def approx_frequent_late_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stops that occur frequently among all late predictions (heavy hitters)."""
    return sketches.find_frequent_late_stops(
        read_table(spark, data_dir, "trip_updates")
    )


def learn_arrival_correction(
    spark: SparkSession, data_dir: str, train_before: int = TRAIN_BEFORE
) -> DataFrame:
    """Train on earlier runs to correct the feed's predicted delay at a trip's last stop."""
    return models.arrival_corrections(
        read_table(spark, data_dir, "trip_updates"), train_before
    )


def learn_late_trip_risk(
    spark: SparkSession, data_dir: str, train_before: int = TRAIN_BEFORE
) -> DataFrame:
    """Train on earlier runs to predict a run's risk of ending late from its first message."""
    return models.late_trip_risk(
        read_table(spark, data_dir, "trip_updates"), train_before
    )


def learn_route_delay_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each route's initial delay (intercept) and delay growth per minute of travel (slope)."""
    return models.fit_route_delay_growth(read_table(spark, data_dir, "stored_stops"))


def cluster_stop_reliability(
    spark: SparkSession, data_dir: str, classes: int = 4
) -> DataFrame:
    """Cluster stops by the mean and variability of their arrival delays."""
    return models.cluster_stops_by_reliability(
        read_table(spark, data_dir, "stored_stops"), classes
    )
