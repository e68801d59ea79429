"""Shared queries over the silver stop table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros

from transitlake.functions.ids import named
from transitlake.functions.times import MICROS_PER_SECOND, is_epoch
from transitlake.operators.joins import join_lookup
from transitlake.operators.trips import STOP_KEY, TRIP_KEY


def filter_valid_calls(stops_df: DataFrame) -> DataFrame:
    """Return rows with non-empty trip, route and stop IDs and a valid arrival time."""
    valid_df = stops_df.where(named(*STOP_KEY) & is_epoch("stop_arrival_time"))
    return valid_df.select(*STOP_KEY, "stop_arrival_time", "arrival_delay")


def max_processing_time_micros(stops_df: DataFrame) -> int:
    """Return the latest processing time in epoch microseconds, or 0 if the table is empty."""
    return stops_df.selectExpr(
        "coalesce(unix_micros(max(processing_timestamp)), 0)"
    ).first()[0]


def max_processing_time_seconds(stops_df: DataFrame) -> int:
    """Return `max_processing_time_micros` in whole seconds."""
    return max_processing_time_micros(stops_df) // MICROS_PER_SECOND


def split_expired(
    stops_df: DataFrame, cutoff_micros: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (retained, expired). A trip expires if it has no writes since the cutoff."""
    is_recent = col("processing_timestamp") >= timestamp_micros(lit(cutoff_micros))
    recent_df = stops_df.where(is_recent)
    old_df = stops_df.where(~is_recent)
    active_trips_df = recent_df.select(*TRIP_KEY).distinct()
    retained_df = recent_df.union(
        join_lookup(old_df, active_trips_df, TRIP_KEY, "left_semi")
    )
    return retained_df, join_lookup(old_df, active_trips_df, TRIP_KEY, "left_anti")
