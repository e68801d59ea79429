"""Gold-layer reports on transit service performance."""

from pyspark.sql import DataFrame, SparkSession

from transitlake import schemas
from transitlake.analytics import service, timetable, visits
from transitlake.sources.inputs import read_feed_archive, read_table
from transitlake.sources.storage import overwrite_table, resolve_work_dir


def observed_arrivals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the arrivals fact table for service reports, with one row per trip visit to a stop."""
    arrivals = visits.observed_arrivals(read_table(spark, data_dir, "trip_updates"))
    return overwrite_table(
        arrivals, f"{resolve_work_dir(spark, work_dir)}/observed_arrivals"
    )


def on_time_rollup(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Report on-time performance by route and local day, with totals."""
    arrivals = visits.get_final_predictions(read_table(spark, data_dir, "trip_updates"))
    return visits.compute_on_time_performance(arrivals, zone)


def prediction_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival prediction error by route and prediction horizon."""
    return visits.summarize_prediction_errors(
        read_table(spark, data_dir, "trip_updates")
    )


def stop_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle dwell time statistics per stop."""
    return visits.compute_dwell_times(read_feed_archive(spark, data_dir, schemas.FEED))


def route_hourly_delay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write delay statistics per route and hour."""
    summary = service.summarize_hourly_delays(
        read_table(spark, data_dir, "stored_stops")
    )
    return overwrite_table(
        summary, f"{resolve_work_dir(spark, work_dir)}/route_hourly_delay"
    )


def worst_stops_per_route(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Rank the stops with the highest mean delay on each route."""
    return service.find_most_delayed_stops(
        read_table(spark, data_dir, "stored_stops"), count
    )


def arrival_board(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the next `count` predicted arrivals at each stop."""
    return service.arrival_board(read_table(spark, data_dir, "stored_stops"), count)


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headway statistics and expected wait time per route and stop."""
    return service.summarize_headways(read_table(spark, data_dir, "stored_stops"))


def bunched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bunching: consecutive trips with a headway well below the median."""
    return service.bunched_trips(read_table(spark, data_dir, "stored_stops"))


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel times and the mean change in delay between consecutive stops."""
    return service.compute_segment_times(read_table(spark, data_dir, "stored_stops"))


def peak_trips_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips, per route and overall, to estimate fleet requirements."""
    return service.peak_trips(read_table(spark, data_dir, "stored_stops"))


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wait times for transfers to another route at shared stops."""
    return service.transfer_waits(read_table(spark, data_dir, "stored_stops"))


def infer_planned_timetable(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each trip's scheduled time of day at each stop, inferred from its predictions."""
    schedule = timetable.planned_timetable(read_table(spark, data_dir, "trip_updates"))
    return overwrite_table(
        schedule, f"{resolve_work_dir(spark, work_dir)}/planned_timetable"
    )
