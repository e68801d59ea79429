"""Graph jobs on the stop network: topology, journey planning and delay propagation."""

from pyspark.sql import DataFrame, SparkSession

from transitlake.analytics import journeys, network, stop_order
from transitlake.functions.times import HOUR
from transitlake.operators.stop_table import (
    filter_valid_calls,
    max_processing_time_seconds,
)
from transitlake.sources.inputs import read_table


def stop_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the stop network."""
    return network.find_stop_components(read_table(spark, data_dir, "trip_updates"))


def infer_route_stop_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each route's directions and their typical stop order from partial stop lists."""
    return stop_order.route_stop_order(read_table(spark, data_dir, "trip_updates"))


def delay_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group late arrivals into incidents that propagate along trips and through shared stops."""
    return network.find_delay_incidents(read_table(spark, data_dir, "stored_stops"))


def shortest_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times from the busiest stop, weighting edges by median duration."""
    updates = read_table(spark, data_dir, "trip_updates")
    stop_ids = updates.selectExpr("explode(stop_time_updates.stop_id) AS stop_id")
    return journeys.compute_shortest_travel_times(
        updates, journeys.find_busiest_stops(stop_ids, 1)
    )


def earliest_arrivals(
    spark: SparkSession, data_dir: str, origins: int = 5
) -> DataFrame:
    """Compute earliest arrivals from the busiest stops, departing an hour before the last write."""
    stops = read_table(spark, data_dir, "stored_stops")
    origin_stops = journeys.find_busiest_stops(filter_valid_calls(stops), origins)
    return journeys.compute_earliest_arrivals(
        stops, origin_stops, max_processing_time_seconds(stops) - HOUR
    )
