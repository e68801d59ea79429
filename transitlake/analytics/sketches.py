"""Single-pass aggregations over the full message history, using bounded memory per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    xxhash64,
)

from transitlake.functions.ids import named, null_if_empty
from transitlake.functions.times import utc_date
from transitlake.operators.trips import filter_dated_trips
from transitlake.thresholds import LATE_THRESHOLD_SECONDS


def estimate_delay_quantiles(
    updates: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 delay per route, with rank error at most `relative_error`."""
    accuracy = int(1 / relative_error)
    return (
        updates.select(
            null_if_empty("route_id").alias("route_id"),
            explode("stop_time_updates.arrival_delay").alias("delay"),
        )
        .where("delay IS NOT NULL")
        .groupBy("route_id")
        .agg(
            expr("count(*) AS predictions"),
            expr(f"percentile_approx(delay, array(0.5, 0.9, 0.99), {accuracy}) AS at"),
        )
        .selectExpr(
            "*", "at[0] AS p50_delay", "at[1] AS p90_delay", "at[2] AS p99_delay"
        )
        .drop("at")
    )


def build_daily_trip_sketches(updates: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog `sketch` of trips per stop and UTC date, with `2**precision` buckets."""
    return (
        filter_dated_trips(updates)
        .select(
            xxhash64("trip_id").alias("trip"),
            utc_date("trip_timestamp").alias("event_date"),
            col("stop_time_updates.stop_id").alias("stops"),
        )
        .withColumn("stop_id", explode("stops"))
        .where(named("stop_id"))
        .groupBy("stop_id", "event_date")
        .agg(hll_sketch_agg("trip", precision).alias("sketch"))
    )


def estimate_distinct_trips(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips per stop and date from daily sketches. Stop totals have a null date."""
    totals = sketches.groupBy("stop_id").agg(hll_union_agg("sketch").alias("sketch"))
    return sketches.unionByName(totals, allowMissingColumns=True).selectExpr(
        "stop_id", "event_date", "hll_sketch_estimate(sketch) AS approx_trips"
    )


def find_frequent_late_stops(updates: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the stops that account for at least `1 / one_in` of all late predictions.

    Counts are exact: each task's partial counts per stop are already small and mergeable.
    """
    late_counts = (
        updates.selectExpr(
            "inline(arrays_zip(stop_time_updates.stop_id, stop_time_updates.arrival_delay))"
        )
        .where(named("stop_id") & expr(f"arrival_delay > {LATE_THRESHOLD_SECONDS}"))
        .groupBy("stop_id")
        .agg(expr("count(*) AS approx_late"))
    )
    total = late_counts.agg(F.sum("approx_late")).scalar()
    return late_counts.withColumn("total_late", total).where(
        f"approx_late * {one_in} >= total_late"
    )
