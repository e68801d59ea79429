"""Infer the planned timetable from predictions, since the feeds do not include it."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, expr

from transitlake.functions.ids import named
from transitlake.functions.times import DAY, is_epoch
from transitlake.operators.ordered import KeyOrder
from transitlake.operators.trips import explode_stop_entries

_CALL = ["trip_id", "stop_id"]
_ENTRY = ["stop_id", "arrival_time", "arrival_delay"]

# Small enough that a task's messages, and then their counts, fit in memory.
_MESSAGES_PER_TASK = 100_000


def planned_timetable(updates: DataFrame) -> DataFrame:
    """Return the most common scheduled second of the UTC day for each trip and stop.

    A scheduled time is a predicted arrival minus its delay. `predictions` counts all predictions,
    `agreeing` those matching the result, and `service_days` the distinct dates. Ties resolve to
    the earliest second. Results with low support are not filtered out.

    Non-skewed trips are shuffled once, as whole messages, and aggregated within each partition.
    Hot trips (too large for one task) are not repartitioned; their partial counts are shuffled.
    """
    # One array per field is smaller to shuffle than one array of structs.
    array_cols = [f"stop_time_updates.{field}" for field in _ENTRY]
    messages = updates.where(named("trip_id")).select("seq", "trip_id", *array_cols)
    trip_order = KeyOrder.of(messages, ["trip_id"], ["seq"])
    parallelism = updates.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(updates.count() / _MESSAGES_PER_TASK))
    non_skewed = _infer_scheduled_times(
        messages.where(~trip_order.is_hot()).repartition(num_partitions, "trip_id")
    )
    if not trip_order.cuts:
        return non_skewed
    return non_skewed.union(_infer_scheduled_times(messages.where(trip_order.is_hot())))


def _infer_scheduled_times(messages: DataFrame) -> DataFrame:
    """Infer the timetable from messages. Requires no shuffle if they are partitioned by trip."""
    stop_list = arrays_zip(*_ENTRY).alias("stop_time_updates")
    counts_by_time = (
        explode_stop_entries(messages.distinct().select("trip_id", stop_list))
        .selectExpr("*", "try_subtract(arrival_time, arrival_delay) AS planned")
        .where(named("stop_id") & is_epoch("arrival_time", "planned"))
        .groupBy(*_CALL, "planned")
        .count()
    )
    # Grouping sets are equivalent, but Spark shuffles them regardless of input partitioning.
    by_second_or_day = f"""stack(2, int(planned % {DAY}), NULL, NULL, planned div {DAY})
        AS (second, day)"""
    counts = (
        counts_by_time.selectExpr(*_CALL, "count", by_second_or_day)
        .groupBy(*_CALL, "second", "day")
        .agg(F.sum("count").alias("count"))
    )
    mode_sort_key = f"count * {DAY} - second"
    return counts.groupBy(*_CALL).agg(
        expr(f"max_by(second, {mode_sort_key}) AS planned_second"),
        expr("sum(count) FILTER (WHERE day IS NULL) AS predictions"),
        expr("max(count) FILTER (WHERE day IS NULL) AS agreeing"),
        expr("count(day) AS service_days"),
    )
