"""Column expressions over `stop_time_updates`, a message's remaining stops in travel order.

Each expression references a single nested field, so the scan can prune the others.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def stop_count() -> Column:
    """Return the number of stops, or null if the array is null."""
    return expr("array_size(stop_time_updates.arrival_delay) AS stop_count")


def stops_ahead() -> Column:
    """Return the number of stops, or 0 if the array is null."""
    return expr("coalesce(array_size(stop_time_updates.arrival_delay), 0)")


def delay_sum() -> Column:
    """Return the sum of the non-null delays, or null if there are none."""
    return expr(
        "aggregate(stop_time_updates.arrival_delay, CAST(NULL AS BIGINT), "
        "(total, delay) -> coalesce(total + delay, total, delay)) AS delay_sum"
    )


def next_stop(field: str) -> Column:
    """Return `field` from the first entry, or null if there are no entries."""
    return expr(f"get(stop_time_updates, 0).{field}")


def last_stop(field: str) -> Column:
    """Return `field` from the last entry, or null if there are no entries."""
    return expr(f"try_element_at(stop_time_updates, -1).{field}")
