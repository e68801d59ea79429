"""Summary counts of stored tables, used to validate loads and retention jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from transitlake.operators.trips import TRIP_KEY


def summarize_daily_history(history: DataFrame) -> DataFrame:
    """Count stop history rows, messages, trips and stops, and sum delay, per route and UTC date."""
    return history.groupBy(
        "route_id", expr("date(left(event_time, 10)) AS event_date")
    ).agg(
        expr("count(*) AS stop_rows"),
        expr("count_if(stop_pos = 0) AS messages"),
        expr("count(DISTINCT trip_id) AS trips"),
        expr("count(DISTINCT stop_id) AS stops"),
        expr("sum(arrival_delay) AS delay_sum"),
    )


def count_retained_and_archived(retained: DataFrame, archived: DataFrame) -> DataFrame:
    """Count trips and rows per route in the retained and archived parts of a stop table."""
    combined = retained.selectExpr(*TRIP_KEY, "true AS kept").union(
        archived.selectExpr(*TRIP_KEY, "false")
    )
    per_trip = combined.groupBy(*TRIP_KEY, "kept").agg(expr("count(*) AS stop_rows"))
    return per_trip.groupBy("route_id").agg(
        expr("count_if(kept) AS kept_trips"),
        expr("sum(IF(kept, stop_rows, 0)) AS kept_rows"),
        expr("count_if(NOT kept) AS archived_trips"),
        expr("sum(IF(kept, 0, stop_rows)) AS archived_rows"),
    )
