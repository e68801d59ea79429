"""Stop visit analytics. Feeds report no actual arrivals, so the final prediction is the proxy."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from transitlake.functions.ids import named
from transitlake.functions.times import is_epoch, local_date, utc_date
from transitlake.operators.feed_messages import stop_time_updates
from transitlake.operators.latest import latest_per_key
from transitlake.operators.ordered import KeyOrder, count_before, lead_struct, previous
from transitlake.operators.quantiles import nearest_rank, value_counts, weighted_mean
from transitlake.operators.sessions import with_session_end
from transitlake.operators.trips import (
    LOG_VERSION,
    filter_dated_trips,
    explode_stop_entries,
)
from transitlake.thresholds import (
    EARLY_THRESHOLD_SECONDS,
    LATE_THRESHOLD_SECONDS,
    RUN_GAP_SECONDS,
)

_TRIP_STOP_KEY = ("trip_id", "stop_id")
_ORDER = (*LOG_VERSION, "stop_pos")
_IS_VISIT_START = (
    f"(before IS NULL OR trip_timestamp - before.trip_timestamp > {RUN_GAP_SECONDS})"
)
_IS_VISIT_END = (
    f"(after IS NULL OR after.trip_timestamp - trip_timestamp > {RUN_GAP_SECONDS})"
)


def _extract_predictions(messages: DataFrame) -> DataFrame:
    return explode_stop_entries(messages).where(
        named("stop_id") & is_epoch("arrival_time")
    )


def _scan_visits(
    updates: DataFrame,
    scan: Callable[[DataFrame, KeyOrder], DataFrame],
    newest_first: bool = False,
) -> DataFrame:
    """Apply `scan` to the valid, deduplicated predictions, ordered within each trip and stop.

    Non-skewed trips are shuffled as whole messages and exploded afterwards, which shuffles far
    fewer rows. Only hot trips (too large for one task) are exploded first and shuffled in slices.
    """
    messages = filter_dated_trips(updates)
    trip_order = KeyOrder.of(messages, ["trip_id"], LOG_VERSION)
    non_skewed = KeyOrder(trip_order.key, trip_order.order).distinct(
        messages.where(~trip_order.is_hot())
    )
    result = scan(
        _extract_predictions(non_skewed), KeyOrder(_TRIP_STOP_KEY, _ORDER, newest_first)
    )
    if not trip_order.cuts:
        return result
    hot_predictions = _extract_predictions(messages.where(trip_order.is_hot()))
    hot_order = KeyOrder.of(hot_predictions, _TRIP_STOP_KEY, _ORDER, newest_first)
    return result.union(scan(hot_order.distinct(hot_predictions), hot_order))


def observed_arrivals(updates: DataFrame) -> DataFrame:
    """Return one row per visit with its arrival, first prediction and revision count."""
    return _scan_visits(updates, _summarize_visits)


def _summarize_visits(predictions: DataFrame, in_order: KeyOrder) -> DataFrame:
    """Summarize each visit by differencing running row and revision counts at its boundaries."""
    flagged = in_order.scan(
        predictions,
        before=previous("trip_timestamp", "arrival_time"),
        after=lead_struct("trip_timestamp"),
    ).selectExpr(
        "* EXCEPT (before, after)",
        f"{_IS_VISIT_START} AS opens",
        f"{_IS_VISIT_END} AS closes",
        "coalesce(arrival_time != before.arrival_time, false) AS revised",
    )
    running_counts = in_order.scan(
        flagged,
        row=count_before(),
        visit=count_before("closes"),
        changes=count_before("revised"),
    )
    boundaries = running_counts.where("opens OR closes").selectExpr(
        *_TRIP_STOP_KEY,
        "visit",
        """struct(row, changes + int(revised) AS changes,
                  trip_timestamp, arrival_time, arrival_delay, route_id) AS end""",
    )
    return (
        boundaries.groupBy(*_TRIP_STOP_KEY, "visit")
        .agg(F.min("end").alias("first"), F.max("end").alias("last"))
        .selectExpr(
            *_TRIP_STOP_KEY,
            "last.trip_timestamp AS last_seen",
            "last.route_id",
            "last.arrival_time",
            "last.arrival_delay",
            "last.row - first.row + 1 AS predictions",
            "first.trip_timestamp AS first_seen",
            "first.arrival_time AS first_prediction",
            "last.changes - first.changes AS revisions",
        )
    )


def get_final_predictions(updates: DataFrame) -> DataFrame:
    """Return the final prediction of each visit, for reports that do not need its history."""

    def select_final(predictions: DataFrame, in_order: KeyOrder) -> DataFrame:
        final = in_order.scan(predictions, after=lead_struct("trip_timestamp")).where(
            _IS_VISIT_END
        )
        return final.select(
            *_TRIP_STOP_KEY, "route_id", "arrival_time", "arrival_delay"
        )

    return _scan_visits(updates, select_final)


def compute_on_time_performance(arrivals: DataFrame, timezone: str) -> DataFrame:
    """Count early, on-time and late arrivals by route and local date, with subtotals and a total."""
    daily_counts = (
        arrivals.where(named("route_id") & col("arrival_delay").isNotNull())
        .groupBy("route_id", local_date("arrival_time", timezone).alias("service_date"))
        .agg(
            expr("count(*) AS arrivals"),
            expr(f"count_if(arrival_delay < {EARLY_THRESHOLD_SECONDS}) AS early"),
            expr(f"count_if(arrival_delay > {LATE_THRESHOLD_SECONDS}) AS late"),
        )
    )
    totals = daily_counts.cube("route_id", "service_date").agg(
        expr("array('route_day', 'route', 'day', 'all')[grouping_id()] AS grain"),
        *[
            expr(f"sum({metric}) AS {metric}")
            for metric in ("arrivals", "early", "late")
        ],
    )
    return totals.selectExpr(
        "grain",
        "route_id",
        "service_date",
        "arrivals",
        "early",
        "arrivals - early - late AS on_time",
        "late",
        "(arrivals - early - late) / arrivals AS on_time_share",
    )


def summarize_prediction_errors(
    updates: DataFrame, horizons: Sequence[int] = (0, 5, 10, 20, 40)
) -> DataFrame:
    """Summarize errors against each visit's final prediction, by route and horizon in minutes."""
    horizons_desc = sorted(horizons, reverse=True)
    when_clauses = " ".join(
        f"WHEN horizon >= {60 * minutes} THEN {minutes}" for minutes in horizons_desc
    )
    return (
        _scan_visits(updates, _compute_errors, newest_first=True)
        .selectExpr("route_id", f"CASE {when_clauses} END AS horizon_minutes", "error")
        .where("horizon_minutes IS NOT NULL")
        .groupBy("route_id", "horizon_minutes")
        .agg(
            expr("count(*) AS predictions"),
            expr("avg(error) AS mean_error"),
            expr("avg(abs(error)) AS mean_abs_error"),
            expr("count_if(abs(error) <= 60) / count(*) AS within_minute_share"),
        )
    )


def _compute_errors(predictions: DataFrame, newest_first: KeyOrder) -> DataFrame:
    """Compute `horizon` and `error` in seconds for all but the final prediction of each visit."""
    return with_session_end(
        predictions, newest_first, RUN_GAP_SECONDS, "arrival_time"
    ).selectExpr(
        "route_id",
        "arrival_time - trip_timestamp AS horizon",
        "last.arrival_time - arrival_time AS error",
    )


def compute_dwell_times(feeds: DataFrame) -> DataFrame:
    """Summarize dwell seconds per stop, using the latest update per trip, stop and UTC date."""
    valid_updates = (
        stop_time_updates(feeds)
        .where(named(*_TRIP_STOP_KEY) & is_epoch("arrival_time", "departure_time"))
        .withColumn("day", utc_date("arrival_time"))
    )
    poll_order = ["polled_at", "poll_id", "entity_pos", "stop_pos"]
    visits = latest_per_key(valid_updates, [*_TRIP_STOP_KEY, "day"], poll_order)
    dwell_times = visits.selectExpr(
        "stop_id",
        "IF(departure_time < arrival_time, NULL, departure_time - arrival_time) AS dwell",
    )
    return value_counts(dwell_times, ["stop_id"], "dwell").agg(
        expr("sum(weight) AS visits"),
        expr("sum(IF(dwell IS NULL, weight, 0)) AS negative_dwells"),
        weighted_mean("dwell").alias("mean_dwell"),
        nearest_rank("dwell", 50).alias("median_dwell"),
        expr("max(dwell) AS max_dwell"),
    )
