"""Delay models: growth along a route, final delay prediction and stop clustering."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, exp, expr, lit

from transitlake.functions.stop_lists import last_stop
from transitlake.functions.times import is_epoch
from transitlake.operators.joins import join_lookup, broadcast_if_small
from transitlake.operators.ordered import KeyOrder
from transitlake.operators.sessions import with_session_end
from transitlake.operators.stop_table import filter_valid_calls
from transitlake.operators.trips import LOG_VERSION, TRIP_KEY, filter_dated_trips
from transitlake.sources.storage import checkpoint
from transitlake.thresholds import (
    MAX_PLAUSIBLE_DELAY_SECONDS,
    LATE_THRESHOLD_SECONDS,
    RUN_GAP_SECONDS,
)

_FEATURES = ("stated_delay", "minutes_to_go", "route_gain")

# Remaining time is scaled linearly up to about this many minutes and logarithmically beyond. Long
# trips still outweigh short ones, but a corrupt arrival time that is weeks off cannot dominate.
_LINEAR_MINUTES = 60

# Shrinkage prior: a route's own delay rate gets 50% weight with data equal to five 30-minute trips.
_ROUTE_PRIOR_WEIGHT = 5 * 30**2


def _is_plausible_delay(delay_col: str) -> str:
    return f"{delay_col} >= -{MAX_PLAUSIBLE_DELAY_SECONDS} AND {delay_col} <= {MAX_PLAUSIBLE_DELAY_SECONDS}"


def fit_route_delay_growth(stops: DataFrame) -> DataFrame:
    """Fit a least-squares regression of delay on planned minutes since trip start, per route."""
    samples = (
        filter_valid_calls(stops)
        .where(_is_plausible_delay("arrival_delay"))
        .selectExpr(
            *TRIP_KEY, "arrival_delay", "stop_arrival_time - arrival_delay AS planned"
        )
    )
    trip_starts = samples.groupBy(*TRIP_KEY).agg(expr("min(planned) AS start"))
    return (
        join_lookup(samples, trip_starts, TRIP_KEY)
        .selectExpr("route_id", "arrival_delay", "(planned - start) / 60 AS minutes")
        .groupBy("route_id")
        .agg(
            expr("count(*) AS samples"),
            expr("regr_intercept(arrival_delay, minutes) AS start_delay"),
            expr("regr_slope(arrival_delay, minutes) AS delay_per_minute"),
        )
    )


def arrival_corrections(updates: DataFrame, train_before: int) -> DataFrame:
    """Predict the final delay by correcting the delay each message reports for its last stop.

    The model is trained on runs that ended before `train_before` and scores the remaining runs.
    """
    examples = _build_examples(_extract_forecasts(updates), train_before)
    training = examples.where("is_training")
    predicted_delay = col("stated_delay").cast("double")
    if not training.isEmpty():
        regression = LinearRegression(solver="normal", regParam=0.01)
        predicted_delay += _fit_score_expression(
            regression, training, "final_delay - stated_delay"
        )
    return examples.where("NOT is_training").select(
        "seq",
        "trip_id",
        "stated_delay",
        "final_delay",
        predicted_delay.alias("predicted_delay"),
    )


def late_trip_risk(updates: DataFrame, train_before: int) -> DataFrame:
    """Predict the probability that a run ends late, using only its first message.

    The model is trained on runs that ended before `train_before` and scores the remaining runs.
    """
    runs = _build_examples(
        _extract_forecasts(updates).where("is_first"), train_before
    ).selectExpr(
        "*",
        "trip_timestamp AS run_start",
        f"final_delay > {LATE_THRESHOLD_SECONDS} AS ended_late",
    )
    training = runs.where("is_training")
    total_count, late_count = training.selectExpr(
        "count(*)", "count_if(ended_late)"
    ).first()
    if 0 < late_count < total_count:
        regression = LogisticRegression(regParam=0.001, tol=1e-4)
        probability = 1 / (
            1 + exp(-_fit_score_expression(regression, training, "ended_late"))
        )
    else:
        probability = lit((late_count + 1) / (total_count + 2))
    return runs.where("NOT is_training").select(
        "trip_id", "run_start", "ended_late", probability.alias("late_probability")
    )


def _extract_forecasts(updates: DataFrame) -> DataFrame:
    """Return all but each run's last message, with `stated_delay` and the run's `final_delay`."""
    dated_trips = filter_dated_trips(updates)
    messages = dated_trips.select(
        *TRIP_KEY,
        *LOG_VERSION,
        last_stop("arrival_time").alias("arrival_time"),
        last_stop("arrival_delay").alias("stated_delay"),
    ).where(is_epoch("arrival_time") & expr(_is_plausible_delay("stated_delay")))
    version_order_desc = KeyOrder.of(
        dated_trips, ["trip_id"], LOG_VERSION, descending=True
    )
    deduplicated = version_order_desc.distinct(messages)
    remaining_minutes = "greatest((arrival_time - trip_timestamp) / 60, 0)"
    return with_session_end(
        deduplicated, version_order_desc, RUN_GAP_SECONDS, "stated_delay"
    ).selectExpr(
        *TRIP_KEY,
        *LOG_VERSION,
        "stated_delay",
        f"{_LINEAR_MINUTES} * asinh({remaining_minutes} / {_LINEAR_MINUTES}) AS minutes_to_go",
        "is_first",
        "last.trip_timestamp AS run_end",
        "last.stated_delay AS final_delay",
    )


def _build_examples(forecasts: DataFrame, train_before: int) -> DataFrame:
    """Add `is_training` and `route_gain`, the expected delay growth above the network average.

    The feed propagates the current delay, so its error grows with the remaining time at a
    route-specific rate. Rates are joined in instead of one-hot encoding the routes, so the model
    scales to any number of routes.
    """
    examples = checkpoint(
        forecasts.selectExpr("*", f"run_end < {train_before} AS is_training")
    )
    route_stats = checkpoint(
        examples.where("is_training")
        .groupBy("route_id")
        .agg(
            expr("sum(minutes_to_go * (final_delay - stated_delay)) AS gained"),
            expr("sum(minutes_to_go * minutes_to_go) AS weight"),
        )
    )
    network_rate = route_stats.selectExpr(
        "coalesce(try_divide(sum(gained), sum(weight)), 0)"
    ).first()[0]
    excess_rate = (col("gained") - network_rate * col("weight")) / (
        col("weight") + _ROUTE_PRIOR_WEIGHT
    )
    route_rates = broadcast_if_small(
        route_stats.select("route_id", excess_rate.alias("rate"))
    )
    return join_lookup(examples, route_rates, ["route_id"], "left").selectExpr(
        "*", "coalesce(rate, 0) * minutes_to_go AS route_gain"
    )


def _assemble_features(columns: Sequence[Column | str]) -> Column:
    return array_to_vector(array(*columns).cast("array<double>")).alias("features")


def _fit_score_expression(estimator, training: DataFrame, label: str) -> Column:
    """Fit a linear model, and return its score as an expression over the feature columns."""
    model = estimator.fit(
        training.select(
            _assemble_features(_FEATURES), expr(f"double({label}) AS label")
        )
    )
    terms = [
        col(name) * float(weight) for name, weight in zip(_FEATURES, model.coefficients)
    ]
    return sum(terms, lit(model.intercept))


def cluster_stops_by_reliability(stops: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster stops by delay mean and standard deviation; cluster 0 has the lowest mean delay."""
    stop_stats = checkpoint(
        filter_valid_calls(stops)
        .where(_is_plausible_delay("arrival_delay"))
        .groupBy("stop_id")
        .agg(
            expr("count(*) AS arrivals"),
            expr("avg(arrival_delay) AS mean_delay"),
            expr("stddev_pop(arrival_delay) AS delay_spread"),
        )
    )
    # Round so that floating-point noise in the standard deviation cannot split identical stops.
    feature_cols = [F.round("mean_delay", 6), F.round("delay_spread", 6)]
    if len(stop_stats.select(*feature_cols).distinct().take(2)) < 2:
        return stop_stats.withColumn("cluster_no", lit(0))
    with_features = stop_stats.select("*", _assemble_features(feature_cols))
    clustered = (
        KMeans(k=num_clusters, seed=1, tol=1.0)
        .fit(with_features)
        .transform(with_features)
    )
    cluster_means = clustered.groupBy("prediction").agg(
        avg("mean_delay").alias("level")
    )
    clusters_by_delay = [
        row.prediction
        for row in cluster_means.orderBy("level", "prediction").take(num_clusters)
    ]
    cluster_no = array_position(lit(clusters_by_delay), col("prediction")) - 1
    return clustered.select(
        *stop_stats.columns, cluster_no.cast("int").alias("cluster_no")
    )
