"""Connected component analysis of the stop network and of delay propagation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, to_json

from transitlake.functions.ids import named
from transitlake.operators.components import connected_components
from transitlake.operators.joins import join_lookup
from transitlake.operators.sessions import Sessions
from transitlake.operators.stop_table import filter_valid_calls
from transitlake.operators.trips import TRIP_KEY
from transitlake.sources.storage import checkpoint
from transitlake.thresholds import LATE_THRESHOLD_SECONDS


def find_stop_components(updates: DataFrame) -> DataFrame:
    """Return each stop with the ID (lowest stop ID) and size of its connected component."""
    edges = (
        updates.selectExpr("stop_time_updates.stop_id AS stops")
        .selectExpr("stops", "posexplode(stops) AS (stop_pos, stop_id)")
        .where(named("stop_id"))
        .selectExpr(
            "stop_id", "coalesce(nullif(get(stops, stop_pos + 1), ''), stop_id)"
        )
    )
    node_components = connected_components(edges)
    component_stats = node_components.groupBy("component").agg(
        expr("min(node) AS component_id"), expr("count(*) AS component_size")
    )
    return join_lookup(node_components, component_stats, ["component"]).selectExpr(
        "node AS stop_id", "component_id", "component_size"
    )


def find_delay_incidents(stops: DataFrame, max_gap: int = 600) -> DataFrame:
    """Group late arrivals at most `max_gap` seconds apart on the same trip or at the same stop.

    To avoid a pairwise self-join, late arrivals are sessionized by stop and by trip. Each arrival
    is an edge between its two sessions, and an incident is a connected component of that graph.
    """
    late_arrivals = checkpoint(
        _with_session_ids(
            filter_valid_calls(stops).where(
                f"arrival_delay > {LATE_THRESHOLD_SECONDS}"
            ),
            max_gap,
        )
    )
    incidents = connected_components(late_arrivals.select("stop_spell", "trip_spell"))
    return (
        join_lookup(
            late_arrivals,
            incidents.withColumnRenamed("node", "trip_spell"),
            ["trip_spell"],
        )
        .groupBy("component")
        .agg(
            expr("min(struct(stop_arrival_time, route_id, trip_id, stop_id)) AS first"),
            expr("max(stop_arrival_time) AS ended_at"),
            expr("count(*) AS late_arrivals"),
            expr("count(DISTINCT route_id, trip_id) AS trips"),
            expr("count(DISTINCT stop_id) AS stops"),
            expr("count(DISTINCT route_id) AS routes"),
            expr("max(arrival_delay) AS max_delay"),
        )
        .selectExpr(
            "first.route_id AS first_route",
            "first.trip_id AS first_trip",
            "first.stop_id AS first_stop",
            "first.stop_arrival_time AS started_at",
            "* EXCEPT (component, first)",
        )
    )


def _with_session_ids(late_arrivals: DataFrame, max_gap: int) -> DataFrame:
    """Add stop and trip session IDs, prefixed by start time so an incident's IDs sort together."""
    sessionized = late_arrivals
    for session_col, key_cols in {
        "stop_spell": ["stop_id"],
        "trip_spell": TRIP_KEY,
    }.items():
        sessionized = (
            Sessions(key_cols, "stop_arrival_time", max_gap)
            .label(sessionized, source=late_arrivals)
            .withColumn(session_col, to_json(struct("session_start", *key_cols)))
            .drop("session_start")
        )
    return sessionized
