"""Journey planning. Searches expand whole paths, so iterations scale with transfers, not stops."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from transitlake.functions.ids import named
from transitlake.functions.times import is_epoch
from transitlake.operators.joins import join_lookup, broadcast_if_small
from transitlake.operators.quantiles import nearest_rank, value_counts
from transitlake.operators.search import find_min_costs
from transitlake.operators.stop_table import filter_valid_calls
from transitlake.operators.trips import TRIP_KEY
from transitlake.sources.storage import checkpoint

_EDGE_KEY = ["from_stop", "to_stop"]
_PATH_KEY = ["seq", "stretch"]


def find_busiest_stops(stops: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` non-empty stop IDs by row count, breaking ties by lowest ID."""
    stop_counts = stops.where(named("stop_id")).groupBy("stop_id").count()
    return stop_counts.orderBy(desc("count"), "stop_id").limit(limit).select("stop_id")


def compute_earliest_arrivals(
    stops: DataFrame, origins: DataFrame, start: int
) -> DataFrame:
    """Compute earliest arrivals at reachable stops, leaving each origin `stop_id` at `start`."""
    upcoming = filter_valid_calls(stops).where(f"stop_arrival_time >= {start}")
    timetable = checkpoint(upcoming.drop("arrival_delay"))

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        boardings = (
            timetable.join(frontier, "stop_id")
            .where("stop_arrival_time >= earliest_arrival")
            .groupBy("origin_stop", *TRIP_KEY)
            .agg(expr("min(stop_arrival_time) AS boarded_at"))
        )
        return (
            timetable.join(boardings, list(TRIP_KEY))
            .where("stop_arrival_time > boarded_at")
            .withColumnRenamed("stop_arrival_time", "earliest_arrival")
        )

    initial_costs = origins.selectExpr(
        "*", "stop_id AS origin_stop", f"{start}L AS earliest_arrival"
    )
    earliest = find_min_costs(
        initial_costs, ["origin_stop", "stop_id"], ["earliest_arrival"], expand_frontier
    )
    return earliest.selectExpr("*", f"earliest_arrival - {start} AS travel_seconds")


def compute_shortest_travel_times(updates: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the shortest travel time to each stop from the nearest origin `stop_id`.

    Edges are weighted by median travel time, and ties are broken by fewest edges.
    """
    paths = checkpoint(_build_paths(updates))
    path_window = Window.partitionBy(*_PATH_KEY).orderBy("stop_pos")
    # Normalize boarding costs to the start of the path so they are comparable across stops.
    boarding_cost = expr(
        """IF(stop_id IS NULL, NULL, struct(travel_seconds - (elapsed - length) AS seconds,
                                            links - stop_pos AS links, origin_stop))"""
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        return (
            _filter_paths_by_stops(paths, frontier)
            .join(frontier, expr("from_stop = stop_id"), "left")
            .withColumn("best", F.min(boarding_cost).over(path_window))
            .where("best IS NOT NULL")
            .selectExpr(
                "to_stop AS stop_id",
                "best.seconds + elapsed AS travel_seconds",
                "best.links + stop_pos + 1 AS links",
                "best.origin_stop",
            )
        )

    initial_costs = origins.selectExpr(
        "stop_id", "0L AS travel_seconds", "0 AS links", "stop_id AS origin_stop"
    )
    shortest = find_min_costs(
        initial_costs,
        ["stop_id"],
        ["travel_seconds", "links", "origin_stop"],
        expand_frontier,
    )
    return shortest.select("origin_stop", "stop_id", "travel_seconds", "links")


def _filter_paths_by_stops(paths: DataFrame, stops: DataFrame) -> DataFrame:
    """Keep paths that depart from any of `stops`, so each iteration sorts only those paths."""
    matching_edges = paths.join(
        stops.selectExpr("stop_id AS from_stop"), "from_stop", "left_semi"
    )
    return paths.join(
        broadcast_if_small(checkpoint(matching_edges.select(*_PATH_KEY))),
        _PATH_KEY,
        "left_semi",
    )


def _extract_hops(messages: DataFrame) -> DataFrame:
    """Return hops between consecutive stop list entries with a positive duration in `seconds`."""
    return (
        messages.selectExpr("*", "posexplode(stop_time_updates) AS (stop_pos, here)")
        .selectExpr(
            "* EXCEPT (stop_time_updates)",
            "get(stop_time_updates, stop_pos + 1) AS there",
            "size(stop_time_updates) AS list_length",
        )
        .where(named("here.stop_id", "there.stop_id"))
        .where(is_epoch("here.arrival_time", "there.arrival_time"))
        .selectExpr(
            "* EXCEPT (here, there)",
            "here.stop_id AS from_stop",
            "there.stop_id AS to_stop",
            "try_subtract(there.arrival_time, here.arrival_time) AS seconds",
        )
        .where("from_stop != to_stop AND seconds > 0")
    )


def _build_paths(updates: DataFrame) -> DataFrame:
    """Build paths from the longest stop list that contains each edge.

    A path (`stretch`) is a contiguous run of edges in one message's stop list. `length` is an
    edge's median travel time, and `elapsed` is the running total of `length` along the list.
    """
    messages = updates.select("seq", "stop_time_updates")
    longest_list_aggs = expr("max_by(seq, list_length) AS seq"), expr(
        "max(list_length) AS list_length"
    )
    histograms = value_counts(
        _extract_hops(messages.distinct()), _EDGE_KEY, "seconds", *longest_list_aggs
    )
    edges = checkpoint(
        histograms.agg(nearest_rank("seconds", 50).alias("length"), *longest_list_aggs)
    )
    longest_list_seqs = broadcast_if_small(edges.select("seq").distinct())
    path_messages = messages.join(longest_list_seqs, "seq", "left_semi").distinct()
    message_window = Window.partitionBy("seq").orderBy("stop_pos")
    return join_lookup(
        _extract_hops(path_messages), edges.select(*_EDGE_KEY, "length"), _EDGE_KEY
    ).select(
        "seq",
        (col("stop_pos") - row_number().over(message_window)).alias("stretch"),
        "stop_pos",
        *_EDGE_KEY,
        "length",
        F.sum("length").over(message_window).alias("elapsed"),
    )
