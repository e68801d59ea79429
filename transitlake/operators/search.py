"""Distributed shortest-path search for graphs that are too large for one machine."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct

from transitlake.operators import joins
from transitlake.sources.storage import checkpoint


def find_min_costs(
    start_df: DataFrame,
    key: Sequence[str],
    cost: Sequence[str],
    expand: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the minimum `cost` of every `key` reachable from `start_df` in any number of hops.

    `expand` takes the frontier (the rows improved by the last iteration) and returns the rows
    reachable from it. The search runs until no cost improves. Each iteration is checkpointed, so
    losing an executor requires recomputing only one iteration.
    """
    min_cost = F.min(struct(*cost, "improved")).alias("least")
    candidates_df = start_df.selectExpr(*key, *cost, "true AS improved")
    while True:
        best_df = checkpoint(
            candidates_df.groupBy(*key).agg(min_cost).select(*key, "least.*")
        )
        frontier_df = best_df.where("improved").drop("improved")
        size_bytes = joins.estimate_size_bytes(frontier_df)
        if size_bytes == 0:
            return best_df.drop("improved")
        if joins.fits_broadcast(size_bytes):
            frontier_df = broadcast(frontier_df)
        visited_df = best_df.selectExpr(*key, *cost, "false AS improved")
        candidates_df = visited_df.union(
            expand(frontier_df).selectExpr(*key, *cost, "true AS improved")
        )
