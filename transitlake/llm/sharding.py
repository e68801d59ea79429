"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Linked documents are initially distributed evenly. Each sweep proposes moving them to the shard with
most of their neighbours, and accepts moves in descending order of gain as far as shard capacity
allows (Ugander and Backstrom, 2013). Unlinked documents are assigned last to balance the shards.
Balance takes priority over co-location: a group larger than a shard is split.

Rows with the same `doc_id` go to the same shard, null is treated as an id, and a null size as 0.
Self-links and links to unknown documents are ignored, and links are deduplicated.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from transitlake.operators.joins import join_lookup
from transitlake.sources.storage import checkpoint

MAX_SHARDS = 1024

# Moves are accepted in buckets keyed by source shard, target shard and gain band. Only the bucket
# sizes are collected to the driver. With few shards, buckets are split by hash (the `lot` column),
# up to this many in total.
_MOVE_BUCKETS = 1 << 17
_GAIN_BANDS = 4
_BUCKETS_PER_TASK = 4
_MAX_PREFIX_SUM_BUCKETS = 1 << 18

_MOVE_GROUP_KEY = ["shard", "target", "band", "lot"]


def link_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Link each document (`doc_id`) to the lowest id (`other_id`) with the same `key_col` value."""
    keyed = df.select("doc_id", col(key_col).alias("key")).where("key IS NOT NULL")
    key_groups = keyed.groupBy("key").agg(
        F.min("doc_id").alias("other_id"), count("*").alias("rows")
    )
    linked = join_lookup(keyed, key_groups.where("rows > 1"), ["key"])
    return linked.where("doc_id != other_id").select("doc_id", "other_id")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    slack: float = 0.01,
    max_sweeps: int = 12,
) -> DataFrame:
    """Add a zero-based `shard`, and a zero-based `slot` within it, to `docs` (`doc_id`, `size`, ...).

    Moves may fill a shard to a fraction `slack` above the mean shard size. Propagation stops after
    `max_sweeps`, or when no move can be accepted. Existing `shard` and `slot` columns are replaced.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    symmetric_edges_expr = (
        "stack(2, doc_id, other_id, other_id, doc_id) AS (doc_id, other_id)"
    )
    edges = checkpoint(
        links.where("doc_id != other_id").selectExpr(symmetric_edges_expr).distinct()
    )
    nodes = checkpoint(
        docs.selectExpr("doc_id", "bigint(coalesce(size, 0)) AS size", "0 AS degree")
        .union(edges.selectExpr("doc_id", "NULL", "1"))
        .groupBy("doc_id")
        .agg(F.sum("size").alias("size"), F.sum("degree").alias("degree"))
        .where("size IS NOT NULL")
    )
    total_size, mean_size = nodes.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(avg(size), 0)"
    ).first()
    capacity = math.ceil(total_size / num_shards * (1 + slack))

    assignments = _assign_by_water_filling(
        nodes.where("degree > 0"), np.zeros(num_shards)
    )
    for sweep in range(max_sweeps):
        moves = _select_moves(assignments, edges, sweep, num_shards, capacity)
        if moves is None:
            break
        joined = assignments.join(moves, "doc_id", "left")
        assignments = checkpoint(
            joined.withColumn("shard", coalesce("target", "shard")).drop("target")
        )

    is_large = col("size") > mean_size
    for size_filter in (is_large, ~is_large):
        unlinked = nodes.where("degree = 0").where(size_filter)
        assignments = assignments.unionByName(
            _assign_by_water_filling(
                unlinked, _compute_shard_loads(assignments, num_shards)
            )
        )
    return _assign_slots(docs, assignments, num_shards)


def find_cross_shard_links(sharded: DataFrame, links: DataFrame) -> DataFrame:
    """Return the links whose endpoints are in different shards."""
    doc_shards = sharded.select("doc_id", "shard").distinct()
    other_shards = doc_shards.selectExpr("doc_id AS other_id", "shard AS other_shard")
    links_with_shard = join_lookup(
        links.select("doc_id", "other_id"), doc_shards, ["doc_id"]
    )
    return join_lookup(links_with_shard, other_shards, ["other_id"]).where(
        "shard != other_shard"
    )


def _select_moves(
    assignments: DataFrame, edges: DataFrame, sweep: int, num_shards: int, capacity: int
) -> DataFrame | None:
    """Return this sweep's accepted moves as (`doc_id`, `target`), or None if there are none."""
    buckets_per_band = max(_MOVE_BUCKETS // (num_shards * num_shards * _GAIN_BANDS), 1)
    proposals = checkpoint(
        _propose_moves(assignments, edges, sweep).selectExpr(
            "*",
            f"least(int(log2(gain)), {_GAIN_BANDS - 1}) AS band",
            f"pmod(xxhash64({sweep}, doc_id), {buckets_per_band}) AS lot",
        )
    )
    buckets = (
        proposals.groupBy(*_MOVE_GROUP_KEY).agg(F.sum("size").alias("size")).toArrow()
    )
    if not len(buckets):
        return None
    buckets = buckets.sort_by(
        [(name, "ascending") for name in ("target", "band", "lot", "shard")]
    )
    accepted = buckets.filter(
        _enforce_shard_capacity(
            buckets, _compute_shard_loads(assignments, num_shards), capacity
        )
    ).select(_MOVE_GROUP_KEY)
    if not len(accepted):
        return None
    accepted_df = broadcast(assignments.sparkSession.createDataFrame(accepted))
    return proposals.join(accepted_df, _MOVE_GROUP_KEY, "left_semi").select(
        "doc_id", "target"
    )


def _propose_moves(assignments: DataFrame, edges: DataFrame, sweep: int) -> DataFrame:
    """Find documents whose move to a `target` shard would reduce the edge cut, by `gain` links.

    A document only moves towards higher-ranked neighbours, so two neighbours never swap shards.
    Even sweeps rank by degree, which clusters groups around their hubs; odd sweeps rank by hash.
    """
    priority_expr = "0L" if sweep % 2 else "degree"
    rank_expr = f"({priority_expr} AS seniority, xxhash64(doc_id, {sweep}) AS draw)"
    ranked = assignments.withColumn("rank", expr(rank_expr))
    neighbours = ranked.selectExpr(
        "doc_id AS other_id", "shard AS target", "rank AS other_rank"
    )
    candidate_shards = (
        join_lookup(edges, neighbours, ["other_id"])
        .groupBy("doc_id", "target")
        .agg(count("*").alias("links"), F.max("other_rank").alias("other_rank"))
    )
    is_eligible = "target != shard AND other_rank > rank"
    return (
        ranked.join(candidate_shards, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            expr("sum(IF(target = shard, links, 0)) AS at_home"),
            expr(f"max(IF({is_eligible}, (links, other_rank, target), NULL)) AS best"),
        )
        .selectExpr(
            "doc_id", "size", "shard", "best.target", "best.links - at_home AS gain"
        )
        .where("gain > 0")
    )


def _enforce_shard_capacity(
    buckets: pa.Table, loads: np.ndarray, capacity: int
) -> np.ndarray:
    """Return a mask of the accepted move `buckets`, which must be sorted by target, then gain.

    All buckets are accepted initially, so that full shards can exchange documents. A shard that
    would exceed capacity rejects its lowest-gain buckets first. Rejected buckets remain in their
    source shard, which may trigger further rejections there.
    """
    source, target, size = (
        buckets[name].to_numpy() for name in ("shard", "target", "size")
    )
    limit = np.maximum(loads, capacity)
    new_loads = loads.copy()
    np.add.at(new_loads, target, size)
    np.subtract.at(new_loads, source, size)
    accepted = np.ones(len(buckets), bool)
    next_to_reject = np.searchsorted(target, range(len(loads)))
    while (new_loads > limit).any():
        for shard in np.flatnonzero(new_loads > limit):
            while new_loads[shard] > limit[shard]:
                bucket = next_to_reject[shard]
                accepted[bucket], next_to_reject[shard] = False, bucket + 1
                new_loads[shard] -= size[bucket]
                new_loads[source[bucket]] += size[bucket]
    return accepted


def _compute_shard_loads(assignments: DataFrame, num_shards: int) -> np.ndarray:
    sizes = dict(assignments.groupBy("shard").sum("size").collect())
    return np.array([sizes.get(shard, 0) for shard in range(num_shards)], np.int64)


def _assign_by_water_filling(nodes: DataFrame, loads: np.ndarray) -> DataFrame:
    """Assign each node a `shard`, filling the least-loaded shards to a common target load."""
    total_size = nodes.selectExpr("coalesce(sum(size), 0)").first()[0]
    target_load = (
        (total_size + np.cumsum(np.sort(loads))) / np.arange(1, len(loads) + 1)
    ).min()
    boundaries = np.cumsum(np.maximum(target_load - loads, 0))[:-1]
    midpoint = col("before") + col("size") / 2
    shard = F.size(
        F.filter(
            lit(boundaries.tolist()).cast("array<double>"), lambda end: end <= midpoint
        )
    )
    with_offsets = _with_prefix_sum(nodes, [], col("size"), groups=1)
    return checkpoint(with_offsets.select(*nodes.columns, shard.alias("shard")))


def _assign_slots(
    docs: DataFrame, assignments: DataFrame, num_shards: int
) -> DataFrame:
    rows = docs.drop("shard", "slot").select("doc_id", struct("*").alias("row"))
    sharded = join_lookup(rows, assignments.select("doc_id", "shard"), ["doc_id"])
    numbered = _with_prefix_sum(sharded, ["shard"], lit(1), num_shards)
    return numbered.select("row.*", "shard", col("before").alias("slot"))


def _with_prefix_sum(
    df: DataFrame, key_cols: Sequence[str], value: Column, groups: int
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value` per key, for at most `groups` keys.

    Each key's rows are hashed into buckets (the `lane` column), so only the bucket totals are
    shuffled to a single partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(
        num_partitions * _BUCKETS_PER_TASK, _MAX_PREFIX_SUM_BUCKETS // groups
    )
    bucketed = df.withColumn("lane", pmod(xxhash64("doc_id"), lit(num_buckets)))

    def sum_preceding(column: Column, window: WindowSpec) -> Column:
        return (
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - column
        )

    bucket_offset = sum_preceding(
        col("total"), Window.partitionBy(*key_cols).orderBy("lane")
    ).alias("lane_start")
    bucket_totals = bucketed.groupBy(*key_cols, "lane").agg(F.sum(value).alias("total"))
    offsets = bucket_totals.select(*key_cols, "lane", bucket_offset)
    local_offset = sum_preceding(
        value, Window.partitionBy(*key_cols, "lane").orderBy("doc_id")
    )
    joined = bucketed.join(broadcast(offsets), [*key_cols, "lane"])
    return joined.withColumn("before", col("lane_start") + local_offset)
