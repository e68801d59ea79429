"""Compute connected components by iterative graph contraction.

In each iteration, every task finds the local components (the `piece` column) of its own edges.
Local components that share a node form the edges of the next, smaller graph. Nodes get a new
random priority per iteration and edges are partitioned by their higher-priority endpoint, so even
a long path shrinks by a constant fraction each time (randomised contraction; Bögeholz, Brand and
Todor, 2020). The edges of a high-degree node are split across tasks like any others.
"""

import sys
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.operators.joins import join_lookup
from transitlake.sources.storage import checkpoint

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches a task contracts at a time (one million edges by default).
_BATCHES_AT_ONCE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with a representative node of its `component`.

    `edges` must have two non-null string columns. A self-loop only adds the node to the graph.
    """
    levels = []
    for seed in count():
        contracted = checkpoint(_contract_graph(edges.toDF("one", "other"), seed))
        levels.append(
            contracted.where("piece = parent").select("node", "parent").distinct()
        )
        edges = contracted.where("piece != parent").select("piece", "parent")
        if edges.isEmpty():
            break

    labels = levels.pop().withColumnRenamed("parent", "component")
    for parents in reversed(levels):
        parent_labels = labels.withColumnRenamed("node", "parent")
        labels = join_lookup(parents, parent_labels, ["parent"], "left").selectExpr(
            "node", "coalesce(component, parent) AS component"
        )
    return labels


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its local components (`piece`), with the minimum label as its `parent`."""
    should_swap = f"xxhash64(one, {seed}) < xxhash64(other, {seed})"
    local_components = (
        edges.selectExpr(
            f"IF({should_swap}, other, one) AS high",
            f"IF({should_swap}, one, other) AS low",
        )
        .distinct()
        .repartitionByRange("high", "low")
        # A retried task must read its edges in the same order to produce the same components.
        .sortWithinPartitions("high", "low")
        .selectExpr(
            "*",
            *[
                f"xxhash64({endpoint}, {seed}) AS {endpoint}_rank"
                for endpoint in ("high", "low")
            ],
        )
        .mapInArrow(_find_local_components, "node string, piece string")
    )
    # Skew is limited because even a high-degree node has only one row per chunk of edges.
    return local_components.withColumn(
        "parent", F.min("piece").over(Window.partitionBy("node"))
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_AT_ONCE)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            edges["high"].chunks + edges["low"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate([edges["high_rank"], edges["low_rank"]])
        rank_order = np.argsort(ranks, kind="stable")
        nodes = endpoints.dictionary.take(rank_order)
        roots = _min_component_labels(
            len(nodes), *np.split(np.argsort(rank_order)[codes], 2)
        )
        yield pa.record_batch({"node": nodes, "piece": nodes.take(roots)})


def _min_component_labels(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node ID in each node's component, for nodes numbered from 0."""
    roots = np.arange(size)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
