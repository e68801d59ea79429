"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated to one representative. PartEnum signatures
group the representatives into candidate pools, and the sets within a pool are compared exactly.
Large pools are split into blocks, and a task compares one tile of at most two blocks at a time.

Text is tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size
produces one shingle. Rows with null text, no words or a null `doc_id` never match. Rows that share
a `doc_id` are treated as one document, which gets the matches of all their texts. Only `doc_id`
and `text` are read. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, least, lit, min_by, struct

from transitlake.llm.arrays import Ragged, iter_text_chunks
from transitlake.llm.candidate_pools import (
    SimilarityConfig,
    build_candidate_pools,
    profile_sets,
)
from transitlake.llm.selection import prepare_lookup_table, only, exclude_ids
from transitlake.llm.words import shingle_sets
from transitlake.operators.components import connected_components
from transitlake.operators.joins import join_lookup
from transitlake.sources.storage import checkpoint

DOCUMENTS_PER_BLOCK = 512
_SHINGLES_PER_DOCUMENT_SLOT = 256
_MAX_MATRIX_CELLS = 2_000_000
_OUTPUT_BATCH_ROWS = 10_000

_TILE_KEY = ["pool", "low_block", "high_block"]
_EdgeBuilder = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray], dict[str, np.ndarray]
]


class JaccardJoin:
    """A Jaccard similarity self-join over a corpus. Shared intermediate results are cached."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        docs_per_block: int = DOCUMENTS_PER_BLOCK,
    ):
        self._docs = docs
        self._similarity = similarity
        self._block_documents = docs_per_block
        self._texts = docs.select(col("doc_id").cast("long"), "text")

    def membership(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `representative` (min ID of equal sets)."""
        return self._membership

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives: `doc_id` < `other_id`, `shared`, `union`.

        A group of n near-duplicates yields about n * n / 2 pairs. `components` avoids listing them.
        """
        tiles = self._open_tiles(self._members.withColumn("settled", lit(False)))
        edges = self._compare(
            tiles, _build_all_edges, "other_id bigint, shared bigint, union bigint"
        )
        return edges.drop("pool").distinct()

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (min ID in its component)."""
        edges = (
            self._spanning_links()
            .select("doc_id", "root")
            .union(self._shared_id_links())
        )
        labels = connected_components(
            edges.selectExpr("string(doc_id)", "string(root)")
        )
        labels = checkpoint(
            labels.selectExpr("bigint(node) AS representative", "component")
        )
        min_ids = labels.groupBy("component").agg(
            F.min("representative").alias("least")
        )
        component_ids = join_lookup(labels, min_ids, ["component"]).drop("component")
        return join_lookup(
            self._membership, component_ids, ["representative"], "left"
        ).selectExpr(
            "doc_id", "n_shingles", "coalesce(least, representative) AS component_id"
        )

    def one_per_component(self) -> DataFrame:
        """Deduplicate the input to one row per component, keeping the smallest `doc_id`."""
        duplicate_ids = checkpoint(
            self.components()
            .groupBy("doc_id")
            .agg(expr("count(*) AS rows"), expr("min(component_id) AS component_id"))
            .where("doc_id != component_id OR (doc_id IS NOT NULL AND rows > 1)")
        )
        unique_docs = exclude_ids(self._docs, duplicate_ids)
        repeated_ids = duplicate_ids.where("doc_id = component_id")
        if repeated_ids.isEmpty():
            return unique_docs
        first_row = min_by(struct("*"), struct("text")).alias("row")
        return unique_docs.union(
            only(self._docs, repeated_ids)
            .groupBy("doc_id")
            .agg(first_row)
            .select("row.*")
        )

    @cached_property
    def _profiles(self) -> DataFrame:
        return checkpoint(profile_sets(self._texts, self._similarity))

    @cached_property
    def _membership(self) -> DataFrame:
        digests = self._profiles.select("doc_id", "n_shingles", "digest")
        min_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("least"))
        representative = (
            "IF(n_shingles = 0 OR doc_id IS NULL, doc_id, least) AS representative"
        )
        joined = join_lookup(digests, min_ids, ["digest"])
        return checkpoint(joined.selectExpr("doc_id", "n_shingles", representative))

    @cached_property
    def _members(self) -> DataFrame:
        """The members of non-singleton pools, with each pool's block count and `anchor`.

        The anchor is the pool's most typical member: the one with the most of its signatures.
        """
        redundant_ids = (
            self._membership.groupBy("doc_id")
            .agg(expr("any(doc_id = representative) AS represents"))
            .where("represents IS NOT TRUE")
        )
        pools = build_candidate_pools(
            exclude_ids(self._texts, redundant_ids), self._profiles, self._similarity
        )
        slots = ceil(col("n_shingles") / _SHINGLES_PER_DOCUMENT_SLOT)
        pools = checkpoint(
            pools.withColumn("slots", least(slots, lit(self._block_documents)))
        )
        pool_stats = pools.groupBy("pool").agg(
            expr("count(*) AS members"),
            expr(f"ceil(sum(slots) / {self._block_documents}) AS blocks"),
            expr("max_by(doc_id, (signatures, doc_id)) AS anchor"),
        )
        members = join_lookup(pools, pool_stats.where("members > 1"), ["pool"])
        return checkpoint(members.select("pool", "doc_id", "slots", "blocks", "anchor"))

    def _spanning_links(self) -> DataFrame:
        """Return enough edges from `doc_id` to `root` to connect all similar documents.

        Each block is first compared internally and against the anchor. Members connected to the
        anchor in this pass need no further comparison with each other, so the cost for a group of
        near-duplicates is linear in its size rather than quadratic.
        """
        block_expr = "array(pmod(xxhash64(doc_id), blocks))"
        diagonal_tiles = self._members.selectExpr(
            "pool",
            "doc_id",
            "anchor",
            f"explode(IF(doc_id = anchor, sequence(0L, blocks - 1), {block_expr})) AS low_block",
        ).withColumn("high_block", col("low_block"))
        edges = checkpoint(
            self._compare(diagonal_tiles, _build_root_edges, "root bigint")
        )
        multi_block_members = self._members.where("blocks > 1")
        if multi_block_members.isEmpty():
            return edges
        reached = edges.selectExpr(
            "pool", "doc_id", "root AS anchor", "true AS reached"
        ).distinct()
        flagged = multi_block_members.join(
            reached, ["pool", "doc_id", "anchor"], "left"
        ).withColumn("settled", expr("doc_id = anchor OR reached IS NOT NULL"))
        return edges.union(
            self._compare(self._open_tiles(flagged), _build_root_edges, "root bigint")
        )

    def _open_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that cover every pair of members in a pool, unless both are `settled`."""
        block_counts = members.groupBy("pool").agg(
            expr(f"ceil(sum(IF(settled, 0, slots)) / {self._block_documents}) AS open"),
            expr(
                f"ceil(sum(IF(settled, slots, 0)) / {self._block_documents}) AS closed"
            ),
        )
        hash_expr = "xxhash64(doc_id)"
        assignments = join_lookup(
            members, block_counts.where("open > 0"), ["pool"]
        ).selectExpr(
            "pool",
            "doc_id",
            "anchor",
            f"IF(settled, open + pmod({hash_expr}, closed), pmod({hash_expr}, open)) AS own",
            "explode(sequence(0L, IF(settled, open, open + closed) - 1)) AS met",
        )
        block_columns = {
            "low_block": least("own", "met"),
            "high_block": greatest("own", "met"),
        }
        return assignments.withColumns(block_columns)

    def _compare(
        self, tiles: DataFrame, report: _EdgeBuilder, edge_schema: str
    ) -> DataFrame:
        """Join texts to their tiles, anchor first, and build each tile's edges with `report`."""
        tile_lookup = prepare_lookup_table(
            tiles.selectExpr(*_TILE_KEY, "doc_id", "doc_id != anchor AS follows")
        )
        compare = partial(_compare_tiles, self._similarity, report)
        return (
            self._texts.join(tile_lookup, "doc_id")
            .repartition(*_TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY, "follows", "doc_id")
            .mapInArrow(compare, f"pool bigint, doc_id bigint, {edge_schema}")
        )

    def _shared_id_links(self) -> DataFrame:
        """Return edges from each `doc_id` with multiple texts to all of their representatives."""
        representatives = self._membership.select("doc_id", "representative").distinct()
        multi_text_ids = representatives.groupBy("doc_id").count().where("count > 1")
        return representatives.join(multi_text_ids, "doc_id", "left_semi")


def _compare_tiles(
    similarity: SimilarityConfig,
    report: _EdgeBuilder,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for chunk in iter_text_chunks(batches) for row in chunk.to_pylist())
    pending, pending_rows = [], 0
    for (pool, _, _), tile in groupby(rows, itemgetter(*_TILE_KEY)):
        doc_ids, texts = zip(*dict.fromkeys(map(itemgetter("doc_id", "text"), tile)))
        sets = shingle_sets(texts, similarity.words)
        shared = _compute_intersection_sizes(sets)
        union = sets.lengths[:, None] + sets.lengths - shared
        linked = (100 * shared >= similarity.percent * union) & (shared > 0)
        np.fill_diagonal(linked, False)
        edges = report(np.array(doc_ids), linked, shared, union)
        if num_edges := len(edges["doc_id"]):
            pending.append(pa.record_batch({"pool": np.full(num_edges, pool), **edges}))
            pending_rows += num_edges
        if pending_rows >= _OUTPUT_BATCH_ROWS:
            yield pa.concat_batches(pending)
            pending, pending_rows = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _compute_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes (off-diagonal only) from incidence matrix products."""
    _, element_ids, doc_freq = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq > 1
    shared_mask = is_shared[element_ids]
    rows = sets.rows[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[element_ids[shared_mask]]
    num_shared = int(is_shared.sum())
    chunk_width = max(_MAX_MATRIX_CELLS // len(sets), 1)
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, num_shared, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros(
            (len(sets), min(chunk_width, num_shared - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes


def _build_all_edges(
    doc_ids: np.ndarray, linked: np.ndarray, shared: np.ndarray, union: np.ndarray
) -> dict[str, np.ndarray]:
    pairs = left_idx, right_idx = np.nonzero(linked & (doc_ids[:, None] < doc_ids))
    sizes = {"shared": shared[pairs], "union": union[pairs]}
    return {"doc_id": doc_ids[left_idx], "other_id": doc_ids[right_idx], **sizes}


def _build_root_edges(
    doc_ids: np.ndarray, linked: np.ndarray, *_: np.ndarray
) -> dict[str, np.ndarray]:
    """Link each matched document to its root, the first document of its component in the tile."""
    root = np.full(len(doc_ids), -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        frontier = [start] if root[start] < 0 else []
        while len(frontier):
            root[frontier] = start
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & (root < 0))
    is_child = (root >= 0) & (root != np.arange(len(root)))
    return {"doc_id": doc_ids[is_child], "root": doc_ids[root[is_child]]}
