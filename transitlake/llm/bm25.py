"""BM25 inverted index with threshold retrieval using block-max WAND (Ding and Suel, 2011).

Posting weights are normalised by the entry's self-score (its score when used as its own query).
Scores therefore range from 0 to 1, and a single threshold works for both long and short entries.

Blocks are entry ranges shared by all terms (Dimopoulos, Nepomnyachiy and Suel, 2011-style blocks
aligned by entry id, 2013). A query skips blocks whose score upper bound is below the threshold and
runs WAND on the rest. Cursor updates are vectorised across thousands of queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, log1p, size

from transitlake.llm.arrays import (
    KeyIndex,
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from transitlake.operators.joins import join_lookup

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 8

# Weights are fixed-point integers scaled by SCORE_SCALE, so sums and upper bounds are exact.
SCORE_SCALE = 1 << 24

_SHIFT = 32
_LOW_MASK = (1 << _SHIFT) - 1
_BLOCKS_PER_BATCH = 1 << 19


def build_bm25_postings(entries: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return a `term` and `weight` row per entry (`key_cols`) and distinct value in its `terms`."""
    num_entries, mean_length = entries.selectExpr(
        "count(*)", "coalesce(avg(size(terms)), 1)"
    ).first()
    postings = (
        entries.select(
            *key_cols, size("terms").alias("length"), explode("terms").alias("term")
        )
        .groupBy(*key_cols, "length", "term")
        .agg(count("*").alias("tf"))
    )
    idf = log1p((num_entries - count("*") + 0.5) / (count("*") + 0.5))
    with_idf = join_lookup(
        postings, postings.groupBy("term").agg(idf.alias("idf")), ["term"]
    )
    saturation = K1 * (1 - B + B * col("length") / mean_length)
    score = col("idf") * col("tf") * (K1 + 1) / (col("tf") + saturation)
    self_score = F.sum(score).over(Window.partitionBy(*key_cols))
    return with_idf.select(
        *key_cols, "term", ceil(score / self_score * SCORE_SCALE).alias("weight")
    )


@dataclass(frozen=True)
class Hits:
    query: np.ndarray
    entry: np.ndarray
    score: np.ndarray


class BlockMaxIndex:
    """Postings sorted by term and entry, with each term's maximum weight per block."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray):
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        order = np.lexsort((entries, term_ids))
        term_ids = term_ids[order]
        entries = entries[order]
        self._weights = weights[order]
        self._terms = KeyIndex(vocabulary)
        self._keys = term_ids << _SHIFT | entries
        self._blocks = int(entries.max(initial=0)) // BLOCK_ENTRIES + 1

        # A run contains the postings of one term in one block.
        run_offsets = find_run_offsets(term_ids, entries // BLOCK_ENTRIES)
        self._run_starts = run_offsets[:-1]
        self._run_blocks = entries[run_offsets[:-1]] // BLOCK_ENTRIES
        self._run_max = np.maximum.reduceat(self._weights, run_offsets[:-1])
        self._runs_of_term = Ragged(
            np.arange(len(run_offsets) - 1),
            find_run_offsets(term_ids[run_offsets[:-1]]),
        )
        self._bounds = np.repeat(self._run_max, np.diff(run_offsets))
        self._run_ends = np.repeat(run_offsets[1:], np.diff(run_offsets))

        # Each cursor stores its posting's rank in entry order, so one sort orders all cursors.
        self._by_entry = np.argsort(entries, kind="stable")
        self._rank = np.argsort(self._by_entry)
        self._entry_ends = np.cumsum(np.bincount(entries))

    def known_terms(self, texts: Ragged) -> Ragged:
        """Map each term in `texts` to its term id, or to -1 if it is out of vocabulary."""
        positions, matched_ids = self._terms.find(texts.values)
        term_ids = np.full(len(texts.values), -1)
        term_ids[positions] = matched_ids
        return Ragged(term_ids, texts.offsets)

    def search(self, queries: Ragged, min_score: float) -> Hits:
        """Return all entries scoring at least `min_score` for queries encoded by `known_terms`."""
        threshold = max(round(min_score * SCORE_SCALE), 1)
        results = [np.empty((3, 0), np.int64)]
        for first_query, cursors in self._open_live_blocks(queries, threshold):
            while len(cursors):
                cursors, (query_block, entry, score) = self._step(cursors, threshold)
                results.append(
                    np.stack([first_query + query_block // self._blocks, entry, score])
                )
        query, entry, score = np.concatenate(results, axis=1)
        return Hits(query, entry, np.minimum(score / SCORE_SCALE, 1.0))

    def _open_live_blocks(
        self, queries: Ragged, threshold: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each batch's first query and sorted cursors for unpruned (query, block) pairs."""
        in_vocabulary = queries.where(queries.values >= 0)
        pairs = np.sort(in_vocabulary.rows << _SHIFT | in_vocabulary.values)
        pairs = pairs[find_run_offsets(pairs)[:-1]]
        query_ids = pairs >> _SHIFT
        term_ids = pairs & _LOW_MASK
        offsets = np.searchsorted(query_ids, np.arange(len(queries) + 1))
        cumulative_runs = lengths_to_offsets(self._runs_of_term.lengths[term_ids])[
            offsets[:-1]
        ]
        batch_ids = (
            cumulative_runs + np.arange(len(queries)) * self._blocks
        ) // _BLOCKS_PER_BATCH
        for start, end in pairwise(find_run_offsets(batch_ids)):
            batch = slice(offsets[start], offsets[end])
            runs = self._runs_of_term.take(term_ids[batch])
            query_block = np.repeat(
                (query_ids[batch] - start) * self._blocks, runs.lengths
            )
            query_block += self._run_blocks[runs.values]
            is_candidate = (
                np.bincount(query_block, self._run_max[runs.values]) >= threshold
            )[query_block]
            ranks = self._rank[self._run_starts[runs.values[is_candidate]]]
            yield start, np.sort(query_block[is_candidate] << _SHIFT | ranks)

    def _step(
        self, cursors: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the pivot of each (query, block) pair and advance the cursors past it.

        The pivot is the first entry whose cumulative upper bound reaches the threshold.
        """
        postings = self._by_entry[cursors & _LOW_MASK]
        offsets = find_run_offsets(cursors >> _SHIFT)
        cumulative_bounds = lengths_to_offsets(self._bounds[postings])
        pivot_idx = (
            np.searchsorted(
                cumulative_bounds, cumulative_bounds[offsets[:-1]] + threshold
            )
            - 1
        )
        has_pivot = pivot_idx < offsets[1:]
        start = offsets[:-1][has_pivot]
        end = offsets[1:][has_pivot]
        pivot_idx = pivot_idx[has_pivot]
        query_block = cursors[pivot_idx] >> _SHIFT
        pivot = self._keys[postings[pivot_idx]] & _LOW_MASK

        # Cursors at or before the pivot seek to it. Later cursors are unchanged.
        split = np.searchsorted(
            cursors, query_block << _SHIFT | self._entry_ends[pivot]
        )
        leading = Ragged(
            postings[concat_ranges(start, split - start)],
            lengths_to_offsets(split - start),
        )
        row = leading.rows
        run_end = self._run_ends[leading.values]
        target_keys = self._keys[leading.values] & ~_LOW_MASK | pivot[row]
        next_idx = np.searchsorted(self._keys, target_keys, side="right")
        weights = np.where(
            self._keys[next_idx - 1] == target_keys, self._weights[next_idx - 1], 0
        )
        scores = Ragged(weights, leading.offsets).sums()

        has_more = next_idx < run_end
        advanced = query_block[row[has_more]] << _SHIFT | self._rank[next_idx[has_more]]
        remaining = np.sort(
            np.concatenate([advanced, cursors[concat_ranges(split, end - split)]])
        )
        return remaining, np.stack([query_block, pivot, scores])[:, scores >= threshold]
