"""Group near-duplicate candidates into pools without materialising document pairs.

All PartEnum signatures in the corpus are counted. Each document applies prefix filtering: it drops
up to `spare` of its most frequent signatures, then joins a pool for each remaining signature that
it shares with another document. Signatures are ordered globally, so two similar documents both
retain their rarest shared signature. A pool's id is the minimum `doc_id` with that signature.
The hundreds of signatures shared by two near-duplicates therefore map to a single pool, and a
document without near-duplicates usually joins none.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from transitlake.llm.arrays import (
    KeyIndex,
    Ragged,
    mix64,
    lengths_to_offsets,
    find_run_offsets,
    iter_text_chunks,
)
from transitlake.llm.partenum import BANDS, BandSignatures, compute_signatures
from transitlake.llm.words import shingle_sets

# Approximate maximum number of signatures per bucket. Each task also buffers this many before
# flushing them as one array per bucket.
_SIGNATURES_AT_ONCE = 1_000_000
_BUCKETS_PER_TASK = 2

# A signature found in this many documents of one chunk is a hot key that could skew its bucket.
# The most frequent hot signatures are partitioned by document instead. Results are unaffected.
_HOT_HOLDERS = 6
_MAX_HOT_SIGNATURES = 200_000
_HOTTER_THAN_ANY = 1 << 48

_PROFILE = """doc_id bigint, n_shingles bigint, digest struct<low: bigint, high: bigint>,
    bands array<bigint>, spares array<bigint>, counts array<bigint>,
    hot array<bigint>, hot_holders array<bigint>"""
_POSTINGS = "band bigint, bucket bigint, signatures array<int>, doc_ids array<bigint>"
_SHARED = "doc_id bigint, band bigint, holders bigint, pool bigint, signatures bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`words`) and minimum Jaccard similarity (`percent`) for a match."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and percent must be from 1 to 100"
            )


@dataclass(frozen=True)
class _HotSignatures:
    signatures: KeyIndex
    holders: np.ndarray
    pools: np.ndarray


def profile_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's shingle count, 128-bit set `digest` and `build_candidate_pools` inputs."""
    return docs.mapInArrow(partial(_profile_batches, similarity), _PROFILE)


def build_candidate_pools(
    docs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `pool`, `doc_id`, `n_shingles` and the matching `signatures` count per pool member."""
    hot = _find_hot_signatures(profiles)
    partition_fn = partial(
        _partition_signatures, similarity, _compute_buckets_per_band(profiles), hot
    )

    def count_shared(postings: pa.Table) -> pa.Table:
        return _count_shared_signatures(postings, hot)

    shared_counts = (
        docs.mapInArrow(partition_fn, _POSTINGS)
        .groupBy("band", "bucket")
        .applyInArrow(count_shared, _SHARED)
    )
    drop_limits = (
        profiles.selectExpr("doc_id", "n_shingles", "inline(arrays_zip(bands, spares))")
        .groupBy("doc_id", col("bands").alias("band"))
        .agg(F.min("spares").alias("spare"), F.max("n_shingles").alias("n_shingles"))
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("holders"), "pool"
    )
    return (
        shared_counts.groupBy("doc_id", "band", "holders", "pool")
        .agg(F.sum("signatures").alias("signatures"))
        .join(drop_limits, ["doc_id", "band"])
        .withColumn("so_far", F.sum("signatures").over(frequency_window))
        .where("so_far > spare")
        .groupBy("pool", "doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.sum("signatures").alias("signatures"),
        )
    )


def _profile_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        sets = shingle_sets(chunk["text"].to_pylist(), similarity.words)
        low = sets.sums()
        high = Ragged(mix64(sets.values), sets.offsets).sums()
        band_sigs = compute_signatures(sets, similarity.percent)
        set_offsets = lengths_to_offsets(
            np.bincount(band_sigs.set_no, minlength=len(sets))
        )
        is_first = np.zeros(len(sets), bool)
        is_first[np.unique(low, return_index=True)[1]] = True
        hot, doc_freqs = _find_frequent_signatures(band_sigs, is_first)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sets.lengths,
                "digest": pa.StructArray.from_arrays([low, high], ["low", "high"]),
                "bands": Ragged(band_sigs.band, set_offsets).to_arrow(),
                "spares": Ragged(band_sigs.spare, set_offsets).to_arrow(),
                "counts": Ragged(band_sigs.signatures.lengths, set_offsets).to_arrow(),
                "hot": hot.to_arrow(),
                "hot_holders": doc_freqs.to_arrow(),
            }
        )


def _find_frequent_signatures(
    band_sigs: BandSignatures, set_mask: np.ndarray
) -> tuple[Ragged, Ragged]:
    """Return the selected sets' frequent signatures and counts, grouped by first containing set."""
    set_no = band_sigs.set_no[band_sigs.signatures.rows]
    signatures = band_sigs.signatures.values[set_mask[set_no]]
    set_no = set_no[set_mask[set_no]]
    distinct, doc_freqs = np.unique(signatures, return_counts=True)
    frequent = distinct[doc_freqs >= _HOT_HOLDERS]
    doc_freqs = doc_freqs[doc_freqs >= _HOT_HOLDERS]
    positions, frequent_idx = KeyIndex(frequent).find(signatures)
    first_set_no = set_no[positions[np.unique(frequent_idx, return_index=True)[1]]]
    order = np.argsort(first_set_no, kind="stable")
    offsets = lengths_to_offsets(np.bincount(first_set_no, minlength=len(set_mask)))
    return Ragged(frequent[order], offsets), Ragged(doc_freqs[order], offsets)


def _compute_buckets_per_band(profiles: DataFrame) -> np.ndarray:
    """Return the number of buckets per band that keeps bucket sizes roughly balanced."""
    band_counts = profiles.selectExpr("inline(arrays_zip(bands, counts))")
    signature_counts = np.zeros(BANDS, np.int64)
    for band, count in band_counts.groupBy("bands").sum("counts").collect():
        signature_counts[band] = count
    num_partitions = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = min(
        signature_counts.sum() // (num_partitions * _BUCKETS_PER_TASK) + 1,
        _SIGNATURES_AT_ONCE,
    )
    return signature_counts // bucket_size + 1


def _find_hot_signatures(profiles: DataFrame) -> _HotSignatures:
    top_signatures = (
        profiles.selectExpr("doc_id", "inline(arrays_zip(hot, hot_holders))")
        .groupBy("hot")
        .agg(
            expr("sum(hot_holders) AS holders"),
            expr("coalesce(min(doc_id), 0) AS pool"),
        )
        .orderBy(desc("holders"), "hot")
        .limit(_MAX_HOT_SIGNATURES)
        .toArrow()
        .sort_by("hot")
    )
    signatures, doc_freqs, pools = (
        column.to_numpy() for column in top_signatures.columns
    )
    return _HotSignatures(KeyIndex(signatures), doc_freqs + _HOTTER_THAN_ANY, pools)


def _partition_signatures(
    similarity: SimilarityConfig,
    buckets: np.ndarray,
    hot: _HotSignatures,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bucket signatures and truncate them to 32 bits; a hash collision only adds a candidate.

    Hot signatures are encoded as their index in `hot` and hashed by `doc_id` to negative buckets.
    """
    buffer, num_buffered = [], 0
    for chunk in iter_text_chunks(batches):
        band_sigs = compute_signatures(
            shingle_sets(chunk["text"].to_pylist(), similarity.words),
            similarity.percent,
        )
        entry = band_sigs.signatures.rows
        signatures = band_sigs.signatures.values
        doc_ids = chunk["doc_id"].to_numpy()[band_sigs.set_no][entry]
        band = band_sigs.band[entry]
        bucket = (signatures >> 32) % buckets[band]
        encoded = signatures.astype(np.int32)
        positions, hot_idx = hot.signatures.find(signatures)
        bucket[positions], encoded[positions] = (
            ~(mix64(doc_ids[positions]) % buckets[band[positions]]),
            hot_idx,
        )
        buffer.append((bucket * BANDS + band, encoded, doc_ids))
        num_buffered += len(encoded)
        if num_buffered >= _SIGNATURES_AT_ONCE:
            yield _group_by_bucket(*map(np.concatenate, zip(*buffer)))
            buffer, num_buffered = [], 0
    if buffer:
        yield _group_by_bucket(*map(np.concatenate, zip(*buffer)))


def _group_by_bucket(
    bucket_keys: np.ndarray, signatures: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    # Keep each document's signatures contiguous so the repeated doc ids compress well.
    count = len(bucket_keys)
    bucket_keys, order = np.divmod(
        np.sort(bucket_keys * count + np.arange(count)), count
    )
    offsets = find_run_offsets(bucket_keys)
    bucket, band = np.divmod(bucket_keys[offsets[:-1]], BANDS)
    return pa.record_batch(
        {
            "band": band,
            "bucket": bucket,
            "signatures": Ragged(signatures[order], offsets).to_arrow(),
            "doc_ids": Ragged(doc_ids[order], offsets).to_arrow(),
        }
    )


def _count_shared_signatures(postings: pa.Table, hot: _HotSignatures) -> pa.Table:
    """Count a bucket's shared signatures by document, document frequency (`holders`) and pool."""
    signatures = Ragged.from_arrow(postings["signatures"]).values
    doc_ids = Ragged.from_arrow(postings["doc_ids"]).values
    if postings["bucket"][0].as_py() < 0:
        doc_freqs = hot.holders[signatures]
        pools = hot.pools[signatures]
    else:
        order = np.argsort(signatures)
        posting_lists = Ragged(doc_ids[order], find_run_offsets(signatures[order]))
        posting_lists = posting_lists.take(np.flatnonzero(posting_lists.lengths > 1))
        doc_ids = posting_lists.values
        list_idx = posting_lists.rows
        doc_freqs = posting_lists.lengths[list_idx]
        pools = np.minimum.reduceat(doc_ids, posting_lists.offsets[:-1])[list_idx]
    order = np.lexsort((pools, doc_freqs, doc_ids))
    offsets = find_run_offsets(doc_ids[order], doc_freqs[order], pools[order])
    first_idx = order[offsets[:-1]]
    return pa.table(
        {
            "doc_id": doc_ids[first_idx],
            "band": np.full(len(first_idx), postings["band"][0].as_py()),
            "holders": doc_freqs[first_idx],
            "pool": pools[first_idx],
            "signatures": np.diff(offsets),
        }
    )
