"""PartEnum signatures for exact set-similarity joins (Arasu, Ganti and Kaushik, 2006).

Similar sets are guaranteed to share a signature. Sets are grouped into size bands bounded by powers
of two, and each pair is matched in the band of its smaller set. Within a band, a Jaccard threshold
bounds the Hamming distance (the number of differing elements). The hash domain is partitioned into
parts, and each part into three sub-parts. Each combination of two sub-parts yields a signature: the
hash of the set's elements in them. A single differing element leaves one of its part's signatures
unchanged, so at least two are needed for all of them to mismatch.

Two changes from the paper reduce false positives without losing recall. Empty signatures, which a
fixed fraction of all sets would share, are omitted. More parts are also used than the bound
requires, so that each set can drop some of its most frequent signatures.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from transitlake.llm.arrays import (
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)

BANDS = 32

_SUB_PARTS = 3
_MIN_DIFFERENCES_FOR_MISMATCH = 2
_SUB_PART_COMBINATIONS = tuple(
    combinations(range(_SUB_PARTS), _SUB_PARTS - _MIN_DIFFERENCES_FOR_MISMATCH + 1)
)

# Parts added beyond the minimum. Short texts benefit most, since boilerplate can dominate them.
_EXTRA_PARTS_RATIO = 0.2
_EXTRA_PARTS = 16


@dataclass(frozen=True)
class BandSignatures:
    """Signatures with one entry per set and size band in which the set may have a match.

    A set shares more than `spare` of the entry's `signatures` with every match in that band.
    """

    set_no: np.ndarray
    band: np.ndarray
    spare: np.ndarray
    signatures: Ragged


def compute_signatures(sets: Ragged, threshold_pct: int) -> BandSignatures:
    """Compute signatures of sorted hash sets for Jaccard similarity >= `threshold_pct` percent."""
    set_no, band = _assign_size_bands(sets.lengths, threshold_pct)
    size, band_max = sets.lengths[set_no], 1 << band
    max_match_size = np.where(size > band_max, band_max, size * 100 // threshold_pct)
    max_distance = (
        (size + max_match_size) * (100 - threshold_pct) // (100 + threshold_pct)
    )

    min_parts = (
        band_max * (100 - threshold_pct) // threshold_pct
    ) // _MIN_DIFFERENCES_FOR_MISMATCH + 1
    num_parts = (min_parts * (1 + _EXTRA_PARTS_RATIO)).astype(np.int64) + _EXTRA_PARTS
    part_offsets = lengths_to_offsets(num_parts)
    hash_sums, occupied = _project(sets.take(set_no), part_offsets)

    part_seeds = mix64(np.repeat(band, num_parts) << 32 | concat_ranges(0, num_parts))
    signatures = np.empty((len(part_seeds), len(_SUB_PART_COMBINATIONS)), np.int64)
    is_non_empty = np.empty(signatures.shape, bool)
    for i, combination in enumerate(_SUB_PART_COMBINATIONS):
        signatures[:, i] = mix64(
            part_seeds + i + sum(hash_sums[:, sub] for sub in combination)
        )
        is_non_empty[:, i] = sum(occupied[:, sub] for sub in combination) > 0

    num_occupied = sum(occupied[:, sub].astype(np.int64) for sub in range(_SUB_PARTS))
    mismatch_distance = Ragged(
        np.minimum(num_occupied, _MIN_DIFFERENCES_FOR_MISMATCH), part_offsets
    ).sums()
    spare = mismatch_distance - max_distance - 1
    non_empty = Ragged(
        signatures.ravel(), part_offsets * len(_SUB_PART_COMBINATIONS)
    ).where(is_non_empty.ravel())
    return BandSignatures(
        set_no,
        band,
        np.maximum(spare, 0),
        _add_empty_signature(non_empty, spare < 0, band),
    )


def _assign_size_bands(
    sizes: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each non-empty set to its own band and the bands of its possible smaller matches."""
    min_match_size = -(-sizes * threshold_pct // 100)
    min_band, max_band = (
        np.frexp(size - 1)[1].astype(np.int64) for size in (min_match_size, sizes)
    )
    band_counts = np.where(sizes > 0, max_band - min_band + 1, 0)
    return np.repeat(np.arange(len(sizes)), band_counts), concat_ranges(
        min_band, band_counts
    )


def _project(sets: Ragged, part_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of the elements and a non-empty flag for each part and sub-part."""
    first_sub_part = np.repeat(part_offsets[:-1] * _SUB_PARTS, sets.lengths)
    num_sub_parts = np.repeat(np.diff(part_offsets) * _SUB_PARTS, sets.lengths)
    # Sub-parts are ranges of the hash domain, so sorted elements form contiguous runs.
    sub_part = first_sub_part + (
        ((sets.values >> 32) + (1 << 31)) * num_sub_parts >> 32
    )
    run_starts = find_run_offsets(sub_part)[:-1]
    hash_sums = np.zeros(part_offsets[-1] * _SUB_PARTS, np.int64)
    occupied = np.zeros(len(hash_sums), np.int8)
    hash_sums[sub_part[run_starts]] = np.add.reduceat(sets.values, run_starts)
    occupied[sub_part[run_starts]] = 1
    return hash_sums.reshape(-1, _SUB_PARTS), occupied.reshape(-1, _SUB_PARTS)


def _add_empty_signature(
    signatures: Ragged, is_sparse: np.ndarray, band: np.ndarray
) -> Ragged:
    """Add a per-band fallback signature to sets that happen to occupy too few parts.

    Such sets may agree only on empty parts and would otherwise be missed.
    """
    values = np.insert(
        signatures.values, signatures.offsets[:-1][is_sparse], mix64(~band[is_sparse])
    )
    return Ragged(values, lengths_to_offsets(signatures.lengths + is_sparse))
