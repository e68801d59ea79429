"""Skew-tolerant window functions: lag, lead and running aggregates per key.

A standard window sorts all rows of a key in one task. `KeyOrder.of` first detects hot keys that are
too large for that and range-partitions them into slices. The window then runs on each slice, and
cross-slice state (the previous row, the running total) is propagated through one summary row per
slice. Without hot keys, the plan is a standard window.

Sampling only determines the slice boundaries; the result is the same for any boundaries.
"""

import math
import re
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    get,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from transitlake.operators.joins import join_lookup, broadcast_if_small
from transitlake.sources.storage import checkpoint

MIN_SLICE_ROWS_SETTING = "spark.transitlake.minSliceRows"
_MIN_SLICE_ROWS = 50_000
_SLICES_PER_TASK = 4
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class _OffsetLookup:
    """A lag or lead lookup of `columns` at an offset of `step` rows."""

    columns: Sequence[str]
    step: int

    def within(self, window: WindowSpec) -> Column:
        values = [
            lead(name, self.step).over(window).alias(name) for name in self.columns
        ]
        return when(lead(lit(True), self.step).over(window), struct(*values))

    def summary(self, sort_key: Column, descending: bool) -> Column:
        boundary_agg = max_by if (self.step < 0) != descending else min_by
        return boundary_agg(struct(*self.columns), sort_key)

    def across(self, summary: Column, window: WindowSpec) -> Column:
        return lead(summary, self.step).over(window)

    def combine(self, within_slice: Column, cross_slice: Column) -> Column:
        return coalesce(within_slice, cross_slice)


@dataclass(frozen=True)
class _RunningAggregate:
    """An `aggregate` of `value` over all preceding rows; `combine` merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def within(self, window: WindowSpec) -> Column:
        return self.combine(self.across(self.value, window), lit(None))

    def summary(self, sort_key: Column, descending: bool) -> Column:
        return self.aggregate(self.value)

    def across(self, summary: Column, window: WindowSpec) -> Column:
        return self.aggregate(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


Lookup = _OffsetLookup | _RunningAggregate


def previous(*columns: str) -> Lookup:
    """Look up the previous row's `columns` as a struct; null for a key's first row."""
    return _OffsetLookup(columns, -1)


def lead_struct(*columns: str) -> Lookup:
    """Look up the next row's `columns` as a struct; null for a key's last row."""
    return _OffsetLookup(columns, 1)


def max_before(value: Column) -> Lookup:
    """Compute the maximum non-null value over preceding rows; null if there is none."""
    return _RunningAggregate(value, F.max, greatest)


def count_before(condition: str = "true") -> Lookup:
    """Count the preceding rows that satisfy `condition`."""
    zero = lit(0)
    indicator = expr(f"IF({condition}, 1, 0)")
    return _RunningAggregate(
        indicator, F.sum, lambda a, b: coalesce(a, zero) + coalesce(b, zero)
    )


class SliceBoundary(NamedTuple):
    """A slice's lower bound: the hash of its key, and its key and order columns as JSON."""

    key_hash: int
    position: str


@dataclass(frozen=True)
class KeyOrder:
    """A window partitioned by `key` and sorted by `order`, with hot keys split at `cuts`."""

    key: Sequence[str]
    order: Sequence[str]
    descending: bool = False
    cuts: Sequence[SliceBoundary] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        descending: bool = False,
    ) -> "KeyOrder":
        """Build an ordering for `df` and DataFrames derived from it. Scans its key columns."""
        return cls(
            key,
            order,
            descending,
            _find_slice_boundaries(df.select(*key, *order), key, order),
        )

    @cached_property
    def slice_column(self) -> str:
        """The name of the slice ID column, unique to this ordering and reused by chained scans."""
        return f"_slice_{zlib.crc32(repr(self).encode())}"

    def is_hot(self) -> Column:
        """Return a predicate matching rows whose key is split into slices."""
        hashes = ", ".join(sorted({f"{boundary.key_hash}L" for boundary in self.cuts}))
        return expr(
            f"xxhash64({', '.join(self.key)}) IN ({hashes})" if hashes else "false"
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate on the key and order columns, sharing the shuffle with `scan`."""
        if self._has_hot_copies():
            return df.dropDuplicates([*self.key, *self.order])
        lagged_df = self.scan_slices(df, _before=previous(*self.order))
        return lagged_df.where(~struct(*self.order).eqNullSafe(col("_before"))).drop(
            "_before"
        )

    def thinned(self, df: DataFrame) -> DataFrame:
        """Deduplicate only if duplicates would skew a slice. For duplicate-tolerant scans."""
        return self.distinct(df) if self._has_hot_copies() else df

    def scan(self, df: DataFrame, **lookups: Lookup) -> DataFrame:
        """Add one column per lookup. Chained scans share one shuffle and one sort."""
        partial_df = self.scan_slices(df, **lookups)
        if not self.cuts:
            return partial_df
        cross_slice_df = _broadcast_slice_summaries(self._hand_over(df, lookups))
        joined_df = join_lookup(
            partial_df, cross_slice_df, [*self.key, self.slice_column], "left"
        )
        merged_columns = {
            name: lookup.combine(col(name), col(f"_far.{name}"))
            for name, lookup in lookups.items()
        }
        return joined_df.withColumns(merged_columns).drop("_far")

    def scan_slices(self, df: DataFrame, **lookups: Lookup) -> DataFrame:
        """Run a cheaper `scan` that treats each hot key slice as its own window partition."""
        partition_columns = [*self.key, self.slice_column] if self.cuts else self.key
        window = self._window(partition_columns, self.order)
        lookup_columns = {
            name: lookup.within(window) for name, lookup in lookups.items()
        }
        return self._sliced(df).withColumns(lookup_columns)

    def _window(self, key: Sequence[str], order: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*key).orderBy(
            *map(desc, order) if self.descending else order
        )

    def _has_hot_copies(self) -> bool:
        """Check whether duplicates fill several slices. They cannot be split, only deduplicated."""
        return len(set(self.cuts)) < len(self.cuts)

    def _hand_over(self, df: DataFrame, lookups: dict[str, Lookup]) -> DataFrame:
        """Compute the state each slice needs from its key's other slices, as a `_far` struct."""
        sort_key = struct(*self.order)
        slice_window = self._window(self.key, [self.slice_column])
        summaries, cross_slice_columns = [], []
        for name, lookup in lookups.items():
            summaries.append(lookup.summary(sort_key, self.descending).alias(name))
            cross_slice_columns.append(
                lookup.across(col(name), slice_window).alias(name)
            )
        return (
            self._sliced(df.where(self.is_hot()))
            .groupBy(*self.key, self.slice_column)
            .agg(*summaries)
            .select(
                *self.key, self.slice_column, struct(*cross_slice_columns).alias("_far")
            )
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add a slice ID to hot key rows: the number of boundaries <= the row, by binary search."""
        if not self.cuts or self.slice_column in df.columns:
            return df
        columns = [*self.key, *self.order]
        bounds_json = "[" + ",".join(boundary.position for boundary in self.cuts) + "]"
        bounds = from_json(lit(bounds_json), ArrayType(df.select(*columns).schema))
        sort_key = struct(*columns)
        search_steps = lit(
            [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]
        )
        slice_id = F.aggregate(
            search_steps,
            lit(0),
            lambda n, step: when(
                get(bounds, n + step - 1) <= sort_key, n + step
            ).otherwise(n),
        )
        return df.withColumn(self.slice_column, when(self.is_hot(), slice_id))


def _broadcast_slice_summaries(summaries_df: DataFrame) -> DataFrame:
    """Broadcast the summaries. Slice count is capped, so only variable-width types need sizing."""
    if re.search(
        "string|binary|array|map", summaries_df.schema["_far"].dataType.simpleString()
    ):
        return broadcast_if_small(checkpoint(summaries_df))
    return broadcast(summaries_df)


def _find_slice_boundaries(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> list[SliceBoundary]:
    """Return sorted boundaries that limit each slice to a fraction of the average rows per task."""
    conf = df.sparkSession.conf
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_tasks = int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(num_tasks * _SLICES_PER_TASK, _MAX_SLICES)

    sample_fraction = min(1.0, _SAMPLES_PER_SLICE / min_slice_rows)
    counts_df = df.select(*key).sample(sample_fraction, seed=0).groupBy(*key).count()
    total, max_count = counts_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    rows_per_slice = max(
        min_slice_rows, math.ceil(total / sample_fraction / num_slices)
    )
    if max_count / sample_fraction <= rows_per_slice:
        return []

    samples_per_slice = min(rows_per_slice, _SAMPLES_PER_SLICE)
    boundaries_df = (
        df.sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn(
            "_rank", row_number().over(Window.partitionBy(*key).orderBy(*order))
        )
        .where(f"_rank % {samples_per_slice} = 0")
        .orderBy(*key, *order)
        .limit(2 * num_slices)
        .select(xxhash64(*key), to_json(struct(*key, *order)))
    )
    return [SliceBoundary(*row) for row in boundaries_df.collect()]
