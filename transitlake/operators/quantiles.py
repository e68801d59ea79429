"""Exact quantiles of integer seconds, computed from value counts.

Rows are counted per group and value before the shuffle. The counts are then ranked in bands
(contiguous value ranges), so a task sorts at most one band of a group, or one row per band.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, shiftright

from transitlake.sources.storage import checkpoint

_BAND_BITS = 16


def value_counts(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    *partial_aggs: Column,
    narrow: bool = False,
) -> GroupedData:
    """Build a histogram of `value_col`, grouped by key, for `nearest_rank` and `weighted_mean`.

    Each histogram row holds the value, its row count as `weight`, and the `partial_aggs`. Nulls
    keep their weight but are excluded from ranking. Set `narrow` to skip banding when the values
    are known to span a range of only a few thousand.
    """
    counts_df = df.groupBy(*key, value_col).agg(
        count("*").alias("weight"), *partial_aggs
    )
    weight_sum = expr(f"sum(IF({value_col} IS NULL, 0, weight))")
    if narrow:
        window = Window.partitionBy(*key).orderBy(value_col)
        ranks = {
            "_rank": weight_sum.over(window),
            "_ranks": weight_sum.over(_with_unbounded_frame(window)),
        }
        return counts_df.withColumns(ranks).groupBy(*key)
    # The counts are read twice, and Spark reuses them only if both branches need the same columns.
    return _rank_in_bands(
        checkpoint(counts_df) if partial_aggs else counts_df, key, value_col, weight_sum
    )


def _rank_in_bands(
    counts_df: DataFrame, key: Sequence[str], value_col: str, weight_sum: Column
) -> GroupedData:
    """Rank values by band, using one extra row per band for its rank offset and the group total."""
    banded_df = counts_df.withColumn("_band", shiftright(value_col, _BAND_BITS))
    key_window = Window.partitionBy(*key).orderBy("_band")
    offsets_df = (
        banded_df.groupBy(*key, "_band")
        .agg(weight_sum.alias("_size"))
        .withColumn("_below", F.sum("_size").over(key_window) - col("_size"))
        .withColumn("_all", F.sum("_size").over(_with_unbounded_frame(key_window)))
    )
    band_window = Window.partitionBy(*key, "_band").orderBy(value_col)
    ranks = {
        "_rank": F.max("_below").over(_with_unbounded_frame(band_window))
        + weight_sum.over(band_window),
        "_ranks": F.max("_all").over(_with_unbounded_frame(band_window)),
    }
    ranked_df = banded_df.unionByName(offsets_df, allowMissingColumns=True).withColumns(
        ranks
    )
    return ranked_df.where("weight IS NOT NULL").groupBy(*key)


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def nearest_rank(value_col: str, percentile: int) -> Column:
    """Return the value at rank `ceil(n * percentile / 100)`; 50 gives the lower median."""
    return expr(f"min(IF(_rank * 100 >= _ranks * {percentile}, {value_col}, NULL))")


def weighted_mean(value_col: str) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    return expr(f"try_divide(sum(CAST({value_col} AS DOUBLE) * weight), max(_ranks))")
