"""Deduplication and upserts that keep the latest row per key.

Version columns are compared left to right, with nulls lowest. Each task reduces its rows to one
per key before the shuffle, so a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, expr, max_by, struct


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail fast with a ValueError if `df` is missing any of `columns`."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with a 1-based row number in `place`."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {n}")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key. Null is a valid key value."""
    require_columns(df, [*key_cols, *version_cols])
    return top_n_per_key(
        df, key_cols, [desc_nulls_last(name) for name in version_cols], 1
    ).drop("place")


def latest_with_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the latest row per key with `aggregates` over all its rows, in a single shuffle."""
    require_columns(df, [*key_cols, *version_cols])
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_row = max_by(struct(*value_cols), struct(*version_cols)).alias("_winner")
    return (
        df.groupBy(*key_cols)
        .agg(latest_row, *aggregates)
        .select("*", "_winner.*")
        .drop("_winner")
    )


def merge(
    existing: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Upsert `incoming` into `existing`, recording the result for each key in an `action` column.

    The action is `insert`, `update`, `stale` (no incoming row is newer than the existing one) or
    `untouched`. Keys are never deleted. The existing row is kept when versions tie, so the merge
    is idempotent. Columns missing from `existing` are filled with null.
    """
    require_columns(existing, [*key_cols, version_cols[0]])
    require_columns(incoming, [*key_cols, *version_cols])
    combined = incoming.selectExpr("*", "false AS _stored").unionByName(
        existing.selectExpr("*", "true AS _stored"), allowMissingColumns=True
    )
    is_matched = expr("min(_stored) != max(_stored) AS _contested")
    action = expr(
        "IF(_stored, IF(_contested, 'stale', 'untouched'), IF(_contested, 'update', 'insert'))"
    )
    merged = latest_with_aggregates(
        combined.drop("action"), key_cols, [*version_cols, "_stored"], is_matched
    )
    return merged.withColumn("action", action).drop("_stored", "_contested")


def merge_by_commit(
    existing: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    commit_col: str,
) -> DataFrame:
    """Upsert with the latest commit taking precedence; versions only break ties within a commit.

    `lost_newer` flags keys whose resulting row replaced one with a higher `version_cols[0]`.
    """
    require_columns(existing, [*key_cols, version_cols[0]])
    require_columns(incoming, [*key_cols, *version_cols, commit_col])
    combined = incoming.unionByName(existing, allowMissingColumns=True)
    merged = latest_with_aggregates(
        combined,
        key_cols,
        [commit_col, *version_cols],
        F.max(version_cols[0]).alias("_newest"),
    )
    return merged.withColumn(
        "lost_newer", expr(f"NOT _newest <=> {version_cols[0]}")
    ).drop("_newest")
