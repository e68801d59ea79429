"""Reconstruct upsert history: per-commit changes, point-in-time snapshots and SCD Type 2 rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct

from transitlake.operators.latest import latest_per_key
from transitlake.operators.ordered import KeyOrder, count_before, lead_struct


def compute_commit_changes(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str], commit_col: str
) -> DataFrame:
    """Return the rows each commit would insert or update, computed for all commits in one pass.

    `replaced` is a struct holding the previous version, or null for an insert. Rows are first
    deduplicated by key and commit, so even a hot key has only one row per commit to sort.
    """
    candidates = latest_per_key(df, [*key_cols, commit_col], version_cols)
    prior_commits = (
        Window.partitionBy(*key_cols)
        .orderBy(commit_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_version = struct(*version_cols)
    with_previous = candidates.withColumn(
        "replaced", F.max(row_version).over(prior_commits)
    )
    return with_previous.where(
        col("replaced").isNull() | (row_version > col("replaced"))
    )


def snapshots_as_of(
    df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    commit_col: str,
    commits: Sequence[int],
) -> DataFrame:
    """Return a snapshot of the table after each of `commits`, identified by an `as_of` column.

    Rows are first deduplicated between consecutive requested commits, so only the latest row per
    key in each interval is replicated across snapshots.
    """
    commit_ids = sorted(set(commits))
    when_clauses = " ".join(
        f"WHEN {commit_col} <= {commit_id} THEN {commit_id}" for commit_id in commit_ids
    )
    committed = df.where(f"{commit_col} <= {commit_ids[-1]}").selectExpr(
        "*", f"CASE {when_clauses} END AS _since"
    )
    exploded = (
        latest_per_key(committed, [*key_cols, "_since"], version_cols)
        .withColumn("as_of", explode(lit(commit_ids)))
        .where("as_of >= _since")
        .drop("_since")
    )
    return latest_per_key(exploded, [*key_cols, "as_of"], version_cols)


def build_version_history(
    df: DataFrame, key_cols: Sequence[str], time_col: str, tie_break_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and time, with `valid_from`, `valid_to` and a 1-based `version_no`."""
    timestamped = df.where(f"{time_col} IS NOT NULL")
    key_order = KeyOrder.of(timestamped, key_cols, [time_col, *tie_break_cols])
    is_last_at_time = f"NOT _next.{time_col} <=> {time_col}"
    with_next = key_order.scan(
        key_order.thinned(timestamped), _next=lead_struct(time_col)
    )
    return (
        key_order.scan(with_next, _earlier=count_before(is_last_at_time))
        .where(is_last_at_time)
        .selectExpr(
            *df.columns,
            f"{time_col} AS valid_from",
            f"_next.{time_col} AS valid_to",
            "_earlier + 1 AS version_no",
        )
    )
