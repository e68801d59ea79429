"""Joins of many rows to few, and the size check that every growing broadcast goes through."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def join_lookup(
    rows: DataFrame, facts: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `facts` that hold one row per key, with null matching null.

    Adaptive execution splits a hot key only if both sides of the join come straight from a
    shuffle, which is not so when `facts` was just aggregated by the same key. A null-safe join
    hashes other expressions than the aggregation did, so it stays splittable.
    """
    renamed = {name: f"_fact_{name}" for name in key}
    same_key = expr(
        " AND ".join(f"{name} <=> {other}" for name, other in renamed.items())
    )
    return rows.join(facts.withColumnsRenamed(renamed), same_key, how).drop(
        *renamed.values()
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """A generous estimate of a table's size in memory; 0 only if it is empty. Runs a job."""
    row_bytes = " + ".join(map(_field_size_sql, rows.schema))
    return rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"16L + coalesce(octet_length({field.name}), 0)"
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return f"16L + 4L * coalesce(octet_length(to_json({field.name})), 0)"
    return "16L"


def fits_broadcast(size: int) -> bool:
    """Whether a table of this measured size may be sent to every executor."""
    return size <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark a table for broadcast if it measures small enough; else its join shuffles."""
    return broadcast(rows) if fits_broadcast(estimate_size_bytes(rows)) else rows
