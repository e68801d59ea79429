"""Helpers for building small DataFrames and inspecting query plans and data files."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from transitlake import schemas

# (seq, batch_no, trip_id, route_id, trip_timestamp, [(stop_id, arrival_delay, arrival_time)])
SAMPLE_UPDATES = [
    (1, 0, "T1", "A", 100, [("S1", 0, 160), ("S2", 5, 220)]),
    (2, 0, "T1", "A", 200, [("S2", 30, 245), ("S3", 0, None)]),
    (3, 0, "T2", "C", 0, [("S1", 1, 300)]),
    (4, 0, "T2", "C", 0, [("S1", 2, 301)]),
    (5, 0, "T3", "E", 100, []),
    (6, 0, None, "A", 100, [("S1", 0, 160)]),
    (7, 1, "T1", "A", 150, [("S2", 99, 314)]),
    (8, 1, "T1", "C", 300, [("S9", -15, 400)]),
    (9, 1, "T4", "", 100, [("S1", 3, 500), ("S1", 4, 900)]),
    (10, 1, "T5", "E", None, None),
    (11, 2, "T1", "A", 400, [("S3", 10, 450)]),
]


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def make_sample_updates(spark: SparkSession, *batches: int) -> DataFrame:
    """Build a DataFrame of sample trip updates, optionally filtered to the given batches.

    The eleven messages cover a timestamp tie, a null key, a stale row, a route change and a stop
    that is missing from a later update.
    """
    rows = [row for row in SAMPLE_UPDATES if not batches or row[1] in batches]
    return make_df(spark, schemas.TRIP_UPDATE, rows)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples of multiple columns."""
    collected = [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    ]
    try:
        return sorted(collected)
    except TypeError:
        return sorted(collected, key=repr)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(directory: Path | str) -> set[str]:
    """Return the relative paths of all Parquet files under `directory`."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }


def corrupt_files(directory: Path, unless: str) -> None:
    """Corrupt Parquet files whose relative path lacks `unless`, so that reading them fails."""
    for relative_path in list_data_files(directory):
        if unless not in relative_path:
            (directory / relative_path).write_bytes(b"not parquet")
