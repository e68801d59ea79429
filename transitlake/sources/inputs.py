"""Batch and streaming readers for input tables and raw feed snapshot files."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from transitlake import schemas
from transitlake.operators.latest import require_columns
from transitlake.sources.storage import Location

MAX_BATCH_BYTES_SETTING = "spark.transitlake.maxBytesPerTrigger"
_BATCH_BYTES_PER_TASK = 512 * 1024 * 1024

TABLE_SCHEMAS = {
    "feed_snapshots": schemas.FEED_SNAPSHOT,
    "decoded_feeds": schemas.ARCHIVED_FEED,
    "trip_topic": schemas.TOPIC_RECORD,
    "timetable_topic": schemas.TOPIC_RECORD,
    "trip_updates": schemas.TRIP_UPDATE,
    "stored_trips": schemas.TRIP_ROW,
    "stored_stops": schemas.STOP_ROW,
}

# By default a stream ignores files over a week older than its newest, which could skip backfills.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in `data_dir`, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed_archive(
    spark: SparkSession, data_dir: str, fields: StructType
) -> DataFrame:
    """Read only poll columns and `fields` from decoded feeds; Spark won't prune exploded structs."""
    schema = schemas.struct_of(schemas.POLL, fields)
    return spark.read.schema(schema).parquet(table_path(data_dir, "decoded_feeds"))


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table for an upsert, failing fast if the files are missing a column."""
    _validate_stored_columns(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
    return read_table(spark, data_dir, name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, split_backlog: bool = True
) -> DataFrame:
    """Stream an input table, starting with its existing rows."""
    return stream_input(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], split_backlog
    )


def stream_input(
    spark: SparkSession, path: str, schema: StructType, split_backlog: bool = True
) -> DataFrame:
    """Stream a Parquet file or directory, failing fast if the files are missing a column."""
    _validate_stored_columns(spark, path, schema)
    return (
        _create_file_stream_reader(spark, split_backlog)
        .schema(schema)
        .parquet(_to_stream_path(spark, path))
    )


def stream_folder_recursively(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream all Parquet files under `path` recursively, without partition discovery."""
    reader = _create_file_stream_reader(spark).schema(schema)
    return reader.parquet(_to_stream_path(spark, path), recursiveFileLookup=True)


def stream_snapshot_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream polls saved as `<landing_dir>/<feed_name>/<poll_id>.pb` as feed snapshots.

    The fetcher writes files only for successful polls. The modification time is the poll time.
    """
    reader = (
        _create_file_stream_reader(spark)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files = reader.load(landing_dir, recursiveFileLookup=True, pathGlobFilter="*.pb")
    return files.selectExpr(
        """coalesce(try_cast(regexp_extract(path, '([^/]*)[.]pb$') AS BIGINT),
                    raise_error('not named <poll_id>.pb: ' || path)) AS poll_id""",
        "url_decode(replace(split_part(path, '/', -2), '+', '%2B')) AS feed_name",
        "modificationTime AS polled_at",
        "200 AS http_status",
        "CAST(NULL AS STRING) AS content_type",
        "content",
    )


def _create_file_stream_reader(
    spark: SparkSession, split_backlog: bool = True
) -> DataStreamReader:
    """Create a stream reader with no file age limit and micro-batches capped to fit local disk.

    File order does not imply row order, so jobs that need ordered rows disable `split_backlog`
    and split each micro-batch themselves.
    """
    reader = spark.readStream.options(**_UNLIMITED_FILE_AGE_OPTIONS)
    if not split_backlog:
        return reader
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    default_bytes = _BATCH_BYTES_PER_TASK * max(
        num_partitions, spark.sparkContext.defaultParallelism
    )
    max_bytes = spark.conf.get(MAX_BATCH_BYTES_SETTING, str(default_bytes))
    return reader.option("maxBytesPerTrigger", max_bytes)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or glob."""
    return (
        re.sub(r"([^/]+)$", r"{\1}", path) if Location(spark, path).is_file() else path
    )


def _validate_stored_columns(
    spark: SparkSession, path: str, schema: StructType
) -> None:
    """Raise if the files are missing a column, which an explicit schema silently reads as null."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        has_no_files_yet = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not has_no_files_yet:
            raise
    else:
        require_columns(stored, schema.names)
