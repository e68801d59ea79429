"""Helpers for Hadoop file system paths, the shared checkpoint directory and plain Parquet I/O."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from transitlake.operators.joins import join_lookup

_TABLE_ENTRY_PATTERN = re.compile(r"[_.]|part-|\w+=")


class Location:
    """A Hadoop path wrapper for file operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not exist yet."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(
                f"{self._path.toString()} cannot become {target._path.toString()}"
            )

    def names(self) -> list[str]:
        """List the names of the directory's direct children; empty if it does not exist."""
        if not self.exists():
            return []
        # Concatenate in the JVM, because fetching thousands of names one by one takes seconds.
        statuses = self._files.listStatus(self._path)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self._jvm.scala.collection.mutable.ArraySeq.make(paths).mkString(
            "\n"
        )
        return [path.rpartition("/")[2] for path in joined_paths.splitlines()]

    def read_text(self) -> str | None:
        if not self.exists():
            return None
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave that unset. It gets a new folder that lasts as long as Python.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or f"{urlsplit(configured_dir).path.rstrip('/')}/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="transitlake-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def resolve_work_dir(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return the directory for a job's tables: `work_dir`, or a new one in the shared directory."""
    return (
        work_dir
        or f"{get_shared_dir(spark).rstrip('/')}/transitlake-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, truncating lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost blocks are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def overwrite(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    full_overwrite: bool = True,
) -> None:
    """Overwrite a whole Parquet table, or only the partitions present in `rows`.

    Jobs call this only on subdirectories they name themselves, never on a user-supplied path.
    As an extra safeguard, it raises ValueError if the directory contains non-table files.
    """
    for name in Location(rows.sparkSession, path).names():
        if not _TABLE_ENTRY_PATTERN.match(name):
            raise ValueError(
                f"{path} is not a table and will not be replaced: it holds {name}"
            )
    overwrite_mode = "static" if full_overwrite else "dynamic"
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.parquet(path, partitionBy=partition_by)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table with `rows` and read it back."""
    overwrite(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_if_incomplete(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` unless an earlier attempt completed, then return the stored data."""
    spark = rows.sparkSession
    if not is_complete(spark, path):
        overwrite(rows, path)
        mark_complete(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def has_rows(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains anything besides marker and temporary files."""
    return any(
        not name.startswith(("_", ".")) for name in Location(spark, path).names()
    )


def read_parquet_dir(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files under `path` recursively; return an empty DataFrame if it is missing."""
    if not Location(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def append_missing(
    rows: DataFrame, path: str, key_cols: Sequence[str], predicate: str = "true"
) -> None:
    """Append only rows whose key is not yet stored, so retried or resumed writes are idempotent.

    `predicate` is a SQL filter that limits the scan of existing data. All of `rows` must match it.
    """
    if has_rows(rows.sparkSession, path):
        existing_df = read_parquet_dir(rows.sparkSession, path, rows.schema).where(
            predicate
        )
        rows = join_lookup(rows, existing_df.select(*key_cols), key_cols, "left_anti")
    # With the default attempt id, Hadoop would also commit files left behind by a killed write.
    write_options = {"mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31}
    rows.write.mode("append").options(**write_options).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the `_SUCCESS` marker of a completed write."""
    return Location(spark, f"{path}/_SUCCESS").exists()


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the `_SUCCESS` marker if it is missing, since some clusters disable it."""
    if not is_complete(spark, path):
        Location(spark, f"{path}/_SUCCESS").write_text("")


class BatchFolder:
    """An append-only sink with one subdirectory per batch, so replaying a batch is a no-op."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path

    def has(self, batch_id: str) -> bool:
        return is_complete(self._spark, f"{self.path}/{batch_id}")

    def append(self, rows: DataFrame, batch_id: str) -> DataFrame:
        """Write the batch unless it is already complete, and return its stored rows."""
        return write_if_incomplete(rows, f"{self.path}/{batch_id}")

    def read(self, schema: StructType) -> DataFrame:
        return read_parquet_dir(self._spark, self.path, schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema).limit(0)
