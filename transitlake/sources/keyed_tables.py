"""Plain Parquet tables that keep the latest row per key. Each supports one writer at a time.

`MergeOnReadTable` appends changes and deduplicates on read, giving cheap writes and a built-in
change feed. `CopyOnWriteTable` rewrites changed route partitions, giving cheap reads from any tool.
Upserts are idempotent in both, so a streaming query can safely replay a micro-batch.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from transitlake import schemas
from transitlake.operators.joins import join_lookup, broadcast_if_small
from transitlake.operators.latest import latest_per_key, merge, require_columns
from transitlake.sources import route_table, storage
from transitlake.sources.inputs import stream_folder_recursively


@dataclass(frozen=True)
class TableSpec:
    """A keyed table's schema, primary key columns and version ordering columns.

    `by_route` and `feeds_changes` apply only to merge-on-read tables. Disable `by_route` to skip
    partitioning if the table is never queried by route. Enable `feeds_changes` if its change feed
    is consumed: every upsert then reads the stored keys to keep stale rows out of the commit.
    Otherwise, stale rows are dropped at read time.
    """

    schema: StructType
    key: tuple[str, ...]
    version: tuple[str, ...]
    by_route: bool = True
    feeds_changes: bool = False


class KeyedTable(ABC):
    """A table of the latest row per key. Must be reopened with the same type, key and version."""

    _OWN_COLUMN: ClassVar[str]

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._label = storage.Location(spark, f"{path}/_layout")
        self._description = (
            f"{type(self).__name__} with key {layout.key}, version {layout.version}"
        )
        self._recorded = self._label.read_text()
        if self._recorded and self._recorded != self._description:
            raise ValueError(f"{path} is a {self._recorded}, not a {self._description}")

    @abstractmethod
    def read(self, *, routes: Sequence[str | None] | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to `routes`."""

    @abstractmethod
    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update existing rows for which `df` has a newer version."""

    def require_columns(self, df: DataFrame) -> None:
        """Fail fast if `df` is missing a column required for an upsert."""
        require_columns(df, self._given_columns())

    def _given_columns(self) -> list[str]:
        """Return the required input columns, excluding the one that the table generates."""
        return [name for name in self.layout.schema.names if name != self._OWN_COLUMN]

    def _record_layout(self) -> None:
        if not self._recorded:
            self._label.write_text(self._description)
            self._recorded = self._description


class MergeOnReadTable(KeyedTable):
    """A table that writes one commit directory per upsert, partitioned by route by default.

    A full snapshot is also written every `snapshot_every` commits. Upserts and reads start from
    the latest snapshot, so their cost scales with the number of keys rather than history length.
    """

    _OWN_COLUMN = "commit_no"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableSpec,
        snapshot_every: int = 20,
    ):
        super().__init__(spark, path, layout)
        self.schema = schemas.struct_of(layout.schema, commit_no=schemas.LONG)
        self._snapshot_every = snapshot_every

    def create(self) -> None:
        """Create the commits directory so the change stream can start before the first upsert."""
        storage.Location(self.spark, f"{self.path}/commits").make_folder()

    def last_commit(self) -> int | None:
        """Return the latest completed commit number, which a consumer can use as its checkpoint."""
        return self._newest_complete("commits")

    def upsert(self, df: DataFrame) -> None:
        """Deduplicate `df` to the latest row per key and commit the result."""
        self.require_columns(df)
        commit_no = self._next_commit()
        latest = latest_per_key(
            self._numbered(df, commit_no), self.layout.key, self.layout.version
        )
        if self.layout.feeds_changes and commit_no > 0:
            latest = self._newer_than_stored(latest, df)
        self._commit(latest, commit_no)

    def append(self, df: DataFrame) -> None:
        """Commit rows already known to be the single latest version per key, avoiding a shuffle."""
        self.require_columns(df)
        commit_no = self._next_commit()
        self._commit(self._numbered(df, commit_no), commit_no)

    def read(
        self, *, as_of: int | None = None, routes: Sequence[str | None] | None = None
    ) -> DataFrame:
        """Read the table at commit `as_of` (default: latest), optionally filtered to `routes`."""
        stored = self._live_files(as_of)
        if routes is not None:
            stored = route_table.filter_by_routes(stored, routes)
        return latest_per_key(self._rows(stored), self.layout.key, self.layout.version)

    def read_routes_of(self, batch: DataFrame) -> DataFrame:
        """Read the current rows, scanning only the route partitions that appear in `batch`."""
        stored = route_table.filter_by_batch_partitions(self._live_files(), batch)
        return latest_per_key(self._rows(stored), self.layout.key, self.layout.version)

    def changes(self, after: int = -1, until: int | None = None) -> DataFrame:
        """Return the rows inserted or updated by commits in the range (`after`, `until`].

        Fails if any commit in the range has expired.
        """
        return self._rows(self._commits(after + 1, until))

    def retained_changes(self) -> DataFrame:
        """Return the changes from all commits that have not expired."""
        return self._rows(self._files("commits", self._numbers("commits")))

    def change_stream(self) -> DataFrame:
        """Stream all existing and future changes."""
        return self._rows(
            stream_folder_recursively(
                self.spark, f"{self.path}/commits", self._file_schema()
            )
        )

    def _newer_than_stored(self, incoming: DataFrame, batch: DataFrame) -> DataFrame:
        stored = self._live_files()
        if self.layout.by_route:
            stored = route_table.filter_by_batch_partitions(stored, batch)
        key = self.layout.key
        version = struct(*self.layout.version)
        stored_versions = (
            self._rows(stored).groupBy(*key).agg(F.max(version).alias("_held"))
        )
        is_newer = col("_held").isNull() | (version > col("_held"))
        return (
            join_lookup(incoming, stored_versions, key, "left")
            .where(is_newer)
            .drop("_held")
        )

    def _commit(self, df: DataFrame, commit_no: int) -> None:
        self._record_layout()
        # A partial commit is still valid: a replay writes the remaining rows in the next commit.
        self._write(df, self._folder("commits", commit_no))
        if (
            commit_no - (self._newest_complete("snapshots") or 0)
            >= self._snapshot_every
        ):
            self._write(self.read(), self._folder("snapshots", commit_no))

    def _write(self, df: DataFrame, output_dir: str) -> None:
        if self.layout.by_route:
            route_table.to_storage_rows(df).write.partitionBy("route_id").parquet(
                output_dir
            )
        else:
            df.write.parquet(output_dir)
        storage.mark_complete(self.spark, output_dir)

    def _live_files(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot and subsequent commits, which together cover all current rows."""
        snapshot_no = self._newest_complete("snapshots", as_of)
        deltas = self._commits(0 if snapshot_no is None else snapshot_no + 1, as_of)
        return (
            deltas
            if snapshot_no is None
            else self._files("snapshots", [snapshot_no]).union(deltas)
        )

    def _commits(self, first: int, last: int | None) -> DataFrame:
        end = (
            self._next_commit() if last is None else min(last + 1, self._next_commit())
        )
        # List each commit explicitly so an expired one fails the read instead of dropping rows.
        return self._files("commits", range(first, end))

    def _files(self, subdir: str, commit_nos: Sequence[int]) -> DataFrame:
        schema = self._file_schema()
        if not commit_nos:
            return storage.create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{subdir}"
        )
        return reader.parquet(*[self._folder(subdir, n) for n in commit_nos]).select(
            *schema.names
        )

    def _file_schema(self) -> StructType:
        return (
            route_table.to_storage_schema(self.schema)
            if self.layout.by_route
            else self.schema
        )

    def _rows(self, stored: DataFrame) -> DataFrame:
        return (
            route_table.from_storage_rows(stored, self.schema)
            if self.layout.by_route
            else stored
        )

    def _numbered(self, df: DataFrame, commit_no: int) -> DataFrame:
        """Set `commit_no`, unless `df` has an upstream value that is used for version ordering."""
        is_inherited = "commit_no" in self.layout.version and "commit_no" in df.columns
        return (df if is_inherited else df.withColumn("commit_no", lit(commit_no))).to(
            self.schema
        )

    def _next_commit(self) -> int:
        return (
            max(self._numbers("commits") + self._numbers("snapshots"), default=-1) + 1
        )

    def _newest_complete(self, subdir: str, until: int | None = None) -> int | None:
        for commit_no in reversed(self._numbers(subdir, until)):
            if storage.is_complete(self.spark, self._folder(subdir, commit_no)):
                return commit_no
        return None

    def _numbers(self, subdir: str, until: int | None = None) -> list[int]:
        names = storage.Location(self.spark, f"{self.path}/{subdir}").names()
        commit_nos = [
            int(name.split("=")[1]) for name in names if name.startswith("commit=")
        ]
        return sorted(
            commit_no for commit_no in commit_nos if until is None or commit_no <= until
        )

    def _folder(self, subdir: str, commit_no: int) -> str:
        return f"{self.path}/{subdir}/commit={commit_no}"


class CopyOnWriteTable(KeyedTable):
    """A table with one row per key in `<path>/current`, a `RouteTable` readable as plain Parquet.

    Affected route partitions are written once under `<path>/staged`, then renamed into place. The
    replaced partitions are kept under `<path>/superseded` and are never read.

    An optional `action` column holds each row's merge action from the last upsert to its route.
    """

    _OWN_COLUMN = "action"

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        super().__init__(spark, path, layout)
        self._routes = route_table.RouteTable(spark, f"{path}/current", layout.schema)
        self._pending = storage.Location(spark, f"{path}/_pending")
        self._records_actions = "action" in layout.schema.names

    def read(self, *, routes: Sequence[str | None] | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to `routes`."""
        return self._routes.read(routes)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must have unique keys. Missing columns are null."""
        require_columns(df, self.layout.key)
        self._record_layout()
        self._pending.write_text("")
        route_table.RouteTable.save(df.to(self.layout.schema), self._routes.path)

    def upsert(self, df: DataFrame) -> None:
        """Merge `df` into its route partitions. Unchanged partitions are not rewritten."""
        self.require_columns(df)
        key = self.layout.key
        version = self.layout.version
        incoming = latest_per_key(df.select(*self._given_columns()), key, version)
        self.finish_pending_change()
        if self._routes.is_empty():
            self._rewrite(incoming.withColumn("action", lit("insert")))
            return
        with storage.cached(incoming):
            # Limit the merge to stored rows whose trip appears in the batch.
            stored = self._routes.read_routes_of(incoming)
            trip_ids = broadcast_if_small(
                storage.checkpoint(incoming.select(key[0]).distinct())
            )
            merged = merge(
                join_lookup(stored, trip_ids, key[:1], "left_semi"),
                incoming,
                key,
                version,
            )
            if self._records_actions:
                untouched = self._without(stored, trip_ids)
                self._rewrite(merged.to(self.layout.schema).unionByName(untouched))
                return
            with storage.cached(merged):
                changed = merged.where("action IN ('insert', 'update')")
                self._change(
                    lambda staging_dir: self._stage(
                        staging_dir, changed, trip_ids, merged
                    )
                )

    def substitute(self, delete_keys: DataFrame, df: DataFrame) -> None:
        """Delete all stored rows matching `delete_keys` and insert `df`, regardless of version.

        `delete_keys` has `route_id` and other key columns. Every row in `df` must match one of
        those keys.
        """
        self.require_columns(df)
        self.finish_pending_change()

        def stage_replacement(staging_dir: str) -> None:
            self._stage(staging_dir, delete_keys, broadcast_if_small(delete_keys), df)
            self._routes.stage_empty(staging_dir, delete_keys)

        self._change(stage_replacement)

    def finish_pending_change(self) -> None:
        """Promote pending staged partitions. Also run before a write to recover an interrupted one."""
        if change_id := self._pending.read_text():
            self._routes.promote(
                f"{self.path}/staged/{change_id}", f"{self.path}/superseded/{change_id}"
            )
            self._pending.write_text("")

    def _without(self, stored: DataFrame, delete_keys: DataFrame) -> DataFrame:
        retained = join_lookup(stored, delete_keys, delete_keys.columns, "left_anti")
        return (
            retained.withColumn("action", lit("untouched"))
            if self._records_actions
            else retained
        )

    def _stage(
        self, staging_dir: str, routes: DataFrame, delete_keys: DataFrame, df: DataFrame
    ) -> None:
        # The storage schema keeps the exact route ID in the `route` column.
        storage_keys = delete_keys.withColumnRenamed("route_id", "route")
        self._routes.stage(
            staging_dir, routes, lambda stored: self._without(stored, storage_keys), df
        )

    def _rewrite(self, df: DataFrame) -> None:
        """Overwrite the route partitions that appear in `df` with its rows."""
        conformed = df.to(self.layout.schema)
        self._change(
            lambda staging_dir: route_table.RouteTable.save(conformed, staging_dir)
        )

    def _change(self, stage_fn: Callable[[str], object]) -> None:
        self._record_layout()
        change_id = uuid.uuid4().hex
        stage_fn(f"{self.path}/staged/{change_id}")
        self._pending.write_text(change_id)
        self.finish_pending_change()
