"""Parquet tables partitioned by `route_id`.

Not every id is a valid partition value: an empty string reads back as null, and file systems limit
name length and character set. The data files therefore also store the original id in a `route`
column, and ids that are unsafe as directory names are partitioned by their hash.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, md5, when
from pyspark.sql.types import StructType

from transitlake import schemas
from transitlake.operators.joins import join_lookup
from transitlake.sources import storage

# Up to 64 printable ASCII characters. Names that Hadoop and Hive reserve all end in an underscore.
_FITS_FOLDER_NAME = r"\A[ -~]{1,64}(?<!_)\z"

# Maximum number of routes in an IN-list partition filter; larger sets use a semi join.
MAX_LISTED_ROUTES = 1000


def _route_partition_value(route: Column) -> Column:
    digest = concat(lit("~"), md5(route))
    return when(route.rlike(_FITS_FOLDER_NAME), route).otherwise(digest)


def to_storage_schema(schema: StructType) -> StructType:
    """Return the storage schema, which adds the `route` column."""
    return schemas.struct_of(schema, route=schemas.STRING)


def to_storage_rows(df: DataFrame) -> DataFrame:
    """Convert rows for storage: `route_id` is the partition value and `route` the original id.

    Rebalancing writes a small route to one file and splits a large one across tasks.
    """
    return _with_partition_column(df).hint("rebalance", "route_id")


def _with_partition_column(df: DataFrame) -> DataFrame:
    route = col("route_id")
    return df.withColumns({"route": route, "route_id": _route_partition_value(route)})


def from_storage_rows(stored_df: DataFrame, schema: StructType) -> DataFrame:
    """Restore the original `route_id` of stored rows."""
    return stored_df.withColumn("route_id", col("route")).select(*schema.names)


def filter_by_routes(stored_df: DataFrame, routes: Sequence[str | None]) -> DataFrame:
    """Filter stored rows to the given routes, pruning all other partitions."""
    partition_filter = route_filter = lit(False)
    for route in routes:
        route_literal = lit(route).cast("string")
        partition_filter |= col("route_id").eqNullSafe(
            _route_partition_value(route_literal)
        )
        route_filter |= col("route").eqNullSafe(route_literal)
    return stored_df.where(partition_filter).where(route_filter)


def filter_by_batch_partitions(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter stored rows to the partitions that `batch_df` writes to."""
    routes = batch_df.select("route_id").distinct()
    partitions_df = routes.withColumn(
        "route_id", _route_partition_value(routes.route_id)
    )
    values = [row.route_id for row in partitions_df.take(MAX_LISTED_ROUTES + 1)]
    if len(values) > MAX_LISTED_ROUTES:
        return join_lookup(stored_df, partitions_df, ["route_id"], "left_semi")
    partition_col = col("route_id")
    in_batch = partition_col.isin([value for value in values if value is not None])
    return stored_df.where(
        in_batch | partition_col.isNull() if None in values else in_batch
    )


class RouteTable:
    """A route-partitioned Parquet table with partition-level reads and writes."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    @classmethod
    def save(
        cls,
        df: DataFrame,
        path: str,
        expand: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "RouteTable":
        """Overwrite the table with `df`. If given, `expand` explodes the rows after the shuffle."""
        output_df = expand(to_storage_rows(df)) if expand else to_storage_rows(df)
        storage.overwrite(output_df, path, "route_id")
        return cls(df.sparkSession, path, output_df.drop("route").schema)

    def is_empty(self) -> bool:
        return not self._route_folders(self.path)

    def read(self, routes: Sequence[str | None] | None = None) -> DataFrame:
        """Read the whole table, or only `routes`, where a None entry matches a null route id."""
        stored_df = self._filed()
        return from_storage_rows(
            stored_df if routes is None else filter_by_routes(stored_df, routes),
            self.schema,
        )

    def read_routes_of(self, batch_df: DataFrame) -> DataFrame:
        """Read the partitions for the routes in `batch_df`."""
        return from_storage_rows(
            filter_by_batch_partitions(self._filed(), batch_df), self.schema
        )

    def stage(
        self,
        staging_dir: str,
        routes: DataFrame,
        filter_existing: Callable[[DataFrame], DataFrame],
        new_df: DataFrame,
    ) -> None:
        """Stage the partitions for `routes`: the rows kept by `filter_existing`, plus `new_df`."""
        merged_df = filter_existing(self._filed()).unionByName(
            _with_partition_column(new_df.to(self.schema))
        )
        staged_df = filter_by_batch_partitions(merged_df, routes).hint(
            "rebalance", "route_id"
        )
        staged_df.write.partitionBy("route_id").parquet(staging_dir)

    def stage_empty(self, staging_dir: str, routes: DataFrame) -> None:
        """Ensure each of `routes` has a staged partition, even if it has no rows left."""
        names_dir = f"{staging_dir}-names"
        to_storage_rows(routes.select("route_id").distinct()).write.partitionBy(
            "route_id"
        ).parquet(names_dir)
        for name in self._route_folders(names_dir):
            storage.Location(self.spark, f"{staging_dir}/{name}").make_folder()

    def promote(self, staging_dir: str, backup_dir: str) -> None:
        """Move staged partitions into the table, and the ones they replace to `backup_dir`.

        If interrupted, call it again to move the remaining partitions.
        """
        for name in self._route_folders(staging_dir):
            staged, current, backup = (
                storage.Location(self.spark, f"{parent}/{name}")
                for parent in (staging_dir, self.path, backup_dir)
            )
            if current.exists():
                current.move_to(backup)
            staged.move_to(current)

    def _route_folders(self, parent: str) -> list[str]:
        names = storage.Location(self.spark, parent).names()
        return [name for name in names if name.startswith("route_id=")]

    def _filed(self) -> DataFrame:
        if not storage.Location(self.spark, self.path).exists():
            return storage.create_empty_df(self.spark, to_storage_schema(self.schema))
        return self.spark.read.schema(to_storage_schema(self.schema)).parquet(self.path)
