"""A change log that takes its commit numbers from the input data, as in a historical backfill."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from transitlake import schemas
from transitlake.operators import history
from transitlake.operators.trips import LOG_VERSION, TRIP_KEY
from transitlake.sources import storage

TRIP_CHANGE = schemas.struct_of(
    schemas.TRIP_UPDATE, action=schemas.STRING, previous_seq=schemas.LONG
)


def trip_changes(updates: DataFrame) -> DataFrame:
    """Return inserts and updates per `batch_no`; `previous_seq` identifies the replaced row."""
    return history.compute_commit_changes(
        updates, TRIP_KEY, LOG_VERSION, "batch_no"
    ).selectExpr(
        "* EXCEPT (replaced)",
        "IF(replaced IS NULL, 'insert', 'update') AS action",
        "replaced.seq AS previous_seq",
    )


class ChangeLog:
    """A Parquet log partitioned by `batch_no`, so incremental reads scan only new commits."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path
        self._logged = storage.Location(spark, f"{path}/_commits")

    def catch_up(self, updates: DataFrame) -> None:
        """Compute and write the changes for commits in `updates` that are not yet logged.

        The log stores a digest of each commit's input. If a logged commit's digest has changed,
        later commits may also be affected, so the entire log is rewritten.
        """
        digests = updates.groupBy("batch_no").agg(count("*"), F.sum(F.hash("seq")))
        input_commits = sorted(map(list, digests.collect()))
        logged_commits = json.loads(self._logged.read_text() or "null")
        if input_commits == logged_commits:
            return
        if logged_commits and input_commits[: len(logged_commits)] == logged_commits:
            is_new = col("batch_no") > logged_commits[-1][0]
            stored_versions = (
                self.read().where(~is_new).select(*TRIP_KEY, *LOG_VERSION, "batch_no")
            )
            candidates = updates.where(is_new).unionByName(
                stored_versions, allowMissingColumns=True
            )
            self._write(trip_changes(candidates).where(is_new), whole_table=False)
        else:
            self._write(trip_changes(updates), whole_table=True)
        self._logged.write_text(json.dumps(input_commits))

    def read(self, after: int | None = None) -> DataFrame:
        """Read all changes, or only those with a commit number greater than `after`."""
        changes = self._spark.read.schema(TRIP_CHANGE).parquet(self.path)
        return changes if after is None else changes.where(changes.batch_no > after)

    def _write(self, changes: DataFrame, whole_table: bool) -> None:
        storage.overwrite(
            changes.hint("rebalance", "batch_no"), self.path, "batch_no", whole_table
        )
