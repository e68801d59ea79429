"""Start streaming queries and resume them from checkpoints."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Late records are never dropped, so state can outgrow the heap. Store it on disk with RocksDB
# unless the session overrides these settings.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Run:
    """The checkpoint location and trigger interval of a streaming query.

    If `every` is set, e.g. to `"30 seconds"`, the query runs until stopped. Otherwise it processes
    the available input and terminates. In both cases a later run resumes from `checkpoint`.
    """

    checkpoint: str
    every: str | None = None

    def stage(self, name: str) -> "Run":
        """Return a `Run` with its own checkpoint for one stage of a multi-query pipeline."""
        return Run(f"{self.checkpoint}/{name}", self.every)

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and a unique key that is stable across replays."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}-{batch_id}")

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self._start(stream.sparkSession, writer)

    def append_to(self, stream: DataFrame, output_path: str) -> StreamingQuery:
        """Append the stream to a Parquet directory with exactly-once semantics."""
        writer = stream.writeStream.format("parquet").option("path", output_path)
        return self._start(stream.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # A query copies the session config at startup, so the defaults can be unset afterwards.
        with _QUERY_START_LOCK:
            missing_keys = [
                key
                for key in _STATE_STORE_DEFAULTS
                if spark.conf.get(key, None) is None
            ]
            try:
                for key in missing_keys:
                    spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
                return writer.trigger(**trigger).start(
                    checkpointLocation=self.checkpoint
                )
            finally:
                for key in missing_keys:
                    spark.conf.unset(key)
