"""Multi-stage streaming pipeline: polls to topic, topic to bronze, bronze to silver.

Stages share only storage. Each has its own checkpoint and can stop and resume independently.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from transitlake import schemas
from transitlake.operators.joins import join_lookup
from transitlake.sources import layouts
from transitlake.sources.keyed_tables import (
    CopyOnWriteTable,
    KeyedTable,
    TableSpec,
    MergeOnReadTable,
)
from transitlake.sources.storage import BatchFolder
from transitlake.sources.topics import DEFAULT_PARTITIONS, open_topic
from transitlake.streaming.ingest import (
    start_bronze,
    start_silver_stops,
    start_silver_trips,
)
from transitlake.streaming.publish import start_publisher
from transitlake.streaming.runner import Run


@dataclass(frozen=True)
class Locations:
    """Storage locations for a pipeline."""

    topic: str
    bronze: str
    silver: str
    quarantine: str

    @classmethod
    def under(cls, base_dir: str, topic: str | None = None) -> "Locations":
        """Build locations under `base_dir`, optionally using an external `topic`."""
        topic = topic or f"{base_dir}/topic"
        return cls(
            topic, f"{base_dir}/bronze", f"{base_dir}/silver", f"{base_dir}/quarantine"
        )


@dataclass(frozen=True)
class SilverGrain:
    """The grain of a silver table: its spec for a version schema, and the stream that loads it."""

    layout: Callable[[StructType], TableSpec]
    start: Callable[[DataFrame, KeyedTable, Run], StreamingQuery]


STOP_GRAIN = SilverGrain(layouts.silver_stops, start_silver_stops)
TRIP_GRAIN = SilverGrain(layouts.silver_trips, start_silver_trips)


class StreamingPipeline:
    """Streams a topic into bronze and silver, with an upstream publisher if `polls` is given.

    `policy`, one of `layouts.*_wins`, resolves conflicts between a trip's messages in both tables.
    `max_entities` and `partitions` configure the publisher.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        polls: DataFrame | None = None,
        silver_storage: type[KeyedTable] = CopyOnWriteTable,
        *,
        policy: Callable[[StructType], StructType] = layouts.newest_wins,
        shape: SilverGrain = STOP_GRAIN,
        max_entities: int | None = None,
        partitions: int = DEFAULT_PARTITIONS,
    ):
        version = policy(schemas.RECORD_POSITION)
        self.topic = open_topic(spark, locations.topic, partitions)
        self.trips = MergeOnReadTable(
            spark, locations.bronze, layouts.bronze_trips_spec(version)
        )
        self.silver = silver_storage(spark, locations.silver, shape.layout(version))
        self._shape = shape
        self._max_entities = max_entities
        self._polls = polls
        self._bad_polls = BatchFolder(spark, f"{locations.quarantine}/polls")
        self._bad_records = BatchFolder(spark, f"{locations.quarantine}/records")

    def run(self, run: Run) -> None:
        """Run each stage to completion in order, or all continuously if `run.every` is set."""
        publisher_stages = [] if self._polls is None else [self._start_publisher]
        stages = [*publisher_stages, self._start_bronze, self._start_silver]
        if run.every:
            _run_concurrently(stages, run)
        else:
            for start_stage in stages:
                start_stage(run).awaitTermination()

    def current_stops(self) -> DataFrame:
        """Return only the silver rows derived from each trip's current bronze message."""
        join_keys = [*self.trips.layout.key, *self.trips.layout.version]
        return join_lookup(
            self.silver.read(),
            self.trips.read().select(*join_keys),
            join_keys,
            "left_semi",
        )

    def _start_publisher(self, run: Run) -> StreamingQuery:
        publisher_args = self.topic, self._bad_polls, run.stage("publish")
        return start_publisher(
            self._polls, *publisher_args, max_entities=self._max_entities
        )

    def _start_bronze(self, run: Run) -> StreamingQuery:
        records = self.topic.read_stream()
        return start_bronze(records, self.trips, self._bad_records, run.stage("bronze"))

    def _start_silver(self, run: Run) -> StreamingQuery:
        return self._shape.start(
            self.trips.change_stream(), self.silver, run.stage("silver")
        )


def _run_concurrently(
    stages: Sequence[Callable[[Run], StreamingQuery]], run: Run
) -> None:
    """Run streaming queries concurrently until one stops or fails, then stop the others."""
    queries = []
    try:
        for start_stage in stages:
            queries.append(start_stage(run))
        while not any(query.awaitTermination(1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()
