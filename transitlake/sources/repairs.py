"""Idempotent table repairs for problems that the streaming jobs cannot correct."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from transitlake import schemas
from transitlake.functions.times import HOUR
from transitlake.operators.joins import join_lookup, broadcast_if_small
from transitlake.operators.json_mending import mended
from transitlake.operators.json_messages import TRIP_FORMAT, filter_valid_messages
from transitlake.operators.latest import latest_per_key
from transitlake.operators.trips import (
    TRIP_KEY,
    with_silver_columns,
    to_stop_rows,
    is_future_dated,
    keyed_trips,
    explode_distinct_stops,
)
from transitlake.sources import storage
from transitlake.sources.keyed_tables import CopyOnWriteTable, KeyedTable

_RECORD_KEY = schemas.TOPIC_POSITION.names
_REPAIRED_SCHEMA = schemas.struct_of(
    schemas.TRIP_ROW, schemas.RECORD_POSITION, msg_time=schemas.TIMESTAMP
)


def replay_quarantine(
    quarantine: storage.BatchFolder, trips: KeyedTable, replayed_path: str
) -> DataFrame:
    """Repair quarantined records where possible and upsert them with their original positions.

    Records keep their original versions, so they never overwrite a newer message. The quarantine
    is not modified. Repaired messages are logged in `replayed_path` and skipped on later runs.
    Return all messages in that log.
    """
    replayed_df = storage.read_parquet_dir(trips.spark, replayed_path, _REPAIRED_SCHEMA)
    records = quarantine.read(schemas.TOPIC_RECORD).dropDuplicates(_RECORD_KEY)
    pending_df = records.join(replayed_df, _RECORD_KEY, "left_anti")
    parsed_df = TRIP_FORMAT.parse(
        pending_df.withColumn("msg_value", mended("msg_value"))
    )
    repaired_df = storage.checkpoint(
        keyed_trips(filter_valid_messages(parsed_df)).to(_REPAIRED_SCHEMA)
    )
    if not repaired_df.isEmpty():
        trips.upsert(repaired_df)
        storage.append_missing(repaired_df, replayed_path, _RECORD_KEY)
    return storage.read_parquet_dir(trips.spark, replayed_path, _REPAIRED_SCHEMA)


@dataclass(frozen=True)
class TripTableRepairer:
    """Repairs a trip table and its stop table, quarantining future-dated messages.

    The trip table must have `msg_time`. A message is future-dated if its timestamp is more than
    `max_lead` seconds after it reached the topic.
    """

    trips: CopyOnWriteTable
    stops: CopyOnWriteTable
    quarantine: str
    max_lead: int = HOUR

    def load(self, messages: DataFrame) -> None:
        """Overwrite both tables using the latest message for each trip."""
        self.trips.replace(self._greatest(messages))
        self.stops.replace(_to_stop_rows(self.trips.read()))

    def catch_up(self, messages: DataFrame) -> None:
        """Apply newer messages, skipping future-dated ones at or below a quarantined version."""
        self.trips.finish_pending_change()
        version = struct(*self.trips.layout.version)
        rejected_versions = (
            self.removed().groupBy(*TRIP_KEY).agg(F.max(version).alias("_ruled_out"))
        )
        is_rejected = is_future_dated(self.max_lead) & (version <= col("_ruled_out"))
        eligible_df = join_lookup(messages, rejected_versions, TRIP_KEY, "left").where(
            ~is_rejected.eqNullSafe(True)
        )
        current_versions = self.trips.read().select(*TRIP_KEY, version.alias("_held"))
        candidates = join_lookup(
            self._greatest(eligible_df), current_versions, TRIP_KEY, "left"
        )
        updates = storage.checkpoint(
            candidates.where(~(version <= col("_held")).eqNullSafe(True))
        )
        if not updates.isEmpty():
            self._substitute(updates.select(*TRIP_KEY), updates)

    def removed(self) -> DataFrame:
        """Return the messages quarantined by repairs, each with its `reason`."""
        schema = schemas.struct_of(self.trips.layout.schema, reason=schemas.STRING)
        return storage.read_parquet_dir(self.trips.spark, self.quarantine, schema)

    def remove_future_versions(self, messages: DataFrame) -> None:
        """Replace each stored future-dated message with its trip's latest valid one in `messages`.

        Trips with no valid message are deleted. Only the affected route partitions are rewritten.
        """
        self.trips.finish_pending_change()
        is_future = is_future_dated(self.max_lead)
        future_dated_df = storage.checkpoint(self.trips.read().where(is_future))
        if future_dated_df.isEmpty():
            return
        keys = future_dated_df.select(*TRIP_KEY)
        valid_df = join_lookup(
            messages.where(~is_future), broadcast_if_small(keys), TRIP_KEY, "left_semi"
        )
        rejected_df = future_dated_df.withColumn("reason", lit("future_version"))
        storage.append_missing(rejected_df, self.quarantine, _RECORD_KEY)
        self._substitute(keys, storage.checkpoint(self._greatest(valid_df)))

    def _greatest(self, messages: DataFrame) -> DataFrame:
        return latest_per_key(messages, TRIP_KEY, self.trips.layout.version)

    def _substitute(self, keys: DataFrame, messages: DataFrame) -> None:
        # Write the trip table last, because a retry uses it to detect unfinished work.
        self.stops.substitute(keys, _to_stop_rows(messages))
        self.trips.substitute(keys, messages)


def _to_stop_rows(trips: DataFrame) -> DataFrame:
    return to_stop_rows(explode_distinct_stops(with_silver_columns(trips)))
