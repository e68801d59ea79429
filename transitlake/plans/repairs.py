"""Jobs that build tables from the trip topic, repair them and report each repair's outcome."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from transitlake import schemas
from transitlake.functions.stop_lists import stop_count
from transitlake.functions.times import HOUR
from transitlake.operators.json_messages import TRIP_FORMAT, filter_valid_messages
from transitlake.operators.latest import latest_per_key
from transitlake.operators.trips import TRIP_KEY, keyed_trips
from transitlake.plans.ingestion import bronze_trip_ingest
from transitlake.sources import layouts, storage
from transitlake.sources.inputs import read_validated_table
from transitlake.sources.keyed_tables import CopyOnWriteTable, MergeOnReadTable
from transitlake.sources.repairs import TripTableRepairer, replay_quarantine

_RECORD = ["msg_partition", "msg_offset"]


def quarantine_replay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repair recoverable quarantined records and replay them into the trip table.

    Pass the `work_dir` used by `bronze_trip_ingest` to reuse that job's table and quarantine.
    """
    base_dir = storage.resolve_work_dir(spark, work_dir)
    bronze_trip_ingest(spark, data_dir, base_dir)
    trips = MergeOnReadTable(spark, f"{base_dir}/bronze", layouts.bronze_trips_spec())
    quarantine = storage.BatchFolder(spark, f"{base_dir}/quarantine")
    recovered = replay_quarantine(quarantine, trips, f"{base_dir}/replayed")
    current_records = trips.read().selectExpr(*_RECORD, "'current' AS held")
    outcome = expr(
        "coalesce(held, IF(trip_id IS NULL, 'rejected', 'superseded')) AS outcome"
    )
    return (
        quarantine.read(schemas.TOPIC_POSITION)
        .distinct()
        .join(recovered, _RECORD, "left")
        .join(current_records, _RECORD, "left")
        .select(
            *_RECORD, outcome, "route_id", "trip_id", "trip_timestamp", stop_count()
        )
    )


def future_version_repair(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_lead: int = HOUR,
) -> DataFrame:
    """Remove future-dated messages from both tables and restore the latest valid versions.

    The first run loads the trip and stop tables from the topic. Later runs load incrementally.
    """
    base_dir = storage.resolve_work_dir(spark, work_dir)
    bronze_spec = layouts.bronze_trips_spec()
    spec_with_msg_time = replace(
        bronze_spec,
        schema=schemas.struct_of(bronze_spec.schema, msg_time=schemas.TIMESTAMP),
    )
    repairer = TripTableRepairer(
        CopyOnWriteTable(spark, f"{base_dir}/trips", spec_with_msg_time),
        CopyOnWriteTable(spark, f"{base_dir}/stops", layouts.silver_stops()),
        f"{base_dir}/quarantine",
        max_lead,
    )
    records = read_validated_table(spark, data_dir, "trip_topic")
    with_feed_position = records.to(
        schemas.struct_of(records.schema, schemas.FEED_POSITION)
    )
    messages = keyed_trips(filter_valid_messages(TRIP_FORMAT.parse(with_feed_position)))
    if storage.is_complete(spark, f"{base_dir}/loaded"):
        repairer.catch_up(messages)
    else:
        repairer.load(messages)
        storage.mark_complete(spark, f"{base_dir}/loaded")
    repairer.remove_future_versions(messages)
    return _build_repair_report(repairer)


def _build_repair_report(repairer: TripTableRepairer) -> DataFrame:
    removed = latest_per_key(
        repairer.removed(), TRIP_KEY, repairer.trips.layout.version
    )
    union_inputs = [
        removed.selectExpr(*TRIP_KEY, "trip_timestamp AS removed_timestamp"),
        repairer.stops.read().selectExpr(*TRIP_KEY, "1 AS stop_row", "arrival_delay"),
    ]
    combined = repairer.trips.read().select(*TRIP_KEY, "trip_timestamp", *_RECORD)
    for df in union_inputs:
        combined = combined.unionByName(df, allowMissingColumns=True)
    action_sql = """CASE WHEN max(removed_timestamp) IS NULL THEN 'kept'
                     WHEN max(msg_offset) IS NULL THEN 'deleted' ELSE 'restored' END AS action"""
    return combined.groupBy("route_id", "trip_id").agg(
        expr(action_sql),
        expr("coalesce(max(removed_timestamp), max(trip_timestamp)) AS old_timestamp"),
        *[F.max(name).alias(name) for name in ("trip_timestamp", *_RECORD)],
        expr("count(stop_row) AS stop_rows"),
        expr("sum(arrival_delay) AS delay_sum"),
    )
