"""Topic audits: valid messages, rejected records, offset gaps, schema drift and ingest lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from transitlake import schemas
from transitlake.functions.times import HOUR, hour_start, is_epoch
from transitlake.operators.joins import join_lookup
from transitlake.operators.json_messages import (
    TRIP_FORMAT,
    filter_valid_messages,
    rejected,
)
from transitlake.operators.latest import latest_with_aggregates
from transitlake.operators.ordered import KeyOrder, previous
from transitlake.operators.quantiles import nearest_rank, value_counts
from transitlake.operators.trips import TRIP_KEY, is_future_dated, keyed_trips

_RECORD_KEY = ("msg_partition", "msg_offset")
_ENTRY_PREFIX = "stop_time_updates[]."


def extract_trip_messages(records: DataFrame) -> DataFrame:
    """Parse valid records into trip messages, deduplicating records ingested more than once."""
    return (
        filter_valid_messages(TRIP_FORMAT.parse(records))
        .select(*_RECORD_KEY, *schemas.TRIP_ROW.names)
        .distinct()
    )


def find_rejected_records(records: DataFrame) -> DataFrame:
    """Return distinct records that cannot be upserted, with raw key, value and rejection reason."""
    return rejected(TRIP_FORMAT.parse(records)).distinct()


def audit_offsets(records: DataFrame) -> DataFrame:
    """Count rows, distinct records and offset gaps per `source` and partition.

    Offsets are packed into 64-bit bitmap words before the shuffle, so up to 64x fewer rows are
    shuffled and sorted. A gap is a run of zero bits within a word or between two words.
    """
    partition_cols = ["source", "msg_partition"]
    bitmaps = records.groupBy(
        *partition_cols, expr("shiftright(msg_offset, 6) AS word")
    ).agg(
        expr("count(*) AS landed"),
        expr("bit_or(shiftleft(1L, int(msg_offset & 63))) AS bits"),
    )
    offset_ranges = bitmaps.selectExpr(
        "*",
        "word * 64 + length(bin(bits)) - length(trim(TRAILING '0' FROM bin(bits))) AS low",
        "word * 64 + length(bin(bits)) - 1 AS high",
        "regexp_extract_all(bin(bits), '0+(?=1)', 0) AS holes",
    )
    return (
        KeyOrder.of(bitmaps, partition_cols, ["word"])
        .scan(offset_ranges, before=previous("high"))
        .selectExpr("*", "coalesce(low - before.high - 1, 0) AS lead_in")
        .groupBy(*partition_cols)
        .agg(
            expr("sum(landed) AS row_count"),
            expr("sum(bit_count(bits)) AS records"),
            expr("min(low) AS first_offset"),
            expr("max(high) AS last_offset"),
            expr("sum(size(holes)) + count_if(lead_in > 0) AS gaps"),
            expr("max(high) - min(low) - sum(bit_count(bits)) + 1 AS missing_offsets"),
            expr("max(greatest(lead_in, length(array_max(holes)))) AS longest_gap"),
        )
    )


def _members(variant_map: str) -> str:
    """Build SQL for an object's field names and the first three letters of their variant types."""
    types_sql = f"transform(map_values({variant_map}), value -> left(schema_of_variant(value), 3))"
    return f"struct(map_keys({variant_map}) AS names, {types_sql} AS kinds)"


def _typed_paths_sql(members: str, prefix: str) -> str:
    """Build SQL for the path and JSON type of each field in a `_members` struct."""
    return f"""zip_with({members}.names, {members}.kinds, (name, kind) -> struct(
        '{prefix}' || name AS field_path,
        decode(kind, 'STR', 'string', 'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array',
               'OBJ', 'object', 'number') AS json_type))"""


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """List each JSON field and type, whether it is declared, and how often and when it was seen."""
    declared_paths = [
        *schemas.TRIP_MESSAGE.names,
        *[_ENTRY_PREFIX + name for name in schemas.STOP_LIST.elementType.names],
    ]
    document_sql = "try_parse_json(try_validate_utf8(CAST(msg_value AS STRING)))"
    entries_sql = "array_compact(try_cast(doc['stop_time_updates'] AS ARRAY<MAP<STRING, VARIANT>>))"
    # There are few distinct schemas, so expand field paths per schema rather than per record.
    observed_schemas = (
        records.selectExpr(
            "*", f"try_cast({document_sql} AS MAP<STRING, VARIANT>) AS doc"
        )
        .selectExpr(
            *_RECORD_KEY,
            "msg_time",
            f"{_members('doc')} AS top",
            f"array_distinct(transform({entries_sql}, entry -> {_members('entry')})) AS entries",
        )
        .distinct()
        .groupBy("top", "entries")
        .agg(
            expr("count(*) AS records"),
            expr("array(min(msg_time), max(msg_time)) AS seen"),
        )
    )
    nested_sql = f"flatten(transform(entries, entry -> {_typed_paths_sql('entry', _ENTRY_PREFIX)}))"
    paths_sql = (
        f"array_union({_typed_paths_sql('top', '')}, coalesce({nested_sql}, array()))"
    )
    return (
        observed_schemas.selectExpr("records", "seen", f"inline({paths_sql})")
        .groupBy(
            "field_path",
            "json_type",
            col("field_path").isin(declared_paths).alias("declared"),
        )
        .agg(
            expr("sum(records) AS records"),
            expr("min(seen[0]) AS first_seen"),
            expr("max(seen[1]) AS last_seen"),
        )
    )


def compute_ingest_lag(records: DataFrame) -> DataFrame:
    """Compute hourly record counts and the lag in seconds from event time to topic arrival."""
    lags = (
        filter_valid_messages(TRIP_FORMAT.parse(records))
        .where(is_epoch("trip_timestamp"))
        .select(
            *_RECORD_KEY,
            hour_start("msg_time").alias("hour_start"),
            expr("unix_seconds(msg_time) - trip_timestamp AS lag"),
        )
        .distinct()
    )
    return value_counts(lags, ["hour_start"], "lag").agg(
        F.sum("weight").alias("records"),
        nearest_rank("lag", 50).alias("median_lag"),
        nearest_rank("lag", 95).alias("p95_lag"),
        F.max("lag").alias("max_lag"),
    )


def audit_keys(records: DataFrame) -> DataFrame:
    """Count, per partition, messages not keyed by their trip ID and trips that span partitions.

    Offsets order messages only within a partition, so they are a valid tiebreaker only for trips
    in a single partition.
    """
    key_checks = (
        TRIP_FORMAT.parse(records)
        .where("reason IS NULL")
        .selectExpr(*_RECORD_KEY, "trip_id", "msg_key = binary(trip_id) AS matches")
        .distinct()
    )
    return (
        key_checks.groupBy("trip_id", "msg_partition")
        .agg(
            expr("count(*) AS messages"),
            expr("count_if(matches IS NULL) AS unkeyed"),
            expr("count_if(NOT matches) AS miskeyed"),
        )
        .withColumn("partitions", count("*").over(Window.partitionBy("trip_id")))
        .groupBy("msg_partition")
        .agg(
            *[
                expr(f"sum({metric}) AS {metric}")
                for metric in ("messages", "unkeyed", "miskeyed")
            ],
            expr("count(*) AS trips"),
            expr("count_if(partitions > 1) AS split_trips"),
        )
    )


def find_future_dated_keys(records: DataFrame, max_lead: int = HOUR) -> DataFrame:
    """Find trips whose latest version is dated over `max_lead` seconds after it reached the topic.

    Such a version, caused by a millisecond timestamp or clock skew, makes the upsert ignore all
    later correctly dated messages. `frozen_at` is when the trip's first future-dated message
    arrived, and `blocked_messages` counts the correctly dated records since then.
    """
    version_cols = ["trip_timestamp", *schemas.TOPIC_POSITION.names]
    parsed = keyed_trips(filter_valid_messages(TRIP_FORMAT.parse(records)))
    is_ahead = is_future_dated(max_lead).alias("is_ahead")
    messages = parsed.select(*TRIP_KEY, *version_cols, "msg_time", is_ahead).distinct()
    first_future_dated_at = expr("min(IF(is_ahead, msg_time, NULL)) AS frozen_at")
    future_dated_trips = (
        latest_with_aggregates(messages, TRIP_KEY, version_cols, first_future_dated_at)
        .where("is_ahead")
        .selectExpr(*TRIP_KEY, "trip_timestamp AS frozen_version", "frozen_at")
    )
    return (
        join_lookup(messages, future_dated_trips, TRIP_KEY)
        .groupBy("route_id", "trip_id", "frozen_version", "frozen_at")
        .agg(
            expr("count_if(msg_time > frozen_at AND NOT is_ahead) AS blocked_messages")
        )
    )
