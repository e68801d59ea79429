"""DuckDB subqueries and expressions shared across jobs."""


def event_time(epoch_seconds: str) -> str:
    """Format epoch seconds as a UTC timestamp string, or NULL if out of range."""
    valid_epoch = (
        f"CASE WHEN {epoch_seconds} BETWEEN 0 AND 9999999999 THEN {epoch_seconds} END"
    )
    return f"strftime(make_timestamp({valid_epoch} * 1000000), '%Y-%m-%d %H:%M:%S')"


def nearest_rank(column: str, quantile: str) -> str:
    """Build a nearest-rank percentile aggregate: the non-null value at rank ceil(quantile * n)."""
    sorted_values = f"list({column} ORDER BY {column} NULLS LAST)"
    return f"{sorted_values}[CAST(ceil({quantile} * count({column})) AS BIGINT)]"


def entries(messages: str) -> str:
    """Explode `stop_time_updates` into one row per element `e`, with its zero-based `stop_pos`."""
    return f"""(
        SELECT * EXCLUDE (stop_time_updates), unnest(stop_time_updates) AS e,
               CAST(generate_subscripts(stop_time_updates, 1) - 1 AS INT) AS stop_pos
        FROM {messages})"""


def latest(relation: str, key_cols: str, version_cols: str) -> str:
    """Select the latest row per key, ordering by `version_cols` descending with nulls last."""
    order_by = ", ".join(
        f"{column} DESC NULLS LAST" for column in version_cols.split(", ")
    )
    row_number = f"row_number() OVER (PARTITION BY {key_cols} ORDER BY {order_by})"
    return f"(SELECT * FROM {relation} QUALIFY {row_number} = 1)"


def _is_null_or_integer(value: str, sql_type: str) -> str:
    if sql_type == "VARCHAR":
        return "true"
    return f"""(coalesce(json_type({value}), 'NULL') = 'NULL' OR
        json_type({value}) IN ('BIGINT', 'UBIGINT') AND TRY_CAST({value} AS {sql_type}) IS NOT NULL)"""


def documents(topic: str) -> str:
    """Deduplicate topic records and decode each value as `text` and, if valid JSON, as `doc`."""
    return f"""(
        SELECT *, CAST(CASE WHEN json_valid(text) THEN text END AS JSON) AS doc
        FROM (SELECT DISTINCT *, try(decode(msg_value)) AS text FROM {topic}))"""


def _parse_topic(topic: str, **stop_field_types: str) -> str:
    type_checks = " AND ".join(
        _is_null_or_integer(f"json_extract(x, '{name}')", sql_type)
        for name, sql_type in stop_field_types.items()
    )
    struct_fields = ", ".join(
        f"'{name}': TRY_CAST(json_extract_string(x, '{name}') AS {sql_type})"
        for name, sql_type in stop_field_types.items()
    )
    return f"""(
        SELECT msg_partition, msg_offset, msg_time, msg_key, msg_value,
               NOT coalesce(
                   msg_value IS NULL OR regexp_full_match(text, '\\s*')
                   OR json_type(doc) = 'OBJECT' AND {_is_null_or_integer("stamp", "BIGINT")}
                      AND coalesce(list_type, 'NULL') IN ('NULL', 'ARRAY')
                      AND len(list_filter(items, lambda x:
                          NOT (coalesce(json_type(x), 'NULL') IN ('NULL', 'OBJECT') AND {type_checks})
                      )) = 0,
                   false) AS corrupt,
               doc ->> 'entity_id' AS entity_id,
               doc ->> 'trip_id' AS trip_id,
               doc ->> 'route_id' AS route_id,
               TRY_CAST(stamp AS BIGINT) AS trip_timestamp,
               CASE WHEN list_type = 'ARRAY' THEN list_transform(items, lambda x: {{{struct_fields}}}) END
                   AS stop_time_updates
        FROM (SELECT *, json_extract(doc, 'timestamp') AS stamp,
                     json_type(doc, 'stop_time_updates') AS list_type,
                     json_extract(doc, '$.stop_time_updates[*]') AS items
              FROM {documents(topic)}))"""


def _distinct_keyed_rows(relation: str, condition: str = "true") -> str:
    return f"""(SELECT DISTINCT * REPLACE (nullif(route_id, '') AS route_id)
                FROM {relation} WHERE trip_id IS NOT NULL AND {condition})"""


def _trip_records(topic: str) -> str:
    return _parse_topic(
        topic, stop_id="VARCHAR", arrival_delay="INT", arrival_time="BIGINT"
    )


def topic_trips(topic: str) -> str:
    """Select a topic's distinct, non-corrupt trip messages with a non-null trip ID."""
    return _distinct_keyed_rows(_trip_records(topic), "NOT corrupt")


TRIP_RECORDS = _trip_records("trip_topic")
TIMETABLE_RECORDS = _parse_topic(
    "timetable_topic",
    stop_sequence="BIGINT",
    arrival_time="BIGINT",
    departure_time="BIGINT",
)
TOPIC_TRIPS = topic_trips("trip_topic")
TOPIC_TIMETABLES = _distinct_keyed_rows(TIMETABLE_RECORDS, "NOT corrupt")

IS_FUTURE_DATED = "coalesce(trip_timestamp > floor(epoch(msg_time)) + 3600, false)"
IS_DATED = "trip_id <> '' AND trip_timestamp BETWEEN 1 AND 9999999999"
KEYED_UPDATES = _distinct_keyed_rows("trip_updates")
DATED_UPDATES = _distinct_keyed_rows("trip_updates", IS_DATED)

CALLS = """(
    SELECT * FROM stored_stops
    WHERE trip_id <> '' AND route_id <> '' AND stop_id <> ''
      AND stop_arrival_time BETWEEN 1 AND 9999999999)"""
MAX_PROCESSING_TIME = (
    "(SELECT CAST(floor(epoch(max(processing_timestamp))) AS BIGINT) FROM stored_stops)"
)

ENTITIES = """(
    SELECT poll_id, feed_name, polled_at, unnest(entity) AS item,
           CAST(generate_subscripts(entity, 1) - 1 AS INT) AS entity_pos
    FROM decoded_feeds)"""

STOP_COUNT = "CAST(len(stop_time_updates) AS INT) AS stop_count"
DELAY_SUM = (
    "CAST(list_sum(list_transform(stop_time_updates, lambda x: x.arrival_delay)) AS BIGINT)"
    " AS delay_sum"
)
PREDICTION_SELECT_LIST = f"""route_id, trip_id, e.stop_id AS stop_id,
    {event_time("trip_timestamp")} AS event_time,
    e.arrival_delay AS arrival_delay, e.arrival_time AS stop_arrival_time"""
