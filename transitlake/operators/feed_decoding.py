"""Decode GTFS-Realtime snapshots into nested columns.

The protobuf runtime parses the bytes inside Spark tasks. Only the requested fields are converted
to Arrow columns; all downstream processing uses built-in expressions.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from transitlake import schemas

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POLL_FAILED = "(http_status IS NULL OR http_status >= 400 OR content IS NULL)"

# The subset of the GTFS-Realtime schema that is decoded: (number, name, type), `*` = repeated.
_GTFS_REALTIME = {
    "FeedMessage": [(1, "header", "FeedHeader"), (2, "entity", "FeedEntity*")],
    "FeedHeader": [(1, "gtfs_realtime_version", "bytes"), (3, "timestamp", "int64")],
    "FeedEntity": [
        (1, "id", "bytes"),
        (3, "trip_update", "TripUpdate"),
        (4, "vehicle", "Unread"),
        (5, "alert", "Unread"),
    ],
    "TripUpdate": [
        (1, "trip", "TripDescriptor"),
        (2, "stop_time_update", "StopTimeUpdate*"),
        (4, "timestamp", "int64"),
    ],
    "TripDescriptor": [(1, "trip_id", "bytes"), (5, "route_id", "bytes")],
    "StopTimeUpdate": [
        (1, "stop_sequence", "uint32"),
        (2, "arrival", "StopTimeEvent"),
        (3, "departure", "StopTimeEvent"),
        (4, "stop_id", "bytes"),
    ],
    "StopTimeEvent": [(1, "delay", "int32"), (2, "time", "int64")],
    "Unread": [],
}

# Limit how much content a task parses at once, as parsed messages are far larger than their bytes.
_CHUNK_BYTES = 256 * 1024


def decode_polls(
    polls: DataFrame,
    feed_schema: StructType = schemas.FEED,
    max_entities: int | None = None,
) -> DataFrame:
    """Add `header`, `entity` and `outcome` to each poll, keeping `content` only if undecodable.

    The outcome is `failed` (no usable response), `undecodable`, `empty` or `ok`; a bad poll never
    fails the job. Unset fields are null. `feed_schema` is the subset of `schemas.FEED` to output,
    and `max_entities` keeps only each snapshot's first entities. Neither affects validation.
    """
    if max_entities is not None and max_entities < 0:
        raise ValueError(f"max_entities must not be negative: {max_entities}")
    responses = polls.withColumn("content", expr(f"IF({POLL_FAILED}, NULL, content)"))
    decoded = _repartition_if_small(responses).mapInArrow(
        partial(
            _decode_batches,
            feed_type=to_arrow_type(feed_schema),
            max_entities=max_entities,
        ),
        schemas.struct_of(responses.schema, _feed=feed_schema),
    )
    outcome = """CASE WHEN array_size(_feed.entity) > 0 THEN 'ok'
                      WHEN _feed IS NOT NULL THEN 'empty'
                      WHEN content IS NOT NULL THEN 'undecodable'
                      ELSE 'failed' END AS outcome"""
    return decoded.selectExpr("*", "_feed.*", outcome).drop("_feed")


def get_undecodable_polls(decoded: DataFrame) -> DataFrame:
    """Return undecodable polls for quarantine, with their full content and a `reason`."""
    rejected = decoded.where("outcome = 'undecodable'").drop("header", "entity")
    return rejected.withColumnRenamed("outcome", "reason")


def _repartition_if_small(polls: DataFrame) -> DataFrame:
    """Repartition a small input whose few compressed files would leave most cores idle."""
    num_cores = polls.sparkSession.sparkContext.defaultParallelism
    if polls.isStreaming or polls.rdd.getNumPartitions() >= num_cores / 2:
        return polls
    return polls.repartition(num_cores, "poll_id")


def _build_feed_parser():
    """Build a parser that returns a feed message, or None for null or malformed protobuf bytes."""
    try:
        from google.protobuf import descriptor_pb2, message, message_factory
    except ImportError as error:
        raise ImportError(
            "decoding feeds needs the protobuf package on executors"
        ) from error

    file_proto = descriptor_pb2.FileDescriptorProto(name="gtfs_realtime.proto")
    for message_name, fields in _GTFS_REALTIME.items():
        message_proto = file_proto.message_type.add(name=message_name)
        for number, name, field_type in fields:
            label = "LABEL_REPEATED" if field_type.endswith("*") else "LABEL_OPTIONAL"
            field = message_proto.field.add(number=number, name=name, label=label)
            if field_type.rstrip("*") in _GTFS_REALTIME:
                field.type, field.type_name = (
                    field.TYPE_MESSAGE,
                    "." + field_type.rstrip("*"),
                )
            else:
                field.type = getattr(field, f"TYPE_{field_type.upper()}")
    feed_class = message_factory.GetMessages([file_proto])["FeedMessage"]

    def parse(content: bytes | None):
        try:
            return None if content is None else feed_class.FromString(content)
        except message.DecodeError:
            return None

    return parse


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
    feed_type: pa.StructType,
    max_entities: int | None,
) -> Iterator[pa.RecordBatch]:
    parse = _build_feed_parser()
    empty_feed = parse(b"")
    for chunk in chain.from_iterable(map(_split_batch, batches)):
        contents = chunk["content"].to_pylist()
        parsed = list(map(parse, contents))
        null_mask = np.array([feed is None for feed in parsed])
        feeds = [empty_feed if feed is None else feed for feed in parsed]
        if max_entities is not None:
            for feed in feeds:
                del feed.entity[max_entities:]
        undecodable = pa.array(contents, chunk["content"].type, mask=~null_mask)
        output = chunk.set_column(
            chunk.schema.get_field_index("content"), "content", undecodable
        )
        yield output.append_column(
            "_feed", _to_struct_array(feeds, feed_type, null_mask)
        )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch["content"]).fill_null(0).to_numpy()
    _, starts, counts = np.unique(
        np.cumsum(sizes) // _CHUNK_BYTES, return_index=True, return_counts=True
    )
    return map(batch.slice, starts, counts)


def _to_struct_array(
    messages: list, struct_type: pa.StructType, null_mask=None
) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [_extract_field_array(messages, field) for field in struct_type],
        fields=list(struct_type),
        mask=None if null_mask is None else pa.array(null_mask),
    )


def _extract_field_array(messages: list, field: pa.Field) -> pa.Array:
    """Extract a field from messages of the same type into an Arrow array, with null if unset."""
    values = list(map(attrgetter(field.name), messages))
    if pa.types.is_list(field.type):
        offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
        elements = _to_struct_array(
            [item for items in values for item in items[:]], field.type.value_type
        )
        return pa.ListArray.from_arrays(offsets, elements, field.type)
    name = field.name
    if pa.types.is_struct(field.type):
        return _to_struct_array(
            values, field.type, ~np.array([m.HasField(name) for m in messages], bool)
        )
    # Unset fields default to 0 or empty, so only those values need a presence check.
    values = [v if v or m.HasField(name) else None for v, m in zip(values, messages)]
    try:
        return pa.array(values, field.type)
    except pa.ArrowInvalid:
        return pa.array(
            [text and text.decode(errors="replace") for text in values], field.type
        )
