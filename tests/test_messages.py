"""Tests for protobuf snapshots and JSON messages. Data is synthetic and some is malformed."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import wire
from tests.support.frames import make_df, values
from transitlake import schemas
from transitlake.operators.feed_decoding import decode_polls, get_undecodable_polls
from transitlake.operators.feed_messages import stop_time_updates, trip_messages
from transitlake.operators.json_messages import (
    TRIP_FORMAT,
    filter_valid_messages,
    rejected,
)
from transitlake.sources.inputs import read_table


def make_polls_df(spark, payloads: list[bytes | None]):
    rows = [
        (poll_id, "feed", None, 200, None, payload)
        for poll_id, payload in enumerate(payloads)
    ]
    return make_df(spark, schemas.FEED_SNAPSHOT, rows)


def make_trip_entity(trip_id: str, *stops: dict) -> dict:
    return {
        "trip_update": {"trip": {"trip_id": trip_id}, "stop_time_update": list(stops)}
    }


def test_malformed_snapshots_are_quarantined_and_valid_ones_decoded(spark):
    valid = wire.encode({"entity": [make_trip_entity("T", {"stop_id": "S"})]})
    malformed_nested = wire.encode_length_delimited(
        2, wire.encode_length_delimited(3, wire.encode_length_delimited(2, b"\x08"))
    )
    extended = valid + wire.encode_length_delimited(1001, b"an unknown field")
    decoded = decode_polls(
        make_polls_df(spark, [valid, valid[:-1], malformed_nested, b"", None, extended])
    )
    outcomes = [outcome for _, outcome in values(decoded, "poll_id", "outcome")]
    assert outcomes == ["ok", "undecodable", "undecodable", "empty", "failed", "ok"]
    assert values(get_undecodable_polls(decoded), "poll_id", "content", "reason") == [
        (1, valid[:-1], "undecodable"),
        (2, malformed_nested, "undecodable"),
    ]


def test_unset_fields_stay_null_until_trip_messages_are_built(spark):
    zeros = {"stop_id": "", "arrival": {"delay": 0, "time": 0}}
    stops = [{}, {"arrival": {}}, zeros, {"arrival": {"delay": -9}}]
    decoded = decode_polls(
        make_polls_df(spark, [wire.encode({"entity": [make_trip_entity("T", *stops)]})])
    )
    flattened = stop_time_updates(decoded).orderBy("stop_pos")
    rows = flattened.select("stop_id", "arrival_delay", "arrival_time").collect()
    assert rows == [
        (None, None, None),
        (None, None, None),
        ("", 0, 0),
        (None, -9, None),
    ]
    message = trip_messages(decoded).first()
    assert (message.route_id, message.trip_timestamp) == ("", 0)
    assert message.stop_time_updates == [
        ("", 0, None),
        ("", 0, 0),
        ("", 0, 0),
        ("", -9, 0),
    ]


def test_entity_limit_applies_before_entity_type_filter(spark):
    entities = [{"vehicle": {}}, make_trip_entity("A"), make_trip_entity("B")]
    polls = make_polls_df(spark, [wire.encode({"entity": entities})])
    for limit, expected in ((1, []), (2, ["A"]), (None, ["A", "B"])):
        assert (
            values(trip_messages(decode_polls(polls, max_entities=limit)), "trip_id")
            == expected
        )
    with pytest.raises(ValueError, match="negative"):
        decode_polls(polls, max_entities=-1)


def test_invalid_utf8_decodes_to_replacement_character(spark):
    invalid_entity = wire.encode_length_delimited(
        2, wire.encode_length_delimited(1, b"a\xff")
    )
    payload = invalid_entity + wire.encode({"entity": [{"id": "é"}]})
    assert decode_polls(make_polls_df(spark, [payload])).select("entity.id").first()[
        0
    ] == ["a�", "é"]


def test_task_decodes_input_larger_than_one_batch(spark):
    payloads = [
        wire.encode({"entity": [{"id": f"{poll_id:0100000}"}]}) for poll_id in range(80)
    ]
    payloads[1::2] = [payload[:-1] for payload in payloads[1::2]]
    decoded = decode_polls(make_polls_df(spark, payloads))
    result = decoded.selectExpr(
        "poll_id", "int(entity[0].id) AS id", "length(content) AS kept"
    )
    assert values(result, "poll_id", "id", "kept") == [
        (n, None, len(payloads[n])) if n % 2 else (n, n, None) for n in range(80)
    ]


TEXTS = st.none() | st.text()
LONGS = st.none() | st.integers(-(2**63), 2**63 - 1)
ENTRIES = st.none() | st.tuples(
    TEXTS, st.none() | st.integers(-(2**31), 2**31 - 1), LONGS
)


@given(
    st.lists(
        st.tuples(st.text(), TEXTS, LONGS, st.none() | st.lists(ENTRIES)), min_size=10
    )
)
def test_json_encode_parse_round_trip(spark, rows):
    messages = make_df(spark, schemas.TRIP_ROW, rows)
    parsed = filter_valid_messages(TRIP_FORMAT.parse(TRIP_FORMAT.encode(messages)))
    assert parsed.select(*messages.columns).collect() == messages.collect()


def test_every_record_is_either_accepted_or_rejected(spark, awkward_dir):
    records = read_table(spark, awkward_dir, "trip_topic")
    parsed = TRIP_FORMAT.parse(records)
    assert (
        filter_valid_messages(parsed).count() + rejected(parsed).count()
        == records.count()
    )
    assert rejected(parsed).drop("reason").exceptAll(records).isEmpty()
