"""Report tests on small synthetic edge-case inputs with hand-calculated expected results."""

import json
from datetime import UTC, date, datetime

import pytest

from tests.support.awkward_tables import write_tables
from tests.support.compare import assert_same_rows, to_tuples
from transitlake import schemas
from transitlake.plans.catalog import JOBS


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a job on the given tables and checks selected output columns."""

    def assert_job_output(
        job: str, columns: str, rows: list[tuple], **tables: list[dict]
    ) -> None:
        result = JOBS[job](spark, write_tables(tmp_path, **tables)).toArrow()
        assert_same_rows(to_tuples(result.select(columns.split())), rows)

    return assert_job_output


def at(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def updates(*messages: tuple) -> list[dict]:
    """Build trip updates from (trip, route, timestamp, [(stop, delay, arrival)]), each twice."""
    rows = [
        dict(zip(schemas.TRIP_UPDATE.names, (n, 0, *row)))
        for n, row in enumerate(messages)
    ]
    return rows * 2


def make_stop_rows(*rows: tuple) -> list[dict]:
    """Build stop rows from (route, trip, stop, arrival, delay), processed at epoch 1000.9."""
    names = ("route_id", "trip_id", "stop_id", "stop_arrival_time", "arrival_delay")
    return [dict(zip(names, row), processing_timestamp=at(1000.9)) for row in rows]


def records(*messages: tuple) -> list[dict]:
    """Build topic records from (ingestion time, value), each twice."""
    values = [
        v if v is None or isinstance(v, bytes) else json.dumps(v).encode()
        for _, v in messages
    ]
    return [
        {
            "msg_partition": 0,
            "msg_offset": n,
            "msg_time": at(messages[n][0]),
            "msg_value": value,
        }
        for n, value in enumerate(values)
    ] * 2


def polls(*fields: dict) -> list[dict]:
    """Build polls of a single feed at 20-minute intervals."""
    return [
        {"poll_id": n, "feed_name": "F", "polled_at": at(1200 * n + 0.9)} | overrides
        for n, overrides in enumerate(fields)
    ]


def entity(trip: str | None, route: str | None = "R", *stops: dict) -> dict:
    return {
        "trip_update": {
            "trip": {"trip_id": trip, "route_id": route},
            "stop_time_update": stops,
        }
    }


def test_late_and_tied_messages_are_compared_to_max_preceding_timestamp(expect):
    log = updates(*[("T", "", time, []) for time in (100, 100, 40, 99, 0, 10**10, 101)])
    columns = "route_id messages late_messages tied_messages late_trips max_lateness"
    expect("late_message_report", columns, [(None, 5, 2, 1, 1, 60)], trip_updates=log)


def test_each_quality_issue_is_counted_once_per_message(expect):
    log = updates(
        ("", "R", 0, None),
        ("T", "R", 1, [("a", 0, 9), None, ("", 0, None), ("", 0, 9)]),
        ("T", "R", 9_999_999_999, [("a", 0, 9), ("b", 0, 0), ("a", 0, 8)]),
    )
    columns = (
        "messages no_trip bad_timestamp no_stops unnamed_stop repeated_stop bad_arrival"
    )
    expected = [(3, 1, 1, 1, 1, 1, 1, 1)]
    expect(
        "message_quality_by_route",
        f"{columns} backward_times",
        expected,
        trip_updates=log,
    )


def test_route_change_after_more_than_three_hours_is_a_new_run(expect):
    log = updates(
        ("T", "A", 1, []),
        ("T", "", 2, []),
        ("T", "B", 10801, []),
        ("T", "A", 21602, []),
    )
    expect(
        "rerouted_trips",
        "changed_at from_route to_route",
        [(10801, "A", "B")],
        trip_updates=log,
    )


def test_stop_is_skipped_only_if_an_earlier_stop_is_still_listed(expect):
    a, b, c, d = ((stop, 0, n) for n, stop in enumerate("abcd", 50))
    log = updates(
        ("T", "R", 1, [a, b, c, d]), ("T", "R", 10801, [b, d]), ("T", "R", 21602, [b])
    )
    expect(
        "skipped_stops",
        "stop_id noticed_at last_prediction",
        [("c", 10801, 52)],
        trip_updates=log,
    )


def test_reconciliation_reports_each_mismatch_type(expect):
    entries = [(stop, 5, 70) for stop in ("same", "gone", "old", "other")]
    trips = [
        {
            "trip_id": "T",
            "route_id": None,
            "trip_timestamp": 60,
            "stop_time_updates": entries,
        }
    ]
    stops = make_stop_rows(
        (None, "T", "same", 70, 5), (None, "T", "other", 70, None), (None, "T", "past")
    )
    stops = [stop | {"event_time": "1970-01-01 00:01:00"} for stop in stops]
    stops += make_stop_rows((None, "T", "old", 71, 6), ("", "T", "same", 70, 5))
    expected = [
        ("gone", "missing"),
        ("old", "version_differs"),
        ("other", "values_differ"),
    ]
    tables = {"stored_trips": trips, "stored_stops": stops}
    expect(
        "bronze_silver_reconcile",
        "stop_id finding",
        [*expected, ("same", "orphan")],
        **tables,
    )


def test_offset_audit_reports_gaps(expect):
    topic = [{"msg_partition": 0, "msg_offset": offset} for offset in (5, 6, 6, 8, 12)]
    columns = (
        "row_count records first_offset last_offset gaps missing_offsets longest_gap"
    )
    expect("topic_offset_audit", columns, [(5, 4, 5, 12, 2, 4, 3)], trip_topic=topic)


# The third and fourth values are intentionally corrupt.
MIXED_TOPIC = records(
    (
        1,
        {
            "trip_id": "",
            "stop_time_updates": [None, {"stop_id": 7, "x": {"y": 1}}, {"x": None}],
        },
    ),
    (2, {"Trip_id": "T"}),
    (3, {"trip_id": "T", "timestamp": 1.5}),
    (4, b'{"trip_id": "T"'),
    (5, b" "),
    (6, {"trip_id": "T"}),
)


def test_every_record_is_either_parsed_or_rejected(expect):
    parsed = [(0, 0, None), (0, 1, "7"), (0, 2, None), (5, None, None)]
    expect(
        "topic_parse_messages",
        "msg_offset stop_pos stop_id",
        parsed,
        trip_topic=MIXED_TOPIC,
    )
    rejects = [(1, "null_key"), (2, "corrupt"), (3, "corrupt"), (4, "null_key")]
    expect("topic_rejects", "msg_offset reason", rejects, trip_topic=MIXED_TOPIC)


def test_schema_drift_lists_exact_field_names_and_types_down_to_stop_entries(expect):
    expected = [
        ("trip_id", "string", True, 3),
        ("Trip_id", "string", False, 1),
        ("timestamp", "number", True, 1),
        ("stop_time_updates", "array", True, 1),
        ("stop_time_updates[].stop_id", "number", True, 1),
        ("stop_time_updates[].x", "object", False, 1),
        ("stop_time_updates[].x", "null", False, 1),
    ]
    columns = "field_path json_type declared records"
    expect("topic_schema_drift", columns, expected, trip_topic=MIXED_TOPIC)


def test_lag_is_rounded_down_and_grouped_by_ingestion_hour(expect):
    sent = [(3599.9, 3590), (10, 20), (20, 0), (3600, 3590)]
    topic = records(
        *[(arrival, {"trip_id": "T", "timestamp": time}) for arrival, time in sent]
    )
    expected = [(0, 2, -10, 9), (3600, 1, 10, 10)]
    expect(
        "ingest_lag_by_hour",
        "hour_start records median_lag max_lag",
        expected,
        trip_topic=topic,
    )


def test_key_audit_counts_bad_keys_and_trips_split_across_partitions(expect):
    keyed, unkeyed, miskeyed = records(*[(1, {"trip_id": "T"})] * 3)[:3]
    topic = [
        keyed | {"msg_key": b"T"},
        unkeyed,
        miskeyed | {"msg_key": b"t", "msg_partition": 1},
    ]
    columns = "msg_partition messages unkeyed miskeyed split_trips"
    expect(
        "topic_key_audit", columns, [(0, 2, 1, 0, 1), (1, 1, 0, 1, 1)], trip_topic=topic
    )


def make_trip_records(*messages: tuple) -> list[dict]:
    """Build records from (ingestion time, trip, timestamp), using ingestion time as the stop ID."""
    return records(
        *[
            (arrival, {"trip_id": trip, "timestamp": time, "stop_time_updates": [stop]})
            for arrival, trip, time in messages
            for stop in [{"stop_id": arrival}]
        ]
    )


FUTURE_DATED_RECORDS = make_trip_records(
    *[(5, "T", 5), (10, "T", 99_999), (20, "T", 20), (30, "T", 30), (40, "T", 40)],
    *[(50, "T", 99_999), (10.9, "edge", 3610), (10.9, "beyond", 3611)],
)


def test_resending_future_dated_message_does_not_change_frozen_at(expect):
    expected = [("T", at(10), 3), ("beyond", at(10.9), 0)]
    expect(
        "frozen_trip_keys",
        "trip_id frozen_at blocked_messages",
        expected,
        trip_topic=FUTURE_DATED_RECORDS,
    )


def test_repair_restores_latest_valid_message_or_deletes_trip(expect):
    expected = [
        ("T", "restored", 99_999, 40, 1),
        ("edge", "kept", 3610, 3610, 1),
        ("beyond", "deleted", 3611, None, 0),
    ]
    columns = "trip_id action old_timestamp trip_timestamp stop_rows"
    expect("future_version_repair", columns, expected, trip_topic=FUTURE_DATED_RECORDS)


def test_quarantine_replay_ranks_repaired_records_by_their_own_versions(expect):
    topic = records(
        (1, {"trip_id": "T", "timestamp": 50}),
        (2, [{"TRIP_ID": "T", "Timestamp": 49.9}]),
        (3, {"trip_id": "U", "timestamp": -0.5}),
        (4, b'{"trip_id": "V", "timestamp": 1761915600.99999999999}'),
        (5, {"Trip_id": "W", "stop_time_updates": [{"arrival_delay": 7.0}]}),
        (6, [{"trip_id": "X"}, {"trip_id": "Y"}]),
        (7, {"trip_id": "Z", "timestamp": "5"}),
    )
    expected = [(1, "superseded", 49), (2, "current", -1), (3, "current", 1761915600)]
    expected += [(offset, "rejected", None) for offset in (4, 5, 6)]
    expect(
        "quarantine_replay",
        "msg_offset outcome trip_timestamp",
        expected,
        trip_topic=topic,
    )


def test_outage_lasts_until_next_successful_response(expect):
    responses = [
        (399, b""),
        (400, b""),
        (None, None),
        (200, b"made-up junk"),
        (200, None),
    ]
    snapshots = polls(
        *[{"http_status": status, "content": body} for status, body in responses]
    )
    columns = "first_poll_id failed_polls timeouts recovered_at"
    expected = [(1, 2, 1, at(3600.9)), (4, 1, 0, None)]
    expect("feed_outages", columns, expected, feed_snapshots=snapshots)


def test_frozen_snapshot_is_detected_across_hours_and_undated_polls(expect):
    feeds = polls(*[{"header": {"timestamp": time}} for time in (100, 100, 0, 100)])
    columns = "hour_start polls undated_polls frozen_polls mean_age max_age"
    expected = [(0, 3, 1, 1, 500.0, 1100), (3600, 1, 0, 1, 3500.0, 3500)]
    expect("feed_freshness", columns, expected, decoded_feeds=feeds)


ARCHIVE = polls(
    {"entity": [entity("T"), entity("U"), entity("T")]},
    {"entity": None},
    {"entity": [{"id": "", "vehicle": {}}, entity("U"), entity(None, "")]},
)


def test_snapshot_diff_reports_trips_removed_by_empty_poll_and_added_again(expect):
    expected = [(1, "T", "vanished"), (1, "U", "vanished"), (2, "U", "appeared")]
    expect(
        "feed_snapshot_diff",
        "poll_id trip_id change_kind",
        expected,
        decoded_feeds=ARCHIVE,
    )


def test_first_entity_is_not_published_when_it_is_a_vehicle(expect):
    columns = "route_id updates published_updates trips missed_trips missed_share"
    expected = [("R", 4, 1, 2, 1, 0.5), (None, 1, 0, 0, 0, None)]
    expect("first_entity_loss", columns, expected, decoded_feeds=ARCHIVE)


def test_field_presence_counts_empty_string_but_not_empty_stop_list(expect):
    expected = [("id", 1, 6), ("trip_update", 5, 6), ("vehicle", 1, 6), ("alert", 0, 6)]
    for field, count in (("trip", 5), ("stop_time_update", 0), ("timestamp", 0)):
        expected.append((f"trip_update.{field}", count, 5))
    expect(
        "feed_field_presence",
        "field_name set_count parent_count",
        expected,
        decoded_feeds=ARCHIVE,
    )


def test_backfill_keeps_first_of_duplicate_messages(expect):
    expected = [(0, 0, "T", 2), (0, 1, "U", 2), (2, 2, "", 1)]
    columns = "poll_id entity_pos trip_id copies"
    expect("feed_archive_backfill", columns, expected, decoded_feeds=ARCHIVE)


def test_dwell_time_uses_latest_update_for_each_daily_visit(expect):
    def make_feed(trip: str, arrival: int, dwell: int) -> dict:
        times = {"arrival": {"time": arrival}, "departure": {"time": arrival + dwell}}
        return {"entity": [entity(trip, "R", {"stop_id": "S"} | times)]}

    feeds = polls(
        make_feed("T", 100, 99),
        make_feed("T", 86399, 0),
        make_feed("T", 86400, 30),
        make_feed("U", 100, -1),
    )
    columns = "visits negative_dwells mean_dwell median_dwell max_dwell"
    expect("stop_dwell_times", columns, [(3, 1, 15.0, 0, 30)], decoded_feeds=feeds)


def test_update_gap_over_three_hours_starts_new_visit(expect):
    times = [(10801, 11000), (1, 10900), (2, 10900), (21602, 22000)]
    log = updates(*[("T", "R", time, [("S", 0, arrival)]) for time, arrival in times])
    columns = "first_seen last_seen first_prediction arrival_time predictions revisions"
    expected = [(1, 10801, 10900, 11000, 3, 1), (21602, 21602, 22000, 22000, 1, 0)]
    expect("observed_arrivals", columns, expected, trip_updates=log)


def test_on_time_bounds_are_inclusive_and_dst_end_date_has_25_hours(expect):
    midnight = int(datetime(2025, 11, 2, 4, tzinfo=UTC).timestamp())
    arrivals = [(-61, -1), (-60, 0), (300, 25 * 3600 - 1), (301, 25 * 3600)]
    log = updates(
        *[(f"T{delay}", "R", 1, [("S", delay, midnight + t)]) for delay, t in arrivals]
    )
    days = [
        (date(2025, 11, 1), 1, 0, 0),
        (date(2025, 11, 2), 0, 2, 0),
        (date(2025, 11, 3), 0, 0, 1),
    ]
    expected = [*days, (None, 1, 2, 1)] * 2
    expect(
        "on_time_rollup", "service_date early on_time late", expected, trip_updates=log
    )


def test_prediction_horizon_and_error_boundaries(expect):
    times = [(640, 940), (641, 939), (700, 699), (990, 1000)]
    log = updates(*[("T", "R", time, [("S", 0, arrival)]) for time, arrival in times])
    columns = "horizon_minutes predictions mean_error within_minute_share"
    expected = [(5, 1, 60.0, 1.0), (0, 1, 61.0, 0.0)]
    expect("prediction_error_by_horizon", columns, expected, trip_updates=log)


def test_planned_time_is_most_common_second_of_day_with_earliest_as_tiebreaker(expect):
    predictions = [
        (30, 86410),
        (0, 2 * 86400 - 20),
        (-5, 495),
        (0, 86900),
        (None, 7),
        (7, 7),
    ]
    log = updates(
        *[("T", "R", None, [("S", delay, arrival)]) for delay, arrival in predictions]
    )
    columns = "planned_second predictions agreeing service_days"
    expect("infer_planned_timetable", columns, [(500, 4, 2, 2)], trip_updates=log)


def test_hourly_quantiles_are_not_interpolated(expect):
    stops = make_stop_rows(
        *[("R", "T", f"S{n}", 3599, n) for n in range(1, 11)], ("R", "U", "S", 3600, 7)
    )
    columns = "hour_start arrivals trips median_delay p90_delay max_delay"
    expected = [(0, 10, 1, 5, 9, 10), (3600, 1, 1, 7, 7, 7)]
    expect("route_hourly_delay", columns, expected, stored_stops=stops)


def test_worst_stops_break_ties_by_arrival_count_then_stop_id(expect):
    stops = make_stop_rows(*[("R", "T", stop, 1, 300) for stop in "baBcd"])
    stops += make_stop_rows(("R", "T", "z", 1, 299), ("R", "U", "z", 1, 301))
    expected = [(1, "z", 1), (2, "B", 0), (3, "a", 0), (4, "b", 0), (5, "c", 0)]
    expect(
        "worst_stops_per_route",
        "place stop_id late_arrivals",
        expected,
        stored_stops=stops,
    )


def test_arrival_board_starts_at_current_second(expect):
    arrivals = [("R", 999), ("R", 1000), ("7", 1001), ("07", 1001), ("R", 1002)]
    stops = make_stop_rows(
        *[(route, f"T{time}", "S", time) for route, time in arrivals]
    )
    expected = [(1, "R", 0), (2, "07", 1), (3, "7", 1)]
    expect("arrival_board", "place route_id wait_seconds", expected, stored_stops=stops)


def test_headways_exclude_gaps_over_one_hour(expect):
    stops = make_stop_rows(
        *[("R", f"T{n}", "S", time) for n, time in enumerate((1, 1, 3601, 7202))]
    )
    columns = "headways mean_headway max_headway expected_wait"
    expect("stop_headways", columns, [(2, 1800.0, 3600, 1800.0)], stored_stops=stops)


def test_bunching_requires_less_than_a_quarter_of_typical_headway(expect):
    stops = make_stop_rows(
        *[("R", f"T{time}", "S", time) for time in (1, 401, 501, 901, 1000, 1400)]
    )
    columns = "leader_trip follower_trip min_headway"
    expect("bunched_trips", columns, [("T901", "T1000", 99)], stored_stops=stops)


def test_segment_travel_time_must_be_between_one_second_and_one_hour(expect):
    times = [("a", 1, 0), ("b", 1, 0), ("c", 2, 9), ("d", 3602, None), ("e", 7203, 0)]
    stops = make_stop_rows(*[("R", "T", *stop_time) for stop_time in times])
    columns = "from_stop to_stop median_seconds mean_delay_gain"
    expected = [("b", "c", 1, 9.0), ("c", "d", 3600, None)]
    expect("segment_travel_times", columns, expected, stored_stops=stops)


def test_transfer_wait_must_be_between_one_and_thirty_minutes(expect):
    waits = (59, 60, 1800, 1801)
    stops = make_stop_rows(
        *[
            (route, "T", f"S{w}", 1 + w * n)
            for w in waits
            for n, route in enumerate("AB")
        ]
    )
    expected = [
        ("S59", "A", None),
        ("S60", "A", 60),
        ("S1800", "A", 1800),
        ("S1801", "A", None),
    ]
    expected += [(f"S{wait}", "B", None) for wait in waits]
    expect("transfer_waits", "stop_id route_id max_wait", expected, stored_stops=stops)
