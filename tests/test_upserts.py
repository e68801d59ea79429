"""Tests for upsert semantics: deduplication, merges, change logs and point-in-time snapshots."""

from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support.frames import make_df, make_sample_updates, values
from transitlake import schemas
from transitlake.operators.history import (
    compute_commit_changes,
    snapshots_as_of,
    build_version_history,
)
from transitlake.operators.latest import latest_per_key, merge
from transitlake.operators.trips import (
    LOG_VERSION,
    STOP_KEY,
    TRIP_KEY,
    with_silver_columns,
    current_stops,
    keyed_trips,
    explode_distinct_stops,
    get_candidate_stop_rows,
)


def test_latest_row_per_route_and_across_routes(spark):
    trips = keyed_trips(make_sample_updates(spark))
    assert values(latest_per_key(trips, TRIP_KEY, LOG_VERSION), "seq") == [
        4,
        5,
        8,
        9,
        10,
        11,
    ]
    assert values(latest_per_key(trips, ["trip_id"], LOG_VERSION), "seq") == [
        4,
        5,
        9,
        10,
        11,
    ]


def test_current_stops_use_only_latest_message(spark):
    stops = current_stops(make_sample_updates(spark))
    assert values(stops, "seq", "stop_pos") == [(4, 0), (8, 0), (9, 1), (11, 0)]


def test_stop_removed_from_list_remains_upsert_candidate(spark):
    candidates = get_candidate_stop_rows(
        keyed_trips(make_sample_updates(spark)), LOG_VERSION
    )
    latest = latest_per_key(candidates, STOP_KEY, [*LOG_VERSION, "stop_pos"])
    assert values(latest, "seq", "stop_pos") == [
        (1, 0),
        (2, 0),
        (4, 0),
        (8, 0),
        (9, 1),
        (11, 0),
    ]
    assert 7 not in values(candidates, "seq")


def test_keeps_last_entry_for_duplicate_or_null_stop(spark):
    stops = [(None, 1, 1), ("S", 2, 2), None, ("S", 4, 4), ("", 5, 5)]
    trips = make_df(spark, schemas.TRIP_ROW, [("T", "R", 1, stops)])
    assert values(explode_distinct_stops(trips), "stop_pos") == [2, 3, 4]


def test_long_stop_lists_are_deduplicated_like_short_lists(spark):
    stops = [(f"S{i % 3000}", i, None) for i in range(3001)]
    trips = make_df(
        spark, schemas.TRIP_UPDATE, [(n, 0, "T", "R", n, stops[:-n]) for n in (1, 2)]
    )
    candidates = get_candidate_stop_rows(trips, LOG_VERSION)
    latest = latest_per_key(candidates, STOP_KEY, [*LOG_VERSION, "stop_pos"])
    assert values(latest, "seq") == [1] + [2] * 2999
    full_trip = make_df(spark, schemas.TRIP_ROW, [("T", "R", 1, stops)])
    assert values(explode_distinct_stops(full_trip), "stop_pos") == list(range(1, 3001))


def test_commit_changes_exclude_stale_and_superseded_rows(spark):
    changes = compute_commit_changes(
        keyed_trips(make_sample_updates(spark)), TRIP_KEY, LOG_VERSION, "batch_no"
    )
    replaced = dict(values(changes, "seq", "replaced.seq"))
    assert replaced == {2: None, 4: None, 5: None, 8: None, 9: None, 10: None, 11: 2}


def test_snapshots_exclude_later_commits(spark):
    snapshots = snapshots_as_of(
        keyed_trips(make_sample_updates(spark)),
        TRIP_KEY,
        LOG_VERSION,
        "batch_no",
        [9, -1, 0],
    )
    assert values(snapshots.where("as_of = -1"), "seq") == []
    assert values(snapshots.where("as_of = 0"), "seq") == [2, 4, 5]
    assert values(snapshots.where("as_of = 9"), "seq") == [4, 5, 8, 9, 10, 11]


def test_version_history_orders_late_updates_by_event_time(spark):
    trip = make_sample_updates(spark).where("trip_id = 'T1' AND route_id = 'A'")
    history = build_version_history(trip, TRIP_KEY, "trip_timestamp", ["seq"])
    assert values(history, "version_no", "seq", "valid_from", "valid_to") == [
        (1, 1, 100, 150),
        (2, 7, 150, 200),
        (3, 2, 200, 400),
        (4, 11, 400, None),
    ]


def test_merge_reports_action_per_key(spark):
    stored = make_df(
        spark, "id string, at long", [("tie", 5), ("old", 5), ("alone", None)]
    )
    incoming_rows = [("tie", 5, 1), ("old", 4, 2), (None, 1, 3)]
    incoming = make_df(spark, "id string, at long, seq long", incoming_rows)
    merged = merge(stored, incoming, ["id"], ["at", "seq"])
    expected_actions = {
        "tie": "update",
        "old": "stale",
        "alone": "untouched",
        None: "insert",
    }
    assert dict(values(merged, "id", "action")) == expected_actions


@pytest.mark.parametrize("missing", ["route_id", "trip_timestamp"])
def test_merge_fails_fast_on_missing_key_or_version_column(spark, missing):
    complete = make_sample_updates(spark)
    incomplete = make_sample_updates(spark).drop(missing)
    for stored, incoming in ((complete, incomplete), (incomplete, complete)):
        with pytest.raises(ValueError, match=missing):
            merge(stored, incoming, TRIP_KEY, LOG_VERSION)


MESSAGES = st.tuples(
    st.sampled_from(["a", "", None]), st.none() | st.integers(0, 2), st.booleans()
)


@given(st.lists(MESSAGES))
def test_incremental_merge_with_replay_matches_full_deduplication(spark, messages):
    rows = [(*message, seq) for seq, message in enumerate(messages)]
    updates = make_df(spark, "id string, at long, early boolean, seq long", rows)
    table = updates.limit(0)
    for batch_filter in ("early", "NOT early", "early"):
        table = merge(table, updates.where(batch_filter), ["id"], ["at", "seq"])
    assert values(table, "seq") == values(
        latest_per_key(updates, ["id"], ["at", "seq"]), "seq"
    )


def test_silver_timestamps_ignore_session_time_zone(strained):
    # 02:30 on this date falls in the daylight saving gap of the session time zone.
    dst_gap_epoch = int(datetime(2025, 3, 9, 2, 30, tzinfo=UTC).timestamp())
    timestamps = make_df(
        strained, "trip_timestamp long", [(0,), (dst_gap_epoch,), (-1,), (10**10,)]
    )
    silver = with_silver_columns(
        timestamps, processed_at=datetime(1970, 1, 2, tzinfo=UTC)
    )
    assert dict(values(silver, "trip_timestamp", "event_time")) == {
        0: "1970-01-01 00:00:00",
        dst_gap_epoch: "2025-03-09 02:30:00",
        -1: None,
        10**10: None,
    }
    assert silver.selectExpr("unix_seconds(processing_timestamp)").first()[0] == 86400
