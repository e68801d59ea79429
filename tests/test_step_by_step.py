"""Row-by-row reference checks for jobs whose reference SQL uses the same optimization."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.support.frames import values
from transitlake.plans.catalog import JOBS
from transitlake.sources.inputs import table_path


def is_epoch(timestamp: int | None) -> bool:
    return timestamp is not None and 1 <= timestamp <= 9_999_999_999


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_alerts_match_per_trip_state_machine(spark, data_dir):
    rows = (
        pq.read_table(table_path(data_dir, "trip_updates")).sort_by("seq").to_pylist()
    )
    latest_times = defaultdict(int)
    alerted_trips = set()
    expected = []
    for row in rows:
        trip, time = row["trip_id"], row["trip_timestamp"]
        delay = ((row["stop_time_updates"] or [None])[0] or {}).get("arrival_delay")
        if not trip or not is_epoch(time) or delay is None or time < latest_times[trip]:
            continue
        latest_times[trip] = time
        if delay > 300 and trip not in alerted_trips:
            alerted_trips.add(trip)
            expected.append((row["seq"], "raised"))
        elif delay <= 120 and trip in alerted_trips:
            alerted_trips.remove(trip)
            expected.append((row["seq"], "cleared"))
    assert expected
    assert (
        values(JOBS["stream_delay_alerts"](spark, data_dir), "seq", "alert") == expected
    )


def test_peak_trips_match_brute_force_count_at_each_trip_start(spark, data_dir):
    arrivals_by_trip = defaultdict(list)
    for row in pq.read_table(table_path(data_dir, "stored_stops")).to_pylist():
        trip_key = row["route_id"], row["trip_id"]
        if all(trip_key) and row["stop_id"] and is_epoch(row["stop_arrival_time"]):
            arrivals_by_trip[trip_key].append(row["stop_arrival_time"])
    spans = defaultdict(list)
    for (route, _), arrivals in arrivals_by_trip.items():
        for group_key in (route, None):
            spans[group_key].append(range(min(arrivals), max(arrivals) + 1))

    actual = JOBS["peak_trips_in_service"](spark, data_dir).collect()
    assert {row.route_id for row in actual} == set(spans)
    for row in actual:
        trips = spans[row.route_id]
        active_counts = {
            span.start: sum(span.start in other for other in trips) for span in trips
        }
        peak_at = max(sorted(active_counts), key=active_counts.get)
        assert (row.trips, row.peak_trips, row.peak_at) == (
            len(trips),
            active_counts[peak_at],
            peak_at,
        )
