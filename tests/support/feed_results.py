"""Row-by-row Python reference implementations of the decoding and publishing jobs."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow.parquet as pq

from tests.support import wire
from transitlake.sources.inputs import table_path


def _rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def _is_successful_poll(poll: dict) -> bool:
    return poll["content"] is not None and (poll["http_status"] or 400) < 400


def _iter_trip_updates(data_dir: str) -> Iterator[tuple[int, int, dict, dict]]:
    """Yield (poll ID, entity position, feed, entity) for each trip update."""
    for poll in filter(_is_successful_poll, _rows(data_dir, "feed_snapshots")):
        feed = wire.decode(poll["content"]) or {}
        for position, entity in enumerate(feed.get("entity", [])):
            if "trip_update" in entity:
                yield poll["poll_id"], position, feed, entity


def _time(stop: dict, event: str) -> int | None:
    return stop[event].get("time", 0) if event in stop else None


def _format_event_time(seconds: int) -> str | None:
    in_range = 0 <= seconds <= 9_999_999_999
    return (
        f"{datetime.fromtimestamp(seconds, UTC):%Y-%m-%d %H:%M:%S}"
        if in_range
        else None
    )


def _get_trip_descriptor(update: dict) -> dict:
    return {"trip_id": "", "route_id": ""} | update.get("trip", {})


def feed_snapshot_summary(data_dir: str) -> Iterator[tuple]:
    for poll in _rows(data_dir, "feed_snapshots"):
        content = poll["content"]
        feed = wire.decode(content) if _is_successful_poll(poll) else None
        if feed is None:
            summary = (
                "undecodable" if _is_successful_poll(poll) else "failed",
                None,
                None,
                None,
                None,
            )
        else:
            header = feed.get("header", {})
            entities = feed.get("entity", [])
            summary = (
                "ok" if entities else "empty",
                header.get("gtfs_realtime_version"),
            )
            summary += (
                header.get("timestamp"),
                len(entities),
                (entities or [{}])[0].get("id"),
            )
        content_info = (
            (None, None)
            if content is None
            else (len(content), content[:100].hex().upper())
        )
        yield poll["poll_id"], poll["feed_name"], *summary, *content_info


def feed_decode_stop_updates(data_dir: str) -> Iterator[tuple]:
    for poll_id, position, _, entity in _iter_trip_updates(data_dir):
        update = entity["trip_update"]
        trip = update.get("trip", {})
        trip_fields = (
            entity.get("id"),
            trip.get("trip_id"),
            trip.get("route_id"),
            update.get("timestamp"),
        )
        for stop_pos, stop in enumerate(update.get("stop_time_update", [])):
            events = (stop.get("arrival", {}), stop.get("departure", {}))
            event_fields = [
                event.get(field) for event in events for field in ("delay", "time")
            ]
            stop_fields = (stop.get("stop_sequence"), stop.get("stop_id"))
            yield poll_id, position, stop_pos, *trip_fields, *stop_fields, *event_fields


def publish_all_trip_messages(data_dir: str) -> Iterator[tuple]:
    for poll_id, position, _, entity in _iter_trip_updates(data_dir):
        update = entity["trip_update"]
        stops = [
            {
                "stop_id": stop.get("stop_id", ""),
                "arrival_delay": stop.get("arrival", {}).get("delay", 0),
                "arrival_time": _time(stop, "arrival"),
            }
            for stop in update.get("stop_time_update", [])
        ]
        trip_fields = _get_trip_descriptor(update) | {
            "timestamp": update.get("timestamp", 0)
        }
        yield poll_id, position, *trip_fields.values(), len(stops), trip_fields | {
            "stop_time_updates": stops
        }


def publish_first_trip_message(data_dir: str) -> Iterator[tuple]:
    for poll_id, position, *message in publish_all_trip_messages(data_dir):
        if position == 0:
            yield poll_id, *message


def publish_timetable_messages(data_dir: str) -> Iterator[tuple]:
    for poll_id, position, feed, entity in _iter_trip_updates(data_dir):
        stops = [
            {"stop_sequence": stop.get("stop_sequence", 0)}
            | {
                f"{event}_time": _time(stop, event)
                for event in ("arrival", "departure")
            }
            for stop in entity["trip_update"].get("stop_time_update", [])
        ]
        trip_fields = {"entity_id": entity.get("id", "")} | _get_trip_descriptor(
            entity["trip_update"]
        )
        trip_fields["timestamp"] = feed.get("header", {}).get("timestamp", 0)
        yield poll_id, position, *trip_fields.values(), len(stops), trip_fields | {
            "stop_time_updates": stops
        }


def trip_republish(data_dir: str) -> Iterator[tuple]:
    for row in {row["seq"]: row for row in _rows(data_dir, "trip_updates")}.values():
        stops = row["stop_time_updates"]
        payload = {
            name: row[name] for name in ("trip_id", "route_id", "stop_time_updates")
        }
        payload["timestamp"] = row["trip_timestamp"]
        if row["trip_id"] is not None:
            yield row["seq"], row["trip_id"], (
                None if stops is None else len(stops)
            ), payload


def feed_to_silver_end_to_end(data_dir: str) -> Iterator[tuple]:
    sorted_messages = sorted(
        publish_all_trip_messages(data_dir), key=lambda row: (row[4], row[:2])
    )
    latest_by_key = {(row[3] or None, row[2]): row[-1] for row in sorted_messages}
    for key, message in latest_by_key.items():
        event_time = _format_event_time(message["timestamp"])
        for stop in {
            stop["stop_id"]: stop for stop in message["stop_time_updates"]
        }.values():
            yield *key, stop["stop_id"], event_time, stop["arrival_delay"], stop[
                "arrival_time"
            ]


def feed_to_silver_as_wired(data_dir: str) -> Iterator[tuple]:
    polled_at = {
        poll["poll_id"]: poll["polled_at"] for poll in _rows(data_dir, "feed_snapshots")
    }
    sorted_messages = sorted(
        publish_first_trip_message(data_dir),
        key=lambda row: (polled_at[row[0]], row[0]),
    )
    for key, message in {
        (row[2] or None, row[1]): row[-1] for row in sorted_messages
    }.items():
        delays = [stop["arrival_delay"] for stop in message["stop_time_updates"]]
        timestamp = message["timestamp"]
        yield *key, timestamp, _format_event_time(timestamp), len(delays), (
            sum(delays) if delays else None
        )


def publisher_poll_outcomes(data_dir: str) -> Iterator[tuple]:
    counts_by_poll = Counter(poll_id for poll_id, *_ in _iter_trip_updates(data_dir))
    groups = defaultdict(list)
    for poll, summary in zip(
        _rows(data_dir, "feed_snapshots"), feed_snapshot_summary(data_dir)
    ):
        message_count = counts_by_poll[poll["poll_id"]]
        outcome = summary[2]
        if outcome == "ok":
            outcome = "published" if message_count else "no_trip_update"
        groups[poll["feed_name"], outcome].append((message_count, poll["polled_at"]))
    for key, polls in groups.items():
        message_counts, poll_times = zip(*polls)
        yield *key, len(polls), sum(message_counts), min(poll_times), max(poll_times)
