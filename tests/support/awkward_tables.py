"""Generate small synthetic input tables with a high proportion of edge cases.

IDs are drawn from short lists to produce duplicate keys and version ties. Timestamps fall on or
near the boundaries that the jobs check. The data is skewed: one hot key of each kind accounts for
a third of the rows, as do the duplicates of a single row.
"""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import wire
from transitlake.sources.inputs import TABLE_SCHEMAS, table_path

# Midnight UTC before daylight saving time ends in New York.
START = int(datetime(2025, 11, 2, tzinfo=UTC).timestamp())

ROUTES = ["RX", "7", "07", "rx", "RX ", "D8/Z", "D7+", "%41", "", None, "é" * 300]
ROUTES += ["__HIVE_DEFAULT_PARTITION__"]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_UNICODE = ["caf\u00e9", "cafe\u0301", "\uff5e", "\U0001f68b"]
TRIPS = ["T1", "t1", "T1 ", 'say "\\n"', *_UNICODE, "", None]
STOPS = [*[f"S{i}" for i in range(9)], "s1", *_UNICODE[2:], "", None]

_EDGE_CASE_TIMES = [
    None,
    0,
    -5,
    1,
    9_999_999_999,
    10**10,
    START * 1000,
    2**63 - 1,
    -(2**63),
]
_EVENT_TIMES = [None, "+57803-01-01 00:00:00", "2025-11-02 03:00:00", "3000"]
_DELAYS = [
    None,
    0,
    30,
    -60,
    -61,
    120,
    121,
    300,
    301,
    400,
    7200,
    -7201,
    2**31 - 1,
    -(2**31),
]

# Payloads that are deliberately malformed, or are valid JSON but not a usable message.
_EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" \n",
    b"null",
    b"[]",
    b"{}",
    b"not json",
    b'{"trip_id": "T1", "timestamp": 17',
    b'{"trip_id": "T\xff"}',
    b'{"TRIP_ID": "T1", "extra": {"deep": [true]}, "flag": false}',
    b'{"trip_id": 7, "route_id": 7, "timestamp": 5}',
    b'{"trip_id": "T1", "timestamp": 1.5}',
    b'{"trip_id": "T1", "timestamp": "5"}',
    b'{"trip_id": "T1", "timestamp": 9223372036854775808}',
    b'{"trip_id": "T1", "stop_time_updates": "none"}',
    b'{"trip_id": "T1", "stop_time_updates": [3, {"track": 1}, {"track": 1.5}, {"track": "b"}]}',
    b'{"trip_id": "T1", "stop_time_updates": [{"arrival_delay": 3000000000}]}',
]


def write_rows(path: Path, schema: StructType, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as three Parquet files and return `data_dir`. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        for part in range(3):
            rows = tables.get(name, [])[part::3]
            write_rows(
                Path(table_path(data_dir, name), f"part-{part}.parquet"), schema, rows
            )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    generator = _RowGenerator(seed)
    return write_tables(
        data_dir,
        feed_snapshots=[generator.poll(i) | generator.answer() for i in range(90)],
        decoded_feeds=[generator.poll(i) | generator.feed() for i in range(90)],
        trip_topic=generator.topic(generator.trip_message),
        timetable_topic=generator.topic(generator.timetable_message),
        trip_updates=generator.with_copies(
            [generator.update(seq) for seq in range(-20, 900, 3)]
        ),
        stored_trips=_deduplicate(
            [generator.trip_row() for _ in range(80)], "route_id"
        ),
        stored_stops=_deduplicate(
            [generator.stop_row() for _ in range(900)], "route_id", "stop_id"
        ),
    )


def _deduplicate(rows: list[dict], *key_columns: str) -> list[dict]:
    rows_by_key = {
        tuple(row[name] for name in ("trip_id", *key_columns)): row for row in rows
    }
    return [row for row in rows_by_key.values() if row["trip_id"] is not None]


class _RowGenerator(Random):
    def skewed(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def sometimes(self, value):
        return value if self.random() < 0.85 else None

    def time(self, steps: tuple[int, ...] = (10800, 10800, 10800, 86400)) -> int | None:
        if self.random() < 0.12:
            return self.choice(_EDGE_CASE_TIMES)
        return (
            START
            + self.choice(steps) * self.randrange(8)
            + self.choice([0, 0, 1, 60, 61])
        )

    def instant(self, hours: int) -> datetime:
        offset = timedelta(
            hours=self.randrange(hours), microseconds=self.choice([0, 0, 1, -1])
        )
        return datetime.fromtimestamp(START, UTC) + offset

    def items(self, make_item) -> list | None:
        return self.sometimes(
            [self.sometimes(make_item()) for _ in range(self.randrange(7))]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, 20) + [rows[0]] * (len(rows) // 2)
        return self.sample(rows, len(rows))

    def trip(self) -> dict:
        return {"trip_id": self.skewed(TRIPS), "route_id": self.skewed(ROUTES)}

    def trip_row(self) -> dict:
        timestamp = self.time()

        def make_stop_update() -> dict:
            arrival_time = (timestamp or START) % 2**32 + self.choice(
                [-1, 0, 60, 299, 300, 600, 1200, 2400]
            )
            return {
                "stop_id": self.skewed(STOPS),
                "arrival_delay": self.choice(_DELAYS),
                "arrival_time": arrival_time if self.random() < 0.85 else self.time(),
            }

        return self.trip() | {
            "trip_timestamp": timestamp,
            "stop_time_updates": self.items(make_stop_update),
        }

    def update(self, seq: int) -> dict:
        return {
            "seq": seq,
            "batch_no": self.choice([-1, 0, 2, 3, 5, 8, 11, 12]),
        } | self.trip_row()

    def stop_row(self) -> dict:
        return self.trip() | {
            "event_time": self.choice(_EVENT_TIMES),
            "stop_id": self.skewed(STOPS),
            "arrival_delay": self.choice(_DELAYS),
            "stop_arrival_time": self.time((-60, 600, 600, -1800, 3600)),
            "processing_timestamp": self.instant(2)
            - timedelta(days=self.random() < 0.8),
        }

    def trip_message(self) -> dict:
        message = self.trip_row()
        return {"timestamp": message.pop("trip_timestamp")} | message

    def timetable_message(self) -> dict:
        def make_stop_update() -> dict:
            times = {"arrival_time": self.time(), "departure_time": self.time()}
            return {"stop_sequence": self.choice([None, 0, 1, 2])} | times

        entity_fields = {
            "entity_id": self.choice(STOPS),
            "stop_time_updates": self.items(make_stop_update),
        }
        return self.trip() | {"timestamp": self.time()} | entity_fields

    def topic(self, make_message) -> list[dict]:
        payloads = [
            json.dumps(make_message(), ensure_ascii=n % 2).encode() for n in range(250)
        ]
        payloads += _EDGE_CASE_PAYLOADS + self.sample(payloads, 10)
        positions = self.sample(range(-200, 1000), len(payloads) - 1) + [2**40]
        return self.with_copies(
            [
                {
                    "msg_offset": position // 3,
                    "msg_partition": position % 3,
                    "topic": "made-up",
                    "msg_time": self.instant(20),
                    "msg_key": self.choice([None, b"T1"]),
                    "msg_value": payload,
                }
                for position, payload in zip(positions, payloads)
            ]
        )

    def poll(self, index: int) -> dict:
        poll_id = index * 37 % 101 - 9
        feed_name = self.skewed(["feed", "Feed", "feed ", ""])
        return {
            "poll_id": poll_id,
            "feed_name": feed_name,
            "polled_at": self.instant(4),
        }

    def answer(self) -> dict:
        body = wire.encode(self.feed())
        content = self.choice(
            [body] * 6 + [body[:-1], b"", b"<html>made up</html>", None]
        )
        return {
            "http_status": self.choice([200] * 4 + [399, 400, 503, None]),
            "content": content,
        }

    def feed(self) -> dict:
        # Use a small seed range to produce duplicate snapshots.
        generator = _RowGenerator(self.randrange(40))
        header = {
            "gtfs_realtime_version": generator.sometimes("2.0"),
            "timestamp": generator.time((0, 60)),
        }
        return {
            "header": generator.sometimes(header),
            "entity": generator.items(generator.entity),
        }

    def entity(self) -> dict:
        def make_stop_event() -> dict | None:
            return self.sometimes(
                {"delay": self.choice(_DELAYS), "time": self.time((-30, 30))}
            )

        def make_stop_update() -> dict:
            return {
                "stop_sequence": self.choice([None, 0, 2**32 - 1]),
                "stop_id": self.skewed(STOPS),
                "arrival": make_stop_event(),
                "departure": make_stop_event(),
            }

        update = {
            "trip": self.sometimes(self.trip()),
            "stop_time_update": self.items(make_stop_update),
            "timestamp": self.time(),
        }
        vehicle_or_alert = {self.choice(["vehicle", "alert"]): self.choice([None, {}])}
        return {
            "id": self.choice(STOPS),
            "trip_update": self.sometimes(update),
        } | vehicle_or_alert
