"""Tests for on-disk tables and topics: persistence, partition pruning and failure recovery."""

import shutil
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tests.support.awkward_tables import ROUTES, write_tables
from tests.support.frames import (
    list_data_files,
    make_df,
    corrupt_files,
    make_sample_updates,
    values,
)
from tests.support.jobs import assert_expected_result
from transitlake import schemas
from transitlake.operators.trips import keyed_trips
from transitlake.plans.repairs import future_version_repair, quarantine_replay
from transitlake.plans.tables import stop_table_expiry
from transitlake.sources import layouts, route_table, storage, topics
from transitlake.sources.change_log import ChangeLog
from transitlake.sources.keyed_tables import CopyOnWriteTable, MergeOnReadTable
from transitlake.sources.route_table import RouteTable

TRIPS_LAYOUT = layouts.bronze_trips_spec(layouts.LATEST_BY_LOG_POSITION)
EXPECTED_FINAL_SEQS = [4, 5, 8, 9, 10, 11]


def upsert_batches(table, *batches: int) -> None:
    for batch in batches:
        table.upsert(keyed_trips(make_sample_updates(table.spark, batch)))


def test_route_ids_round_trip_exactly(spark, tmp_path):
    routes = [*ROUTES, "a=b", "..", " ", "x._COPYING_", "new\nline", "*", "\\"]
    df = make_df(
        spark, "route_id string, n int", [(route, n) for n, route in enumerate(routes)]
    )
    table = RouteTable.save(df, str(tmp_path))
    assert values(table.read(), "n", "route_id") == list(enumerate(routes))
    selected_routes = ["07", "", None, "D8/Z", "%41"]
    assert values(table.read(selected_routes), "n") == sorted(
        map(routes.index, selected_routes)
    )


def test_reading_one_route_prunes_other_partitions(spark, tmp_path):
    table = RouteTable.save(make_sample_updates(spark), str(tmp_path))
    corrupt_files(tmp_path, unless="route_id=C/")
    assert values(table.read(["C"]), "seq") == [3, 4, 8]


@pytest.mark.parametrize("kind", [MergeOnReadTable, CopyOnWriteTable])
def test_upserts_are_idempotent_and_order_independent(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path / "trips"), TRIPS_LAYOUT)
    assert table.read().isEmpty()
    upsert_batches(table, 2, 0, 99, 1, 0)
    assert values(table.read(), "seq") == EXPECTED_FINAL_SEQS
    assert values(table.read(routes=["C", None]), "seq") == [4, 8, 9]
    with pytest.raises(ValueError, match="route_id"):
        table.upsert(make_sample_updates(spark).drop("route_id"))


def test_opening_table_with_different_key_version_or_storage_type_raises(
    spark, tmp_path
):
    upsert_batches(CopyOnWriteTable(spark, str(tmp_path), TRIPS_LAYOUT), 0)
    assert values(
        CopyOnWriteTable(spark, str(tmp_path), TRIPS_LAYOUT).read(), "seq"
    ) == [2, 4, 5]
    for table_cls, layout in (
        (CopyOnWriteTable, replace(TRIPS_LAYOUT, key=("trip_id",))),
        (CopyOnWriteTable, layouts.bronze_trips_spec()),
        (MergeOnReadTable, TRIPS_LAYOUT),
    ):
        with pytest.raises(ValueError, match="is a CopyOnWriteTable"):
            table_cls(spark, str(tmp_path), layout)


def test_commits_contain_only_changes_and_support_time_travel(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), TRIPS_LAYOUT)
    upsert_batches(table, 0, 1, 1, 2)
    assert table.last_commit() == 3
    commit_by_seq = dict(values(table.changes(), "seq", "commit_no"))
    assert commit_by_seq == {2: 0, 4: 0, 5: 0, 8: 1, 9: 1, 10: 1, 11: 3}
    assert values(table.changes(after=1), "seq") == [11]
    assert values(table.changes(after=0, until=2), "seq") == [8, 9, 10]
    assert values(table.read(as_of=1), "seq") == [2, 4, 5, 8, 9, 10]


def test_upsert_does_not_read_table_when_change_feed_is_disabled(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), replace(TRIPS_LAYOUT, feeds_changes=False)
    )
    upsert_batches(table, 2, 0, 1, 0)
    assert values(table.read(), "seq") == EXPECTED_FINAL_SEQS
    corrupt_files(tmp_path, unless="nothing")
    upsert_batches(table, 2)
    assert values(table.changes(after=3), "seq") == [11]


def test_last_commit_wins_policy_lets_stale_row_overwrite_newer_row(spark, tmp_path):
    layout = layouts.bronze_trips_spec(layouts.last_commit_wins(schemas.LOG_POSITION))
    table = MergeOnReadTable(spark, str(tmp_path), layout)
    upsert_batches(table, 0, 1)
    assert values(table.read(routes=["A"]), "seq") == [7]


def test_snapshot_avoids_reading_earlier_commits(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), TRIPS_LAYOUT, snapshot_every=1)
    upsert_batches(table, 0, 1)
    assert values(table.read(as_of=0), "seq") == [2, 4, 5]
    corrupt_files(tmp_path, unless="snapshots/")
    upsert_batches(table, 0, 2)
    assert values(table.read(), "seq") == EXPECTED_FINAL_SEQS
    assert values(table.changes(after=1), "seq") == [11]


def test_read_requiring_expired_commits_raises(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), TRIPS_LAYOUT, snapshot_every=2)
    upsert_batches(table, 0, 1, 2)
    shutil.rmtree(tmp_path / "commits/commit=0")
    assert values(table.read(), "seq") == EXPECTED_FINAL_SEQS
    with pytest.raises(AnalysisException, match="commit=0"):
        table.read(as_of=1)
    with pytest.raises(AnalysisException, match="commit=0"):
        table.changes()
    assert values(table.retained_changes(), "seq") == values(
        table.changes(after=0), "seq"
    )


def test_replay_completes_partially_written_commit(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), TRIPS_LAYOUT)
    upsert_batches(table, 0, 1)
    commit_dir = tmp_path / "commits/commit=1"
    for path in [*commit_dir.glob("route_id=C/*"), commit_dir / "_SUCCESS"]:
        path.unlink()
    assert table.last_commit() == 0
    upsert_batches(table, 1)
    assert values(table.changes(), "seq") == [2, 4, 5, 8, 9, 10]


@pytest.mark.parametrize("max_listed_routes", [route_table.MAX_LISTED_ROUTES, 0])
def test_unaffected_partitions_are_not_rewritten(
    spark, tmp_path, monkeypatch, max_listed_routes
):
    monkeypatch.setattr(route_table, "MAX_LISTED_ROUTES", max_listed_routes)
    table = CopyOnWriteTable(spark, str(tmp_path), TRIPS_LAYOUT)
    upsert_batches(table, 0, 1)
    current_dir = tmp_path / "current"
    before = list_data_files(current_dir)
    upsert_batches(table, 2)
    assert {name.split("/")[0] for name in before ^ list_data_files(current_dir)} == {
        "route_id=A"
    }
    assert values(table.read(), "seq") == EXPECTED_FINAL_SEQS


def test_upsert_writes_once_and_skips_partitions_with_only_stale_rows(spark, tmp_path):
    table = CopyOnWriteTable(spark, str(tmp_path), TRIPS_LAYOUT)
    upsert_batches(table, 0)
    before = {Path(name).parts[-2:] for name in list_data_files(tmp_path)}
    table.upsert(make_sample_updates(spark).where("seq IN (7, 8)"))
    new_files = [
        name
        for name in list_data_files(tmp_path)
        if Path(name).parts[-2:] not in before
    ]
    assert [str(Path(name).parent) for name in new_files] == ["current/route_id=C"]
    assert values(table.read(), "seq") == [2, 4, 5, 8]


def test_upsert_reads_only_affected_partitions(spark, tmp_path):
    table = CopyOnWriteTable(spark, str(tmp_path), TRIPS_LAYOUT)
    upsert_batches(table, 0, 1)
    corrupt_files(tmp_path, unless="current/route_id=A/")
    upsert_batches(table, 2)
    assert values(table.read(routes=["A"]), "seq") == [11]


@contextmanager
def stopped_before_moving_into(folder: str, monkeypatch):
    """Interrupt a partition swap between removing the old directory and moving in the new one."""
    original_move = storage.Location.move_to

    def move_or_fail(source, target):
        if folder in target._path.toString():
            raise InterruptedError
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage.Location, "move_to", move_or_fail)
        yield


def test_partition_is_recovered_after_interrupted_swap(spark, tmp_path, monkeypatch):
    upsert_batches(CopyOnWriteTable(spark, str(tmp_path), TRIPS_LAYOUT), 0)
    with stopped_before_moving_into("current/route_id=C", monkeypatch):
        upsert_batches(CopyOnWriteTable(spark, str(tmp_path), TRIPS_LAYOUT), 1)
    assert not (tmp_path / "current/route_id=C").exists()
    table = CopyOnWriteTable(spark, str(tmp_path), TRIPS_LAYOUT)
    upsert_batches(table, 1, 2)
    assert values(table.read(), "seq") == EXPECTED_FINAL_SEQS


def test_replacing_table_discards_interrupted_swap(spark, tmp_path, monkeypatch):
    table = CopyOnWriteTable(spark, str(tmp_path), TRIPS_LAYOUT)
    upsert_batches(table, 0)
    with stopped_before_moving_into("current/", monkeypatch):
        upsert_batches(table, 1)
    table.replace(make_sample_updates(spark, 2))
    upsert_batches(table, 2)
    assert values(table.read(), "seq") == [11]


def test_substitute_accepts_older_rows_and_can_empty_a_partition(spark, tmp_path):
    table = CopyOnWriteTable(spark, str(tmp_path), TRIPS_LAYOUT)
    upsert_batches(table, 0)
    unaffected_files = list_data_files(tmp_path / "current/route_id=E")
    keys = make_df(spark, schemas.TRIP, [("T1", "A"), ("T2", "C")])
    table.substitute(keys, make_sample_updates(spark).where("seq = 1"))
    assert values(table.read(), "seq") == [1, 5]
    assert list_data_files(tmp_path / "current/route_id=E") == unaffected_files
    table.upsert(make_sample_updates(spark).where("seq IN (3, 7)"))
    assert values(table.read(), "seq") == [3, 5, 7]


def test_repair_resumes_after_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    future_version_repair(spark, awkward_dir, str(tmp_path), max_lead=2**63 - 2**32)
    for table in ("stops", "trips"):
        with stopped_before_moving_into(f"{table}/current/", monkeypatch):
            future_version_repair(spark, awkward_dir, str(tmp_path))
    future_version_repair(spark, awkward_dir, str(tmp_path))
    before = list_data_files(tmp_path)
    result = future_version_repair(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_expected_result("future_version_repair", result, awkward_dir)
    assert list_data_files(tmp_path) == before


def test_second_quarantine_replay_writes_nothing(spark, awkward_dir, tmp_path):
    quarantine_replay(spark, awkward_dir, str(tmp_path))
    before = set(tmp_path.rglob("*"))
    quarantine_replay(spark, awkward_dir, str(tmp_path))
    assert set(tmp_path.rglob("*")) == before


def test_change_log_appends_only_new_commits_unless_old_commit_gains_rows(
    spark, tmp_path
):
    log = ChangeLog(spark, str(tmp_path))
    updates = keyed_trips(make_sample_updates(spark))
    log.catch_up(updates.where("batch_no < 2 AND seq != 2"))
    before = list_data_files(tmp_path)
    for _ in range(2):
        log.catch_up(updates.where("seq != 2"))
        assert [Path(name).parts[0] for name in list_data_files(tmp_path) ^ before] == [
            "batch_no=2"
        ]
    assert values(log.read(after=1), "seq", "previous_seq") == [(11, 7)]
    log.catch_up(updates)
    assert values(log.read(), "seq") == [2, 4, 5, 8, 9, 10, 11]
    corrupt_files(tmp_path, unless="batch_no=2/")
    assert values(log.read(after=1), "seq", "previous_seq") == [(11, 2)]


def test_overwrite_replaces_table_but_rejects_non_table_directory(spark, tmp_path):
    storage.overwrite_table(make_sample_updates(spark, 0), str(tmp_path / "table"))
    assert values(
        storage.overwrite_table(make_sample_updates(spark, 2), str(tmp_path / "table")),
        "seq",
    ) == [11]
    with pytest.raises(ValueError, match="not a table"):
        storage.overwrite_table(make_sample_updates(spark), str(tmp_path))
    assert list_data_files(tmp_path / "table")


def test_expiry_appends_to_archive_and_rerun_adds_only_missing_rows(spark, tmp_path):
    def run_expiry(**processing_day_by_trip: int) -> list:
        stops = [
            {
                "trip_id": trip,
                "processing_timestamp": datetime(2025, 1, day, tzinfo=UTC),
            }
            for trip, day in processing_day_by_trip.items()
        ]
        data_dir = write_tables(tmp_path / "data", stored_stops=stops)
        counts = stop_table_expiry(spark, data_dir, str(tmp_path))
        return values(counts, "kept_trips", "archived_trips")

    assert run_expiry(first=1, second=2, third=3) == [(2, 1)]
    for _ in range(2):
        assert run_expiry(second=2, third=3, fourth=4) == [(2, 1)]
    assert values(spark.read.parquet(str(tmp_path / "archive")), "trip_id") == [
        "first",
        "second",
    ]
    assert run_expiry(backfilled=1, second=2, third=3, fourth=4) == [(2, 2)]
    assert run_expiry(backfilled=1, second=4, third=3, fourth=4) == [(3, 1)]


def test_work_dir_uses_checkpoint_dir_with_no_local_fallback_on_cluster(spark):
    assert storage.resolve_work_dir(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.resolve_work_dir(SimpleNamespace(sparkContext=context, conf={}))


def messages(spark, seqs):
    sent_at = datetime(2025, 1, 1, tzinfo=UTC)
    rows = [
        (n, b"hot" if n % 3 == 0 else b"key%d" % (n % 7), b"value", sent_at)
        for n in seqs
    ]
    return make_df(
        spark, "seq long, msg_key binary, msg_value binary, msg_time timestamp", rows
    )


def assert_exactly_once_in_order(topic, expected_seqs) -> None:
    records = topic.read().toPandas().sort_values("seq")
    assert list(records.seq) == list(expected_seqs)
    assert (records.groupby("msg_key").msg_partition.nunique() == 1).all()
    assert (records.groupby("msg_partition").msg_offset.diff().dropna() > 0).all()


def test_each_key_maps_to_one_partition_with_increasing_offsets(strained, tmp_path):
    topic = topics.FolderTopic(
        strained, str(tmp_path), schemas.LOG_POSITION, partitions=3
    )
    for batch, seqs in enumerate((reversed(range(60)), [60], [], range(61, 90))):
        topic.publish(messages(strained, seqs), ["seq"], f"batch-{batch}")
    assert_exactly_once_in_order(topic, range(90))


def test_replayed_publish_adds_only_missing_records(strained, tmp_path):
    topic = topics.FolderTopic(strained, str(tmp_path), schemas.LOG_POSITION)
    topic.publish(messages(strained, range(10)), ["seq"], "first")
    for patterns_to_delete in ([], [], ["_SUCCESS"], ["_SUCCESS", "part-*"]):
        for pattern in patterns_to_delete:
            max(tmp_path.glob(f"*-second/{pattern}")).unlink()
        topic.publish(messages(strained, range(10, 20)), ["seq"], "second")
        assert_exactly_once_in_order(topic, range(20))


def test_append_does_not_commit_temp_files_from_killed_write(spark, tmp_path):
    make_sample_updates(spark).write.parquet(
        str(tmp_path / "_temporary/0/task_202501010000_0000_m_000000")
    )
    storage.append_missing(make_sample_updates(spark), str(tmp_path), ["seq"])
    assert values(spark.read.parquet(str(tmp_path)), "seq") == values(
        make_sample_updates(spark), "seq"
    )


def test_publish_does_not_read_segments_or_reuse_offsets_after_expiry(spark, tmp_path):
    topic = topics.FolderTopic(spark, str(tmp_path), schemas.LOG_POSITION)
    offsets = []
    for batch in ("first", "second", "third"):
        topic.publish(messages(spark, [0]), ["seq"], batch)
        offsets += values(
            spark.read.parquet(str(tmp_path / f"*-{batch}")), "msg_offset"
        )
        corrupt_files(tmp_path, unless="nothing")
        for segment in tmp_path.glob("0*") if batch == "second" else []:
            shutil.rmtree(segment)
    assert offsets == sorted(set(offsets))


def test_republish_adds_only_missing_records(spark, tmp_path):
    topic = topics.FolderTopic(spark, str(tmp_path), schemas.LOG_POSITION)
    for seqs in ([9, 5, 5, 7], [5, 7, 9], range(12)):
        topic.republish(messages(spark, seqs), "seq")
    assert_exactly_once_in_order(topic, range(12))


def test_kafka_topic_options_and_column_mapping(spark):
    topic = topics.open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092/trips")
    assert topic.read_options == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "trips",
        "startingOffsets": "earliest",
    }
    assert (topic.write_options["topic"], topic.write_options["kafka.acks"]) == (
        "trips",
        "all",
    )
    produced = topics.to_kafka_columns(messages(spark, [3]), ["seq"])
    consumed = produced.selectExpr(
        "*", "'trips' topic", "1 partition", "5L offset", "now() timestamp"
    )
    record = topics.from_kafka_columns(consumed)
    assert record.schema.simpleString() == schemas.TOPIC_RECORD.simpleString()
    assert record.drop("msg_time").collect() == [(5, 1, "trips", b"hot", b"value")]
