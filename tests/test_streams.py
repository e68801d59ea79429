"""Tests that streaming results are unaffected by batching, restarts and replays."""

import shutil
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import wire
from tests.support.awkward_tables import write_rows, write_tables
from tests.support.frames import (
    list_data_files,
    make_df,
    corrupt_files,
    make_sample_updates,
    values,
)
from tests.support.jobs import assert_expected_result, get_selected_jobs
from tests.support.landings import NUM_INPUT_BATCHES, write_input_batch
from transitlake import schemas
from transitlake.operators import joins
from transitlake.plans import ingestion, live, publishing
from transitlake.plans.catalog import JOBS
from transitlake.sources import layouts
from transitlake.sources.inputs import (
    MAX_BATCH_BYTES_SETTING,
    read_table,
    stream_snapshot_files,
    stream_table,
    table_path,
)
from transitlake.sources.keyed_tables import CopyOnWriteTable, MergeOnReadTable
from transitlake.sources.storage import BatchFolder
from transitlake.streaming import alerts, ingest, route_monitors, trip_runs
from transitlake.streaming.flow import StreamingPipeline, Locations
from transitlake.streaming.runner import Run
from transitlake.streaming.topic_join import start_topic_join

STREAMING_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__ in (ingestion.__name__, live.__name__)
    or name.startswith("publish")
] + ["quarantine_replay", "future_version_repair"]


def delete_last_checkpoint_commits(work_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash just after a batch write."""
    for commits_dir in (work_dir / "checkpoint").rglob("commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def run_interrupted(spark, name: str, source: str, folder: Path) -> pa.Table:
    """Run a streaming job over several input batches, replaying each, and return the result."""
    data_dir = folder / "data"
    work_dir = folder / "work"
    for batch_index in range(NUM_INPUT_BATCHES):
        write_input_batch(source, data_dir, batch_index)
        JOBS[name](spark, str(data_dir), str(work_dir))
        delete_last_checkpoint_commits(work_dir)
    return JOBS[name](spark, str(data_dir), str(work_dir)).toArrow()


@pytest.fixture(scope="module")
def interrupted(request, spark, awkward_dir, tmp_path_factory):
    """Run the interrupted streams in a thread pool and yield their futures by job name."""
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            run_interrupted, spark, name, awkward_dir, tmp_path_factory.mktemp(name)
        )
        for name in get_selected_jobs(request, "interrupted")
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_batches_restarts_and_replays_do_not_change_the_result(
    interrupted, awkward_dir, name
):
    assert_expected_result(name, interrupted[name].result(), awkward_dir)


def test_bronze_quarantines_raw_rejects_and_idle_restart_is_noop(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_SETTING, "1")
    ingestion.bronze_trip_ingest(session, awkward_dir, str(tmp_path))
    assert len(list(tmp_path.glob("bronze/commits/commit=*"))) == 3

    quarantined = spark.read.parquet(
        str(tmp_path / "quarantine"), recursiveFileLookup=True
    ).distinct()
    assert (
        quarantined.drop("reason")
        .exceptAll(read_table(spark, awkward_dir, "trip_topic"))
        .isEmpty()
    )
    columns = ("msg_partition", "msg_offset", "reason")
    assert values(quarantined, *columns) == values(
        JOBS["topic_rejects"](spark, awkward_dir), *columns
    )

    before = list_data_files(tmp_path)
    ingestion.bronze_trip_ingest(session, awkward_dir, str(tmp_path))
    assert list_data_files(tmp_path) == before


def test_timetable_records_have_no_key_and_bad_snapshots_are_quarantined(
    spark, awkward_dir, tmp_path
):
    publishing.publish_timetable_messages(
        spark, awkward_dir, str(tmp_path), max_entities=1
    )
    records = spark.read.parquet(str(tmp_path / "topic"), recursiveFileLookup=True)
    assert set(values(records, "msg_key", "entity_pos")) == {(None, 0)}
    quarantined = spark.read.parquet(
        str(tmp_path / "quarantine"), recursiveFileLookup=True
    )
    summary = JOBS["feed_snapshot_summary"](spark, awkward_dir)
    assert values(quarantined, "poll_id") == values(
        summary.where("outcome = 'undecodable'"), "poll_id"
    )


@pytest.fixture
def stop_table(spark, tmp_path):
    layout = layouts.silver_stops(layouts.LATEST_BY_LOG_POSITION)
    return CopyOnWriteTable(spark, str(tmp_path / "silver"), layout)


@pytest.mark.parametrize("missing", ["trip_id", "route_id", "seq"])
def test_silver_fails_fast_on_missing_key_column(
    spark, awkward_dir, tmp_path, stop_table, missing
):
    changes = stream_table(spark, awkward_dir, "trip_updates").drop(missing)
    with pytest.raises(ValueError, match=missing):
        ingest.start_silver_stops(
            changes, stop_table, Run(str(tmp_path / "checkpoint"))
        )
    assert not any(tmp_path.iterdir())


def test_trip_ingest_rejects_table_keyed_by_stop(
    spark, awkward_dir, tmp_path, stop_table
):
    changes = stream_table(spark, awkward_dir, "trip_updates")
    with pytest.raises(ValueError, match="stop_id"):
        ingest.start_silver_trips(
            changes, stop_table, Run(str(tmp_path / "checkpoint"))
        )


@pytest.mark.parametrize(
    "job", ["silver_stop_ingest", "silver_trip_ingest", "trip_upsert_merge"]
)
def test_key_column_missing_from_input_files_is_not_read_as_null(spark, tmp_path, job):
    make_sample_updates(spark).drop("trip_id").write.parquet(
        table_path(tmp_path, "trip_updates")
    )
    with pytest.raises(ValueError, match="trip_id"):
        JOBS[job](spark, str(tmp_path))


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_unusual_delay_parquet_output_matches_with_and_without_broadcast(
    spark, awkward_dir, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    run_interrupted(spark, "stream_unusual_delays", awkward_dir, tmp_path)
    flagged = spark.read.schema(alerts.UNUSUAL_DELAY_SCHEMA).parquet(
        str(tmp_path / "work/unusual_delays")
    )
    assert_expected_result("stream_unusual_delays", flagged.toArrow(), awkward_dir)


def test_out_of_order_row_is_quarantined_unless_duplicate(spark, tmp_path):
    for batch_seqs in ([5], [3, 3, 5, 6]):
        rows = [
            (seq, 0, "T", "R", seq, [("S", 400 * (seq % 2), 9)]) for seq in batch_seqs
        ]
        folder = table_path(tmp_path, "trip_updates")
        make_df(spark, schemas.TRIP_UPDATE, rows).write.mode("append").parquet(folder)
        result = live.stream_delay_alerts(spark, str(tmp_path), str(tmp_path / "work"))
    assert values(result, "seq", "alert") == [(5, "raised"), (6, "cleared")]
    quarantined = spark.read.parquet(
        str(tmp_path / "work/quarantine"), recursiveFileLookup=True
    )
    assert values(quarantined, "seq", "reason") == [(3, "out_of_order")]


def test_alert_backlog_resumes_after_last_completed_range(
    spark, awkward_dir, tmp_path, monkeypatch
):
    output, quarantine = (
        BatchFolder(spark, str(tmp_path / name)) for name in ("alerts", "bad")
    )
    state = MergeOnReadTable(spark, str(tmp_path / "state"), alerts.ALERT_STATE_SPEC)
    original_append = state.append

    def run_stream() -> None:
        updates = stream_table(spark, awkward_dir, "trip_updates", split_backlog=False)
        arguments = updates, output, state, quarantine, Run(str(tmp_path / "run"))
        alerts.start_delay_alerts(*arguments, step_rows=100).awaitTermination()

    def fail_after_every_other_commit(df) -> None:
        original_append(df)
        if state.last_commit() % 2 == 0:
            raise InterruptedError

    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(state, "append", fail_after_every_other_commit)
            run_stream()
    run_stream()
    range_count = len(list((tmp_path / "alerts").iterdir()))
    replay_count = 2
    assert state.last_commit() + 1 == range_count + replay_count
    assert quarantine.read(schemas.LOG_POSITION).isEmpty()
    assert_expected_result(
        "stream_delay_alerts",
        output.read(alerts.DELAY_ALERT_SCHEMA).toArrow(),
        awkward_dir,
    )


def test_route_status_reads_only_affected_partitions(spark, tmp_path):
    make_sample_updates(spark, 0, 1).write.parquet(table_path(tmp_path, "trip_updates"))
    live.stream_route_status(spark, str(tmp_path), str(tmp_path / "work"))
    corrupt_files(tmp_path / "work/trip_status", unless="route_id=A/")
    make_sample_updates(spark, 2).write.mode("append").parquet(
        table_path(tmp_path, "trip_updates")
    )
    status = live.stream_route_status(spark, str(tmp_path), str(tmp_path / "work"))
    assert dict(values(status, "route_id", "max_delay")) == {
        "A": 10,
        "C": 2,
        "E": None,
        None: 3,
    }


def test_failed_poll_is_logged_when_nothing_is_published(spark, tmp_path, caplog):
    timed_out_poll = {
        "poll_id": 1,
        "feed_name": "F",
        "polled_at": datetime(2025, 1, 1, tzinfo=UTC),
    }
    data_dir = write_tables(tmp_path, feed_snapshots=[timed_out_poll])
    totals = publishing.publisher_poll_outcomes(spark, data_dir)
    assert values(totals, "outcome", "polls", "messages") == [("failed", 1, 0)]
    assert "{'failed': 1}" in caplog.text


def test_dedup_preserves_full_records_and_session_config(spark, awkward_dir, tmp_path):
    live.stream_dedup_messages(spark, awkward_dir, str(tmp_path))
    deduplicated = spark.read.parquet(str(tmp_path / "topic"))
    assert deduplicated.exceptAll(
        read_table(spark, awkward_dir, "trip_topic")
    ).isEmpty()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_state_retention_does_not_drop_late_rows(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    run = Run(str(tmp_path / "run"))
    session.conf.set(MAX_BATCH_BYTES_SETTING, "1")
    records, updates = (
        stream_table(session, awkward_dir, x) for x in ("trip_topic", "trip_updates")
    )
    windows = MergeOnReadTable(
        session, str(tmp_path / "windows"), route_monitors.DELAY_WINDOWS_SPEC
    )
    slots = MergeOnReadTable(session, str(tmp_path / "slots"), trip_runs.RUN_SLOTS_SPEC)
    for query in (
        route_monitors.start_delay_windows(
            records, windows, run.stage("one"), horizon="1 hour"
        ),
        trip_runs.start_trip_runs(updates, slots, run.stage("two"), horizon="1 hour"),
    ):
        query.awaitTermination()
    assert_expected_result(
        "stream_route_delay_windows", windows.read().toArrow(), awkward_dir
    )
    assert_expected_result(
        "stream_trip_runs", trip_runs.read_trip_runs(slots).toArrow(), awkward_dir
    )


def test_state_retention_evicts_expired_join_state(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    data_dir = tmp_path / "data"
    folder = str(tmp_path / "pairs")
    session.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true"
    )
    shutil.copytree(awkward_dir, data_dir)
    topic_names = ("trip_topic", "timetable_topic")

    def run_and_count_state_rows() -> int:
        topics = [stream_table(session, str(data_dir), name) for name in topic_names]
        query = start_topic_join(
            *topics, folder, Run(str(tmp_path / "run")), horizon="1 millisecond"
        )
        query.awaitTermination()
        return sum(state.numRowsTotal for state in query.lastProgress.stateOperators)

    assert run_and_count_state_rows() > 500
    for name in topic_names:
        message = b'{"trip_id": "%s", "timestamp": 5}' % name.encode()
        record = {"msg_partition": 9, "msg_offset": 0, "msg_value": message}
        write_rows(
            Path(table_path(data_dir, name), "later.parquet"),
            schemas.TOPIC_RECORD,
            [record],
        )
    assert run_and_count_state_rows() == 4
    pairs = spark.read.parquet(folder).toArrow()
    assert_expected_result("stream_trip_timetable_join", pairs, awkward_dir)


def test_different_feeds_can_share_a_poll_id(spark, tmp_path):
    for feed in ("one", "two"):
        update = {"trip": {"trip_id": "T", "route_id": feed}}
        (tmp_path / "polls" / feed).mkdir(parents=True)
        content = wire.encode({"entity": [{"trip_update": update}]})
        (tmp_path / "polls" / feed / "1.pb").write_bytes(content)
    polls = stream_snapshot_files(spark, str(tmp_path / "polls"))
    pipeline = StreamingPipeline(spark, Locations.under(str(tmp_path)), polls)
    pipeline.run(Run(str(tmp_path / "run")))
    assert values(pipeline.trips.read(), "route_id") == ["one", "two"]


def test_pipeline_with_merge_on_read_silver_produces_same_stops(
    spark, awkward_dir, tmp_path
):
    locations = Locations.under(str(tmp_path), topic=table_path(tmp_path, "trip_topic"))
    pipeline = StreamingPipeline(spark, locations, silver_storage=MergeOnReadTable)
    for batch_index in range(NUM_INPUT_BATCHES):
        write_input_batch(awkward_dir, tmp_path, batch_index)
        pipeline.run(Run(str(tmp_path / "run")))
    assert_expected_result(
        "topic_to_silver_chain", pipeline.current_stops().toArrow(), awkward_dir
    )


def test_running_pipeline_ingests_new_snapshot_files(spark, tmp_path):
    session = spark.newSession()
    feed_dir = tmp_path / "polls" / "feed one+two"
    feed_dir.mkdir(parents=True)
    polls = stream_snapshot_files(session, str(feed_dir.parent))
    pipeline = StreamingPipeline(session, Locations.under(str(tmp_path)), polls)
    thread = threading.Thread(
        target=pipeline.run, args=[Run(str(tmp_path / "run"), "1 second")]
    )
    thread.start()

    def wait_until(condition) -> None:
        deadline = time.monotonic() + 180
        while not condition():
            assert thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.2)

    try:
        wait_until(lambda: len(session.streams.active) == 3)
        stop = {"stop_id": "S", "arrival": {"delay": 7, "time": 99}}
        update = {
            "trip": {"trip_id": "T", "route_id": "07"},
            "stop_time_update": [stop],
        }
        valid_payload = wire.encode({"entity": [{"trip_update": update}]})
        # The first poll is intentionally corrupt.
        for name, content in (("4", b"\xff"), ("5", valid_payload)):
            (feed_dir / name).write_bytes(content)
            (feed_dir / name).rename(feed_dir / f"{name}.pb")
        wait_until(lambda: any(tmp_path.glob("silver/current/route_id=07/*.parquet")))
    finally:
        for query in session.streams.active:
            query.processAllAvailable()
        session.streams.active[0].stop()
        thread.join()
    assert not session.streams.active
    stops = values(
        pipeline.current_stops(), "route_id", "trip_id", "stop_id", "arrival_delay"
    )
    assert stops == [("07", "T", "S", 7)]
    quarantined = spark.read.parquet(
        str(tmp_path / "quarantine/polls"), recursiveFileLookup=True
    )
    assert values(quarantined, "poll_id", "feed_name") == [(4, "feed one+two")]
