"""Tests for the CLI commands, with input and output paths passed as options."""

import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import wire
from tests.support.compare import assert_same_as_sql
from tests.support.frames import list_data_files, make_sample_updates, values
from tests.support.landings import NUM_INPUT_BATCHES, write_input_batch
from transitlake import cli
from transitlake.functions.stop_lists import delay_sum, stop_count
from transitlake.plans import ingestion_sql
from transitlake.plans.catalog import JOBS
from transitlake.sources import layouts
from transitlake.sources.inputs import table_path
from transitlake.sources.keyed_tables import MergeOnReadTable

STOP_COLUMNS = (
    "route",
    "trip_id",
    "stop_id",
    "event_time",
    "arrival_delay",
    "stop_arrival_time",
)


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that turns keyword arguments into path options relative to tmp_path."""

    def run(*args: str, **paths: str) -> None:
        path_options = [f"--{name}={tmp_path / path}" for name, path in paths.items()]
        cli.main([*args, *path_options], spark)

    return run


def test_individual_streams_flow_and_rebuild_match(
    spark, command, awkward_dir, tmp_path
):
    polls = table_path(awkward_dir, "feed_snapshots")
    command(
        "publish", polls=polls, topic="topic", quarantine="bad-polls", checkpoint="one"
    )
    command(
        "bronze",
        topic="topic",
        bronze="bronze",
        quarantine="bad-records",
        checkpoint="two",
    )
    command("silver", bronze="bronze", silver="silver", checkpoint="three")
    command(
        "flow",
        polls=polls,
        topic="t",
        bronze="b",
        silver="s",
        quarantine="q",
        checkpoint="c",
    )

    def read_stops(table_dir: str) -> list:
        return values(
            spark.read.parquet(str(tmp_path / table_dir / "current")), *STOP_COLUMNS
        )

    expected = read_stops("silver")
    assert expected and read_stops("s") == expected
    # Simulate a partial file left behind by a failed run.
    (tmp_path / "silver/current/route_id=gone").mkdir()
    (tmp_path / "silver/current/route_id=gone/part-0.parquet").write_bytes(
        b"half a file"
    )
    command("rebuild-silver", bronze="b", silver="silver")
    assert read_stops("silver") == expected


def test_silver_trips_with_last_commit_policy(spark, command, awkward_dir, tmp_path):
    updates = table_path(awkward_dir, "trip_updates")
    options = ("--shape=trips", "--policy=last-commit")
    command("silver", *options, updates=updates, silver="s", checkpoint="c")
    merged = JOBS["trip_upsert_commit_order"](spark, awkward_dir).where(
        "seq IS NOT NULL"
    )
    assert values(spark.read.parquet(str(tmp_path / "s/current")), "seq") == values(
        merged, "seq"
    )


def test_silver_stops_support_merge_on_read(spark, command, awkward_dir, tmp_path):
    updates = table_path(awkward_dir, "trip_updates")
    command(
        "silver", "--storage=merge-on-read", updates=updates, silver="s", checkpoint="c"
    )
    layout = layouts.silver_stops(layouts.LATEST_BY_LOG_POSITION)
    stops = MergeOnReadTable(spark, str(tmp_path / "s"), layout).read()
    assert_same_as_sql(stops.toArrow(), ingestion_sql.SILVER_STOP_INGEST, awkward_dir)


def test_missing_bronze_path_fails_without_data_loss(spark, command, tmp_path):
    make_sample_updates(spark).write.partitionBy("route_id").parquet(
        str(tmp_path / "silver/current")
    )
    files_before = list_data_files(tmp_path)
    with pytest.raises(ValueError, match="no commits"):
        command("rebuild-silver", bronze="typo", silver="silver")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        command("silver", bronze="typo", silver="silver", checkpoint="run")
    assert list_data_files(tmp_path) == files_before


@pytest.mark.parametrize("name, more", [("bronze", {}), ("flow", {"silver": "s"})])
def test_backfilled_topic_files_are_ingested_into_trip_table(
    spark, command, awkward_dir, tmp_path, name, more
):
    topic = table_path(tmp_path, "trip_topic")
    for batch_index in range(NUM_INPUT_BATCHES):
        write_input_batch(awkward_dir, tmp_path, batch_index)
        command(name, topic=topic, bronze="b", quarantine="q", checkpoint="c", **more)
    trips = MergeOnReadTable(
        spark, str(tmp_path / "b"), layouts.bronze_trips_spec()
    ).read()
    result = trips.select("*", stop_count(), delay_sum()).toArrow()
    assert_same_as_sql(result, ingestion_sql.BRONZE_TRIP_INGEST, awkward_dir)


@pytest.mark.parametrize("policy", ["last-commit", "last-poll"])
def test_flow_applies_entity_limit_and_last_write_wins(
    spark, command, tmp_path, policy
):
    (tmp_path / "polls/feed").mkdir(parents=True)
    options = (
        "--max-entities=1",
        f"--policy={policy}",
        "--shape=trips",
        "--partitions=1",
    )
    paths = {
        "topic": "t",
        "bronze": "b",
        "silver": "s",
        "quarantine": "q",
        "checkpoint": "c",
    }
    for poll_id, time in enumerate((200, 100)):
        updates = [
            {"trip": {"trip_id": trip}, "timestamp": time}
            for trip in ("first", "second")
        ]
        feed = wire.encode({"entity": [{"trip_update": update} for update in updates]})
        (tmp_path / f"polls/feed/{poll_id}.pb").write_bytes(feed)
        command("flow", *options, f"--poll-files={tmp_path / 'polls'}", **paths)
    silver = spark.read.parquet(str(tmp_path / "s/current"))
    assert values(silver, "trip_id", "trip_timestamp", "stop_time_updates") == [
        ("first", 100, [])
    ]


def test_timetable_ingest_matches_reference_sql(spark, command, awkward_dir, tmp_path):
    topic = table_path(tmp_path, "timetable_topic")
    for batch_index in range(NUM_INPUT_BATCHES):
        write_input_batch(awkward_dir, tmp_path, batch_index)
        command(
            "timetable", topic=topic, table="table", quarantine="bad", checkpoint="run"
        )
    timetable = spark.read.parquet(str(tmp_path / "table/current"))
    result = timetable.withColumn("route_id", timetable.route)
    assert_same_as_sql(result.toArrow(), ingestion_sql.TIMETABLE_INGEST, awkward_dir)


def test_run_applies_job_settings_and_writes_output(
    spark, command, awkward_dir, tmp_path
):
    command(
        "run",
        "trip_table_as_of",
        "--set",
        "commits=[0, 5]",
        data=awkward_dir,
        output="out",
    )
    assert set(values(spark.read.parquet(str(tmp_path / "out")), "as_of_batch")) == {
        0,
        5,
    }
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        command("run", "trip_table_as_of", data=awkward_dir, output="out")
    with pytest.raises(SystemExit, match="commits"):
        command("run", "trip_table_as_of", "--set", "comits=[0]", data=awkward_dir)


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert re.findall(r"^- `(\w+)`: ", readme, re.MULTILINE) == list(JOBS)
