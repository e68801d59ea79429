"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest

from tests.support.frames import get_physical_plan
from transitlake.analytics import stop_order, visits
from transitlake.functions.stop_lists import last_stop, next_stop
from transitlake.plans.catalog import JOBS
from transitlake.sources.inputs import read_table


@pytest.fixture(scope="module")
def plan(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return lambda name: get_physical_plan(JOBS[name](session, sample_dir))


def test_current_stops_apply_partial_group_limit_before_single_shuffle(plan):
    plan_text = plan("current_stop_predictions")
    assert plan_text.count("Exchange") == 1
    assert re.search(r"(?s)Exchange.*WindowGroupLimit[^\n]*Partial", plan_text)
    assert "PushedFilters: [IsNotNull(trip_id)]" in plan_text


@pytest.mark.parametrize("name", ["topic_parse_messages", "ingest_lag_by_hour"])
def test_json_is_parsed_once_without_python_udfs(spark, sample_dir, name):
    result = JOBS[name](spark, sample_dir)
    result.collect()
    final_plan = get_physical_plan(result).partition("== Initial Plan ==")[0]
    assert final_plan.count("from_json") == 1
    assert not re.search("Python|MapInArrow", final_plan)


@pytest.mark.parametrize(
    "name, unread",
    [
        ("late_message_report", "stop_time_updates"),
        ("topic_offset_audit", "msg_value"),
        ("feed_freshness", "entity"),
        ("feed_snapshot_diff", "stop_time_update"),
        ("first_entity_loss", "stop_time_update"),
        ("feed_archive_backfill", "departure"),
        ("stop_dwell_times", "alert"),
        ("approx_delay_quantiles", "stop_id"),
        ("approx_frequent_late_stops", "arrival_time"),
        ("skipped_stops", "arrival_delay"),
        ("infer_route_stop_order", "arrival_time"),
    ],
)
def test_scans_prune_unused_columns(plan, monkeypatch, name, unread):
    # A checkpoint would hide the scan from the plan.
    monkeypatch.setattr(stop_order, "checkpoint", lambda df: df)
    read_schemas = re.findall(r"ReadSchema: (.*)", plan(name))
    assert read_schemas and not any(unread in schema for schema in read_schemas)


@pytest.mark.parametrize("entry", [next_stop, last_stop])
def test_selecting_one_stop_field_prunes_nested_schema(spark, sample_dir, entry):
    delays = read_table(spark, sample_dir, "trip_updates").select(
        entry("arrival_delay")
    )
    assert "stop_time_updates:array<struct<arrival_delay:int>>" in get_physical_plan(
        delays
    )


def test_observed_arrivals_shuffle_once_before_explode(spark, sample_dir):
    plan_text = get_physical_plan(
        visits.observed_arrivals(read_table(spark, sample_dir, "trip_updates"))
    )
    assert plan_text.count("Exchange") == 1
    assert plan_text.index("Generate posexplode") < plan_text.index("Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "transfer_waits",
        "peak_trips_in_service",
        "bunched_trips",
        "arrival_board",
        "on_time_rollup",
    ],
)
def test_plans_avoid_cross_joins_and_single_partition_exchanges(plan, name):
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan(name))
