"""Tests for planned timetable partitioning and skew handling, using synthetic messages."""

import re

from tests.support.frames import make_df, get_physical_plan, make_sample_updates, values
from transitlake import schemas
from transitlake.analytics import timetable
from transitlake.functions.times import DAY


def test_shuffles_once_before_explode_and_aggregation(spark):
    plan = get_physical_plan(timetable.planned_timetable(make_sample_updates(spark)))
    assert plan.count("Exchange") == 1
    assert plan.index("Generate posexplode") < plan.index("Exchange")


def test_partition_count_scales_with_message_count(spark, monkeypatch):
    monkeypatch.setattr(timetable, "_MESSAGES_PER_TASK", 2)
    num_partitions = spark.sparkContext.defaultParallelism + 5
    rows = [(n, 0, f"T{n}", "R", 1, [("S", 0, 60)]) for n in range(2 * num_partitions)]
    plan = get_physical_plan(
        timetable.planned_timetable(make_df(spark, schemas.TRIP_UPDATE, rows))
    )
    assert re.findall(r"hashpartitioning\(trip_id#\d+, (\d+)\)", plan) == [
        str(num_partitions)
    ]


def test_skewed_trip_is_aggregated_separately_with_same_rules(strained):
    tied_stops = [("A", 5, DAY + 905), None, ("A", 0, 800)]
    skewed = [
        ("hot", [*tied_stops, ("B", n, n % 3 * DAY + 600 + n)]) for n in range(60)
    ]
    late = [("hot", [("B", 0, 7 * DAY + 10)]), ("calm", [*tied_stops, ("B", 0, DAY)])]
    end_of_day = [("calm", [("B", 0, DAY - 1)])] * 2
    messages = enumerate(skewed + late + end_of_day)
    rows = [(n, 0, trip_id, "R", 1, stops) for n, (trip_id, stops) in messages] * 2
    planned = timetable.planned_timetable(make_df(strained, schemas.TRIP_UPDATE, rows))
    assert "Union" in get_physical_plan(planned)
    assert values(planned, *planned.columns) == [
        ("calm", "A", 800, 2, 1, 2),
        ("calm", "B", DAY - 1, 3, 2, 2),
        ("hot", "A", 800, 120, 60, 2),
        ("hot", "B", 600, 61, 60, 4),
    ]
