"""Test that ordered scans, sessions and quantiles are exact and split hot keys across tasks."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support.frames import make_df, get_physical_plan, values
from transitlake.operators import joins
from transitlake.operators.ordered import (
    SliceBoundary,
    KeyOrder,
    count_before,
    lead_struct,
    max_before,
    previous,
)
from transitlake.operators.quantiles import nearest_rank, value_counts, weighted_mean
from transitlake.operators.sessions import Sessions, with_session_end

ROW_SCHEMA = "key string, at long, id long, value long"


def make_random_rows(count: int) -> list[tuple]:
    choice = Random(count).choice
    keys = ["hot", "hot", None, None, "", "cold"]
    amounts = [None, None, None, *range(9)]
    return [
        (choice(keys), choice([1, 1, 1, 2, 3]), i, choice(amounts))
        for i in range(count)
    ]


def run_scan(order: KeyOrder, df) -> list[tuple]:
    result = order.scan(
        order.distinct(df),
        before=previous("id", "value"),
        after=lead_struct("id"),
        most=max_before(col("value")),
        large=count_before("value > 4"),
    )
    return values(
        result, "id", "before.id", "before.value", "after.id", "most", "large"
    )


def reference_scan(rows: list[tuple], descending: bool) -> list[tuple]:
    result = []
    for key in {row[0] for row in rows}:
        partition = sorted(
            {row[1:] for row in rows if row[0] == key}, reverse=descending
        )
        padded = [(None,) * 3, *partition, (None,) * 3]
        for index, (_, row_id, _) in enumerate(partition):
            preceding = [
                value for _, _, value in partition[:index] if value is not None
            ]
            running_aggs = (
                max(preceding, default=None),
                sum(value > 4 for value in preceding),
            )
            result.append(
                (row_id, *padded[index][1:], padded[index + 2][1], *running_aggs)
            )
    return sorted(result)


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("copies", [2, 200])
def test_sliced_scan_matches_reference_scan(strained, descending, copies):
    rows = make_random_rows(400)
    rows += rows[:1] * copies
    df = make_df(strained, ROW_SCHEMA, rows)
    order = KeyOrder.of(df, ["key"], ["at", "id"], descending)
    assert len(order.cuts) > 8
    assert run_scan(order, df) == reference_scan(rows, descending)


def test_scan_result_is_independent_of_slice_boundaries(spark):
    rows = make_random_rows(60)
    df = make_df(spark, ROW_SCHEMA, rows)
    hot_key_hash = spark.sql("SELECT xxhash64('hot')").first()[0]
    positions = [
        '{"key":"zz"}',
        '{"key":"hot","at":2}',
        "{}",
        '{"key":"hot","at":1,"id":9}',
    ]
    order = KeyOrder(
        ["key"],
        ["at", "id"],
        cuts=[SliceBoundary(hot_key_hash, position) for position in positions],
    )
    assert run_scan(order, df) == reference_scan(rows, descending=False)


def test_scan_does_not_reuse_slices_from_another_ordering(strained):
    rows = make_random_rows(200)
    df = make_df(strained, ROW_SCHEMA, rows)
    sliced_by_value = KeyOrder.of(df, ["key"], ["value", "id"]).scan_slices(df)
    order = KeyOrder.of(df, ["key"], ["at", "id"])
    assert run_scan(order, sliced_by_value) == reference_scan(rows, descending=False)


def test_chained_scans_of_hot_key_shuffle_payload_columns_once(strained):
    df = strained.range(300).selectExpr(
        "0 * id AS key", "id", "md5(string(id)) AS payload"
    )
    order = KeyOrder.of(df, ["key"], ["id"])
    chained = order.scan(order.scan(df, a=previous("id")), b=count_before("a.id > 5"))
    assert values(chained, "b")[-1] == 292
    assert get_physical_plan(chained).count("md5(") == 1


@pytest.mark.parametrize("length, is_broadcast", [(3, True), (3000, False)])
def test_arrays_are_broadcast_between_slices_only_if_small(
    strained, monkeypatch, length, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 50_000)
    df = strained.range(100).selectExpr(
        "'hot' AS key", "id", f"array_repeat(id, {length}) AS l"
    )
    result = KeyOrder.of(df, ["key"], ["id"]).scan(df, before=previous("l"))
    assert ("BroadcastExchange" in get_physical_plan(result)) == is_broadcast
    assert result.where("before.l[0] = id - 1").count() == 99


def test_hot_key_is_split_even_when_timestamps_tie(spark):
    df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key", "7 AS at", "id"
    )
    order = KeyOrder.of(df, ["key"], ["at", "id"])
    slice_sizes = order.scan_slices(df).groupBy("key", order.slice_column).count()
    assert slice_sizes.agg(F.max("count")).first()[0] < 600_000 / 6
    assert values(slice_sizes.dropna().select("key").distinct(), "key") == [-1]


def test_uniform_keys_use_plain_window_with_one_shuffle(spark):
    df = spark.range(200_000).selectExpr("id % 5000 AS key", "id")
    order = KeyOrder.of(df, ["key"], ["id"])
    plan = get_physical_plan(order.scan(order.distinct(df), before=previous("id")))
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_join_to_own_aggregate_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    ids = session.range(0, 90_000, 1, 8)
    skewed_df = ids.selectExpr("IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS v")
    counts = skewed_df.groupBy("key").count()
    joined = joins.join_lookup(skewed_df, counts, ["key"]).agg(
        F.max("count"), F.max("v")
    )
    assert joined.collect()[0][0] == 30_000
    assert "skew=true" in get_physical_plan(joined)


TIMES = [1, 11, 21, 32, 32, 39, 60]


def test_inactivity_equal_to_gap_does_not_end_session(spark):
    df = make_df(
        spark, "key string, at long", [(None, ts) for ts in TIMES] + [("other", 25)]
    )
    sessionized = Sessions(["key"], "at", gap=10).label(df)
    assert values(sessionized, "session_start") == [1, 1, 1, 25, 32, 32, 32, 60]


def test_with_session_end_attaches_last_row_of_session(spark):
    df = make_df(
        spark,
        ROW_SCHEMA,
        [("key", ts, row_id, None) for row_id, ts in enumerate(TIMES)],
    )
    result = with_session_end(
        df, KeyOrder(["key"], ["at", "id"], descending=True), 10, "id"
    )
    actual = values(result, "id", "last.id", "last.at")
    assert actual == [(0, 2, 21), (1, 2, 21), (3, 5, 39), (4, 5, 39)]


@pytest.mark.parametrize("narrow", [False, True])
def test_quantiles_use_nearest_rank_and_ignore_nulls(spark, narrow):
    rows = [("many", value) for value in [*range(1, 69), 68, 500, None]] + [
        ("none", None)
    ]
    df = make_df(spark, "key string, value int", rows)
    result = value_counts(df, ["key"], "value", narrow=narrow).agg(
        *[nearest_rank("value", percentile) for percentile in (50, 90, 98, 100)],
        weighted_mean("value"),
    )
    assert sorted(map(tuple, result.collect())) == [
        ("many", 35, 63, 68, 500, pytest.approx((sum(range(69)) + 568) / 70)),
        ("none", None, None, None, None, None),
    ]


def test_quantiles_are_exact_across_many_buckets_with_null_key(spark):
    samples = [Random(seed % 150).randrange(-400_000, 400_000) for seed in range(198)]
    samples += [-(2**62), 2**62]
    df = make_df(
        spark, "key string, value long", [(None, value) for value in [*samples, None]]
    )
    percentiles = range(1, 101, 3)
    result = value_counts(df, ["key"], "value").agg(
        *[nearest_rank("value", p) for p in percentiles]
    )
    assert result.collect() == [
        (None, *[sorted(samples)[2 * p - 1] for p in percentiles])
    ]
