"""Tests that shard assignment produces balanced shards with few cross-shard links."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support.frames import make_df, values
from transitlake.llm.sharding import assign_shards, find_cross_shard_links, link_by_key

DOC = "doc_id long, size long, family long"
LINK = "doc_id long, other_id long"


def get_shard_sizes(sharded, n_shards: int) -> list[int]:
    """Return the total size of each shard, asserting that its slots are contiguous."""
    rows_by_shard = defaultdict(list)
    for row in sharded.collect():
        rows_by_shard[row.shard].append(row)
    assert rows_by_shard.keys() <= set(range(n_shards))
    assert all(
        sorted(row.slot for row in rows) == [*range(len(rows))]
        for rows in rows_by_shard.values()
    )
    return [
        sum(row.size or 0 for row in rows_by_shard[shard]) for shard in range(n_shards)
    ]


def test_colocates_small_groups_and_balances_shards_with_singletons(spark):
    rng = Random(0)
    rows = [
        (n, rng.choice([5, 20, 90, 700]), n // 4 if n < 200 else n) for n in range(900)
    ]
    docs = make_df(spark, DOC, rows)
    links = link_by_key(docs, "family")
    sharded = assign_shards(docs, links, 8)
    shard_sizes = get_shard_sizes(sharded, 8)
    assert (
        sum(shard_sizes) == sum(row[1] for row in rows)
        and max(shard_sizes) - min(shard_sizes) <= 180
    )
    assert find_cross_shard_links(sharded, links).isEmpty()


def test_colocates_communities_when_shards_are_at_capacity(spark):
    rng = Random(1)
    intra_community_pairs = [
        (a + n, b + n) for n in range(0, 600, 10) for a, b in combinations(range(10), 2)
    ]
    pairs = rng.sample(intra_community_pairs, 2000) + [
        tuple(rng.sample(range(600), 2)) for _ in range(60)
    ]
    docs = make_df(spark, DOC, [(n, 10, None) for n in range(600)])
    links = make_df(spark, LINK, pairs)
    sharded = assign_shards(docs, links, 4, slack=0.05, max_sweeps=6)
    assert max(get_shard_sizes(sharded, 4)) <= 1.05 * 1500
    assert find_cross_shard_links(sharded, links).count() < 0.15 * len(pairs)


def test_splits_group_exceeding_shard_capacity(spark):
    docs = make_df(spark, DOC, [(n, 10, 0 if n % 3 == 0 else n) for n in range(960)])
    shard_sizes = get_shard_sizes(
        assign_shards(docs, link_by_key(docs, "family"), 8), 8
    )
    assert max(shard_sizes) <= 1.01 * 1200 and min(shard_sizes) >= 0.98 * 1200


def test_assigns_edge_case_rows_once_and_preserves_columns(spark):
    rows = [
        (1, 5, 0),
        (1, 5, 0),
        (None, 7, 0),
        (2, None, None),
        (3, 0, None),
        (4, 10**12, None),
    ]
    docs = with_conflicting_columns(make_df(spark, DOC, rows))
    links = make_df(spark, LINK, [(1, 1), (1, 2), (2, 1), (3, 99), (None, 1)])
    sharded = assign_shards(docs.withColumn("shard", docs.size), links, 16)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert sum(get_shard_sizes(sharded, 16)) == 10**12 + 17
    assert values(sharded, "doc_id") == [1, 1, 2, 3, 4, None]
    assert len(set(values(sharded.where("doc_id IN (1, 2)"), "shard"))) == 1


def test_handles_empty_input_and_rejects_zero_shards(spark):
    docs = make_df(spark, DOC, [])
    links = make_df(spark, LINK, [])
    assert assign_shards(docs, links, 1).isEmpty()
    with pytest.raises(ValueError, match="shards"):
        assign_shards(docs, links, 0)
