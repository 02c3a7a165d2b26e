"""Tests for the generic operators against brute force, with thresholds lowered to trigger skew handling."""

import random
from collections import Counter
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.operators import joins
from cinelake.operators.crowds import Crowds
from cinelake.operators.pairs import pairs_within_groups, tiled_join
from cinelake.operators.quantiles import describe_groups
from cinelake.operators.ranking import with_global_row_number, top_k_per_group
from cinelake.operators.sequences import Timelines
from cinelake.sources.scratch import materialise, save
from tests.catalogues import FEED_START, make_df
from tests.compare import physical_plan, collect_rows, sorted_rows

# Simulate a large table: disable auto-broadcast and coalescing, and lower the skew threshold.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    return spark.range(0, 60_000, numPartitions=8).select(
        key, F.md5(F.hex("id")).alias("text")
    )


def test_skew_join_applies_between_aggregations_on_join_key(skewed, spark_settings):
    with spark_settings(LARGE_TABLE_CONF):
        joined_df = joins.lookup(skewed, skewed.groupBy("key").count(), "key")
        hot_keys_df = (
            joined_df.groupBy("key")
            .agg(F.max("text"), F.sum("count").alias("n"))
            .where("n > 1")
        )
        assert [(row.key, row.n) for row in hot_keys_df.collect()] == [(0, 20_000**2)]
        assert "skew=true" in physical_plan(hot_keys_df)


def test_skew_join_applies_to_consecutive_lookups_on_same_key(skewed, spark_settings):
    df = materialise(skewed)
    with spark_settings(LARGE_TABLE_CONF):
        keys_df = df.where("key < 9").select("key").distinct()
        filtered_df = joins.lookup(df, keys_df, "key", "left_semi")
        joined_df = joins.lookup(filtered_df, df.groupBy("key").count(), "key", "left")
        assert len(joined_df.collect()) == 20_006
        assert physical_plan(joined_df).count("skew=true") == 2


@pytest.mark.parametrize("limit", [None, "MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_summary_is_broadcast_only_within_row_and_byte_limits(
    skewed, spark_settings, monkeypatch, limit
):
    if limit:
        monkeypatch.setattr(joins, limit, 10)
    with spark_settings(
        {"spark.sql.autoBroadcastJoinThreshold": "1g" if limit else "-1"}
    ):
        joined_df = joins.lookup_summary(skewed, skewed.groupBy("key").count(), "key")
        assert ("Broadcast" in physical_plan(joined_df)) == (limit is None)
        assert joined_df.count() == 60_000


@pytest.mark.parametrize(("row_bytes", "fits"), [(8, True), (1 << 20, False)])
def test_broadcast_if_small_uses_in_memory_row_size(spark, row_bytes, fits):
    lookup_df = joins.broadcast_if_small(save(spark.range(100)), row_bytes)
    assert (
        "Broadcast" in physical_plan(joins.lookup(spark.range(10), lookup_df, "id"))
    ) == fits


def test_global_row_numbers_are_consecutive_across_partitions(spark, spark_settings):
    df = spark.range(3000).select(
        (F.col("id") % 3).alias("score"), F.hex("id").alias("name")
    )
    with spark_settings(LARGE_TABLE_CONF):
        numbered_rows = collect_rows(
            with_global_row_number(df, [F.desc("score"), "name"])
        )
    numbered_rows.sort(key=lambda row: (-row[0], row[1]))
    assert [pos for *_, pos in numbered_rows] == list(range(1, 3001))


@pytest.mark.parametrize("k", [2, 1500])
def test_top_k_per_group_below_and_above_window_group_limit_threshold(spark, k):
    df = spark.range(0, 8000, numPartitions=2).withColumn("group", F.col("id") % 2)
    top_k_df = top_k_per_group(df, "group", [F.desc("id")], k).select(
        "group", "pos", "id"
    )
    assert sorted_rows(top_k_df) == [
        (g, p, 8000 + g - 2 * p) for g in (0, 1) for p in range(1, k + 1)
    ]


@pytest.mark.parametrize("max_rows", [4, 1000])
def test_pairs_within_groups_match_with_and_without_tiling(spark, max_rows):
    rng = random.Random(1)
    rows = [(rng.choice([0, rng.randrange(40)]), rng.randrange(25)) for _ in range(240)]
    expected_counts = Counter(
        (g, a, b) for (g, a), (h, b) in product(rows, rows) if g == h and a < b
    )
    members_df = make_df(spark, rows, "group int, member int")
    hot_groups = Crowds.find(members_df, "group", max_rows)
    assert bool(hot_groups) == (max_rows == 4)
    assert sorted_rows(pairs_within_groups(members_df, "member", hot_groups)) == sorted(
        expected_counts
    )
    pair_counts_df = pairs_within_groups(members_df, "member", hot_groups, counted=True)
    assert sorted_rows(pair_counts_df) == sorted(
        (*pair, n) for pair, n in expected_counts.items()
    )


def test_tiled_join_distributes_hot_key_across_partitions(spark, spark_settings):
    left_df, right_df = (
        spark.range(600).selectExpr("1 AS key", f"id AS {side}") for side in "ab"
    )
    with spark_settings(LARGE_TABLE_CONF):
        joined_df = tiled_join(left_df, right_df, "key", tile_side=30)
        partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in partition_counts) == 600**2
    assert max(row["count"] for row in partition_counts) < 600**2 / 10


@pytest.mark.parametrize("max_events", [10, 1000])
def test_links_previous_and_next_events_across_time_slices(spark, max_events):
    rng = random.Random(2)
    sizes = {"a": 90, "b": 30, "c": 3}
    seconds = {key: sorted(rng.sample(range(1500), n)) for key, n in sizes.items()}
    rows = [
        (key, FEED_START + timedelta(seconds=s), s)
        for key in seconds
        for s in seconds[key]
    ]
    events_df = make_df(spark, rows, "key string, time timestamp, second int")
    timelines = Timelines.measure(events_df, "key", "time", max_events)
    linked_df = timelines.link(events_df, ["second"]).selectExpr(
        "key",
        "n_before",
        "n_after",
        "previous.second AS earlier",
        "next.second AS later",
    )
    assert sorted_rows(linked_df) == [
        (
            key,
            index,
            len(times) - index - 1,
            [None, *times][index],
            [*times, None][index + 1],
        )
        for key, times in seconds.items()
        for index in range(len(times))
    ]


def test_histogram_quantiles_match_numpy(spark):
    rng = random.Random(3)
    groups = {
        size: [rng.randrange(9) for _ in range(size)] for size in (1, 2, 3, 4, 7, 50)
    }
    df = make_df(
        spark, [(g, v) for g in groups for v in groups[g]], "group int, value int"
    )
    stats_df = describe_groups(df, "group", "value", {"a": 0.25, "b": 0.9})
    for group, *stats in collect_rows(stats_df):
        values = groups[group]
        expected = [group, np.mean(values), *np.quantile(values, [0.25, 0.9])]
        assert stats == pytest.approx(expected)
