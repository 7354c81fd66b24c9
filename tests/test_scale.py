"""Tests that the data skew utilities match native Spark results and balance partitions."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnwatch.scale import joins
from earnwatch.scale.joins import (
    BROADCAST_SETTING,
    lookup,
    partitioned_lookup,
    anti_join,
)
from earnwatch.scale.ordering import OrderedGroups, get_top_n_per_group, sort_evenly
from earnwatch.scale.snapshots import snapshot
from earnwatch.sources.folders import CHECKPOINT_SETTING, shared_folder
from tests.support import to_multiset, get_physical_plan, create_scale_test_session

ROW_COUNT = 9000


@pytest.fixture(scope="module")
def wide(spark):
    session = create_scale_test_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


@pytest.fixture(scope="module")
def skewed(wide) -> DataFrame:
    """Return rows split equally between one hot key, null keys and low-frequency keys."""
    key = F.when(F.col("id") % 3 == 0, -1).when(
        F.col("id") % 3 == 1, F.col("id") % 1000
    )
    return wide.range(ROW_COUNT, numPartitions=24).select(key.alias("key"), "id")


def max_partition_share(df: DataFrame) -> float:
    partition_sizes = to_multiset(df.select(F.spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(wide, skewed, how):
    lookup_df = wide.range(-1, 600).select(
        F.col("id").alias("key"), F.explode(F.lit([1, 2]))
    )
    assert to_multiset(lookup(skewed, lookup_df, ["key"], how)) == to_multiset(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_balances_duplicate_rows_and_null_keys_across_partitions(wide, skewed):
    keys_df = skewed.select("key")
    lookup_df = wide.range(-1, 600).toDF("key")
    assert max_partition_share(keys_df.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_share(lookup(keys_df, lookup_df, ["key"], "left")) < 1 / 8


def test_broadcast_depends_on_measured_bytes_not_row_count(spark):
    session = create_scale_test_session(spark)
    session.conf.set(BROADCAST_SETTING, "10000")
    df = session.range(10)

    def is_broadcast(text_length: int) -> bool:
        lookup_df = df.withColumn("text", F.repeat(F.lit("x"), text_length))
        return "Broadcast" in get_physical_plan(lookup(df, lookup_df, ["id"]))

    assert is_broadcast(10) and not is_broadcast(1000)


def test_partitioned_lookup_broadcasts_only_well_below_threshold(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "10000")

    def is_broadcast(join_fn, num_rows: int) -> bool:
        return "Broadcast" in get_physical_plan(
            join_fn(session.range(ROW_COUNT), session.range(num_rows), ["id"])
        )

    assert is_broadcast(lookup, 500) and not is_broadcast(partitioned_lookup, 500)
    assert is_broadcast(partitioned_lookup, 10)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_partitioned_lookup_matches_native_join(wide, skewed, how):
    df = skewed.filter("id % 5 > 0")
    lookup_df = wide.range(-1, 600).toDF("key")
    joined_df = partitioned_lookup(df, lookup_df, ["key"], how, origin=skewed)
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))
    assert max_partition_share(joined_df) < 1 / 5


@pytest.mark.parametrize(
    "limit, key_type, shuffled",
    [
        (10_000, "long", range(1)),
        (4_000, "long", range(900, 1000)),
        (4_000, "int", [ROW_COUNT]),
        (100, "long", [ROW_COUNT]),
    ],
    ids=[
        "keys broadcast",
        "filter broadcast",
        "other type of key",
        "no room for a filter",
    ],
)
def test_anti_join_skips_shuffle_for_rows_that_cannot_match(
    spark, monkeypatch, limit, key_type, shuffled
):
    session = create_scale_test_session(spark)
    row_counts = []
    original_join = joins._salted_join

    def join_spy(df: DataFrame, *args) -> DataFrame:
        row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(joins, "_salted_join", join_spy)
    session.conf.set(BROADCAST_SETTING, limit)
    key = F.nullif(F.col("id") % 3000, F.lit(2999))
    df = session.range(ROW_COUNT).select("id", key, "id").toDF("_bits", "key", "a.b")
    keys_snapshot = snapshot(
        session.range(300).select(F.col("id").cast(key_type).alias("key"))
    )
    unmatched_rows = sorted(map(tuple, anti_join(df, keys_snapshot, ["key"]).collect()))
    assert unmatched_rows == [
        tuple(row) for row in df.collect() if row.key is None or row.key >= 300
    ]
    assert sum(row_counts) in shuffled


def test_sort_evenly_splits_duplicate_rows_across_partitions(skewed):
    sorted_df = sort_evenly(skewed.select("key"), "key")
    keys = [row.key for row in sorted_df.collect()]
    assert keys == [None] * (ROW_COUNT // 3) + sorted(
        key for key in keys if key is not None
    )
    assert max_partition_share(sorted_df) < 1 / 8


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "one group"])
def test_ordered_groups_match_native_window_functions(skewed, keys):
    df = skewed.fillna(-2).withColumn("value", F.hash("id") % 100_000)
    actual_df = (
        OrderedGroups.of(df, keys, ["id"])
        .running_sum("sum", F.col("value"))
        .earlier_max("max", F.col("value"))
        .next_in_order("next")
        .to_frame()
    )
    window = Window.partitionBy(*keys).orderBy("id")
    expected_df = df.withColumns(
        {
            "sum": F.sum("value").over(window),
            "max": F.max("value").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "next": F.lead("id").over(window),
        }
    )
    assert to_multiset(actual_df, *expected_df.columns) == to_multiset(expected_df)
    assert max_partition_share(actual_df.filter(F.col("sum").isNotNull())) < 1 / 4


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group(skewed, limit):
    top_n_df = get_top_n_per_group(skewed, ["key"], [F.desc("id")], limit, "place")
    hot_key_rows = to_multiset(top_n_df.filter("key = -1"), "place", "id")
    assert hot_key_rows == {
        (rank, ROW_COUNT - 3 * rank): 1 for rank in range(1, limit + 1)
    }


def test_snapshot_is_written_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    result = snapshot(session.range(10), even=F.col("id") % 2 == 0)
    assert (result.count, result.tallies) == (10, {"even": 5})
    assert Path(result.folder.path).parent == tmp_path
    result.discard()
    assert tmp_path.exists() and not list(tmp_path.iterdir())


def test_checkpoint_dir_is_required_outside_local_mode(spark, monkeypatch):
    session = spark.newSession()
    checkpoint_dirs = [None]
    monkeypatch.setattr(type(session.conf), "get", lambda *_: None)
    monkeypatch.setattr(
        session.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(
        session.sparkContext, "setCheckpointDir", checkpoint_dirs.append
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=CHECKPOINT_SETTING
    ):
        patch.setattr(session.sparkContext, "master", "yarn")
        shared_folder(session)
    assert shared_folder(session).path == checkpoint_dirs[1]
