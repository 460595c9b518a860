"""Test join helpers for equivalence to standard joins, partition balance under skew and broadcast size limits."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from inventally.joins import (
    BROADCAST_CONFIG_KEY,
    find_hot_keys,
    lookup_join,
    materialize_keyed,
    skew_join,
)
from tests.comparing import assert_same_rows, get_physical_plan
from tests.settings import session_settings

N_ROWS = 6000


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the keys are 0 and a third are null."""
    return spark.range(N_ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    """Return a lookup table with two rows per key, covering the lower half of the key range."""
    return spark.range(N_ROWS).selectExpr(
        "CAST(id DIV 2 AS INT) AS key", "CAST(id AS STRING) AS label"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(rows, lookup, how):
    assert_same_rows(
        skew_join(rows, lookup, ["key"], how), rows.join(lookup, "key", how)
    )


def test_skew_join_balances_hot_and_null_keys_across_partitions(rows, lookup):
    partition_sizes = (
        skew_join(rows, lookup, ["key"], "left").groupBy(F.spark_partition_id()).count()
    )
    largest, total = partition_sizes.agg(F.max("count"), F.sum("count")).first()
    assert largest < total / 4


def test_skew_join_rejects_join_types_that_would_duplicate_rows(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        skew_join(rows, lookup, ["key"], "full")


def test_skew_join_is_correct_after_task_retry(rows, lookup):
    def fail_once(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            raise RuntimeError("made to fail by the test")

    joined_df = skew_join(
        rows.mapInArrow(fail_once, rows.schema),
        lookup,
        ["key"],
        hot_keys=find_hot_keys(rows, "key"),
    )
    assert_same_rows(joined_df, rows.join(lookup, "key"))


def test_find_hot_keys_detects_key_in_subset_of_partitions(spark):
    sorted_df = spark.range(30_000, numPartitions=300).selectExpr(
        "greatest(id, 10000) AS key"
    )
    assert find_hot_keys(sorted_df, "key") == [
        spark.sql("SELECT xxhash64(10000L)").first()[0]
    ]


def test_materialize_keyed_finds_hot_keys_for_each_column(rows):
    materialized_df, hot_keys = materialize_keyed(rows, "rows", "key", "id")
    assert materialized_df.count() == N_ROWS
    assert (
        hot_keys == {"key": find_hot_keys(rows, "key"), "id": []}
        and len(hot_keys["key"]) == 2
    )


def test_lookup_join_respects_broadcast_threshold(spark, rows, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(rows, lookup, ["key"]))
    with session_settings(spark, {BROADCAST_CONFIG_KEY: "100000"}):
        shuffled_df = lookup_join(rows, lookup, ["key"])
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert_same_rows(shuffled_df, rows.join(lookup, "key"))
