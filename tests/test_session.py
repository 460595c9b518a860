"""Tests for session config isolation, partition estimates and concurrent actions."""

import pytest

from inventally.session import (
    run_concurrently,
    estimate_partitions,
    create_isolated_session,
)
from tests.settings import session_settings

TIME_ZONE_SETTING = "spark.sql.session.timeZone"


def test_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), session_settings(
        spark, {TIME_ZONE_SETTING: "Asia/Tokyo", "unset.before": "1"}
    ):
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_isolated_session_inherits_settings_without_modifying_parent(spark):
    with session_settings(spark, {TIME_ZONE_SETTING: "Asia/Tokyo"}):
        isolated_session = create_isolated_session(
            spark, {"spark.sql.shuffle.partitions": "3"}
        )
    assert isolated_session.conf.get(TIME_ZONE_SETTING) == "Asia/Tokyo"
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (isolated_session, spark)
    ] == ["3", "8"]


def test_partition_estimate_scales_with_row_count(spark):
    assert [
        estimate_partitions(spark, n_rows) for n_rows in (0, 50_000, 10**6, 10**10)
    ] == [1, 3, 8, 2001]


def test_concurrent_actions_preserve_order_and_propagate_properties_and_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    assert run_concurrently(
        spark, spark.range(3).count, lambda: sc.getLocalProperty("owner")
    ) == [3, "test"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
