"""Skew-resistant joins for data in which a single join key accounts for a large share of the rows.

Most operators aggregate before joining, which reduces a hot key to a few rows. These joins are for
cases where every row must be preserved. Adaptive query execution alone is not enough: it splits a
skewed partition only if both sides come directly from a shuffle, which an aggregated side does not.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    IntegralType,
    StringType,
    TimestampType,
)

from inventally.session import get_shuffle_partitions
from inventally.sources.scratch import materialize, observe_metrics

BROADCAST_CONFIG_KEY = "spark.inventally.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 48 * 2**20
SALT_COLUMN = "_salt"

_FILTERING_JOINS = ("left_semi", "left_anti")
_MAX_HOT_KEYS = 1000
_SKETCH_ITEMS = 3000
_SKETCH_GROUPS = 128
_SALTS_PER_PARTITION = 4
_BYTES_PER_FIELD = 16
_EXACT_TYPES = StringType | BinaryType | IntegralType | TimestampType


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_keys: Sequence[int] | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` of any size with few rows per key, salting any hot keys.

    The result is the same as a regular join. Hot keys are detected by scanning ``rows`` unless
    precomputed ``hot_keys`` are given; they affect only partition balance. ``also_on`` lists
    additional join keys, which are ignored for hot key detection.
    """
    if how not in ("inner", "left", *_FILTERING_JOINS):
        raise ValueError(f"A {how} join would return the repeated lookup rows")
    if hot_keys is None:
        hot_keys = find_hot_keys(rows, *on)
    if not hot_keys:
        return rows.join(lookup, [*on, *also_on], how)
    salted_lookup = salt_lookup(lookup, rows, on, hot_keys)
    return (
        salt_rows(rows, on, hot_keys)
        .join(salted_lookup, [*on, *also_on, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    n_bytes: int | None = None,
) -> DataFrame:
    """Join to a typically small ``lookup``, broadcasting it if it fits and falling back to ``skew_join``.

    The lookup's size is estimated here unless its precomputed ``size_in_bytes`` is passed as ``n_bytes``.
    """
    if n_bytes is None:
        n_bytes = lookup.agg(size_in_bytes(lookup)).first()[0]
    if fits_broadcast(rows.sparkSession, n_bytes):
        return rows.join(F.broadcast(lookup), list(on), how)
    return skew_join(
        rows,
        lookup.select(*on).distinct() if how in _FILTERING_JOINS else lookup,
        on,
        how,
    )


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether ``n_bytes`` is within the configured broadcast threshold."""
    return n_bytes <= int(
        spark.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def size_in_bytes(df: DataFrame, condition: str = "true") -> Column:
    """Return an aggregate expression that estimates the in-memory size of the ``df`` rows matching ``condition``."""
    size_exprs = [f"{_BYTES_PER_FIELD * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"octet_length(to_json(struct(`{field.name}`)))")
    return F.expr(f"coalesce(sum(if({condition}, {' + '.join(size_exprs)}, 0)), 0)")


def materialize_with_size(
    df: DataFrame, label: str, *columns: str
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and measure the ``size_in_bytes`` of ``columns`` (all by default) during the write."""
    observed, observation = observe_metrics(
        df, n_bytes=size_in_bytes(df.select(*columns) if columns else df)
    )
    return materialize(observed, label), observation.get["n_bytes"]


def find_hot_keys(rows: DataFrame, *on: str) -> list[int]:
    """Return the hashes of keys that would fill over half an average partition, scanning the key columns once."""
    return _detect_hot_keys(rows, [on])[0]


def materialize_keyed(
    rows: DataFrame, label: str, *keys: str
) -> tuple[DataFrame, dict[str, list[int]]]:
    """Materialize ``rows`` and detect the hot keys of each column in ``keys`` in a single scan of the result."""
    materialized = materialize(rows, label)
    return materialized, dict(
        zip(keys, _detect_hot_keys(materialized, [[key] for key in keys]))
    )


def salt_rows(rows: DataFrame, on: Sequence[str], hot_keys: Sequence[int]) -> DataFrame:
    """Add a salt column that spreads hot keys across partitions and is 0 for all other keys.

    The salt is a hash of the row's values and input partition id, so exact duplicates are spread too, and a
    task retried after executor loss assigns the same salts. Floating-point columns are excluded because a
    recomputed sum may differ slightly.
    """
    hash_columns = [
        f"`{field.name}`"
        for field in rows.schema
        if isinstance(field.dataType, _EXACT_TYPES)
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *hash_columns), F.lit(_n_salts(rows)))
    return rows.withColumn(
        SALT_COLUMN, F.when(F.xxhash64(*on).isin(*hot_keys), salt).otherwise(0)
    )


def salt_lookup(
    lookup: DataFrame, rows: DataFrame, on: Sequence[str], hot_keys: Sequence[int]
) -> DataFrame:
    """Replicate the lookup rows of hot keys once for every salt that ``salt_rows`` can assign to ``rows``."""
    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType) for name in on)
    )
    max_salt = F.when(key_hash.isin(*hot_keys), _n_salts(rows) - 1).otherwise(0)
    return lookup.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt)))


def _detect_hot_keys(rows: DataFrame, keys: Sequence[Sequence[str]]) -> list[list[int]]:
    """Detect hot keys using per-task frequent-item sketches, merged in a fixed number of groups instead of one."""
    sketches = []
    for columns in keys:
        columns_sql = ", ".join(f"`{name}`" for name in columns)
        top_keys = (
            f"approx_top_k(xxhash64({columns_sql}), {_MAX_HOT_KEYS}, {_SKETCH_ITEMS})"
        )
        sketches.append(
            F.expr(
                f"filter({top_keys}, key -> key.count > greatest(count(*) / {_MAX_HOT_KEYS}, 1))"
            )
        )
    groups = (
        rows.withColumn(
            "_group", F.expr(f"pmod(spark_partition_id(), {_SKETCH_GROUPS})")
        )
        .groupBy("_group")
        .agg(F.count("*").alias("n_rows"), F.array(*sketches).alias("frequent"))
        .collect()
    )
    counters = [Counter() for _ in keys]
    for group in groups:
        for counter, top_keys in zip(counters, group.frequent):
            counter.update(dict(top_keys))
    threshold = sum(group.n_rows for group in groups) / min(
        2 * get_shuffle_partitions(rows.sparkSession), _MAX_HOT_KEYS
    )
    return [
        sorted(key for key, n_rows in counter.items() if n_rows > threshold)
        for counter in counters
    ]


def _n_salts(rows: DataFrame) -> int:
    return _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
