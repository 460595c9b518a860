"""Exact k-nearest neighbours by cosine similarity of sparse count vectors over a small feature vocabulary.

The search avoids a cross join. Items with proportional counts are deduplicated into one profile. Each feature
has a posting list of profiles in descending weight order. The first pass searches a profile's own block in its
top feature's list, giving a lower bound on its k-th neighbour's cosine. That bound determines which lists the
second pass must scan, and to what depth. Both passes compare blocks of bounded size, regardless of feature
frequency, and emit only each profile's top k per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from inventally.functions.general import RANKING_DECIMALS, digest, rounded_desc
from inventally.joins import lookup_join, materialize_with_size, skew_join
from inventally.sources.scratch import Workspace, materialize

PROFILES_PER_BLOCK = 1500

_N_BANDS = 32
# Number of queries compared at once. This keeps the matrices for a full block to a few megabytes.
_QUERY_BATCH_SIZE = 256
_BAND_KEY = ("feature", "band")
_TILE_KEY = ("feature", "seeker_block", "member_block")
_VECTOR_COLUMNS = ("profile", "features", "counts")
_SIMILARITY_COLUMNS = ("cosine", "n_shared")
_NEIGHBOUR_SCHEMA = "profile bigint, other bigint, cosine double, n_shared int"
# Cosines this far apart cannot round to the same value.
_TIE_TOLERANCE = 2 * 10.0**-RANKING_DECIMALS


def find_nearest_neighbours(
    counts: DataFrame, k: int, block_profiles: int = PROFILES_PER_BLOCK
) -> DataFrame:
    """Find each item's ``k`` nearest neighbours among the other items that share a feature with it.

    ``counts`` has one row per ``item`` and ``feature`` (both strings), with a positive integer ``count``. The
    result has ``item``, ``neighbour``, ``place`` (rank), ``cosine`` and ``n_shared`` (number of shared features).
    Neighbours are ranked by cosine at six decimals, then by name. ``block_profiles`` affects only performance.
    """
    vectors = materialize(_build_vectors(_index_features(counts)), "vectors")
    profiles = materialize(_build_profiles(vectors), "profiles")
    # Sort-merge join tables that scale with the item count. They are so small on disk that Spark would broadcast them.
    items = skew_join(
        vectors.select("item", "direction"), profiles.hint("merge"), ["direction"]
    )
    items = materialize(items.select("item", "profile"), "items")
    # A profile also matches itself, so keep k + 1 rows at each stage until self-matches are filtered out.
    nearest = _find_nearest_profiles(profiles, k + 1, block_profiles)
    item_lookup = _top_k_per_group(items, ["profile"], k + 1, "item").selectExpr(
        "profile AS other", "item AS neighbour"
    )
    profile_neighbours = _top_k_neighbours(
        skew_join(nearest, item_lookup.hint("merge"), ["other"]), ["profile"], k + 1
    )
    pairs = skew_join(items, profile_neighbours.hint("merge"), ["profile"]).filter(
        "item != neighbour"
    )
    return _top_k_neighbours(pairs, ["profile", "item"], k).select(
        "item", "neighbour", "place", *_SIMILARITY_COLUMNS
    )


def _index_features(counts: DataFrame) -> DataFrame:
    """Replace each ``feature`` with a compact integer index, since a vector is shuffled once per posting list."""
    counts = materialize(counts, "counts")
    vocabulary = (
        counts.select("feature")
        .distinct()
        .selectExpr("*", "row_number() OVER (ORDER BY feature) AS number")
    )
    vocabulary, n_bytes = materialize_with_size(vocabulary, "vocabulary")
    feature_index = F.col("number").cast(
        "smallint" if vocabulary.count() < 2**15 else "int"
    )
    indexed = lookup_join(counts, vocabulary, ["feature"], n_bytes=n_bytes)
    return indexed.select("item", feature_index.alias("feature"), "count")


def _build_vectors(counts: DataFrame) -> DataFrame:
    """Build each item's sparse vector, sorted by descending count. Proportional vectors share a ``direction`` hash."""
    entries = F.sort_array(
        F.collect_list(F.struct(F.col("count").cast("double").alias("n"), "feature")),
        asc=False,
    )
    vectors = counts.groupBy("item").agg(entries.alias("entries"))
    direction = F.expr(
        "to_json(transform(entries, entry -> struct(entry.feature, entry.n / entries[0].n)))"
    )
    return vectors.withColumn("direction", digest(direction)).selectExpr(
        "item", "direction", "entries.feature AS features", "entries.n AS counts"
    )


def _build_profiles(vectors: DataFrame) -> DataFrame:
    """Deduplicate vectors by ``direction``, keeping the first item, and assign ``profile`` ids in item name order."""
    squared_norm = "aggregate(counts, 0D, (total, n) -> total + n * n) AS squares"
    deduped = _top_k_per_group(vectors, ["direction"], 1, "item").orderBy("item")
    return deduped.withColumn("profile", F.monotonically_increasing_id()).selectExpr(
        *_VECTOR_COLUMNS, "direction", squared_norm
    )


def _find_nearest_profiles(
    profiles: DataFrame, k: int, block_profiles: int
) -> DataFrame:
    """Find each profile's ``k`` nearest profiles, as ``other``. Break ties by profile id, i.e. by first item name."""
    with Workspace(profiles.sparkSession, "neighbours") as workspace:
        initial_probes = profiles.selectExpr(
            *_VECTOR_COLUMNS,
            "0D AS floor",
            "features[0] AS feature",
            "counts[0] / sqrt(squares) AS min_weight",
        )
        first_pass = _search_posting_lists(
            initial_probes, profiles, k, block_profiles, every_block=False
        )
        lower_bounds = first_pass.filter(f"place = {k}").select(
            "profile", (F.col("cosine") - _TIE_TOLERANCE).alias("floor")
        )
        with_bounds = profiles.join(
            workspace.save(lower_bounds).hint("merge"), "profile", "left"
        )
        probes = workspace.save(
            _build_probes(
                with_bounds.withColumn("floor", F.greatest("floor", F.lit(0.0)))
            )
        )
        queries = workspace.save(
            probes.join(profiles.select(*_VECTOR_COLUMNS).hint("merge"), "profile")
        )
        matches = _search_posting_lists(
            queries, profiles, k, block_profiles, every_block=True
        )
        return materialize(
            matches.select("profile", "other", *_SIMILARITY_COLUMNS), "nearest-profiles"
        )


def _build_probes(profiles: DataFrame) -> DataFrame:
    """Build (``feature``, ``min_weight``) probes. Any vector whose cosine reaches ``floor`` matches at least one.

    Split the unit vector q into a prefix h of its highest-weight features and the rest. By the triangle
    inequality for angles, a unit vector r with r.q >= floor has r.h >= scale * h.h, where
    scale = floor - sqrt(1 - floor^2) * |rest| / |h|. So r has some feature of h with at least ``scale`` times
    its weight in q. The shortest prefix with scale >= floor / 2 is used; the full vector q always qualifies.
    """
    profile_window = Window.partitionBy("profile")
    prefix_squares = F.sum(F.col("n") * F.col("n")).over(
        profile_window.orderBy("position")
    )
    min_cosine, scale = F.col("floor"), F.col("scale")
    return (
        profiles.select("*", F.posexplode("counts").alias("position", "n"))
        .selectExpr(
            "profile",
            "floor",
            "squares",
            "position",
            "n",
            "features[position] AS feature",
        )
        .withColumn(
            "scale",
            min_cosine
            - F.sqrt(
                (1 - min_cosine * min_cosine)
                * (F.col("squares") - prefix_squares)
                / prefix_squares
            ),
        )
        .withColumn(
            "chosen", F.min(F.when(scale >= min_cosine / 2, scale)).over(profile_window)
        )
        .filter("scale <= chosen")
        .selectExpr(
            "profile", "floor", "feature", "chosen * n / sqrt(squares) AS min_weight"
        )
    )


def _search_posting_lists(
    probes: DataFrame,
    profiles: DataFrame,
    k: int,
    block_profiles: int,
    every_block: bool,
) -> DataFrame:
    """Find each query profile's ``k`` nearest candidates in the posting lists it probes.

    With ``every_block``, scan all blocks down to ``min_weight``; otherwise scan only the block at that weight.
    A profile is replicated only to the blocks that need it as a query ("seeker") or candidate ("member").
    """
    queries = probes.withColumn("band", _weight_band(F.col("min_weight")))
    candidates = profiles.selectExpr(
        "*", "inline(arrays_zip(features, counts)) AS (feature, n)"
    )
    candidates = candidates.withColumn(
        "band", _weight_band(F.col("n") / F.sqrt("squares"))
    )

    def assign_block(side: str) -> Column:
        return F.expr(
            f"({side}_end - 1 - pmod(xxhash64(profile), n_{side}s)) DIV {side}_block_size"
        )

    def explode_blocks(side: str) -> Column:
        return F.expr(f"explode(sequence(0, ({side}_end - 1) DIV {side}_block_size))")

    grid, n_bytes = materialize_with_size(
        _plan_tile_grid(queries, candidates, block_profiles), "blocks"
    )
    queries, candidates = (
        lookup_join(df, grid, _BAND_KEY, n_bytes=n_bytes)
        for df in (queries, candidates)
    )
    if every_block:
        queries = queries.withColumns(
            {
                "seeker_block": assign_block("seeker"),
                "member_block": explode_blocks("member"),
            }
        )
        candidates = candidates.withColumns(
            {
                "seeker_block": explode_blocks("seeker"),
                "member_block": assign_block("member"),
            }
        )
    else:
        # A block's queries are a subset of its candidates, so they need no separate blocking.
        block_columns = {
            "seeker_block": F.lit(0),
            "member_block": assign_block("member"),
        }
        queries, candidates = queries.withColumns(
            block_columns
        ), candidates.withColumns(block_columns)
    tiles = _group_by_tile(queries, "floor").cogroup(_group_by_tile(candidates))
    # A pair can match in several posting lists. Duplicates share a rank, so deduplication reuses the ranking shuffle.
    rank = F.dense_rank().over(
        Window.partitionBy("profile").orderBy(rounded_desc("cosine"), "other")
    )
    matches = (
        tiles.applyInArrow(_make_tile_top_k(k), _NEIGHBOUR_SCHEMA)
        .withColumn("place", rank)
        .filter(F.col("place") <= k)
    )
    previous_rank = F.lag("place", default=0).over(
        Window.partitionBy("profile").orderBy("place")
    )
    return (
        matches.withColumn("previous", previous_rank)
        .filter("place > previous")
        .drop("previous")
    )


def _plan_tile_grid(
    queries: DataFrame, candidates: DataFrame, block_profiles: int
) -> DataFrame:
    """Compute each band's end offsets in its feature's query and candidate lists, and the block size of each list.

    Queries are ordered by ascending band and candidates by descending band, so a band must be compared with
    everything before its end offset in the other list. Bands below the lowest query are pruned. The row count
    depends only on the vocabulary.
    """
    combined = queries.selectExpr(*_BAND_KEY, "true AS seeks").union(
        candidates.selectExpr(*_BAND_KEY, "false AS seeks")
    )
    feature_window = Window.partitionBy("feature")

    def compute_block_size(side: str) -> Column:
        total = F.max(f"{side}_end").over(feature_window)
        return F.ceil(total / F.ceil(total / block_profiles))

    return (
        combined.groupBy(*_BAND_KEY)
        .agg(
            F.expr("count_if(seeks) AS n_seekers"),
            F.expr("count_if(NOT seeks) AS n_members"),
        )
        .withColumn(
            "seeker_end", F.sum("n_seekers").over(feature_window.orderBy("band"))
        )
        .filter("seeker_end > 0")
        .withColumn(
            "member_end",
            F.sum("n_members").over(feature_window.orderBy(F.desc("band"))),
        )
        .withColumns(
            {
                f"{side}_block_size": compute_block_size(side)
                for side in ("seeker", "member")
            }
        )
    )


def _group_by_tile(df: DataFrame, *extra_columns: str) -> GroupedData:
    # Both sides derive from the same DataFrame, so alias the columns to avoid ambiguous references in the cogroup.
    return df.selectExpr(
        *(
            f"{name} AS {name}"
            for name in (*_TILE_KEY, *_VECTOR_COLUMNS, *extra_columns)
        )
    ).groupBy(*_TILE_KEY)


def _make_tile_top_k(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the top-k function for a pair of blocks. It is a closure so executors do not need this library."""
    rounding_factor = 10**RANKING_DECIMALS

    def to_dense(block: pa.Table, vocabulary: pa.Array) -> np.ndarray:
        matrix = np.zeros((len(block), len(vocabulary)))
        features = block["features"].combine_chunks()
        counts = block["counts"].combine_chunks()
        columns = pc.index_in(features.flatten(), vocabulary)
        matrix[features.value_parent_indices().to_numpy(), columns.to_numpy()] = (
            counts.flatten().to_numpy()
        )
        return matrix

    def search_batch(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        features = [
            block["features"].combine_chunks().flatten()
            for block in (queries, candidates)
        ]
        vocabulary = pa.concat_arrays(features).unique()
        left = to_dense(queries, vocabulary)
        right = to_dense(candidates, vocabulary)
        cosines = (
            left
            @ right.T
            / np.sqrt(np.outer((left * left).sum(1), (right * right).sum(1)))
        )
        n_shared = np.sign(left) @ np.sign(right).T

        sort_keys = np.arange(len(candidates)) - np.floor(
            cosines * rounding_factor + 0.5
        ) * len(candidates)
        eligible = cosines >= queries["floor"].to_numpy()[:, None]
        if len(candidates) > k:
            eligible &= sort_keys < np.partition(sort_keys, k, axis=1)[:, [k]]
        rows, columns = np.nonzero(eligible)
        return pa.table(
            {
                "profile": queries["profile"].take(rows),
                "other": candidates["profile"].take(columns),
                "cosine": cosines[rows, columns],
                "n_shared": n_shared[rows, columns].astype(np.int32),
            }
        )

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("profile")
        starts = range(0, max(len(queries), 1), _QUERY_BATCH_SIZE)
        return pa.concat_tables(
            search_batch(queries.slice(start, _QUERY_BATCH_SIZE), candidates)
            for start in starts
        )

    return search_tile


def _weight_band(weight: Column) -> Column:
    return F.least(F.floor(weight * _N_BANDS).cast("int"), F.lit(_N_BANDS - 1))


def _top_k_neighbours(
    pairs: DataFrame, partition_by: Sequence[str], k: int
) -> DataFrame:
    return _top_k_per_group(pairs, partition_by, k, rounded_desc("cosine"), "neighbour")


def _top_k_per_group(
    df: DataFrame, partition_by: Sequence[str], k: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked in ``place``. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)
